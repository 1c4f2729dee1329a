"""Result checks for queries that have no reference SQL. Each check is named after its query."""

import json
from collections import defaultdict
from collections.abc import Callable
from operator import itemgetter

import numpy as np
import pytest

from tests.brute_force import (
    BruteForceIndex,
    Vectors,
    euclidean_distance,
    read_first_row_per_key,
    hashed_embedding,
    lexicon_records,
    read_rows,
    round_to_six_decimals,
    read_valid_vectors,
)

_COLLECTIONS = {
    "words": ("word_vectors",),
    "definitions": ("definition_vectors",),
    "articles": ("article_vectors",),
    "cards": ("card_vectors", "base_embedding"),
}


def _read_collection_vectors(data_dir: str, collection: str) -> dict:
    return read_valid_vectors(data_dir, *_COLLECTIONS[collection])


def _searches(data_dir: str) -> dict:
    return read_valid_vectors(data_dir, "saved_searches")


def _as_tuples(rows: list[dict]) -> list[tuple]:
    return sorted(tuple(row.values()) for row in rows)


def _squares(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.maximum(sq_distances, 0)


def load_lexicon_files(rows: list[dict], data_dir: str) -> None:
    assert _as_tuples(rows) == _as_tuples(lexicon_records(data_dir, (".tsv", ".zip")))


def index_words(rows: list[dict], data_dir: str) -> None:
    nouns = {
        record["lemme"]
        for record in lexicon_records(data_dir, (".zip",))
        if (record["cgram"], record["nombre"]) == ("NOM", "s") and record["lemme"]
    }
    new_words = nouns - {row["word"] for row in read_rows(data_dir, "word_vectors")}
    expected = [
        (word, "fr", hashed_embedding(word).tolist())
        for word in new_words
        if len(word) <= 30
    ]
    assert _as_tuples(rows) == sorted(expected)


def diverse_card_search(rows: list[dict], data_dir: str) -> None:
    cards = _read_collection_vectors(data_dir, "cards")
    expected = []
    for search_id, query in _searches(data_dir).items():
        candidates = [
            (0.0, uuid, dst, None)
            for dst, uuid in BruteForceIndex(cards).nearest(query, 50)
        ]
        selected = []
        while candidates and len(selected) < 10:
            (_, uuid, dst, diversity), *candidates = candidates
            selected.append(uuid)
            expected.append((search_id, len(selected), uuid, dst, diversity))
            diversity_scores = [
                min(euclidean_distance(cards[row[1]], cards[key]) for key in selected)
                for row in candidates
            ]
            candidates = sorted(
                (-round_to_six_decimals(diversity - row[2]), *row[1:3], diversity)
                for row, diversity in zip(candidates, diversity_scores)
            )
    assert _as_tuples(rows) == expected


def feedback_search(rows: list[dict], data_dir: str) -> None:
    articles = _read_collection_vectors(data_dir, "articles")
    expected = []
    for search_id, original_query in _searches(data_dir).items():
        query = original_query
        for iteration in (1, 2, 3):
            hits = BruteForceIndex(articles).nearest(query, 5)
            expected += [
                (search_id, iteration, rank, key, dst)
                for rank, (dst, key) in enumerate(hits, 1)
            ]
            query = (
                original_query / 2
                + sum(articles[key] for _, key in hits) / max(len(hits), 1) / 2
            )
    assert _as_tuples(rows) == expected


def _assert_approximate_neighbours(
    rows: list[dict],
    key_columns: tuple[str, str],
    queries: Vectors,
    items: Vectors,
    k: int = 10,
    allowed: Callable[[object, object], bool] = lambda query, item: True,
) -> None:
    """Assert a full set of distinct hits with exact distances per query, and overall recall >= 90%."""
    hits_by_query = defaultdict(list)
    exact_index = BruteForceIndex(items)
    num_correct = 0
    for row in sorted(rows, key=itemgetter("rank")):
        hits_by_query[row[key_columns[0]]].append((row["dst"], row[key_columns[1]]))
        assert row["rank"] == len(hits_by_query[row[key_columns[0]]])
    assert set(hits_by_query) <= set(queries)
    for key, query in queries.items():
        ranking = [hit for hit in exact_index.nearest(query) if allowed(key, hit[1])]
        assert hits_by_query[key] == sorted(set(hits_by_query[key]) & set(ranking))
        assert len(hits_by_query[key]) == len(ranking[:k])
        num_correct += sum(dst <= ranking[:k][-1][0] for dst, _ in hits_by_query[key])
    assert num_correct >= 0.9 * len(rows)


def approx_indexed_search(rows: list[dict], data_dir: str) -> None:
    definitions = _read_collection_vectors(data_dir, "definitions")
    _assert_approximate_neighbours(
        rows, ("search_id", "word"), _searches(data_dir), definitions
    )


def approx_index_append(rows: list[dict], data_dir: str) -> None:
    english_words = {row["word"] for row in read_rows(data_dir, "definition_vectors")}
    french_vectors = _read_collection_vectors(data_dir, "words")
    added = {
        word: vector
        for word, vector in french_vectors.items()
        if word not in english_words
    }
    indexed = _read_collection_vectors(data_dir, "definitions") | added
    _assert_approximate_neighbours(
        rows, ("search_id", "word"), _searches(data_dir), indexed
    )
    assert all(row["added"] == (row["word"] in added) for row in rows)


def approx_index_delete(rows: list[dict], data_dir: str) -> None:
    nouns = {
        row["word"]
        for row in read_rows(data_dir, "dictionary_entries")
        if row["pos"] == "n."
    }
    remaining = {
        word: vector
        for word, vector in _read_collection_vectors(data_dir, "definitions").items()
        if word in nouns
    }
    _assert_approximate_neighbours(
        rows, ("search_id", "word"), _searches(data_dir), remaining
    )


def approx_filtered_card_search(rows: list[dict], data_dir: str) -> None:
    card_metadata = read_first_row_per_key(data_dir, "cards", "uuid")
    filters = {row["search_id"]: row for row in read_rows(data_dir, "saved_searches")}

    def matches_filters(search_id: int, uuid: str) -> bool:
        type_prefix = filters[search_id]["card_type"]
        max_mana = filters[search_id]["max_mana"]
        if uuid not in card_metadata:
            return False
        card_type = card_metadata[uuid]["type"]
        mana_value = card_metadata[uuid]["mana_value"]
        type_matches = type_prefix is None or (
            card_type is not None and card_type.startswith(type_prefix)
        )
        return type_matches and (
            max_mana is None or (mana_value is not None and mana_value <= max_mana)
        )

    cards = read_valid_vectors(data_dir, "card_vectors", "full_embedding")
    _assert_approximate_neighbours(
        rows, ("search_id", "uuid"), _searches(data_dir), cards, allowed=matches_filters
    )


def approx_compressed_search(rows: list[dict], data_dir: str) -> None:
    articles = _read_collection_vectors(data_dir, "articles")
    _assert_approximate_neighbours(
        rows, ("search_id", "pageid"), _searches(data_dir), articles
    )


def approx_article_terms(rows: list[dict], data_dir: str) -> None:
    articles = _read_collection_vectors(data_dir, "articles")
    words = _read_collection_vectors(data_dir, "words")
    _assert_approximate_neighbours(rows, ("pageid", "word"), articles, words)


def approx_similar_cards(rows: list[dict], data_dir: str) -> None:
    cards = _read_collection_vectors(data_dir, "cards")
    _assert_approximate_neighbours(
        rows,
        ("uuid", "neighbour_uuid"),
        cards,
        cards,
        5,
        lambda query_id, item_id: query_id != item_id,
    )


def approx_near_identical_cards(rows: list[dict], data_dir: str) -> None:
    cards = _read_collection_vectors(data_dir, "cards")
    exact_index = BruteForceIndex(cards)
    actual_pairs = set(_as_tuples(rows))
    true_pairs = {
        (uuid, other_uuid, dst)
        for uuid, vector in cards.items()
        for dst, other_uuid in exact_index.nearest(vector)
        if dst <= 0.5 and uuid < other_uuid
    }
    assert len(actual_pairs) == len(rows) >= 0.95 * len(true_pairs)
    assert {pair for pair in true_pairs if pair[2] == 0} <= actual_pairs <= true_pairs


def recall_effort_curve(rows: list[dict], data_dir: str) -> None:
    definitions = _read_collection_vectors(data_dir, "definitions")
    exact_index = BruteForceIndex(definitions)
    found_flags = defaultdict(list)
    for _, *hit, was_found in _as_tuples(rows):
        found_flags[tuple(hit)].append(was_found)
    assert list(found_flags) == [
        (search_id, rank, word, dst)
        for search_id, query in _searches(data_dir).items()
        for rank, (dst, word) in enumerate(exact_index.nearest(query, 10), 1)
    ]
    assert all(
        len(flags) == 5 and flags == sorted(flags) and flags[-1]
        for flags in found_flags.values()
    )
    if len(definitions) >= 1000:
        assert (
            np.mean([row["found"] for row in rows if row["budget_pct"] == 25]) >= 0.85
        )


def distance_quantiles(rows: list[dict], data_dir: str) -> None:
    for collection in _COLLECTIONS:
        matrix = np.array(list(_read_collection_vectors(data_dir, collection).values()))
        estimates = [row[1:] for row in _as_tuples(rows) if row[0] == collection]
        if len(matrix) < 2:
            assert not estimates
            continue
        distances = np.sqrt(_squares(matrix, matrix)[np.triu_indices(len(matrix), 1)])
        distances = np.floor(distances * 1e6 + 0.5) / 1e6
        assert [percentile for percentile, _ in estimates] == [1, 5, 25, 50, 75, 95]
        assert estimates == sorted(estimates, key=itemgetter(1))
        for percentile, dst in estimates:
            assert 100 * np.mean(distances < dst) <= percentile + 0.5
            assert 100 * np.mean(distances <= dst) >= percentile - 0.5


def _align_rows_with_vectors(
    rows: list[dict], key: str, vectors: Vectors
) -> tuple[list[dict], np.ndarray]:
    """Return the rows sorted by key and their input vectors, asserting a one-to-one match."""
    rows = sorted(rows, key=itemgetter(key))
    assert [row[key] for row in rows] == list(vectors)
    return rows, np.array(list(vectors.values()))


def cluster_definitions(rows: list[dict], data_dir: str) -> None:
    rows, matrix = _align_rows_with_vectors(
        rows, "word", _read_collection_vectors(data_dir, "definitions")
    )
    if not rows:
        return
    cluster_ids, labels = np.unique(
        [row["cluster_id"] for row in rows], return_inverse=True
    )
    assert set(cluster_ids) <= set(range(16))
    centroids = np.array(
        [matrix[labels == label].mean(axis=0) for label in range(len(cluster_ids))]
    )
    dst = np.linalg.norm(matrix - centroids[labels], axis=1)
    assert [row["dst"] for row in rows] == pytest.approx(dst, abs=1e-6)
    assert np.mean(_squares(matrix, centroids).argmin(axis=1) == labels) >= 0.98
    assert len(np.unique(np.c_[matrix, labels], axis=0)) == len(
        np.unique(matrix, axis=0)
    )
    assert (dst**2).sum() <= 0.8 * ((matrix - matrix.mean(axis=0)) ** 2).sum()


def reduce_dimensions(rows: list[dict], data_dir: str) -> None:
    rows, matrix = _align_rows_with_vectors(
        rows, "pageid", _read_collection_vectors(data_dir, "articles")
    )
    if not rows:
        return
    reduced = np.array([row["reduced"] for row in rows])
    top_eigenvalues = (
        np.linalg.svd(matrix - matrix.mean(axis=0), compute_uv=False)[:32] ** 2
    )
    assert reduced.shape[1] == 32
    assert (reduced**2).sum() >= 0.95 * top_eigenvalues.sum()
    assert np.abs(reduced.mean(axis=0)).max() <= 1e-4
    assert (
        np.sqrt(_squares(reduced, reduced)) <= np.sqrt(_squares(matrix, matrix)) + 1e-4
    ).all()


def classify_article_themes(rows: list[dict], data_dir: str) -> None:
    rows, _ = _align_rows_with_vectors(
        rows, "pageid", _read_collection_vectors(data_dir, "articles")
    )
    pages = read_first_row_per_key(data_dir, "articles", "id")
    assert all(
        row["theme"] == pages.get(row["pageid"], {}).get("theme") for row in rows
    )
    labelled = [row for row in rows if row["theme"] is not None]
    for row in rows:
        training_labels = {other["theme"] for other in labelled if other is not row}
        assert row["predicted_theme"] in (training_labels or {None})
    num_correct = sum(row["theme"] == row["predicted_theme"] for row in labelled)
    assert len(labelled) < 80 or num_correct >= (
        0.85 if len(labelled) >= 800 else 0.6
    ) * len(labelled)


def probe_card_views(rows: list[dict], data_dir: str) -> None:
    mana_values = {
        uuid: row["mana_value"]
        for uuid, row in read_first_row_per_key(data_dir, "cards", "uuid").items()
    }
    uuids_with_both_views = _read_collection_vectors(
        data_dir, "cards"
    ).keys() & read_valid_vectors(data_dir, "card_vectors", "full_embedding")
    labelled_uuids = sorted(
        uuid for uuid in uuids_with_both_views if mana_values.get(uuid) is not None
    )
    expected = [
        (uuid, view, mana_values[uuid])
        for uuid in labelled_uuids
        for view in ("base", "full")
    ]
    assert [row[:3] for row in _as_tuples(rows)] == expected
    assert all((row["predicted"] is None) == (len(labelled_uuids) == 1) for row in rows)
    if len(labelled_uuids) >= 150:
        for view, max_relative_mse in {"base": 1, "full": 0.5}.items():
            errors = [
                row["predicted"] - row["mana_value"]
                for row in rows
                if row["view"] == view
            ]
            assert np.mean(np.square(errors)) < max_relative_mse * np.var(
                [mana_values[uuid] for uuid in labelled_uuids]
            )


def adapt_to_new_model(rows: list[dict], data_dir: str) -> None:
    rows, stored = _align_rows_with_vectors(
        rows, "word", _read_collection_vectors(data_dir, "words")
    )
    targets = {}
    for response in sorted(
        read_rows(data_dir, "model_responses"), key=itemgetter("response_id")
    ):
        if (response["collection"], response["model"]) == ("words", "tesselmark-r2"):
            try:
                vector = np.array(
                    json.loads(response["body"])["embeddings"][0], np.float64
                )
            except (TypeError, ValueError, LookupError):
                continue
            if (
                (np.abs(vector) <= np.finfo(np.float32).max).sum()
                == len(vector)
                == 1024
            ):
                targets[response["item_key"]] = vector
    has_target = [row["word"] in targets for row in rows]
    adapted = np.array([row["adapted"] for row in rows])
    assert [row["has_target"] for row in rows] == has_target
    assert adapted.shape == stored.shape and np.isfinite(adapted).all()
    if not any(has_target):
        assert np.array_equal(adapted, stored)
    if sum(has_target) >= 50:
        target_matrix = np.array(
            [targets[row["word"]] for row in rows if row["has_target"]]
        )
        adapted_error, baseline_error = (
            ((matrix[has_target] - target_matrix) ** 2).sum()
            for matrix in (adapted, stored)
        )
        assert adapted_error <= 0.8 * baseline_error


def train_text_embedder(rows: list[dict], data_dir: str) -> None:
    articles = read_rows(data_dir, "articles")
    vectors_by_text = {}
    vectors = {row["row_no"]: row["embedding"] for row in rows}
    assert len(vectors) == len(rows) == len(articles)
    for article in articles:
        text, vector = article["content"] or "", vectors[article["row_no"]]
        assert vectors_by_text.setdefault(text.lower(), vector) == vector
        assert (vector is not None) == any(character.isalnum() for character in text)
        assert vector is None or (len(vector), np.linalg.norm(vector)) == (
            64,
            pytest.approx(1),
        )
    eval_rows = [
        row for row in articles if row["theme"] and row["id"] and vectors[row["row_no"]]
    ]
    if len(eval_rows) >= 1000:
        matrix = np.array([vectors[row["row_no"]] for row in eval_rows])
        ids, themes = (
            np.array([row[column] for row in eval_rows]) for column in ("id", "theme")
        )
        nearest = np.where(
            ids[:, None] == ids, np.inf, _squares(matrix, matrix)
        ).argmin(axis=1)
        assert np.mean(themes[nearest] == themes) >= 0.7


def map_collections_2d(rows: list[dict], data_dir: str) -> None:
    """Check that an entry's true nearest neighbour is usually among the closest 5% of points in 2D."""
    entries = {
        (collection, key): vector
        for collection in sorted(_COLLECTIONS)
        for key, vector in _read_collection_vectors(data_dir, collection).items()
    }
    actual = _as_tuples(rows)
    coordinates = np.array([row[2:4] for row in actual])
    matrix = np.array(list(entries.values()))
    assert [row[:2] for row in actual] == list(entries)
    assert np.isfinite(coordinates).all()
    if len(entries) >= 500:
        sample_indices = np.arange(0, len(entries), len(entries) // 500)
        sq_distances = _squares(matrix[sample_indices], matrix)
        sq_distances_2d = _squares(coordinates[sample_indices], coordinates)
        sq_distances[np.arange(len(sample_indices)), sample_indices] = np.inf
        neighbour_sq_distances_2d = np.take_along_axis(
            sq_distances_2d, sq_distances.argmin(axis=1)[:, None], axis=1
        )
        assert (
            np.mean((sq_distances_2d < neighbour_sq_distances_2d).mean(axis=1) <= 0.05)
            >= 0.8
        )
