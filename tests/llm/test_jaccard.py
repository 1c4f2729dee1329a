from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    make_duplicate_rows,
    words,
)
from vicinage.llm import jaccard
from vicinage.llm.arrays import Ragged
from vicinage.llm.jaccard import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from vicinage.llm.signatures import HASH_BITS, PartEnum


def make_similarity_corpus() -> list[tuple]:
    """Build rows with pairs at and just below the threshold, and a chain with dissimilar ends."""
    rows = make_duplicate_rows()
    for size in (4, 12, 16, 32, 100, 256):
        tokens = words(size * 5 // 4 + 5, size)
        rows += [
            (1000 + size, " ".join(tokens[: size + 4])),
            (2000 + size, " ".join(tokens[:-1])),
        ]
        other_tokens = words(size * 5 // 4 + 5, -size)
        rows += [
            (3000 + size, " ".join(other_tokens[: size + 4])),
            (4000 + size, " ".join(other_tokens)),
        ]
    text = generate_text(120, "chain")
    for step in range(15):
        rows.append((5000 + step * 7 % 15, text := replace_random_words(text, 2, step)))
    return rows


def shingles(text: str | None) -> set:
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def links(rows: list[tuple]) -> list[tuple[int, int, float]]:
    shingle_sets = [shingles(text) for _, text in rows]
    return [
        (a, b, overlap / union_size)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= 80 * (union_size := len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]


def classes(rows: list[tuple]) -> list[list[tuple]]:
    labels = list(range(len(rows)))
    for a, b, _ in links(rows):
        labels = [labels[a] if label == labels[b] else label for label in labels]
    return [
        [row for row, row_label in zip(rows, labels) if row_label == label]
        for label in set(labels)
    ]


def smallest_id(rows: list[tuple]) -> int | None:
    return min((doc_id for doc_id, _ in rows if doc_id is not None), default=None)


@pytest.mark.parametrize("block", [BLOCK_SHINGLES, 400])
def test_clusters_match_brute_force_for_any_block_size(spark, block):
    expected = [
        (doc_id, len(shingles(text)), smallest_id(members))
        for members in classes(make_similarity_corpus())
        for doc_id, text in members
    ]
    actual = cluster_near_duplicates(
        documents(spark, make_similarity_corpus()), block=block
    ).collect()
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("bridged", [False, True])
def test_similar_clusters_are_compared_only_where_a_match_is_possible(
    spark, monkeypatch, bridged
):
    tokens = words(234, "families")
    open_doc_ids = set()
    original_tiles = jaccard._tiles
    texts = [
        [*tokens[start : start + 204], f"end{start}-{n}"]
        for start in (0, 28)
        for n in range(150)
    ]
    # One text is close to the second cluster but below the threshold; the bridge text matches both.
    texts += [[*tokens[44:222], *words(26, "stray")], *[tokens[14:218]] * bridged]
    rows = list(enumerate(map(" ".join, texts)))

    def spy_on_tiles(members_df, grids):
        with_min_id_df = (
            members_df.groupBy("circle")
            .agg({"doc_id": "min"})
            .join(members_df, "circle")
        )
        assert not with_min_id_df.filter(
            "`min(doc_id)` < 150 AND doc_id BETWEEN 150 AND 299"
        ).isEmpty()
        open_doc_ids.update(
            row.doc_id for row in members_df.filter("is_open").collect()
        )
        return original_tiles(members_df, grids)

    monkeypatch.setattr(jaccard, "_CHEAP_ROWS", 1)
    monkeypatch.setattr(jaccard, "_tiles", spy_on_tiles)
    clusters_df = cluster_near_duplicates(documents(spark, rows), block=8000).select(
        "doc_id", "component_id"
    )
    expected = [
        (row[0], smallest_id(members)) for members in classes(rows) for row in members
    ]
    assert sort_rows(clusters_df.collect()) == sort_rows(expected)
    assert len({component_id for _, component_id in expected}) == 3 - bridged
    assert bridged or len(open_doc_ids) <= 1


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = list(
        enumerate(dict.fromkeys(text for _, text in make_similarity_corpus() if text))
    )
    actual = find_similar_pairs(documents(spark, rows), block=1000).collect()
    assert sort_rows(actual) == sort_rows(links(rows))


def test_keeps_one_complete_row_per_cluster(spark):
    docs_df = documents(spark, make_similarity_corpus())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    rows = deduplicated_df.collect()
    assert set(rows) <= set(docs_df.collect())
    assert sort_rows(row[:1] for row in rows) == sort_rows(
        zip(map(smallest_id, classes(make_similarity_corpus())))
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from([30, 50, 80, 95, 100]),
    st.integers(0),
)
def test_similar_sets_share_guaranteed_number_of_signatures(
    overlap, left_fraction, threshold_pct, seed
):
    num_differences = overlap * (100 - threshold_pct) // threshold_pct
    values = np.random.default_rng(seed).integers(
        0, 1 << 64, overlap + num_differences, np.uint64
    )
    num_left_only = int(left_fraction * num_differences)
    pair = values[: overlap + num_left_only], values[num_left_only:]
    scheme = PartEnum(5, threshold_pct)
    signatures = scheme.of_sets(
        Ragged.of_sizes(np.concatenate(pair), list(map(len, pair)))
    )
    shared = np.intersect1d(signatures.row(0), signatures.row(1))
    bands, counts = np.unique((shared >> HASH_BITS).astype(int), return_counts=True)
    assert (counts >= scheme.promised(bands)).any()
