"""Test byte-level and word-level exact deduplication against a brute-force index of all windows."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, sort_rows, generate_text, make_duplicate_rows
from vicinage.llm.anchors import Winnowing, find_shared_anchor_chunks
from vicinage.llm.staging import deduplicate_texts
from vicinage.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_passages,
)
from vicinage.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from vicinage.llm.suffix_dedup import remove_repeated_bytes


def brute_force_deduplicate(
    rows: list[tuple], window: int, by_word: bool
) -> list[tuple]:
    def tokenize(text):
        raw = (text or "").encode()
        return tuple(raw.split()) if by_word else raw

    def iter_windows(doc_id, text):
        tokens = tokenize(text)
        doc_order = math.inf if doc_id is None else doc_id
        for start in range(len(tokens) - window + 1):
            yield start, tokens[start : start + window], (
                doc_order,
                0 if by_word else start,
            )

    first_occurrence, results = {}, []
    for row in rows:
        for _, content, sort_key in iter_windows(*row):
            first_occurrence[content] = min(
                sort_key, first_occurrence.get(content, sort_key)
            )
    for doc_id, text in rows:
        duplicate_mask = np.zeros(len(tokenize(text)), bool)
        for start, content, sort_key in iter_windows(doc_id, text):
            duplicate_mask[start : start + window] |= (
                first_occurrence[content] < sort_key
            )
        retained = [
            token
            for token, is_duplicate in zip(tokenize(text), duplicate_mask)
            if not is_duplicate
        ]
        span_bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        deduplicated = b" ".join(retained).decode() if by_word else bytes(retained)
        results.append(
            (
                doc_id,
                len(duplicate_mask),
                int(duplicate_mask.sum()),
                span_bounds,
                deduplicated,
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("crowd", [1024, 3])
@pytest.mark.parametrize(
    ("remove", "window", "by_word"),
    [(remove_repeated_bytes, 100, False), (remove_repeated_passages, 50, True)],
)
def test_deduplication_matches_brute_force_for_any_skew_threshold(
    spark, remove, window, by_word, crowd
):
    rows = make_duplicate_rows()
    actual = [
        (*row[:3], [bound for span in row.spans for bound in span], row[4])
        for row in remove(documents(spark, rows), crowd=crowd).collect()
    ]
    assert sort_rows(actual) == brute_force_deduplicate(rows, window, by_word)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []


def test_passage_is_reported_once_at_full_length_with_its_source(spark):
    passage = generate_text(300, "shared")
    rows = [
        (1, f"{generate_text(7, 1)} {passage} one"),
        (2, f"{generate_text(20, 2)} {passage} two"),
        (3, f"three {' '.join(passage.split()[:49])}"),
    ]
    assert sort_rows(find_repeated_passages(documents(spark, rows)).collect()) == [
        (2, 20, 320, 1, 7)
    ]


def test_chunks_per_anchor_stay_within_skew_threshold(spark):
    line = generate_text(25, "line")
    rows = [
        (n, f"{generate_text(40, n)} {line} {generate_text(40, -n)}")
        for n in range(1, 200)
    ]
    texts_df, size = deduplicate_texts(documents(spark, rows))
    chunks_df, _ = find_shared_anchor_chunks(
        texts_df, size, Winnowing(50, 16, True), 10, own_text_counts=False
    )
    assert (
        max(row["count"] for row in chunks_df.groupBy("anchor").count().collect()) <= 10
    )


def test_near_duplicates_in_one_batch_are_deduplicated_before_any_join(spark):
    passage = generate_text(200, "shared")
    texts_df, size = deduplicate_texts(
        documents(spark, [(n, passage + chr(33 + n)) for n in range(90)])
    )
    chunks_df, duplicates_df = find_shared_anchor_chunks(
        texts_df.coalesce(1),
        size,
        Winnowing(100, 32, False),
        1024,
        True,
        any_source=True,
    )
    assert (
        chunks_df.count()
        == chunks_df.select("text").distinct().count()
        < duplicates_df.count()
    )
    assert {row.source_id for row in duplicates_df.collect()} == {0}


def test_repetitive_text_produces_few_chunks(spark):
    texts_df, size = deduplicate_texts(documents(spark, [(1, "ha ho " * 5000)]))
    chunks_df, duplicates_df = find_shared_anchor_chunks(
        texts_df, size, Winnowing(50, 16, True), 10, own_text_counts=False
    )
    assert chunks_df.count() + duplicates_df.count() <= 4


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([b"\0", b"a", b"ab", b"\xff"]), st.integers(1, 90))
    )
)
def test_concatenated_buckets_equal_suffix_array(runs):
    text = b"".join(pattern * count for pattern, count in runs)
    buckets = SuffixSorter(text).buckets(np.arange(len(text)), size=32)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert np.concatenate(list(buckets)).tolist() == expected
