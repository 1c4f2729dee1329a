"""Find and remove passages duplicated across documents using seed-and-extend matching."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vicinage.llm.anchors import Winnowing, map_anchor_groups, find_shared_anchor_chunks
from vicinage.llm.arrays import run_start_mask, factorize, argsort_within_groups
from vicinage.llm.spans import remove_duplicate_spans, merge_spans
from vicinage.llm.staging import deduplicate_texts, stage
from vicinage.llm.words import split_words

_MATCH_SCHEMA = "text_no long, start long, end long, source_id long, source_start long"
_SHARD_BYTES = 1 << 20


def find_repeated_passages(
    docs: DataFrame, window: int = 50, crowd: int = 1024
) -> DataFrame:
    """Find maximal passages of at least `window` words that also occur in an earlier document.

    Words `start` to `end` of `doc_id` first appeared in `source_id` at word offset `source_start`.
    A periodic passage may be longer than its source. Exact duplicates are represented by their
    smallest id. See `remove_repeated_passages` for tokenization and edge cases.
    """
    texts, total_bytes = deduplicate_texts(docs)
    passages = _find_maximal_repeats(texts, total_bytes, window, crowd)
    with_doc_ids = passages.join(texts.select("text_no", "doc_id"), "text_no")
    return with_doc_ids.select("doc_id", "start", "end", "source_id", "source_start")


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, crowd: int = 1024
) -> DataFrame:
    """Remove every `window`-word sequence that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly; matches are computed on the original
    input. Each row of `docs` yields `doc_id`, `n_words`, `n_removed`, the maximal removed `spans`
    and the remaining words as `text`, joined by single spaces.

    Documents are joined on winnowed anchors, and each anchor is extended word by word in both
    directions. `crowd` caps the number of occurrences extended together and does not affect the
    result.

    Null text has no words, and nothing is removed from a text shorter than the window. Null ids
    sort last. Rows with the same id are never deduplicated against each other, so duplicate rows
    get the same result.
    """
    texts, total_bytes = deduplicate_texts(docs)
    passages = stage(
        _find_maximal_repeats(texts, total_bytes, window, crowd), "repeats"
    )
    cleaned = remove_duplicate_spans(docs, texts, passages, window, by_word=True)
    text = col("kept").cast("string").alias("text")
    return cleaned.select(
        "doc_id", col("size").alias("n_words"), "n_removed", "spans", text
    )


def _find_maximal_repeats(
    texts: DataFrame, total_bytes: int, window: int, crowd: int
) -> DataFrame:
    """Extend all seeds, then merge matches that are contiguous in both documents."""
    winnowing = Winnowing(window, anchor=max(window // 3, 1), by_word=True)
    chunks, known_matches = find_shared_anchor_chunks(
        texts, total_bytes, winnowing, crowd, own_text_counts=False
    )
    matches = map_anchor_groups(
        chunks, partial(_extend_seeds, window), _MATCH_SCHEMA, _SHARD_BYTES
    )
    diagonals = matches.union(known_matches).withColumn(
        "shift", col("source_start") - col("start")
    )
    merged = merge_spans(diagonals, "text_no", "source_id", "shift")
    return merged.withColumn("source_start", col("start") + col("shift")).drop("shift")


def _extend_seeds(window: int, pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Match every window in a shard to its earliest occurrence, without enumerating pairs.

    All occurrences of an anchor are extended as a group, which is split where their words differ.
    Two windows are equal if their seeds stay in the same group far enough in both directions.
    """
    words = split_words(pieces["text"]).hashes()
    doc_ids, starts, lengths, seeds = (
        pieces[name].to_numpy() for name in ("doc_id", "start", "length", "seed")
    )
    seed_positions = words.bounds[:-1] + seeds
    max_offset = seeds.max()
    left_groups = [_first_occurrence_indices(pieces["anchor"].to_numpy())]
    right_groups = left_groups.copy()
    for step in range(max_offset):
        left_groups.append(
            _refine_seed_groups(
                left_groups[-1], words.values, seed_positions - step - 1, step < seeds
            )
        )
    for step in range(window):
        right_groups.append(
            _refine_seed_groups(
                right_groups[-1],
                words.values,
                seed_positions + step,
                seeds + step < lengths,
            )
        )

    # One column per window of a chunk, from left to right, plus a sentinel to terminate its runs.
    sources = np.full((len(pieces), max_offset + 2), -1)
    for offset in range(max_offset + 1):
        source = _first_occurrence_indices(
            left_groups[offset] << 32 | right_groups[window - offset]
        )
        sources[:, max_offset - offset] = np.where(
            doc_ids[source] < doc_ids, source, -1
        )
    run_starts = np.flatnonzero(run_start_mask(sources.ravel()))
    run_lengths = np.diff(run_starts, append=sources.size)
    is_match = sources.ravel()[run_starts] >= 0
    rows, columns = np.divmod(run_starts[is_match], max_offset + 2)
    source = sources[rows, columns]
    offset = max_offset - columns
    start = (starts + seeds)[rows] - offset
    return pa.record_batch(
        {
            "text_no": pieces["text_no"].take(rows),
            "start": start,
            "end": start
            + run_lengths[is_match]
            + window
            - 1
            + pieces["echo"].to_numpy()[rows],
            "source_id": doc_ids[source],
            "source_start": (starts + seeds)[source] - offset,
        }
    )


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    codes, first_indices = factorize(values)
    return first_indices[codes]


def _refine_seed_groups(
    group_ids: np.ndarray,
    words: np.ndarray,
    positions: np.ndarray,
    in_bounds: np.ndarray,
) -> np.ndarray:
    """Split seed groups on the next word. A group's id is the index of its earliest seed.

    A seed extended past its chunk's bounds becomes a singleton group.
    """
    next_words = words.take(positions, mode="clip")
    mismatches = np.flatnonzero(
        in_bounds & ((next_words != next_words[group_ids]) | ~in_bounds[group_ids])
    )
    mismatches = mismatches[
        argsort_within_groups(group_ids[mismatches], next_words[mismatches])
    ]
    is_group_start = run_start_mask(group_ids[mismatches]) | run_start_mask(
        next_words[mismatches]
    )
    refined_ids = np.where(in_bounds, group_ids, np.arange(len(group_ids)))
    refined_ids[mismatches] = np.minimum.reduceat(
        mismatches, np.flatnonzero(is_group_start)
    )[np.cumsum(is_group_start) - 1]
    return refined_ids
