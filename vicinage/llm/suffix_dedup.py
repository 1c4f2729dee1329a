"""Byte-level exact substring deduplication with suffix arrays (Lee et al., ACL 2022)."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vicinage.llm.anchors import Winnowing, map_anchor_groups, find_shared_anchor_chunks
from vicinage.llm.arrays import Ragged, concat_ranges
from vicinage.llm.spans import remove_duplicate_spans
from vicinage.llm.staging import deduplicate_texts, stage
from vicinage.llm.suffix_array import SuffixSorter

# Size of the shard a task holds in memory, and the number of suffixes it sorts at a time.
_SHARD_BYTES = 1 << 18
_BUCKET_SUFFIXES = 1 << 14


def remove_repeated_bytes(
    docs: DataFrame, window: int = 100, crowd: int = 1024
) -> DataFrame:
    """Remove every substring of `window` UTF-8 bytes that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Matches
    are computed on the original input and never cross document boundaries. Each row of `docs`
    yields `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` and the `kept` bytes, which
    may split a multi-byte character.

    Spark partitions the suffixes into shards by anchor and drops those whose anchor is unique.
    Each shard's suffix array is built blockwise, which makes equal substrings adjacent.
    `crowd` caps the number of chunks per anchor and does not affect the result.

    Null text is treated as empty, and nothing is removed from a text shorter than the window. Null
    ids sort last. Rows with the same id count as one document, so duplicate rows get the same
    result.
    """
    if window < 8:
        raise ValueError("the window must hold at least 8 bytes")
    texts, total_bytes = deduplicate_texts(docs)
    winnowing = Winnowing(window, anchor=window // 3 - 1, by_word=False)
    chunks, known_matches = find_shared_anchor_chunks(
        texts, total_bytes, winnowing, crowd, own_text_counts=True, any_source=True
    )
    schema = "text_no long, start long, end long"
    matches = map_anchor_groups(
        chunks, partial(_find_duplicate_spans, window), schema, _SHARD_BYTES
    )
    duplicate_spans = stage(
        matches.union(known_matches.select(matches.columns)), "repeats"
    )
    cleaned = remove_duplicate_spans(
        docs, texts, duplicate_spans, window, by_word=False
    )
    return cleaned.withColumnRenamed("size", "n_bytes")


def _find_duplicate_spans(window: int, pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Find the spans covered by substrings that have an earlier occurrence in the same shard."""
    # Append a unique separator to each chunk so consecutive identical chunks don't cause long ties.
    separators = Ragged(
        np.arange(len(pieces), dtype="<u4"), np.arange(len(pieces) + 1)
    ).to_bytes()
    shard = Ragged.of_bytes(
        pc.binary_join_element_wise(pieces["text"], separators, b"")
    )
    offsets = shard.bounds[:-1]
    starts = pieces["start"].to_numpy()
    _, doc_ranks = np.unique(pieces["doc_id"].to_numpy(), return_inverse=True)
    base_positions = (doc_ranks << 32) + starts - offsets
    chunk_indices = shard.rows

    sorter = SuffixSorter(shard.values.tobytes())
    positions = concat_ranges(offsets, pieces["length"].to_numpy() - window + 1)
    is_duplicate = np.zeros(len(shard.values), bool)
    for suffixes in sorter.buckets(positions, _BUCKET_SUFFIXES):
        order_keys = base_positions[chunk_indices[suffixes]] + suffixes
        is_new_prefix = sorter.new_prefixes(suffixes, window)
        earliest = np.minimum.reduceat(order_keys, np.flatnonzero(is_new_prefix))
        is_duplicate[suffixes] = order_keys > earliest[np.cumsum(is_new_prefix) - 1]

    bounds = np.flatnonzero(np.diff(is_duplicate, prepend=False))
    rows = chunk_indices[bounds[::2]]
    shift = (starts - offsets)[rows]
    return pa.record_batch(
        {
            "text_no": pieces["text_no"].take(rows),
            "start": bounds[::2] + shift,
            "end": bounds[1::2] + shift + window - 1 + pieces["echo"].to_numpy()[rows],
        }
    )
