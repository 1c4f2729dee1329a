"""Group identical windows across a corpus into groups of bounded size.

A window is a fixed number of consecutive bytes or words. Its anchor is the shorter n-gram inside it
with the minimum hash (winnowing; Schleimer et al., SIGMOD 2003), so identical windows have the same
anchor. Adjacent windows usually share an anchor and are shuffled together as one chunk of text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    when,
)

from vicinage.llm.arrays import (
    Ragged,
    split_batches_by_text_size,
    run_start_mask,
    slice_by_size,
)
from vicinage.llm.recurring import find_duplicate_keys
from vicinage.llm.staging import doc_id_sort_key, stage, stage_and_sum
from vicinage.llm.words import rolling_hashes, split_words
from vicinage.operators.selection import union_all

# A chunk begins at unit `start` of its text, spans `length` units and is anchored at offset `seed`.
# Overlapping duplicates extend it by `echo` more units and inherit its matches.
_CHUNK_SCHEMA = (
    "anchor long, text_no long, doc_id long, start long, length long, seed long, echo long, "
    "text binary"
)
_MARKED_CHUNK_SCHEMA = f"{_CHUNK_SCHEMA}, first struct<doc_id: long, start: long>"
_POSITION_MASK = np.uint64(0xFFFFFFFF)
# Number of windows to winnow at a time, sized to fit the CPU cache.
_WINDOWS_PER_BATCH = 1 << 15
_UNITS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Winnowing:
    """Splits texts into chunks. `window` and `anchor` are in words if `by_word`, else in bytes."""

    window: int
    anchor: int
    by_word: bool

    def lengthened(self) -> "Winnowing":
        """Return a copy with longer, more selective anchors: `window - anchor` is divided by 4."""
        return replace(self, anchor=self.window - (self.window - self.anchor) // 4)

    def anchors(self, texts: pa.Array) -> Ragged:
        units = split_words(texts).hashes() if self.by_word else Ragged.of_bytes(texts)
        rows, anchors, *_ = self._winnow(units)
        return Ragged.of_sizes(anchors, np.bincount(rows, minlength=len(texts)))

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split texts or longer chunks into chunks, filtering to `wanted` anchors if present."""
        for batch in split_batches_by_text_size(batches):
            units, extract_text = self._read(batch["text"])
            chunk_cols = self._winnow(units)
            if "wanted" in batch.column_names:
                wanted_anchors = Ragged.of_lists(batch["wanted"]).values.view(np.uint64)
                keep = np.isin(chunk_cols[1], wanted_anchors)
                chunk_cols = [column[keep] for column in chunk_cols]
            for part in slice_by_size(chunk_cols[4] - chunk_cols[2], _UNITS_PER_BATCH):
                rows, _, starts, _, stops = sliced_cols = [
                    column[part] for column in chunk_cols
                ]
                texts = extract_text(starts, stops)
                keep, extra_lengths = self._fold_echoes(rows, starts, texts)
                rows, anchors, starts, seeds, stops = (
                    column[keep] for column in sliced_cols
                )
                yield pa.record_batch(
                    {
                        "anchor": anchors.view(np.int64),
                        "text_no": batch["text_no"].take(rows),
                        "doc_id": batch["doc_id"].take(rows),
                        "start": batch["start"].to_numpy()[rows]
                        + starts
                        - units.bounds[rows],
                        "length": stops - starts,
                        "seed": seeds - starts,
                        "echo": batch["echo"].to_numpy()[rows] + extra_lengths,
                        "text": texts.take(keep),
                    }
                )

    def _fold_echoes(
        self, rows: np.ndarray, starts: np.ndarray, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse each run of identical overlapping chunks (e.g. 'ha ha ha') to its first two.

        The first may be the earliest occurrence, so the second represents the rest of the run.
        """
        equal = pc.equal(texts[1:], texts[:-1]).to_numpy(False)
        overlapping = (np.diff(rows) == 0) & (np.diff(starts) < self.window)
        is_repeat = np.append([False, False], equal & overlapping)
        keep = np.flatnonzero(~(is_repeat[1:] & is_repeat[:-1]))
        return keep, starts[np.append(keep[1:], len(starts)) - 1] - starts[keep]

    def _read(self, texts: pa.Array) -> tuple[Ragged, Callable[..., pa.Array]]:
        """Return the units (word hashes or bytes) and a function mapping unit ranges to text."""
        if self.by_word:
            words = split_words(texts)
            return words.hashes(), lambda starts, stops: pc.replace_substring_regex(
                pa.array(words.spell(starts, stops - 1), pa.binary()), "  +", " "
            )
        units = Ragged.of_bytes(texts)
        data = units.values.tobytes()
        return units, lambda starts, stops: pa.array(
            [data[a:b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()
        )

    def _winnow(self, units: Ragged) -> list[np.ndarray]:
        """Return each chunk's row index, anchor hash, and start, anchor and stop positions."""
        n_windows = len(units.values) - self.window + 1
        if n_windows <= 0:
            return [np.empty(0, dtype) for dtype in ("i8", "u8", "i8", "i8", "i8")]
        parts = [
            self._choose(units.values, i)
            for i in range(0, n_windows, _WINDOWS_PER_BATCH)
        ]
        changes, seeds, anchors = map(np.concatenate, zip(*parts))
        starts = np.union1d(
            changes[run_start_mask(seeds)], units.bounds[units.bounds < n_windows]
        )
        idx = np.searchsorted(changes, starts, "right") - 1
        rows = np.searchsorted(units.bounds, starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], n_windows) + self.window - 1, units.bounds[rows + 1]
        )
        is_complete = stops - starts >= self.window
        return [
            column[is_complete]
            for column in (rows, anchors[idx], starts, seeds[idx], stops)
        ]

    def _choose(
        self, units: np.ndarray, offset: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the windows from `offset` where the anchor changes, with its position and hash."""
        hashes = rolling_hashes(
            units[offset : offset + _WINDOWS_PER_BATCH + self.window - 1], self.anchor
        )
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        n_candidates = self.window - self.anchor + 1
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        changes = np.flatnonzero(run_start_mask(minima))
        seeds = (minima[changes] & _POSITION_MASK).view(np.int64)
        return changes + offset, seeds + offset, hashes[seeds]


def find_shared_anchor_chunks(
    texts: DataFrame,
    size: int,
    winnowing: Winnowing,
    max_group_size: int,
    own_text_counts: bool,
    any_source: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Find chunks whose anchor occurs more than once in distinct texts totalling `size` bytes.

    Returns candidate chunks to compare within each `anchor` group, and known duplicates of the
    chunk at (`source_id`, `source_start`). The latter come from skewed groups with more than
    `max_group_size` chunks, which are reduced in two steps until they fit: identical chunks are
    deduplicated to the earliest, and the rest are re-chunked with longer anchors. Duplicates
    within the same document count only if `own_text_counts`.

    With `any_source`, a source need not be the earliest occurrence. Chunks are then deduplicated
    within each batch right after chunking, and those duplicates are never joined or shuffled.
    """
    chunks = stage(_build_initial_chunks(texts, size, winnowing, any_source), "pieces")
    source = col("first.doc_id").alias("source_id"), col("first.start").alias(
        "source_start"
    )
    position = struct("doc_id", "start")
    is_dup = (
        position > col("first")
        if own_text_counts
        else col("doc_id") > col("first.doc_id")
    )
    groups = []
    duplicates = [chunks.withColumn("first", position).limit(0)]
    if any_source:
        duplicates = [chunks.filter(isnotnull("first"))]
        chunks = chunks.filter(isnull("first")).drop("first")
    while True:
        oversized = (
            chunks.groupBy("anchor").count().filter(col("count") > max_group_size)
        )
        hot_keys, n_hot_keys = stage_and_sum(oversized.select("anchor"), "crowds")
        if not n_hot_keys:
            break
        groups.append(chunks.join(hot_keys, "anchor", "left_anti"))
        skewed = chunks.join(hot_keys, "anchor", "left_semi").withColumn(
            "digest", sha2("text", 256)
        )
        earliest = stage(
            skewed.groupBy("digest").agg(F.min(position).alias("first")), "firsts"
        )
        joined = skewed.join(earliest, "digest").withColumn(
            "text", when(~is_dup, col("text"))
        )
        marked = stage(joined.drop("digest"), "crowded-pieces")
        duplicates.append(marked.filter(is_dup))
        chunks = marked.filter(~is_dup).select(chunks.columns)
        if winnowing.anchor == winnowing.window:
            break
        winnowing = winnowing.lengthened()
        chunks = stage(chunks.mapInArrow(winnowing.cut, _CHUNK_SCHEMA), "pieces")
    end = (col("start") + col("length") + col("echo")).alias("end")
    return union_all([*groups, chunks]), union_all(duplicates).select(
        "text_no", "start", end, *source
    )


def _build_initial_chunks(
    texts: DataFrame, size: int, winnowing: Winnowing, mark_duplicates: bool
) -> DataFrame:
    # A word takes at least two bytes, and winnowing's anchor density is 2 / (window - anchor + 2).
    n_units = size / 2 if winnowing.by_word else size
    expected_anchors = 2 * n_units / (winnowing.window - winnowing.anchor + 2)
    anchors = find_duplicate_keys(texts, winnowing.anchors, expected_anchors)
    by_text = stage(
        anchors.groupBy("text_no").agg(collect_set("key").alias("wanted")), "anchors"
    )
    joined = texts.join(by_text, "text_no")
    zero_cols = dict.fromkeys(["start", "echo"], lit(0).cast("long"))
    full_texts = joined.withColumns({"doc_id": doc_id_sort_key(), **zero_cols}).drop(
        "digest"
    )
    if mark_duplicates:
        return full_texts.mapInArrow(
            partial(_chunk_and_mark_duplicates, winnowing), _MARKED_CHUNK_SCHEMA
        )
    return full_texts.mapInArrow(winnowing.cut, _CHUNK_SCHEMA)


def _chunk_and_mark_duplicates(
    winnowing: Winnowing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Chunk texts, pointing `first` at any identical chunk in an earlier document of the batch."""
    for chunks in winnowing.cut(batches):
        text_codes = chunks["text"].dictionary_encode().indices.to_numpy()
        doc_ids = chunks["doc_id"].to_numpy()
        starts = chunks["start"].to_numpy()
        order = np.lexsort((starts, doc_ids, text_codes))
        earliest = order[run_start_mask(text_codes[order])][text_codes]
        in_first_doc = pa.array(doc_ids[earliest] == doc_ids)
        positions = [doc_ids[earliest], starts[earliest]]
        first = pa.StructArray.from_arrays(
            positions, ["doc_id", "start"], mask=in_first_doc
        )
        text = pc.if_else(in_first_doc, chunks["text"], None)
        yield chunks.drop_columns("text").append_column("text", text).append_column(
            "first", first
        )


def map_anchor_groups(
    chunks: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    size: int,
) -> DataFrame:
    """Apply `compare` to shards of about `size` bytes, never splitting an anchor group.

    Chunks within a group are sorted by `doc_id` and `start`.
    """
    ordered = chunks.repartition("anchor").sortWithinPartitions(
        "anchor", "doc_id", "start"
    )
    return ordered.mapInArrow(partial(_compare_shards, compare, size), schema)


def _compare_shards(
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in split_batches_by_text_size(batches, size):
        shard = pa.concat_batches([*pending, batch])
        anchors = shard["anchor"].to_numpy()
        last_group_start = int(np.searchsorted(anchors, anchors[-1]))
        pending = [shard[last_group_start:]]
        if last_group_start:
            yield compare(shard[:last_group_start])
    yield from map(compare, pending)
