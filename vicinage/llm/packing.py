"""Pack tokenized documents into training windows with sum-of-squares bin packing.

The algorithm (Csirik et al., JACM 2006) places each item so as to minimize the sum, over all fill
levels, of the squared number of open windows. This keeps a window available for every item size.
"""

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from vicinage.llm.arrays import Ragged, split_batches_by_text_size
from vicinage.llm.staging import select_id_and_text
from vicinage.llm.tokens import Encoder

_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long"
)
# Flush the packer early if it averages more than this many open windows per fill level.
_OPEN_PER_LEVEL = 4
_UNAVAILABLE = 1 << 24


class DocumentChunk(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


class SumOfSquaresPacker:
    """An online bin packer. `place` and `finish` return completed windows as lists of chunks."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.unfinished = capacity, 0
        self._windows: list[list[list[DocumentChunk]]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a window is removed from or added to each fill level.
        # Empty and full windows are not counted.
        self._leaving = np.full(capacity + 1, _UNAVAILABLE, np.int32)
        self._arriving = np.ones(capacity + 1, np.int32)
        self._leaving[0] = self._arriving[capacity] = 0

    def best_level(self, size: int) -> int:
        """Return the best fill level to add `size` tokens to, preferring the fullest on ties."""
        cost_deltas = self._leaving[: self.capacity - size + 1] + self._arriving[size:]
        return self.capacity - size - int(cost_deltas[::-1].argmin())

    def place(self, chunk: DocumentChunk) -> list[list[DocumentChunk]]:
        level = self.best_level(len(chunk.ids))
        window = [*self._take(level), chunk] if level else [chunk]
        level += len(chunk.ids)
        if level == self.capacity:
            return [window]
        self._windows[level].append(window)
        self._recount(level, +1)
        return []

    def finish(self, top_up: bool) -> list[list[DocumentChunk]]:
        """Flush all open windows. With `top_up`, split the emptiest ones to fill the fullest."""
        pending = deque(
            self._take(level)
            for level in range(self.capacity - 1, 0, -1)
            for _ in range(len(self._windows[level]))
        )
        finished = []
        while pending:
            finished.append(window := pending.popleft())
            free_space = self.capacity - sum(len(chunk.ids) for chunk in window)
            while top_up and free_space and pending:
                chunk = pending[-1].pop()
                window.append(chunk._replace(ids=chunk.ids[:free_space]))
                if len(chunk.ids) > free_space:
                    remainder = chunk._replace(
                        start=chunk.start + free_space, ids=chunk.ids[free_space:]
                    )
                    pending[-1].append(remainder)
                elif not pending[-1]:
                    pending.pop()
                free_space -= len(window[-1].ids)
        return finished

    def _take(self, level: int) -> list[DocumentChunk]:
        window = self._windows[level].pop()
        self._recount(level, -1)
        return window

    def _recount(self, level: int, delta: int) -> None:
        count = len(self._windows[level])
        self._leaving[level] = 1 - 2 * count if count else _UNAVAILABLE
        self._arriving[level] = 1 + 2 * count
        self.unfinished += delta


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 1,
    encoder: type[Encoder] = Encoder,
    top_up: bool = True,
) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens, returning one row per chunk.

    Each document is encoded with the `tokenizer` definition and terminated with `end_id`. It is
    split only if it is longer than a sequence or, with `top_up`, to fill the sequences still open
    at the end of a partition. A chunk has a `doc_id`, its `start` within the `doc_tokens`, its
    `length`, its `ids` as little-endian 32-bit integers, and its `offset` in sequence `sequence_id`.

    Partitions are packed independently to avoid a shuffle, and in a deterministic order so that a
    retried task produces the same sequences. Null and empty texts encode to just `end_id`. Every
    row is packed, even if its id is null or duplicated.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity)
        encode = None
        next_id = 0
        for batch in split_batches_by_text_size(batches, 1 << 21):
            if encode is None:
                encode = encoder(tokenizer_broadcast.value).encode
                next_id = batch["part"][0].as_py() << 32
            token_ids, windows = encode(batch["text"]), []
            for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
                tokens = np.append(token_ids.row(row), np.uint32(end_id))
                for start in range(0, len(tokens), capacity):
                    chunk_tokens = tokens[start : start + capacity].copy()
                    windows += packer.place(
                        DocumentChunk(doc_id, start, chunk_tokens, len(tokens))
                    )
                if packer.unfinished > _OPEN_PER_LEVEL * capacity:
                    windows += packer.finish(top_up)
            yield from _windows_to_batches(windows, next_id)
            next_id += len(windows)
        yield from _windows_to_batches(packer.finish(top_up), next_id)

    sorted_docs = select_id_and_text(docs).sortWithinPartitions("doc_id", "text")
    return sorted_docs.withColumn("part", spark_partition_id()).mapInArrow(
        pack_partition, _CHUNK_SCHEMA
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its padded `ids` and its chunk `lengths` for masking."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))
    ).alias("ids")
    lengths = col("pieces.length").alias("lengths")
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", padded_ids, lengths)
    )


def _windows_to_batches(
    windows: list[list[DocumentChunk]], first_id: int
) -> Iterator[pa.RecordBatch]:
    if windows:
        doc_ids, starts, token_ids, doc_tokens = zip(
            *(chunk for window in windows for chunk in window)
        )
        tokens = Ragged.of_sizes(np.concatenate(token_ids), list(map(len, token_ids)))
        offsets = Ragged.of_sizes(tokens.bounds[:-1], list(map(len, windows)))
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": starts,
                "length": tokens.sizes,
                "ids": tokens.to_bytes(),
                "doc_tokens": doc_tokens,
                "sequence_id": first_id + offsets.rows,
                "offset": offsets.values - offsets.values[offsets.bounds[offsets.rows]],
            }
        )
