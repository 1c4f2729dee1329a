"""NumPy utilities for processing rows within a single Spark task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Fixed per-row overhead, so that batches of empty texts are bounded too.
_ROW_BYTES = 64


class Ragged(NamedTuple):
    """An array of variable-length rows: row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_sizes(pc.list_flatten(lists).to_numpy(), sizes)

    @classmethod
    def of_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: str = "u1"
    ) -> "Ragged":
        """Reinterpret a string or binary column as `dtype` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, rows: np.ndarray) -> "Ragged":
        starts = self.bounds[rows]
        sizes = self.bounds[rows + 1] - starts
        return Ragged.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def reduce(
        self, operation: np.ufunc = np.add, dtype: type = np.float64
    ) -> np.ndarray:
        """Reduce each row with `operation` (sum by default). Empty rows yield 0."""
        non_empty = self.sizes > 0
        result = np.zeros(len(non_empty), dtype)
        result[non_empty] = operation.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=dtype
        )
        return result

    def sorted(self) -> "Ragged":
        values = self.values.copy()
        for start, stop in pairwise(self.bounds.tolist()):
            values[start:stop].sort()
        return Ragged(values, self.bounds)

    def run_starts(self) -> np.ndarray:
        """Return a mask of values that start a row or differ from the previous value."""
        mask = run_start_mask(self.values)
        mask[self.bounds[:-1][self.sizes > 0]] = True
        return mask

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        ordered = self.sorted()
        return ordered.keep(ordered.run_starts())

    def to_bytes(self) -> pa.BinaryArray:
        """Encode rows as a binary column, which Spark transfers much faster than numeric arrays."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-based codes for the values and the index of each code's first occurrence."""
    codes, _ = pd.factorize(values)
    return codes, np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))


def argsort_within_groups(groups: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Argsort by group id, then key. Two vectorised sorts are faster than `lexsort`."""
    key_order = np.argsort(keys)
    packed = groups[key_order] << 32 | np.arange(len(keys))
    packed.sort()
    return key_order[packed & 0xFFFFFFFF]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of rows whose sizes total about `limit`. Oversized rows are never split."""
    starts = np.flatnonzero(
        run_start_mask(np.cumsum(sizes, dtype=np.int64) // limit)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def text_sizes(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return pc.binary_length(batch["text"]).fill_null(0).to_numpy()


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches into about `limit` bytes of `text` each to keep intermediate arrays small."""
    for batch in batches:
        for part in slice_by_size(text_sizes(batch) + _ROW_BYTES, limit):
            yield batch[part]
