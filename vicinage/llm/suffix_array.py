"""Blockwise suffix sorting with a difference-cover sample (Kärkkäinen, TCS 2007).

Only the suffixes at sampled positions are ranked up front. For any two positions there is a shift
below the period that moves both onto the sample, so two suffixes that agree in their first period
of bytes are ordered by a single rank comparison, however long their common prefix is. The other
suffixes can then be sorted one bucket at a time, without materialising the full suffix array.
"""

from collections.abc import Iterator

import numpy as np

from vicinage.llm.arrays import run_start_mask, argsort_within_groups

PERIOD = 32
# A difference cover: every number modulo the period is the difference of two of these.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_SLOTS = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_SAMPLED_AFTER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_SHIFTS = (_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER[None]).argmax(axis=2)


class _TiedRuns:
    """Partially sorted items, where `first` marks the start of each run of equal keys."""

    def __init__(self, items: np.ndarray, keys: np.ndarray) -> None:
        order = np.argsort(keys)
        self.items = items[order]
        self.first = run_start_mask(keys[order])
        self._note_ties()

    def split(self, keys: np.ndarray) -> None:
        """Break ties by sorting each run on `keys`, which holds one key per index in `places`."""
        key_changed = run_start_mask(keys) & ~self.first[self.places]
        if key_changed.any():
            needs_sort = np.zeros(self.runs[-1] + 1, bool)
            needs_sort[self.runs[key_changed]] = True
            unsorted_indices = np.flatnonzero(needs_sort[self.runs])
            indices = self.places[unsorted_indices]
            keys = keys[unsorted_indices]
            order = argsort_within_groups(self.runs[unsorted_indices], keys)
            self.items[indices] = self.items[indices[order]]
            self.first[indices] |= run_start_mask(keys[order])
            self._note_ties()

    def middles(self) -> np.ndarray:
        """Return the pivot for each tied item: the middle item of its run."""
        bounds = np.append(np.flatnonzero(run_start_mask(self.runs)), len(self.runs))
        return self.tied[(bounds[:-1] + bounds[1:]) >> 1][self.runs]

    def _note_ties(self) -> None:
        self.places = np.flatnonzero(~(self.first & np.append(self.first[1:], True)))
        self.tied, self.runs = (
            self.items[self.places],
            np.cumsum(self.first[self.places]) - 1,
        )


class SuffixSorter:
    """Sorts arbitrary subsets of a byte string's suffixes."""

    def __init__(self, text: bytes) -> None:
        self._size = len(text)
        padded = text + bytes(PERIOD + 8)
        self._eights = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
        self._ranks = self._rank_sample()

    def buckets(self, positions: np.ndarray, size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of `positions` in consecutive buckets of about `size` suffixes.

        Suffixes with the same first eight bytes always share a bucket.
        """
        prefixes = self._bytes_at(positions)
        splitters = np.unique(np.sort(prefixes[::16])[:: max(size // 16, 1)])[1:]
        bucket_ids = np.searchsorted(splitters, prefixes, "right").astype(np.int32)
        for bucket_id in range(len(splitters) + 1):
            ties = self._by_one_period(positions[bucket_ids == bucket_id])
            while len(ties.tied):
                ties.split(self._compare(ties.tied, ties.middles()))
            yield ties.items

    def new_prefixes(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Flag suffixes whose first `length` bytes (at least 8) differ from the previous suffix."""
        is_new_prefix = np.zeros(len(suffixes), bool)
        for offset in [*range(0, length - 8, 8), length - 8]:
            is_new_prefix |= run_start_mask(self._eights[offset:].view("u8")[suffixes])
        return is_new_prefix

    def _bytes_at(self, positions: np.ndarray, offset: int = 0) -> np.ndarray:
        return self._eights[offset:][positions].astype(np.uint64)

    def _by_one_period(self, positions: np.ndarray) -> _TiedRuns:
        ties = _TiedRuns(positions, self._bytes_at(positions))
        for offset in range(8, PERIOD, 8):
            ties.split(self._bytes_at(ties.tied, offset))
        return ties

    def _rank_sample(self) -> np.ndarray:
        """Rank sampled suffixes by prefix doubling. Positions past the end get negative ranks."""
        sample = np.add.outer(
            np.arange(0, self._size + 2 * PERIOD, PERIOD), DIFFERENCE_COVER
        ).ravel()
        ranks = (self._size - 1 - sample).astype(np.int32)
        ties = self._by_one_period(sample[sample < self._size])
        indices = np.arange(len(ties.items))
        offset = len(DIFFERENCE_COVER)
        while len(indices):
            ranks[_rank_index(ties.items[indices])] = np.maximum.accumulate(
                indices * ties.first[indices]
            )
            indices = ties.places
            ties.split(self._ranks_ahead(ranks, ties.tied, offset))
            offset *= 2
        return ranks

    def _ranks_ahead(
        self, ranks: np.ndarray, positions: np.ndarray, offset: int
    ) -> np.ndarray:
        indices = _rank_index(positions) + offset
        return ranks.take(indices, mode="clip") - np.maximum(
            indices - len(ranks) + 1, 0
        )

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share their first `PERIOD` bytes, returning -1, 0 or 1."""
        shifts = _SHIFTS[left & PERIOD - 1, right & PERIOD - 1]
        return np.sign(
            self._ranks[_rank_index(left + shifts)]
            - self._ranks[_rank_index(right + shifts)]
        )


def _rank_index(positions: np.ndarray) -> np.ndarray:
    """Map sampled positions to their indices in the rank array."""
    return positions // PERIOD * len(DIFFERENCE_COVER) + _SLOTS[positions & PERIOD - 1]
