"""Shingle sets and their PartEnum signatures (Arasu et al., VLDB 2006).

Within a band of set sizes, a high Jaccard similarity bounds the Hamming distance between two sets.
The shingle domain is hashed into groups of three partitions, and the number of groups exceeds half
the maximum distance. Some group therefore contains at most one difference, and the two sets agree
on two of its partitions. A signature hashes a set's projection onto one such pair of partitions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from vicinage.llm.arrays import Ragged, concat_ranges
from vicinage.llm.words import ASCII_LOWER, ngram_hashes, mix64, split_words

# Band `b` compares the pairs whose larger set has up to 2 ** b shingles. Small sets share a band.
NUM_BANDS = 32
_MIN_BAND = 4
# Width of a signature's hash. The remaining high bits store its band.
HASH_BITS = 58
_PARTS_PER_GROUP = 3
# Extra groups ensure that small sets have enough non-empty signatures.
_EXTRA_GROUPS = 4


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct `width`-word shingles as 64-bit hashes, after lowercasing A-Z.

    A shorter text produces one shingle; a text without words produces none.
    """
    words = split_words(texts, ASCII_LOWER).hashes()
    pad_sizes = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_sizes), 0)
    shingles = ngram_hashes(Ragged.of_sizes(padded, words.sizes + pad_sizes), width)
    return Ragged(mix64(shingles.values), shingles.bounds).distinct()


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard threshold of `percent` over `width`-word shingles."""

    width: int
    percent: int

    def promised(self, band: np.ndarray) -> np.ndarray:
        """Return the number of signatures two similar sets in this band are guaranteed to share."""
        return _PARTS_PER_GROUP * self._groups(band) - self._spoiled(1 << band, band)

    def of_texts(self, texts: pa.Array) -> Ragged:
        return self.of_sets(shingle_sets(texts, self.width))

    def of_sets(self, sets: Ragged) -> Ragged:
        """Compute each set's signatures for its own band and those of larger potential matches.

        Uses prefix filtering: signatures have a global order, by descending shingle count. Each
        set emits only as many as can mismatch with a similar set, plus the guaranteed overlap.
        This drops the empty and nearly empty signatures, which unrelated sets would share.
        """
        min_band = _size_band(sets.sizes)
        max_band = _size_band(sets.sizes * 100 // self.percent)
        band_counts = np.where(sets.sizes > 0, max_band - min_band + 1, 0)
        set_ids = np.repeat(np.arange(len(band_counts)), band_counts)
        band = concat_ranges(min_band, band_counts)
        ranked = self._enumerate(sets.take(set_ids), self._groups(band)).sorted()
        prefix_sizes = self._spoiled(sets.sizes[set_ids], band) + self.promised(band)
        hashes = ranked.values[
            concat_ranges(ranked.bounds[:-1], prefix_sizes)
        ] & np.uint64((1 << HASH_BITS) - 1)
        keys = hashes | np.repeat(band << HASH_BITS, prefix_sizes).view(np.uint64)
        return Ragged.of_sizes(
            keys, np.bincount(set_ids, prefix_sizes, len(band_counts))
        )

    def _differences(self, size: np.ndarray, band: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance from a set of this size to a match in this band."""
        max_match_size = np.minimum(size * 100 // self.percent, 1 << band)
        return (size + max_match_size) * (100 - self.percent) // (100 + self.percent)

    def _groups(self, band: np.ndarray) -> np.ndarray:
        return self._differences(1 << band, band) * 2 // 3 + _EXTRA_GROUPS

    def _spoiled(self, size: np.ndarray, band: np.ndarray) -> np.ndarray:
        """Return the maximum number of signatures that can mismatch with a similar set.

        The first difference in a group changes two of its signatures; the next changes the third.
        """
        max_distance = self._differences(size, band)
        return max_distance + np.minimum(max_distance, self._groups(band))

    def _enumerate(self, sets: Ragged, group_counts: np.ndarray) -> Ragged:
        """Hash every partition pair in each group; the top bits sort larger projections first."""
        part_counts = group_counts * _PARTS_PER_GROUP
        offsets = np.cumsum(part_counts) - part_counts
        high_bits = (sets.values >> 33).view(np.int64)
        part_ids = np.repeat(offsets, sets.sizes) + (
            high_bits * np.repeat(part_counts, sets.sizes) >> 31
        )
        sums = mix64(
            concat_ranges(np.ones_like(part_counts), part_counts).view(np.uint64)
        )
        np.add.at(sums, part_ids, sets.values)
        shingle_counts = _leave_one_out_sums(np.bincount(part_ids, minlength=len(sums)))
        rank_bits = np.maximum(15 - shingle_counts, 0).view(np.uint64) << HASH_BITS
        return Ragged.of_sizes(
            rank_bits | _leave_one_out_sums(sums) >> 64 - HASH_BITS, part_counts
        )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.searchsorted(1 << np.arange(NUM_BANDS), sizes), _MIN_BAND)


def _leave_one_out_sums(values: np.ndarray) -> np.ndarray:
    totals = sum(values[part::_PARTS_PER_GROUP] for part in range(_PARTS_PER_GROUP))
    return np.repeat(totals, _PARTS_PER_GROUP) - values
