"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from vicinage.llm.arrays import Ragged, concat_ranges

WHITE_SPACE = " \t\n\v\f\r"

# The two multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Hashing is vectorized for words up to this many bytes; longer words are hashed individually.
_LONG_WORD_THRESHOLD = 48


def _build_translation_table(separators: str, lower: bool = False) -> bytes:
    """Build a translation table that maps `separators` to spaces, optionally lowercasing ASCII."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


PRESERVE_CASE = _build_translation_table(WHITE_SPACE)
ASCII_LOWER = _build_translation_table(WHITE_SPACE, lower=True)
LETTERS = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalpha())
)
LETTERS_AND_DIGITS = _build_translation_table(WHITE_SPACE + string.punctuation)


class Words(NamedTuple):
    """Words stored as byte ranges of `data`. Text `i` has words `bounds[i]:bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of every word, grouped by text."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        prefixes = (
            windows[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        hashes = mix64(prefixes + self.lengths.view(np.uint64) * _HASH_MULTIPLIERS[1])
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_THRESHOLD, 8):
            bytes_left = self.lengths[pending] - offset
            chunks = (
                windows[self.starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[bytes_left > 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spell(pending)), np.uint64
        )
        return Ragged(hashes, self.bounds)

    def spell(self, first: np.ndarray, last: np.ndarray | None = None) -> list[bytes]:
        """Return the words at indices `first`, or the inclusive spans from `first` to `last`."""
        last = first if last is None else last
        stops = self.starts[last] + self.lengths[last]
        return [
            self.data[a:b] for a, b in zip(self.starts[first].tolist(), stops.tolist())
        ]


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes = PRESERVE_CASE
) -> Words:
    """Apply a translation table to each text and split on spaces. Null texts have no words."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    raw = Ragged.of_bytes(padded)
    data = raw.values.tobytes().translate(translation_table) + b" " * 8
    edges = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
    )
    starts = edges[::2].copy()
    return Words(
        data, starts, edges[1::2] - starts, np.searchsorted(starts, raw.bounds)
    )


def split_normalized_words(
    texts: pa.Array, translation_table: bytes = LETTERS_AND_DIGITS
) -> Words:
    """Split each text into lowercase words, also treating Unicode punctuation as separators."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return split_words(pc.utf8_lower(cleaned), translation_table)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = values ^ (values >> 30)
    for multiplier, shift in zip(_HASH_MULTIPLIERS, (27, 31)):
        values *= multiplier
        values ^= values >> shift
    return values


def rolling_hashes(tokens: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of `window_size` tokens by repeatedly doubling shorter windows."""
    hashes = (tokens + np.uint64(1)) * _HASH_MULTIPLIERS[1]
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        combined = hashes[:-step] >> 29
        combined ^= hashes[:-step]
        combined *= _HASH_MULTIPLIERS[0]
        combined += hashes[step:]
        hashes = combined
        current_size = current_size + step
    return hashes


def ngram_hashes(tokens: Ragged, n: int) -> Ragged:
    """Return each row's n-gram hashes in order. Rows with fewer than `n` tokens have none."""
    counts = np.maximum(tokens.sizes - n + 1, 0)
    valid_starts = concat_ranges(tokens.bounds[:-1], counts)
    return Ragged.of_sizes(rolling_hashes(tokens.values, n)[valid_starts], counts)
