"""Feature hashing (Weinberger et al., ICML 2009): a model that needs no weights or service."""

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from vicinage.embedders.base import DEFAULT_DIMENSION, Encoder
from vicinage.functions.matrices import normalize_rows

_TOKEN_PATTERN = re.compile(r"[^\W_]+")
_TOKEN_CACHE_SIZE = 1 << 18
# Longer tokens (e.g. whole clauses in languages without spaces) repeat too rarely to cache.
_MAX_CACHED_TOKEN_LENGTH = 32


def make_token_hasher() -> Callable[[str], np.ndarray]:
    """Return a function mapping text to the first 32 bits of each lowercased token's MD5 hash."""

    def hash_token(token: str) -> int:
        return int.from_bytes(
            hashlib.md5(token.encode(), usedforsecurity=False).digest()[:4]
        )

    cached_hash_token = lru_cache(maxsize=_TOKEN_CACHE_SIZE)(hash_token)

    def hash_text(text: str) -> np.ndarray:
        hashes = [
            (
                cached_hash_token(token)
                if len(token) <= _MAX_CACHED_TOKEN_LENGTH
                else hash_token(token)
            )
            for token in _TOKEN_PATTERN.findall(text.lower())
        ]
        return np.array(hashes, np.int64)

    return hash_text


@dataclass(frozen=True)
class HashingEmbedder:
    """Embed text by adding +1 or -1 to each token's hash bucket and L2-normalizing the result.

    This captures lexical overlap, not semantic similarity. Text with no tokens maps to the zero
    vector.
    """

    dimension: int = DEFAULT_DIMENSION

    @property
    def name(self) -> str:
        return f"feature-hashing-{self.dimension}"

    def open(self) -> Encoder:
        hash_text = make_token_hasher()

        def encode(texts: Sequence[str]) -> np.ndarray:
            signed_counts = np.zeros((len(texts), self.dimension))
            for row, text in enumerate(texts):
                quotients, buckets = np.divmod(hash_text(text), self.dimension)
                signed_counts[row] = np.bincount(
                    buckets, 1 - 2 * (quotients % 2), self.dimension
                )
            return normalize_rows(signed_counts)

        return encode
