"""Encode batches of text as token ids using a pretrained `tokenizers` file."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from vicinage.llm.arrays import Ragged, factorize
from vicinage.llm.words import Words, split_words

_WORDS_PER_CALL = 512
# An encoder's word cache is cleared once it exceeds this many entries.
_WORD_CACHE_SIZE = 1 << 20


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer file from `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Encodes whole texts, without special tokens. Works with every tokenizer."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)

    def encode(self, texts: pa.Array) -> Ragged:
        return self._encode_each(texts.fill_null("").to_pylist())

    def _encode_each(self, texts: list[str]) -> Ragged:
        ids, sizes = [], []
        for encoding in self._tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        ):
            ids += encoding.ids
            sizes.append(len(encoding))
        return Ragged.of_sizes(np.array(ids, "<u4"), sizes)


class WordEncoder(Encoder):
    """Produces the same ids as `Encoder` several times faster by caching each word's encoding.

    Requires a BPE tokenizer that has an end-of-word suffix, ignores case and whitespace, and splits
    off punctuation.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError("this tokenizer does not mark word ends; use Encoder")
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        words = _normalize_words(split_words(texts))
        hashes = words.hashes().values
        codes, first_indices = factorize(hashes)
        if len(self._hashes) > _WORD_CACHE_SIZE:
            self._forget()
        cached_hashes = self._hashes.take(
            np.searchsorted(self._hashes, hashes[first_indices]), mode="clip"
        )
        cache_misses = first_indices[cached_hashes != hashes[first_indices]]
        self._learn(
            pa.array(words.spell(cache_misses), pa.binary()).view(pa.string()),
            hashes[cache_misses],
        )
        word_encodings = self._ids.take(
            self._rows[np.searchsorted(self._hashes, hashes[first_indices])]
        )
        ids = word_encodings.take(codes)
        return Ragged(ids.values, ids.bounds[words.bounds])

    def _forget(self) -> None:
        """Reset the cache to just the empty word. `_hashes` is sorted; `_rows` indexes `_ids`."""
        self._hashes, self._rows = np.zeros(1, np.uint64), np.zeros(1, np.int64)
        self._ids = Ragged.of_sizes(np.empty(0, "<u4"), [0])

    def _learn(self, words: pa.Array, hashes: np.ndarray) -> None:
        is_alpha = pc.match_substring_regex(words, "^[A-Za-zÀ-ÖØ-öø-ÿ]+$").to_numpy(
            False
        )
        word_strings = words.to_numpy(False)
        parts = (
            self._ids,
            self._encode_together(word_strings[is_alpha]),
            self._encode_each(word_strings[~is_alpha].tolist()),
        )
        self._ids = Ragged.of_sizes(
            np.concatenate([part.values for part in parts]),
            np.concatenate([part.sizes for part in parts]),
        )
        hashes = np.concatenate([hashes[is_alpha], hashes[~is_alpha]])
        order = np.argsort(hashes)
        insert_indices = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_indices, hashes[order])
        self._rows = np.insert(self._rows, insert_indices, order + len(self._rows))

    def _encode_together(self, words: np.ndarray) -> Ragged:
        """Encode alphabetic words in batches, relying on each having one end-of-word token."""
        starts = range(0, len(words), _WORDS_PER_CALL)
        ids = self._encode_each(
            [" ".join(words[start:][:_WORDS_PER_CALL]) for start in starts]
        ).values
        return Ragged(ids, np.flatnonzero(np.append(True, self._ends_word[ids])))


def _normalize_words(words: Words) -> Words:
    """Normalise 'Word,' to 'word' and ',', which nearly halves the number of distinct words."""
    data = np.frombuffer(words.data, np.uint8).copy()

    def is_letter(positions: np.ndarray) -> np.ndarray:
        return (data[positions] | 32) - ord("a") < 26

    data[words.starts[is_letter(words.starts) & is_letter(words.starts + 1)]] |= 32
    last_positions = words.starts + words.lengths - 1
    split_indices = np.flatnonzero(np.isin(data[last_positions], list(b".,;:!?")))
    split_indices = split_indices[is_letter(last_positions[split_indices] - 1)]
    lengths = words.lengths.copy()
    lengths[split_indices] -= 1
    return Words(
        data.tobytes(),
        np.insert(words.starts, split_indices + 1, last_positions[split_indices]),
        np.insert(lengths, split_indices + 1, 1),
        words.bounds + np.searchsorted(split_indices, words.bounds),
    )
