import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, generate_text
from vicinage.llm.packing import (
    DocumentChunk,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from vicinage.llm.queries import TOKENIZER_FILE
from vicinage.llm.tokens import Encoder, WordEncoder, read_tokenizer

_TEXT_FRAGMENTS = [
    "The",
    "it's",
    "IT'S.",
    "é",
    "ß,",
    "J\u030c",
    "İ",
    "ΟΣ",
    " ",
    "\n",
    "\u00a0",
    "\x1c",
    "\0",
]
_TEXT_FRAGMENTS += [
    ".",
    "!!",
    "12",
    "×",
    "😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "\u0301",
    "x" * 60,
]


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoders(definition):
    tokenizer = Tokenizer.from_str(definition)

    def encode_full_text(text: str | None) -> list[int]:
        return tokenizer.encode(text or "", add_special_tokens=False).ids

    return WordEncoder(definition), encode_full_text


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(_TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join)
    )
)
def test_word_encoder_matches_tokenizer_ids(encoders, texts):
    word_encoder, encode_full_text = encoders
    ids = word_encoder.encode(pa.array(texts, pa.string()))
    assert [ids.row(row).tolist() for row in range(len(texts))] == list(
        map(encode_full_text, texts)
    )


def test_each_placement_minimises_the_sum_of_squares():
    packer, level_counts, rng = SumOfSquaresPacker(16), Counter(), random.Random(0)

    def simulate_placement(level: int, size: int) -> Counter:
        updated_counts = level_counts - Counter([level]) + Counter([level + size])
        return Counter(
            {
                fill_level: count
                for fill_level, count in updated_counts.items()
                if fill_level < 16
            }
        )

    for size in rng.choices([2, 3, 7, 9, 11, 16], k=500):
        feasible_levels = [level for level in (0, *level_counts) if level + size <= 16]
        best_level = min(
            feasible_levels,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, size).values()),
                -level,
            ),
        )
        assert packer.best_level(size) == best_level
        packer.place(DocumentChunk(0, 0, np.zeros(size), size))
        level_counts = simulate_placement(best_level, size)


@pytest.mark.parametrize(("encoder", "top_up"), [(WordEncoder, True), (Encoder, False)])
def test_chunks_reconstruct_documents_and_are_contiguous_within_sequences(
    spark, definition, encoders, encoder, top_up
):
    rows = [(n, generate_text(n % 40, n)) for n in range(200)]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "no id"),
        (-3, generate_text(20_000, 0)),
        (-4, "a"),
        (-4, "a"),
    ]
    packed_df = pack_documents(
        documents(spark, rows), definition, 64, encoder=encoder, top_up=top_up
    )
    chunks = sorted(packed_df.collect(), key=lambda chunk: chunk.offset)
    packed_tokens = Counter()
    sequences = defaultdict(bytes)
    for chunk in chunks:
        assert (
            len(sequences[chunk.sequence_id])
            == 4 * chunk.offset
            <= 4 * (64 - chunk.length)
        )
        assert top_up or chunk.start % 64 == 0
        sequences[chunk.sequence_id] += chunk.ids
        indexed_tokens = enumerate(
            np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start
        )
        packed_tokens.update(
            (chunk.doc_id, chunk.doc_tokens, *token) for token in indexed_tokens
        )
    encoded_docs = [(doc_id, [*encoders[1](text), 1]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (n, len(ids), *token) for n, ids in encoded_docs for token in enumerate(ids)
    )
    assert not top_up or sum(len(ids) < 4 * 64 for ids in sequences.values()) <= 2
    padded = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df, 64).collect()
    }
    assert padded == {
        sequence_id: ids.ljust(4 * 64, b"\0") for sequence_id, ids in sequences.items()
    }


def test_empty_input_returns_no_chunks(spark, definition):
    assert pack_documents(documents(spark, []), definition).collect() == []
