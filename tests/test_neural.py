"""Tests for ONNX inference on executors, using a synthetic lookup table of token hidden states."""

import numpy as np
import pytest

from tests.building import to_sorted_tuples
from vicinage.embedders import OnnxEmbedder
from vicinage.operators.embedding import embed
from vicinage.queries.indexing import NEURAL_MODEL_SETTING, index_with_neural_model

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

VOCABULARY = {"[UNK]": 0, "prix": 1, "nan": 2}
HIDDEN_STATES = np.float32(
    np.random.default_rng(0).normal(size=(len(VOCABULARY), 1024))
)


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def message(*fields: tuple[int, int | bytes]) -> bytes:
    """Serialize (field number, value) pairs as a protobuf message."""
    return b"".join(
        (
            encode_varint(field_number << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number << 3 | 2)
            + encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def lookup_model() -> bytes:
    """Build an ONNX model with one Gather node that looks up `input_ids` in `HIDDEN_STATES`."""
    float32, int64 = 1, 7

    def encode_value_info(name: bytes, element_type: int) -> bytes:
        return message((1, name), (2, message((1, message((1, element_type))))))

    node = message((1, b"table"), (1, b"input_ids"), (2, b"states"), (4, b"Gather"))
    shape = [(1, size) for size in HIDDEN_STATES.shape]
    initializer = message(
        *shape, (2, float32), (8, b"table"), (9, HIDDEN_STATES.tobytes())
    )
    io_fields = (11, encode_value_info(b"input_ids", int64)), (
        12,
        encode_value_info(b"states", float32),
    )
    graph = message((1, node), (2, b"lookup"), (5, initializer), *io_fields)
    return message((1, 8), (7, graph), (8, message((2, 13))))


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("lookup-model")
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(VOCABULARY, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(folder / "tokenizer.json"))
    (folder / "model.onnx").write_bytes(lookup_model())
    return str(folder)


def approx_unit_vector(vector: np.ndarray):
    return pytest.approx(vector / np.linalg.norm(vector), abs=1e-6)


@pytest.mark.parametrize(
    ("pooling", "weights"), [("mean", [1, 7, 2]), ("first", [0, 8, 2])]
)
def test_text_longer_than_token_window_is_not_truncated(
    spark, model_folder, pooling, weights
):
    model = OnnxEmbedder.distribute(
        spark, model_folder, pooling=pooling, window_tokens=4
    )
    texts_df = spark.createDataFrame(
        [("",), ("prix " * 7 + "other nan nan",)], "text string"
    )
    empty_row, long_row = to_sorted_tuples(
        texts_df.withColumn("vector", embed("text", model))
    )
    assert not any(empty_row[1])
    assert long_row[1] == approx_unit_vector(weights @ HIDDEN_STATES)


def test_all_four_corpora_are_indexed_with_the_configured_model(
    spark, model_folder, awkward
):
    session = spark.newSession()
    session.conf.set(NEURAL_MODEL_SETTING, model_folder)
    indexed_df = index_with_neural_model(session, awkward.folder)
    vectors = {
        (collection, key): vector for collection, key, vector in indexed_df.collect()
    }
    assert {name for name, _ in vectors} == {
        "words",
        "definitions",
        "articles",
        "cards",
    }
    assert vectors["words", "nan"] == approx_unit_vector(
        HIDDEN_STATES[VOCABULARY["nan"]]
    )
