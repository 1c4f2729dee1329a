"""Tests that peak memory for a large batch stays below the size of one float64 copy of it."""

import hashlib
import tracemalloc
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from tests.building import make_clustered_vectors, make_vector_df
from vicinage.embedders import HashingEmbedder
from vicinage.embedders.latent import train_latent
from vicinage.functions.matrices import to_vectors
from vicinage.indexes import CodeIndex
from vicinage.operators import close_pairs
from vicinage.operators.cells import Cells, assign, route
from vicinage.operators.embedding import embed
from vicinage.operators.kmeans import kmeans
from vicinage.operators.linear import Ridge
from vicinage.operators.matching import Matcher, meetings, take_rows
from vicinage.operators.quantization import quantize, to_codes
from vicinage.operators.search import QuerySet

ROWS, WIDTH = 20_000, 128
MATRIX = make_clustered_vectors(ROWS, WIDTH)
VECTORS = to_vectors(MATRIX)
TEXTS = pa.array([f"text {i % 150} {i // 150}" for i in range(ROWS)])
MATRIX_COPY_BYTES = ROWS * WIDTH * 8


@pytest.fixture
def rows(spark):
    return make_vector_df(spark, MATRIX[:40]).coalesce(1)


@pytest.fixture
def sent(rows, monkeypatch) -> dict[str, Callable]:
    """Capture the functions passed to `arrow_udf` and `mapInArrow`, keyed by name."""
    captured = {}
    arrow_udf = F.arrow_udf
    map_in_arrow = type(rows).mapInArrow

    def capture(func):
        captured[getattr(func, "func", func).__name__] = func
        return func

    def spy_arrow_udf(first, *rest):
        return (
            arrow_udf(capture(first), *rest)
            if rest
            else lambda func: spy_arrow_udf(func, first)
        )

    monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
    monkeypatch.setattr(
        type(rows),
        "mapInArrow",
        lambda df, func, schema: map_in_arrow(df, capture(func), schema),
    )
    return captured


def peak(func: Callable, *args) -> int:
    """Return the peak memory, in bytes, allocated by NumPy and Python during a call."""
    tracemalloc.start()
    try:
        if isinstance(result := func(*args), Iterator):
            deque(result, 0)
        else:
            assert len(result) == ROWS
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_ridge_fit_and_predict_peak_memory(rows, sent):
    train_df = rows.withColumn("y", array(lit(1.0)))
    targets = to_vectors(np.ones((ROWS, 1)))
    Ridge.fit(train_df, "vector", "y", np.zeros((WIDTH, 1)), 1).predict_unseen(
        "vector", "y"
    )
    assert (
        peak(sent["partial_sums"], [pa.record_batch({"x": VECTORS, "y": targets})])
        < MATRIX_COPY_BYTES
    )
    assert peak(sent["predict"], VECTORS, targets) < MATRIX_COPY_BYTES


def test_quantization_peak_memory(rows, sent):
    quantize(rows)
    assert peak(sent["shrink"], VECTORS) < MATRIX_COPY_BYTES
    assert sent["shrink"](VECTORS).field("codes") == to_vectors(
        to_codes(np.float64(MATRIX))[1]
    )


def test_classification_peak_memory(rows, sent):
    model = Ridge(40, np.zeros(WIDTH), np.zeros(2), np.ones((WIDTH, 2)), np.eye(WIDTH))
    model.classify_unseen("vector", "label", ["a", "b"])
    assert peak(sent["classify"], VECTORS, pa.repeat("a", ROWS)) < MATRIX_COPY_BYTES


def test_close_links_cell_assignment_peak_memory(rows, sent):
    close_pairs.close_links(rows, "key", 0.5)
    assert peak(sent["place"], VECTORS) < MATRIX_COPY_BYTES


@pytest.mark.parametrize("join", [close_pairs.close_pairs, close_pairs.close_links])
def test_skewed_cell_comparison_peak_memory(rows, monkeypatch, join):
    compare_funcs = []
    tiled_join = close_pairs.tiled_join

    def spy_tiled_join(*args):
        compare_funcs.append(args[4])
        return tiled_join(*args)

    monkeypatch.setattr(close_pairs, "tiled_join", spy_tiled_join)
    join(rows, "key", 0.5)
    queries = pa.table({"node": range(ROWS), "vector": VECTORS})
    keys = range(ROWS, ROWS + 1500)
    cell_items = pa.table(
        {"resident_key": keys, "node": keys, "vector": VECTORS[700:2200]}
    )
    assert peak(compare_funcs[0], queries, cell_items) < MATRIX_COPY_BYTES
    matches = pa.Table.from_batches(compare_funcs[0](queries, cell_items))
    pairs = [
        sorted(pair) for pair in zip(matches[0].to_pylist(), matches[1].to_pylist())
    ]
    assert sorted(pairs) == [[700 + i, ROWS + i] for i in range(1500)]


def test_queries_for_a_cell_are_copied_in_chunks():
    scopes = [[key % 2] for key in range(ROWS)]
    table = pa.table({"key": range(ROWS), "vector": VECTORS, "scopes": scopes})
    chunked = pa.Table.from_batches(table.to_batches(256))
    baseline_bytes = pa.total_allocated_bytes()
    keys = []
    for queries, _ in meetings(
        chunked, [pa.table({"item": [0], "scope": [1]})], in_runs=True
    ):
        assert pa.total_allocated_bytes() - baseline_bytes < VECTORS.nbytes / 5
        keys += queries["key"].to_pylist()
    assert keys == [*range(1, ROWS, 2)]


@pytest.mark.parametrize("positions", [[], [2, 3, 4], [0, 0, 2, 9], [7, 1, 4]])
def test_take_rows_across_chunks(positions):
    chunked = pa.Table.from_batches(pa.table({"key": range(10)}).to_batches(3))
    assert (
        take_rows(chunked, np.array(positions, np.int64))["key"].to_pylist()
        == positions
    )


def test_approximate_close_pairs_tuning_peak_memory(rows, sent):
    close_pairs.close_pairs(rows, "key", 0.5, exact=False)
    assert (
        peak(sent["partial_sums"], [pa.record_batch({"vector": VECTORS})])
        < MATRIX_COPY_BYTES
    )


def test_encoding_and_projection_peak_memory(rows, sent, tmp_path):
    CodeIndex.build(rows, "key", WIDTH, str(tmp_path / "index")).projection.apply(
        "vector"
    )
    assert peak(sent["encode"], VECTORS) < MATRIX_COPY_BYTES
    assert peak(sent["project"], VECTORS) < MATRIX_COPY_BYTES


def test_embedding_peak_memory(sent):
    model = HashingEmbedder(WIDTH)
    embed("text", model)
    assert peak(sent["embed"], [TEXTS]) < MATRIX_COPY_BYTES


def test_hashing_embedder_does_not_accumulate_long_tokens():
    def encode_all(count):
        encode = HashingEmbedder(WIDTH).open()
        return (encode([f"{i:02000}"]) for i in range(count))

    assert peak(encode_all, 2000) < peak(encode_all, 200) + 100_000
    digest = int(hashlib.md5(b"0" * 2000).hexdigest()[:8], 16)
    assert next(encode_all(1))[0, digest % WIDTH] == (-1) ** (digest // WIDTH)


def test_embeddings_stay_aligned_with_texts_across_chunks(spark, embedder):
    texts_df = spark.range(3000, numPartitions=1).selectExpr(
        "string(nullif(id % 1100, 0)) AS text"
    )
    embedded = texts_df.withColumn("vector", embed("text", embedder)).toArrow()
    non_null = embedded.drop_null()
    expected = np.float32(HashingEmbedder().open()(non_null["text"].to_pylist()))
    assert np.array_equal(np.stack(non_null["vector"].to_numpy()), expected)
    assert (len(non_null), embedded["vector"].null_count, embedder.texts.value) == (
        2997,
        3,
        1099,
    )


def test_cell_assignment_and_routing_peak_memory(rows, sent):
    cells = Cells.around(np.float64(MATRIX[:8]), np.zeros((1, WIDTH)))
    route(assign(rows, cells), cells, probes=2, rows=1)
    assert peak(sent["cell_of"], VECTORS) < MATRIX_COPY_BYTES
    assert peak(sent["visits"], VECTORS) < MATRIX_COPY_BYTES


def test_latent_model_training_peak_memory(spark, sent):
    train_latent(
        spark.createDataFrame([("a b",), ("b c",)], "text string"), "text", 2, WIDTH
    )
    assert (
        peak(sent["partial_sums"], [pa.record_batch({"text": TEXTS})])
        < MATRIX_COPY_BYTES
    )


def test_training_materializes_one_long_text_at_a_time(spark, sent):
    train_latent(
        spark.createDataFrame([("a b",), ("b c",)], "text string"), "text", 2, 16
    )
    texts = pa.array([f"word{i}".ljust(5000, ".") for i in range(1000)])
    assert (
        peak(sent["partial_sums"], [pa.record_batch({"text": texts})])
        < texts.nbytes / 4
    )


def test_kmeans_peak_memory(rows, sent):
    kmeans(rows, "key", WIDTH, count=2)
    assert (
        peak(sent["partial_sums"], [pa.record_batch({"vector": VECTORS})])
        < MATRIX_COPY_BYTES
    )
    assert peak(sent["place"], VECTORS) < MATRIX_COPY_BYTES


def test_search_scan_peak_memory(spark, rows, sent):
    QuerySet(make_vector_df(spark, MATRIX[:200], "q"), ["q"]).find(
        rows, Matcher(["key"], k=3)
    )
    batch = pa.record_batch({"key": range(ROWS), "vector": VECTORS})
    assert peak(sent["match"], [batch]) < MATRIX_COPY_BYTES
    assert sum(map(len, sent["match"]([batch[:9000], batch[9000:]]))) == 200 * 3
