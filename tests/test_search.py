"""Tests for exact search and joins against a brute-force scan, on the broadcast and tiled paths."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import array, col, floor, lit, when

from tests.brute_force import BruteForceIndex
from tests.building import (
    make_clustered_vectors,
    get_query_plan,
    to_sorted_tuples,
    make_vector_df,
)
from vicinage.functions.distances import (
    max_distance_for_lower_bound,
    squared_distance_lower_bounds,
)
from vicinage.functions.matrices import to_vectors
from vicinage.operators.matching import Matcher
from vicinage.operators.metrics import COSINE, INNER_PRODUCT
from vicinage.operators.search import QuerySet
from vicinage.operators.tiles import tiled_join

WORDS = [
    ("beta", [1.0, 0.0]),
    ("absent", None),
    ("delta", [3.0, 4.0]),
    (None, [-1.0, 0.0]),
    ("alpha", [0.0, 1.0]),
    ("gamma", [2.0, 2.0]),
]


def find(spark, vector, matcher, words=WORDS):
    query_set = QuerySet(
        spark.createDataFrame([(1, vector)], "q int, vector array<float>"), ["q"]
    )
    hits_df = query_set.find(
        spark.createDataFrame(words, "word string, vector array<float>"), matcher
    )
    return [
        hit[1:]
        for hit in to_sorted_tuples(hits_df, "rank", "word", matcher.metric.column)
    ]


def expected_hits(queries, items, k):
    reference_index = BruteForceIndex(dict(enumerate(items)))
    return [
        (query_id, rank, key, distance)
        for query_id, query in enumerate(queries)
        for rank, (distance, key) in enumerate(reference_index.nearest(query, k), 1)
    ]


def test_ties_break_by_ascending_key_with_nulls_last(either_spark):
    assert find(either_spark, [0.0, 0.0], Matcher(["word"], k=10)) == [
        ("alpha", 1.0),
        ("beta", 1.0),
        (None, 1.0),
        ("gamma", 2.828427),
        ("delta", 5.0),
        ("absent", None),
    ]


def test_radius_is_inclusive(either_spark):
    hits = find(either_spark, [0.0, 0.0], Matcher(["word"], radius=1.0))
    assert hits == [("alpha", 1.0), ("beta", 1.0), (None, 1.0)]


def test_cosine_ignores_magnitude_and_zero_vectors_unlike_inner_product(spark):
    words = [("long", [3.0, 4.0]), ("aligned", [1.0, 0.0]), ("zero", [0.0, 0.0])]
    cosine_hits = find(spark, [2.0, 0.0], Matcher(["word"], k=3, metric=COSINE), words)
    inner_product_hits = find(
        spark, [2.0, 0.0], Matcher(["word"], k=3, metric=INNER_PRODUCT), words
    )
    assert cosine_hits == [("aligned", 1.0), ("long", 0.6)]
    assert inner_product_hits == [("long", 6.0), ("aligned", 2.0), ("zero", 0.0)]


@pytest.mark.parametrize(
    ("vector", "message"),
    [([1.0, 2.0, 3.0], "differ in length"), ([1.0, None], "non-finite")],
)
def test_invalid_query_vector_raises(spark, vector, message):
    with pytest.raises(PythonException, match=message):
        find(spark, vector, Matcher(["word"], k=1))


@settings(deadline=None, database=None, max_examples=300)
@given(
    seed=st.integers(0, 2**32),
    count=st.sampled_from([10, 130]),
    k=st.integers(0, 45),
    dimension=st.sampled_from([1, 3, 200]),
    offset=st.sampled_from([0, 1, 3000]),
    spread=st.sampled_from([1e-7, 1e-3, 1, 1e3]),
)
def test_block_search_matches_brute_force(seed, count, k, dimension, offset, spread):
    """Low-cardinality values produce many ties, and a large offset stresses float32 precision."""
    steps = np.random.default_rng(seed).integers(-1, 2, (count + 40, dimension))
    queries, items = np.split(np.float32(offset + steps * spread), [count])
    hit_batches = Matcher(["key"], k=k)(
        pa.table({"q": range(count), "vector": to_vectors(queries)}),
        pa.table({"key": range(40), "vector": to_vectors(items)})[::-1],
    )
    actual = sorted(
        (hit["q"], hit["dst"], hit["key"])
        for batch in hit_batches
        for hit in batch.to_pylist()
    )
    assert actual == [
        (q, dst, key) for q, _, key, dst in expected_hits(queries, items, k)
    ]


@pytest.mark.parametrize("scale", [1e-10, 1, 1e15, 1e30])
def test_float32_bounds_contain_exact_distance(scale):
    left, right = np.float32(
        np.random.default_rng(0).normal(5, 1, (2, 40, 1024)) * scale
    )
    exact_distances = np.linalg.norm(np.float64(left)[:, None] - right, axis=2)
    lower_bounds = squared_distance_lower_bounds(left, right)
    assert (lower_bounds <= exact_distances**2).all()
    assert (
        max_distance_for_lower_bound(left, lower_bounds[:, 0]) >= exact_distances[:, 0]
    ).all()


def test_one_per_returns_nearest_item_per_group(either_spark):
    items_df = make_vector_df(either_spark, np.float32(np.arange(60) // 2)[:, None])
    with_owner_df = items_df.withColumn("owner", floor(col("key") / 20))
    query_set = QuerySet(make_vector_df(either_spark, np.float32([[0]]), "q"), ["q"])
    hits_df = query_set.find(
        with_owner_df, Matcher(["owner", "key"], k=2, one_per="owner")
    )
    assert to_sorted_tuples(hits_df, "rank", "key", "dst") == [(1, 0, 0), (2, 20, 10)]


def test_skewed_scope_splits_into_small_tiles_covering_each_pair_once(tiled_spark):
    def count_tile_rows(queries, items):
        yield pa.record_batch({"queries": [len(queries)], "items": [len(items)]})

    scope = when(col("key") < 200, 0).otherwise(col("key"))
    df = make_vector_df(tiled_spark, np.zeros((600, 2), np.float32))
    queries_df = df.withColumn("scopes", array(scope))
    items_df = df.withColumn("scope", scope)
    tile_sizes = to_sorted_tuples(
        tiled_join(
            queries_df,
            ["key"],
            items_df,
            ["key"],
            count_tile_rows,
            "queries long, items long",
        )
    )
    assert (
        sum(num_queries * num_items for num_queries, num_items in tile_sizes)
        == 200 * 200 + 400
    )
    assert max(map(max, tile_sizes)) <= 32


def test_small_query_set_scans_collection_without_shuffling_it(spark, tmp_path):
    path = str(tmp_path / "items")
    make_vector_df(spark, make_clustered_vectors(20, 4)).withColumn(
        "unused", lit("x")
    ).write.parquet(path)
    query_set = QuerySet(
        make_vector_df(spark, make_clustered_vectors(3, 4), "q"), ["q"]
    )
    items_df = spark.read.parquet(path).select("key", "vector")
    downstream_plan, _, upstream_plan = get_query_plan(
        query_set.find(items_df, Matcher(["key"], k=2))
    ).partition("MapInArrow")
    assert "Partial" in downstream_plan and downstream_plan.count("Exchange") == 1
    assert "Exchange" not in upstream_plan and "unused" not in upstream_plan
