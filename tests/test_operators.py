"""Tests of ranking, close pairs, connected components and linear models against brute force."""

import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tests.brute_force import BruteForceIndex
from tests.building import (
    make_clustered_vectors,
    get_query_plan,
    to_sorted_tuples,
    make_vector_df,
)
from vicinage.operators import close_pairs as pairs_module
from vicinage.operators.close_pairs import close_links, close_pairs
from vicinage.operators.components import connected_components
from vicinage.operators.linear import Ridge
from vicinage.operators.ranking import rank_all
from vicinage.operators.selection import adaptive_join, first_per_key


@pytest.mark.parametrize("group", [[], ["group"]])
def test_range_partitioned_ranks_match_window_row_number(spark, group):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).selectExpr(
        "id", "nullif(id % 3, 0) AS group", "id % 5 AS value"
    )
    order_by = [desc("value"), "id"]
    ranked_df = rank_all(df, group, order_by)
    expected_rank = row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    assert to_sorted_tuples(ranked_df) == to_sorted_tuples(
        df.withColumn("rank", expected_rank)
    )
    assert (
        ranked_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 600
    )


def test_first_per_key_reduces_hot_keys_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    assert (
        "Partial"
        in get_query_plan(first_per_key(df, "key", ["id"])).partition("Exchange")[2]
    )


@pytest.mark.parametrize(
    ("key_width", "payload_width", "joins"),
    [
        (1, 1, [("BroadcastHashJoin", "Inner")]),
        (1, 2000, [("SortMergeJoin", "Inner"), ("BroadcastHashJoin", "LeftSemi")]),
        (2000, 1, [("SortMergeJoin", "Inner")]),
    ],
)
def test_adaptive_join_broadcasts_only_below_size_threshold(
    spark, key_width, payload_width, joins
):
    session = spark.newSession()
    session.conf.set("spark.vicinage.broadcastBytes", "10000")
    df = session.range(10).selectExpr(f"repeat(id, {key_width}) AS key")
    lookup_df = df.withColumn("payload", struct(array(lit("x" * payload_width))))
    plan = get_query_plan(adaptive_join(df, lookup_df, "key"))
    assert re.findall(r"(\w+Join) .*?(Inner|LeftSemi)", plan) == joins


@pytest.mark.parametrize("most_centres", [2048, 3])
def test_close_pairs_finds_all_pairs_across_cell_boundaries(
    either_spark, monkeypatch, most_centres
):
    monkeypatch.setattr("vicinage.operators.cells.MOST_CENTRES", most_centres)
    points = np.float32(np.random.default_rng(0).integers(0, 40, (500, 2)))
    brute_force = BruteForceIndex(dict(enumerate(points)))
    expected = [
        (key, other_key, distance)
        for key, point in enumerate(points)
        for distance, other_key in brute_force.nearest(point)
        if distance <= 5 and key < other_key
    ]
    pairs_df = close_pairs(make_vector_df(either_spark, points), "key", radius=5)
    assert to_sorted_tuples(pairs_df, "a.key", "b.key", "dst") == sorted(expected)


@pytest.mark.parametrize("exact", [True, False])
def test_close_pairs_prunes_most_comparisons(spark, count_compared, exact):
    comparisons = count_compared(pairs_module)
    assert close_pairs(
        make_vector_df(spark, make_clustered_vectors(3000, 32, 60)), "key", 1.2, exact
    ).count()
    assert comparisons.value < 0.15 * 3000**2


def test_approximate_close_pairs_adapts_boundary_margin_to_data(spark):
    """In 2D, many pairs cross a cell boundary at right angles, so a small fixed margin misses them."""
    points = np.float32(np.random.default_rng(0).random((3000, 2)))
    exact_count = np.triu(
        np.linalg.norm(points[:, None] - points, axis=2) <= 0.06, 1
    ).sum()
    assert (
        close_pairs(make_vector_df(spark, points), "key", 0.06, exact=False).count()
        >= 0.97 * exact_count
    )


def test_near_duplicates_are_linked_without_all_pairs_comparison(spark, count_compared):
    vectors = make_clustered_vectors(3000, 32, 60)
    comparisons = count_compared(pairs_module)
    vectors[:1000] = make_clustered_vectors(1000, 32, clusters=1, noise=0.001)
    edges_df = close_links(make_vector_df(spark, vectors), "key", radius=0.5)
    assert to_sorted_tuples(connected_components(edges_df)) == [
        (node, 0) for node in range(1, 1000)
    ]
    assert comparisons.value < 1000**2 and edges_df.count() <= 3000


def test_connected_components_handles_long_chains(either_spark):
    nodes = np.random.default_rng(0).permutation(150).tolist()
    chain, star = nodes[:100], nodes[100:149]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star * 2),
        (nodes[149],) * 2,
    ]
    components_df = connected_components(
        either_spark.createDataFrame(edges, "node int, parent int")
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert to_sorted_tuples(components_df) == sorted(expected)


def predictions(spark, features, targets):
    df = spark.createDataFrame(
        zip(range(len(targets)), features, targets),
        "at int, x array<double>, y array<double>",
    )
    model = Ridge.fit(df, "x", "y", np.zeros((len(features[0]), 2)), penalty=0.5)
    return [
        row[1]
        for row in to_sorted_tuples(df.select("at", model.predict_unseen("x", "y")))
    ]


def test_leave_one_out_prediction_matches_refit_without_row(spark):
    features, targets = np.split(
        np.random.default_rng(0).normal(size=(12, 7)), [5], axis=1
    )
    predicted = predictions(
        spark, features.tolist(), [*targets[:10].tolist(), None, None]
    )
    design_matrix = np.c_[np.ones(12), features]
    for row in range(12):
        train_idx = [i for i in range(10) if i != row]
        normal_matrix = design_matrix[train_idx].T @ design_matrix[train_idx] + np.diag(
            [0, *[0.5] * 5]
        )
        weights = np.linalg.solve(
            normal_matrix, design_matrix[train_idx].T @ targets[train_idx]
        )
        assert predicted[row] == pytest.approx(design_matrix[row] @ weights)


def test_leave_one_out_prediction_is_null_for_single_training_example(spark):
    assert predictions(spark, [[1.0], [2.0]], [[3.0, 4.0], None]) == [None, [3.0, 4.0]]
