import math

import numpy as np
from pyspark.sql.functions import col

from tests.llm.corpora import sort_rows, with_conflicting_columns
from vicinage.llm.pivot_search import (
    PivotTable,
    choose_pivots,
    quantize,
    top_inner_products,
)


def search(spark, rows, k=10):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(2)
    vectors_df = with_conflicting_columns(
        df.withColumn("vector", quantize("embedding", 1024))
    )
    queries_df = vectors_df.filter(col("vec_id") % 10 == 0)
    return sort_rows(top_inner_products(queries_df, vectors_df, k).collect())


def score(query, vector):
    return sum(
        math.floor(1024 * a) * math.floor(1024 * b) for a, b in zip(query, vector)
    )


def test_hits_match_brute_force_with_ties_and_edge_cases(either_spark):
    rng = np.random.default_rng(0)
    valid_rows = [(n, (rng.integers(-2, 3, 6) * 0.37).tolist()) for n in range(-20, 70)]
    valid_rows += [
        (71, [9.0] * 6),
        (71, [9.0] * 6),
        (80, [0.0] * 6),
        (90, []),
        (91, [50.0]),
    ]
    valid_rows += [(100, [1e6] * 2), (101, [1e6, 1e6 + 0.001, 0, 0, 0, 0, 5])]
    valid_rows = [(vec_id, list(map(float, vector))) for vec_id, vector in valid_rows]
    invalid_rows = [
        (110, None),
        (120, [None]),
        (130, [math.nan]),
        (140, [-math.inf]),
        (150, [1e30]),
    ]
    expected = []
    for query_id, query in (row for row in valid_rows if row[0] % 10 == 0):
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:10], 1)
        ]
    assert search(
        either_spark, [*valid_rows, *invalid_rows, (None, [99.0])]
    ) == sort_rows(expected)


def test_handles_fewer_than_k_candidates_and_deduplicates_queries(spark):
    assert search(spark, [(0, [1.0]), (0, [1.0]), (1, [-0.5])]) == [
        (0, 1, 1, -1024 * 512)
    ]
    assert search(spark, []) == []


def test_pivots_prune_most_candidates_in_clustered_data():
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 1000, (25, 32))
    vectors = np.int64(rng.choice(centres, 5000) + rng.normal(0, 30, (5000, 32)))
    table = PivotTable(vectors, choose_pivots(vectors[:500], 32))
    row_indices, _, num_scored = table.search(vectors[0], np.ones(5000, bool), 10)
    assert (
        row_indices.tolist()
        == np.argsort(-vectors @ vectors[0], stable=True)[:10].tolist()
    )
    assert num_scored < 500
