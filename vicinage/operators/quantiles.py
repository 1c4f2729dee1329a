"""Approximate percentiles of pairwise distances, computed in linear time."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, floor, lit, log1p

from vicinage.functions.distances import distances
from vicinage.functions.matrices import round_half_away_from_zero, to_matrix
from vicinage.operators.matching import VECTOR
from vicinage.operators.selection import adaptive_join, uniform_hash
from vicinage.runtime import checkpoint

_ROWS_PER_PANEL = 512
_POINTS_PER_PANEL = 2000
# Cumulative sums are computed within narrow distance bins, then across bins.
_BINS_PER_UNIT = 1000


def distance_percentiles(
    rows: DataFrame, group: str, key: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the pairwise distance `dst` at each `percent`, by the string column `group`.

    Rows are hashed into buckets (panels) of about 512, so every pair is equally likely to share
    one. Each bucket summarises its distances as a fixed number of weighted points, from which the
    percentiles are computed. Every row is assigned to a bucket.
    """

    def summarise_distances(bucket: pa.Table) -> pa.Table:
        matrix = to_matrix(bucket[VECTOR])
        sorted_distances = np.sort(
            distances(matrix, matrix)[np.triu_indices(len(matrix), 1)]
        )
        edges = np.unique(
            np.linspace(0, len(sorted_distances), _POINTS_PER_PANEL + 1)
            .round()
            .astype(np.int64)
        )
        points = {
            "dst": round_half_away_from_zero(sorted_distances[edges[1:] - 1]),
            "pairs": np.diff(edges),
        }
        return pa.table({group: pa.repeat(bucket[group][0], len(edges) - 1), **points})

    num_buckets = ceil(count("*") / _ROWS_PER_PANEL).alias("panels")
    bucketed_df = adaptive_join(
        rows, rows.groupBy(group).agg(num_buckets), group
    ).select(group, floor(uniform_hash([key]) * col("panels")).alias("panel"), VECTOR)
    schema = f"{group} string, dst double, pairs long"
    points_df = bucketed_df.groupBy(group, "panel").applyInArrow(
        summarise_distances, schema
    )
    weights_df = points_df.groupBy(group, "dst").agg(F.sum("pairs").alias("pairs"))
    weights_df = checkpoint(
        weights_df.withColumn("band", floor(log1p("dst") * _BINS_PER_UNIT))
    )

    group_window = Window.partitionBy(group)
    pair_count = F.sum("pairs")
    bins_df = weights_df.groupBy(group, "band").agg(pair_count.alias("pairs"))
    bin_offset = (pair_count.over(group_window.orderBy("band")) - col("pairs")).alias(
        "nearer"
    )
    bins_df = bins_df.select(
        group, "band", bin_offset, pair_count.over(group_window).alias("all_pairs")
    )
    bin_running_total = pair_count.over(
        Window.partitionBy(group, "band").orderBy("dst")
    )
    cumulative_df = (
        adaptive_join(weights_df, bins_df, [group, "band"])
        .withColumn("no_farther", col("nearer") + bin_running_total)
        .withColumn("percent", explode(lit(list(percentiles))))
    )
    reaches_percentile = col("no_farther") * 100 >= col("percent") * col("all_pairs")
    return (
        cumulative_df.filter(reaches_percentile)
        .groupBy(group, "percent")
        .agg(F.min("dst").alias("dst"))
    )
