"""Skew-safe ranking within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from vicinage.runtime import checkpoint, materialize

RANK = "rank"

# Reciprocal rank fusion (Cormack et al., SIGIR 2009) adds this constant to every rank.
_FUSION_OFFSET = 60
_FUSION_DECIMALS = 8


def supports_window_group_limit(spark: SparkSession, k: int) -> bool:
    """Return whether Spark can limit each group to its top `k` rows per task before a shuffle."""
    return k <= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank`.

    Up to its window group limit threshold, Spark trims each group before the shuffle, so a skewed
    group sends only `k` rows per task. Larger `k` falls back to range-partitioned ranking.
    """
    if supports_window_group_limit(df.sparkSession, k):
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return df.withColumn(RANK, row_number).filter(col(RANK) <= max(k, 0))
    ranked_df = rank_all(df, group_cols, order_by).filter(col(RANK) <= k)
    return ranked_df.withColumn(RANK, col(RANK).cast("int"))


def rank_all(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based `rank` within each group, or globally if `group_cols` is empty.

    Rows are range-partitioned so that no single task has to process a whole group. A row's rank
    is its rank within its partition plus its group's row count in earlier partitions.
    """
    # Checkpoint because range partitioning reads the input twice and positions must stay stable.
    partitioned_df = checkpoint(df).repartitionByRange(*group_cols, *order_by)
    indexed_df = checkpoint(
        partitioned_df.sortWithinPartitions(*group_cols, *order_by).withColumns(
            {
                "_group": struct(lit(0).alias("_all"), *group_cols),
                "_range": spark_partition_id(),
                "_position": monotonically_increasing_id(),
            }
        )
    )
    partition_stats_df = indexed_df.groupBy("_group", "_range").agg(
        count("*").alias("_rows"), F.max("_position").alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy("_group").orderBy("_range"))
    offsets_df = partition_stats_df.select(
        "_group", "_range", (running_count - col("_last")).alias("_shift")
    )
    joined_df = indexed_df.join(
        materialize(offsets_df).for_join(), ["_group", "_range"]
    )
    ranked_df = joined_df.withColumn(RANK, col("_position") + col("_shift"))
    return ranked_df.drop("_group", "_range", "_position", "_shift")


def fuse_rankings(
    rankings_df: DataFrame,
    group_col: str,
    item_col: str,
    source_col: str,
    rank_cols: Mapping[str, str],
    k: int,
) -> DataFrame:
    """Merge several rankings into one using reciprocal rank fusion.

    `source_col` names the ranking that each row of `rankings_df` belongs to. `rank_cols` maps each
    name to the output column for an item's rank in that ranking, which is null if it is absent.
    """
    pivoted_df = rankings_df.groupBy(group_col, item_col).agg(
        *(
            F.min(when(col(source_col) == name, col(RANK))).alias(column)
            for name, column in rank_cols.items()
        )
    )
    reciprocal_ranks = [
        coalesce(1 / (_FUSION_OFFSET + col(name)), lit(0))
        for name in rank_cols.values()
    ]
    scored_df = pivoted_df.withColumn(
        "score", F.round(sum(reciprocal_ranks), _FUSION_DECIMALS)
    )
    top_df = top_k(scored_df, [group_col], [desc("score"), item_col], k)
    return top_df.select(group_col, RANK, item_col, *rank_cols.values(), "score")
