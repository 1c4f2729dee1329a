"""Key-based row selection and skew-tolerant joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from vicinage.operators.ranking import RANK, top_k
from vicinage.runtime import materialize

_HASH_BUCKETS = 1 << 52


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the entire first row, including its null values.

    Null keys form a single group. Each task deduplicates locally before the shuffle.
    """
    return top_k(df, [key], order_by, 1).drop(RANK)


def pending_rows(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in `existing_df`, including all rows with a null key."""
    return df.join(existing_df.select(key), key, "left_anti")


def adaptive_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a large or skewed table with a derived one whose size is not known in advance.

    `lookup_df` is materialized and measured first. If it is small, it is broadcast to avoid
    shuffling `df`. Otherwise a shuffle join is used, where Spark splits skewed keys; if the lookup
    keys alone are small enough, an inner join shuffles only the rows that match them.
    """
    materialized = materialize(lookup_df)
    join_keys = [on] if isinstance(on, str) else on
    if how == "inner" and not materialized.fits_broadcast():
        df = materialized.narrow(df, *join_keys)
    return df.join(materialized.for_join(), join_keys, how)


def join_source(vectors_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Inner join vectors to their source rows using a sort-merge join.

    Spark must not choose a broadcast join here: it estimates from file size, and vectors can be a
    hundred times larger in memory than in Parquet.
    """
    return vectors_df.hint("merge").join(source_df, key)


def uniform_hash(key_cols: Sequence[str], seed: int = 0) -> Column:
    """Hash the key columns and seed to a deterministic, uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(lit(seed), *key_cols), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def collect_sample(
    df: DataFrame,
    key_cols: Sequence[str],
    sample_size: int,
    total_rows: int,
    seed: int = 0,
) -> pa.Table:
    """Collect about `sample_size` of `total_rows` rows, for tuning or initializing a model.

    Keys must be unique. The sample and its order are deterministic regardless of partitioning.
    """
    sample_df = df.withColumn("_lot", uniform_hash(key_cols, seed)).filter(
        col("_lot") < sample_size / max(total_rows, 1)
    )
    return sample_df.toArrow().sort_by("_lot").drop_columns("_lot")
