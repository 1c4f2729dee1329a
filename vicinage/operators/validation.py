"""Failure reasons for per-field validation. A check is a column that is null for valid rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    struct,
    when,
)

REASON = "reason"


def violations(checks: Mapping[str, Column]) -> Column:
    """Return an array with one (`field`, `reason`) struct per failing check."""
    entries = (
        struct(lit(name).alias("field"), check.alias(REASON))
        for name, check in checks.items()
    )
    return F.filter(array(*entries), lambda entry: entry[REASON].isNotNull())


def first_failure_reason(checks: Mapping[str, Column]) -> Column:
    """Return the first failure as a string such as 'word: too_long', or null if all checks pass."""
    return coalesce(
        *(concat(lit(f"{field}: "), check) for field, check in checks.items())
    )


def find_key_conflicts(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return non-null keys that already exist (`reason` 'stored') or are duplicated ('repeated')."""
    key_counts_df = df.filter(isnotnull(key)).groupBy(key).count()
    existing_keys_df = existing_df.select(key, lit("stored").alias(REASON))
    reason = coalesce(REASON, when(col("count") > 1, "repeated"))
    flagged_df = key_counts_df.join(existing_keys_df, key, "left").select(
        key, reason.alias(REASON)
    )
    return flagged_df.filter(isnotnull(REASON))
