"""Staging tables in the shared work directory, and exact deduplication of corpus texts."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    asc_nulls_last,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from vicinage.operators.selection import first_per_key, uniform_hash
from vicinage.runtime import configured_with, work_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_DOC_ID = (1 << 63) - 1


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` to Parquet so it survives executor loss, and clean up its shuffle files."""
    spark = df.sparkSession
    path = work_folder(spark, label)
    with configured_with(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.options(
            **{
                "parquet.compression.codec.zstd.level": 1,
                "parquet.block.size": 16 << 20,
            }
        ).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def stage_and_sum(
    df: DataFrame, label: str, value: Column | int = 1
) -> tuple[DataFrame, int]:
    """Stage `df` and return it with the sum of `value`, which by default is the row count."""
    observation = Observation()
    staged = stage(df.observe(observation, F.sum(lit(value)).alias("total")), label)
    return staged, observation.get.get("total") or 0


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")


def row_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids.

    Rows with the same id and text share a key.
    """
    text_hash = xxhash64(coalesce("text", lit(""))).alias("version")
    return struct(col("doc_id").cast("long").alias("doc_id"), text_hash).alias("key")


def doc_id_sort_key(doc_id: Column | str = "doc_id") -> Column:
    """Return a sort key that orders documents by id, with nulls last."""
    return coalesce(doc_id, lit(_MAX_DOC_ID))


def deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts and their total bytes. Duplicates are reduced before the shuffle.

    The columns are `doc_id` (the minimum per text), `text`, `digest` and a unique `text_no`.
    """
    hashed = select_id_and_text(docs).select("*", text_digest())
    deduplicated = first_per_key(hashed, "digest", [asc_nulls_last("doc_id")])
    numbered = deduplicated.withColumn("text_no", monotonically_increasing_id())
    return stage_and_sum(numbered, "texts", octet_length("text"))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows by content hash, independent of partitioning."""
    fraction = (
        2
        * max_rows
        / max(df.select(approx_count_distinct(uniform_hash(df.columns))).first()[0], 1)
    )
    sampled = df.filter(uniform_hash(df.columns) < fraction).distinct()
    return sampled.orderBy(uniform_hash(df.columns)).limit(max_rows)
