"""Read Parquet sources and write result tables on any file system accessible to Spark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct


def read_with_row_numbers(
    spark: SparkSession, path: str, position_column: str = "row_no"
) -> DataFrame:
    """Read Parquet files, deriving `position_column` from file path and row index if missing."""
    df = spark.read.parquet(path)
    if position_column in df.columns:
        return df
    return df.withColumn(
        position_column, struct("_metadata.file_path", "_metadata.row_index")
    )


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
