"""Helpers for running streaming jobs on a directory of incoming Parquet files."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, percentile_approx
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from vicinage.operators.selection import uniform_hash
from vicinage.runtime import configured_with

StreamingJob = Callable[[DataFrame], DataStreamWriter]

DEFAULT_REPLAY_BATCHES = 3

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int = 32 << 30,
) -> DataFrame:
    """Stream Parquet files from `folder`, splitting a backlog into size-limited micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def catch_up(spark: SparkSession, job: DataStreamWriter, checkpoint: str) -> None:
    """Process all data available since the last checkpoint, then stop.

    A stream commits state for every shuffle partition in every micro-batch, so this defaults to one
    partition per core instead of Spark's 200. The state store defaults to RocksDB, which keeps
    state off-heap. Explicit session settings override both defaults.
    """
    partitions = spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, str(spark.sparkContext.defaultParallelism)
    )
    with (
        configured_with(spark, _SHUFFLE_PARTITIONS_KEY, partitions),
        configured_with(
            spark,
            _STATE_STORE_PROVIDER_KEY,
            spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER),
        ),
    ):
        query = job.trigger(availableNow=True).start(checkpointLocation=checkpoint)
    query.awaitTermination()


def replay(batches: Sequence[DataFrame], job: StreamingJob, folder: str) -> None:
    """Backfill through a streaming job: write each batch, then run the job until it catches up."""
    spark = batches[0].sparkSession
    input_dir = f"{folder}/inbox"
    for batch in batches:
        batch.write.mode("append").parquet(input_dir)
        catch_up(
            spark,
            job(read_file_stream(spark, input_dir, batch.schema)),
            f"{folder}/checkpoint",
        )


def split_into_ordered_batches(
    rows: DataFrame, position: str, count: int = DEFAULT_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split rows into ordered, similarly sized batches by a non-null numeric `position` column."""
    fractions = [i / count for i in range(1, count)]
    boundaries = rows.agg(percentile_approx(position, fractions)).first()[0] or []
    batch_index = sum(
        ((col(position) > bound).cast("int") for bound in boundaries), lit(0)
    )
    return [rows.filter(batch_index == i) for i in range(len(boundaries) + 1)]


def waves_in_any_order(
    rows: DataFrame, key: str, count: int = DEFAULT_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split rows into `count` batches by hashing `key`, independent of key order."""
    return [rows.filter(floor(uniform_hash([key]) * count) == i) for i in range(count)]
