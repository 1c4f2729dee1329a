"""Vector sums and means, with partial aggregation in each task before the shuffle."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    floor,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from vicinage.functions.matrices import runs

# Partial sums are shuffled in chunks of this many elements to spread the merge across tasks.
_CHUNK_SIZE = 16_384
# Number of tasks whose partial sums are merged in the first level of the tree aggregation.
_FAN_IN = 256


def mean_vectors(df: DataFrame, key: str, vector_column: str) -> DataFrame:
    """Return each key's vector count (`members`) and element-wise `mean` (as doubles)."""
    elements = df.select(key, posexplode(vector_column).alias("position", "element"))
    means = elements.groupBy(key, "position").agg(
        avg("element").alias("mean"), count("*").alias("members")
    )
    sorted_means = sort_array(collect_list(struct("position", "mean")))
    return means.groupBy(key).agg(
        F.max("members").alias("members"), sorted_means["mean"].alias("mean")
    )


def sum_batches(
    df: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `statistic` to small batches of `df` and sum the results into an array of `shape`."""
    size = math.prod(shape)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for row_slice in runs(len(batch)):
                total += statistic(batch[row_slice])
        if total.any():
            for start in range(0, size, _CHUNK_SIZE):
                yield _chunks_to_batch({start: total.ravel()[start:][:_CHUNK_SIZE]})

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["numbers"]):
                totals[start] = totals.get(start, 0) + np.frombuffer(values.as_buffer())
        yield _chunks_to_batch(totals)

    schema = "start long, numbers binary"
    partial_sums = df.mapInArrow(compute_partial_sums, schema)
    grouped = partial_sums.withColumn("team", floor(spark_partition_id() / _FAN_IN))
    totals = grouped.repartition("team", "start").mapInArrow(merge_sums, schema)
    result = np.zeros(size)
    for chunk in (
        totals.repartition("start").mapInArrow(merge_sums, schema).toArrow().to_pylist()
    ):
        result[chunk["start"] :][:_CHUNK_SIZE] = np.frombuffer(chunk["numbers"])
    return result.reshape(shape)


def _chunks_to_batch(chunks_by_start: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = pa.array(
        [chunk.tobytes() for chunk in chunks_by_start.values()], pa.binary()
    )
    return pa.record_batch(
        {"start": pa.array(list(chunks_by_start), pa.int64()), "numbers": values}
    )
