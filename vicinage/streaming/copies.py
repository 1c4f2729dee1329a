"""Deduplication of streaming rows that are delivered more than once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Keep the first row per non-null, numeric `id_col`, no matter how late duplicates arrive.

    Unbounded lateness rules out a watermark, so every ID stays in the state store. Spark shuffles
    all rows for stateful deduplication, so each task first deduplicates its Arrow batches locally.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_col]
    )
