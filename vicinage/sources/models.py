"""Save and load model weights as a small Parquet table with one row per named array."""

import io
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

_SCHEMA = "name string, npy binary"


def save_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Write arrays and scalars to a new directory, serializing each in NumPy's `.npy` format."""
    table = pa.table(
        {"name": list(arrays), "npy": [_to_npy(array) for array in arrays.values()]}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    rows = spark.read.schema(_SCHEMA).parquet(path).toArrow().to_pylist()
    return {
        row["name"]: np.load(io.BytesIO(row["npy"]), allow_pickle=False)[()]
        for row in rows
    }


def _to_npy(array: ArrayLike) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()
