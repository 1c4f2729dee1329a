"""Scalar quantization: one signed byte per element, and one scale per vector."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from vicinage.functions.matrices import (
    piecewise,
    round_half_away_from_zero,
    squared_norms,
    to_matrix,
    to_vectors,
)
from vicinage.operators.matching import VECTOR

MAX_CODE = 127


def to_codes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's maximum absolute value and int8 codes, scaling that maximum to 127."""
    max_abs = np.abs(matrix).max(axis=1)
    scaled = MAX_CODE * matrix / np.where(max_abs > 0, max_abs, 1)[:, None]
    return max_abs, round_half_away_from_zero(scaled, 0).astype(np.int8)


def quantize(df: DataFrame) -> DataFrame:
    """Replace each valid `vector` with `peak`, `codes` and the Euclidean reconstruction `error`."""

    @arrow_udf("peak double, codes array<tinyint>, error double")
    @piecewise
    def quantize_vectors(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        max_abs, codes = to_codes(matrix)
        dequantized = codes * max_abs[:, None] / MAX_CODE
        errors = round_half_away_from_zero(np.sqrt(squared_norms(matrix - dequantized)))
        columns = [max_abs, to_vectors(codes), errors]
        return pa.StructArray.from_arrays(columns, ["peak", "codes", "error"])

    passthrough_cols = df.drop(VECTOR).columns
    return df.withColumn("_shrunk", quantize_vectors(VECTOR)).select(
        *passthrough_cols, "_shrunk.*"
    )
