"""Column expressions over `array<float>` vectors.

Checks and conversions use built-in functions. Arithmetic uses vectorized Arrow UDFs, because
Spark interprets `aggregate` and `zip_with` element by element, which is slower.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from vicinage.functions.matrices import DECIMALS, null_mask, squared_norms, to_matrix
from vicinage.functions.text import parse_json

VECTOR_TYPE = ArrayType(FloatType())


def is_finite(vector: Column | str) -> Column:
    """Return whether the vector has no null, NaN or infinite elements."""
    # `array_contains` returns null, not false, when the array contains a null.
    no_nan_or_null = array_contains(vector, lit(math.nan).cast("float")).eqNullSafe(
        False
    )
    return (
        no_nan_or_null
        & (array_min(vector) > -math.inf)
        & (array_max(vector) < math.inf)
    )


def is_valid_vector(vector: Column | str, dimension: int) -> Column:
    """Return whether the vector has exactly `dimension` elements, all finite. Never null."""
    return array_size(vector).eqNullSafe(dimension) & is_finite(vector)


def keep_usable(df: DataFrame, vector: str, dimension: int) -> DataFrame:
    """Filter to the rows with a valid vector.

    A plain filter would decode or parse the vector again for each predicate, doubling the cost of
    a scan. The generator evaluates it once, so the predicates and downstream steps can reuse it.
    """
    vector_copy = expr(f"explode(array(slice(`{vector}`, 1, {dimension + 1})))")
    return df.withColumn(vector, vector_copy).filter(is_valid_vector(vector, dimension))


def is_nonzero(vector: Column | str) -> Column:
    return (array_min(vector) != 0) | (array_max(vector) != 0)


def invalid_vector_reason(
    vector: Column | str, dimension: int, if_null: str | None = None
) -> Column:
    """Return why a vector is invalid (`if_null`, 'wrong_length' or 'bad_element'), or null."""
    return (
        when(isnull(vector), lit(if_null))
        .when(array_size(vector) != dimension, "wrong_length")
        .when(~is_finite(vector), "bad_element")
    )


def parse_vector(text: Column | str) -> Column:
    """Parse text such as '[0.5,-1]' into 32-bit floats; return null for anything else."""
    return parse_json(text, VECTOR_TYPE.simpleString())


def format_vector(vector: Column | str) -> Column:
    """Format a vector as '[0.5,-1.0]', with enough precision to round-trip."""
    return to_json(vector)


def vector_fingerprint(vector: Column | str) -> Column:
    """Return a 128-bit hash for grouping duplicate vectors; 0 and -0 hash the same."""
    return struct(xxhash64(vector).alias("low"), xxhash64(lit(1), vector).alias("high"))


def round_distance(distance: Column | str) -> Column:
    return F.round(distance, DECIMALS)


@arrow_udf(DoubleType())
def l2_norm(vectors: pa.Array) -> pa.Array:
    """Compute the Euclidean norm in double precision; return null for a null vector."""
    return pa.array(np.sqrt(squared_norms(to_matrix(vectors))), mask=null_mask(vectors))


@arrow_udf(DoubleType())
def l2_distance(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the Euclidean distance, or null if a vector is null. Raise if dimensions differ."""
    non_null = ~(null_mask(left) | null_mask(right))
    lhs = to_matrix(left.filter(non_null))
    rhs = to_matrix(right.filter(non_null))
    if lhs.shape != rhs.shape:
        raise ValueError(f"vectors differ in length: {lhs.shape[1]} and {rhs.shape[1]}")
    result = np.zeros(len(non_null))
    result[non_null] = np.sqrt(squared_norms(lhs - rhs))
    return pa.array(result, mask=~non_null)
