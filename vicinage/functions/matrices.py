"""Arrow and NumPy helpers for processing a batch of vectors within a single task."""

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distances and scores are reported and compared to this many decimal places.
DECIMALS = 6

# Pairwise matrices are computed in chunks of at most this many elements (32 MB of doubles).
_MAX_CHUNK_ELEMENTS = 1 << 22
# Vector arithmetic makes several float64 copies, so limit the rows processed at a time.
_ROWS_PER_CHUNK = 1024


def to_matrix(vectors: pa.Array | pa.ChunkedArray, widen: bool = True) -> np.ndarray:
    """Stack vectors as rows, in float64 if `widen`. Null vectors become 0s, null elements NaN."""
    lengths = pc.min_max(pc.list_value_length(vectors)).as_py()
    if lengths["min"] != lengths["max"]:
        raise ValueError(
            f"vectors differ in length: {lengths['min']} and {lengths['max']}"
        )
    dimension = lengths["max"] or 0
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    non_null_rows = values.reshape(len(vectors) - vectors.null_count, dimension)
    dtype = np.float64 if widen else non_null_rows.dtype
    if not vectors.null_count:
        return non_null_rows.astype(dtype, copy=False)
    matrix = np.zeros((len(vectors), dimension), dtype)
    matrix[~null_mask(vectors)] = non_null_rows
    return matrix


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of `matrix` to an Arrow list column of the same element type."""
    num_rows, dimension = matrix.shape
    offsets = pa.array(np.arange(num_rows + 1) * dimension, pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def masked_rows_to_lists(matrix: np.ndarray, mask: np.ndarray) -> pa.ListArray:
    """Convert each row of an integer matrix to a list of the values where `mask` is true."""
    offsets = pa.array(np.concatenate([[0], mask.sum(axis=1).cumsum()]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(matrix[mask], pa.int32()))


def null_mask(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.is_null().to_numpy(zero_copy_only=False)


def pieces(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Yield row slices that split a matrix of the given shape into chunks that fit in memory."""
    step = max(1, _MAX_CHUNK_ELEMENTS // max(1, num_columns))
    return (
        slice(start, min(start + step, num_rows)) for start in range(0, num_rows, step)
    )


def runs(num_rows: int, chunk_size: int = _ROWS_PER_CHUNK) -> Iterator[slice]:
    """Yield row slices that split a batch into chunks; an empty batch has one empty chunk."""
    return (
        slice(start, start + chunk_size)
        for start in range(0, max(num_rows, 1), chunk_size)
    )


def piecewise(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Wrap a row-wise Arrow function to run in chunks, regardless of Spark's batch size."""

    @wraps(function)
    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[row_slice] for column in columns]
            for row_slice in runs(len(columns[0]))
        )
        return pa.concat_arrays([function(*chunk) for chunk in chunks])

    return apply_in_chunks


def round_half_away_from_zero(
    values: np.ndarray, decimals: int = DECIMALS
) -> np.ndarray:
    """Round halves away from zero, as SQL does."""
    scale = 10.0**decimals
    almost_half = np.nextafter(0.5, 0.0)
    return np.trunc(values * scale + np.copysign(almost_half, values)) / scale + 0.0


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale every nonzero row to unit L2 norm."""
    norms = np.sqrt(squared_norms(matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]
