"""Pairwise Euclidean distances between the rows of two matrices within a single task.

A fast single-precision matrix product prunes nearly all pairs, with a margin for floating-point
error. Distances for the few remaining candidates are computed in double precision.
"""

import numpy as np

from vicinage.functions.matrices import (
    DECIMALS,
    round_half_away_from_zero,
    squared_norms,
)

# Parallel arrays of row indices into the left and right matrices.
IndexPairs = tuple[np.ndarray, np.ndarray]

# Two values that differ by more than this never round to the same value.
ROUNDING_TOLERANCE = 2 * 10.0**-DECIMALS

# Below this fraction of the squared norm, |a|^2 + |b|^2 - 2ab suffers catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-6
# Squared norms above this could overflow in single precision.
_SINGLE_PRECISION_LIMIT = 1e36
# Subtracting one pair costs about as much as computing this many elements of a matrix product.
_CELLS_PER_PAIR = 50
# Pairs are subtracted in chunks of this size so that they fit in the CPU cache.
_PAIRS_PER_CHUNK = 64


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product; imprecise near zero."""
    sq_dists = (left * -2) @ right.T
    sq_dists += squared_norms(left)[:, None]
    sq_dists += squared_norms(right)
    return sq_dists


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise distances in double precision, accurate even for near-identical vectors."""
    left = np.asarray(left, np.float64)
    right = np.asarray(right, np.float64)
    sq_dists = squared_distances(left, right)
    rows, columns = nonzero_pairs(
        sq_dists < _CANCELLATION_THRESHOLD * squared_norms(left)[:, None]
    )
    if len(rows):
        pair_ids = map_to_first_duplicate(left, rows) * len(
            right
        ) + map_to_first_duplicate(right, columns)
        unique_ids, inverse = np.unique(pair_ids, return_inverse=True)
        sq_dists[rows, columns] = _squared_distances_by_subtraction(
            left, right, np.divmod(unique_ids, len(right))
        )[inverse]
    return np.sqrt(sq_dists, out=sq_dists)


def pair_distances(
    left: np.ndarray, right: np.ndarray, pairs: IndexPairs
) -> np.ndarray:
    """Return double-precision distances for the given pairs only."""
    rows, columns = pairs
    left_mask = np.bincount(rows, minlength=len(left)) > 0
    right_mask = np.bincount(columns, minlength=len(right)) > 0
    if len(rows) * _CELLS_PER_PAIR <= left_mask.sum() * right_mask.sum():
        return np.sqrt(_squared_distances_by_subtraction(left, right, pairs))
    block = distances(left[left_mask], right[right_mask])
    return block[left_mask.cumsum()[rows] - 1, right_mask.cumsum()[columns] - 1]


def squared_distance_lower_bounds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a tight lower bound on the squared distance of every pair."""
    with np.errstate(over="ignore"):
        matrices = [matrix.astype(np.float32, copy=False) for matrix in (left, right)]
        sq_norms = [squared_norms(matrix) for matrix in matrices]
    if max(norms.max(initial=0) for norms in sq_norms) > _SINGLE_PRECISION_LIMIT:
        matrices = [matrix.astype(np.float64) for matrix in (left, right)]
        sq_norms = [squared_norms(matrix) for matrix in matrices]
    shrink_factor = 1 - _relative_error_bound(left)
    lower_bounds = (matrices[0] * -2) @ matrices[1].T
    lower_bounds += shrink_factor * sq_norms[0][:, None]
    lower_bounds += shrink_factor * sq_norms[1]
    return lower_bounds


def max_distance_for_lower_bound(
    left: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Return the maximum distance per row of `left`, given its squared-distance lower bound.

    A bound underestimates by at most 2 * error * (|a|^2 + |b|^2), and |b|^2 <= 2|a|^2 + 2d^2.
    """
    error = _relative_error_bound(left)
    left_sq_norms = np.einsum("ij,ij->i", left, left, dtype=np.float64)
    return np.sqrt(
        np.maximum(lower_bounds + 6 * error * left_sq_norms, 0) / (1 - 4 * error)
    )


def find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: float
) -> IndexPairs:
    """Return the index pairs whose rounded distance is at most `radius`."""
    rows, columns = nonzero_pairs(
        squared_distance_lower_bounds(left, right) <= (radius + ROUNDING_TOLERANCE) ** 2
    )
    in_radius = (
        round_half_away_from_zero(pair_distances(left, right, (rows, columns)))
        <= radius
    )
    return rows[in_radius], columns[in_radius]


def nonzero_pairs(mask: np.ndarray) -> IndexPairs:
    """Equivalent to `np.nonzero`, but several times faster on a large, sparse mask."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _relative_error_bound(matrix: np.ndarray) -> float:
    """Bound the single-precision error of |a|^2 + |b|^2 - 2ab, relative to |a|^2 + |b|^2."""
    return (matrix.shape[1] + 8) * 2.0**-23


def _squared_distances_by_subtraction(
    left: np.ndarray, right: np.ndarray, pairs: IndexPairs
) -> np.ndarray:
    rows, columns = pairs
    sq_dists = np.empty(len(rows))
    for start in range(0, len(rows), _PAIRS_PER_CHUNK):
        chunk = slice(start, start + _PAIRS_PER_CHUNK)
        differences = np.subtract(
            left[rows[chunk]], right[columns[chunk]], dtype=np.float64
        )
        sq_dists[chunk] = squared_norms(differences)
    return sq_dists


def map_to_first_duplicate(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Map each index in `rows` to the lowest index in `rows` with an identical vector."""
    seen: dict[bytes, int] = {}
    first_indices = np.arange(len(matrix))
    for row in np.flatnonzero(np.bincount(rows)):
        first_indices[row] = seen.setdefault(matrix[row].tobytes(), row)
    return first_indices[rows]
