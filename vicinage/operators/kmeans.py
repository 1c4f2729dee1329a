"""K-means clustering, initialized on a bounded sample and refined by Spark over all rows."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from vicinage.errors import ConvergenceError
from vicinage.functions.distances import squared_distances
from vicinage.functions.matrices import (
    pieces,
    piecewise,
    round_half_away_from_zero,
    squared_norms,
    to_matrix,
)
from vicinage.operators.aggregates import sum_batches
from vicinage.operators.matching import VECTOR
from vicinage.operators.selection import collect_sample

MAX_SAMPLE_SIZE = 32_768

_SAMPLE_PER_CLUSTER = 128
_LOCAL_ITERATIONS = 12
_RESTARTS = 4
# Round squared distances so that floating-point error cannot split duplicates across clusters.
_TIE_DECIMALS = 9


def nearest_centre(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    labels = np.zeros(len(matrix), np.int32)
    for chunk in pieces(len(matrix), len(centres)):
        labels[chunk] = (
            squared_distances(matrix[chunk], centres).round(_TIE_DECIMALS).argmin(1)
        )
    return labels


def fit_centres(sample: np.ndarray, count: int, seed: int = 0) -> np.ndarray:
    """Fit up to `count` centres in memory with Lloyd's algorithm, seeded from distinct rows."""
    distinct_indices = list({row.tobytes(): i for i, row in enumerate(sample)}.values())
    centres = sample[np.random.default_rng(seed).permutation(distinct_indices)[:count]]
    for _ in range(_LOCAL_ITERATIONS):
        sums, sizes = _cluster_totals(
            sample, nearest_centre(sample, centres), len(centres)
        )
        centres, previous_centres = _cluster_means(sums, sizes, centres), centres
        if np.array_equal(centres, previous_centres):
            break
    return centres


def refine_centres(
    df: DataFrame,
    centres: np.ndarray,
    max_iterations: int,
    preprocess: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Refine centres with Lloyd iterations over all vectors, applying `preprocess` to them first."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        matrix = preprocess(to_matrix(batch[VECTOR]))
        return np.column_stack(
            _cluster_totals(matrix, nearest_centre(matrix, centres), len(centres))
        )

    for _ in range(max_iterations):
        totals = sum_batches(
            df.select(VECTOR), aggregate_batch, (len(centres), centres.shape[1] + 1)
        )
        centres, previous_centres = (
            _cluster_means(totals[:, :-1], totals[:, -1], centres),
            centres,
        )
        if np.allclose(centres, previous_centres):
            break
    return centres


@dataclass(frozen=True, eq=False)
class Clustering:
    """Result of k-means clustering.

    `members` holds the input rows with `cluster_id` and `dst`, the distance to the cluster mean.
    """

    members: DataFrame
    means: np.ndarray
    sizes: np.ndarray


def kmeans(
    df: DataFrame,
    key: str,
    dimension: int,
    count: int,
    tolerance: float = 0.01,
    most_passes: int = 100,
) -> Clustering:
    """Group valid vectors into at most `count` clusters.

    Each iteration is one scan that shuffles only per-task sums. The fit converges once at most a
    `tolerance` fraction of the rows are nearer to another cluster's mean than to their own. Raises
    `ConvergenceError` if that takes more than `most_passes` iterations.
    """
    row_count = df.count()
    sample = collect_sample(
        df, [key], min(MAX_SAMPLE_SIZE, count * _SAMPLE_PER_CLUSTER), row_count
    )
    centres = _best_initial_centres(
        to_matrix(sample[VECTOR]) if row_count else np.zeros((1, dimension)), count
    )
    means, sizes, _ = _lloyd_pass(df, centres, centres)
    for _ in range(most_passes):
        next_means, next_sizes, num_reassigned = _lloyd_pass(df, means, centres)
        if num_reassigned <= tolerance * row_count:
            break
        centres, means, sizes = means, next_means, next_sizes
    else:
        raise ConvergenceError(f"the clusters still move after {most_passes} passes")

    @arrow_udf("cluster_id int, dst double")
    @piecewise
    def assign_clusters(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        labels = nearest_centre(matrix, centres)
        dst = round_half_away_from_zero(np.sqrt(squared_norms(matrix - means[labels])))
        return pa.StructArray.from_arrays([labels, dst], ["cluster_id", "dst"])

    members_df = df.withColumn("_place", assign_clusters(VECTOR)).select(
        *df.columns, "_place.*"
    )
    return Clustering(members_df, means, sizes)


def _best_initial_centres(sample: np.ndarray, count: int) -> np.ndarray:
    candidates = (fit_centres(sample, count, seed) for seed in range(_RESTARTS))
    return min(
        candidates,
        key=lambda centres: squared_distances(sample, centres).min(axis=1).sum(),
    )


def _lloyd_pass(
    df: DataFrame, centres: np.ndarray, earlier: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run one Lloyd iteration from `centres`.

    Returns the cluster means, the cluster sizes and the number of rows whose assignment differs
    from that under the `earlier` centres.
    """
    count, dimension = centres.shape
    aggregate_batch = partial(_batch_totals, centres, earlier)
    totals = sum_batches(df.select(VECTOR), aggregate_batch, (count, dimension + 2))
    sums = totals[:, :-2]
    sizes = totals[:, -2].astype(np.int64)
    num_reassigned = totals[:, -1].sum()
    return _cluster_means(sums, sizes, centres), sizes, int(num_reassigned)


def _batch_totals(
    centres: np.ndarray, earlier: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    matrix = to_matrix(batch[VECTOR])
    labels = nearest_centre(matrix, centres)
    reassigned_counts = np.bincount(
        labels, labels != nearest_centre(matrix, earlier), len(centres)
    )
    return np.column_stack(
        [*_cluster_totals(matrix, labels, len(centres)), reassigned_counts]
    )


def _cluster_totals(
    matrix: np.ndarray, labels: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    sums = np.stack([matrix[labels == label].sum(axis=0) for label in range(count)])
    return sums, np.bincount(labels, minlength=count)


def _cluster_means(
    sums: np.ndarray, sizes: np.ndarray, fallback: np.ndarray
) -> np.ndarray:
    return np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], fallback)
