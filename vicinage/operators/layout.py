"""Scalable 2D layout of vectors that preserves local neighbourhoods."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, struct, to_json

from vicinage.functions.distances import squared_distances
from vicinage.functions.matrices import to_matrix
from vicinage.operators.cells import cell_count, fit_cells
from vicinage.operators.matching import VECTOR
from vicinage.operators.neighbours import knn_graph
from vicinage.runtime import checkpoint

_MAX_LANDMARKS = 512
_LANDMARK_DENSITY = 3
# Affinity decays to 1/e at a landmark's fifth neighbour. Each row's initial position is
# interpolated from its 3 nearest landmarks.
_AFFINITY_NEIGHBOURS = 5
_ANCHORS = 3
_STEPS = 400
_EARLY_EXAGGERATION_STEPS = 100
_EXAGGERATION = 4
_MOMENTUM = 0.8
_EPSILON = 1e-12
# Each smoothing pass moves a row halfway to the mean position of its nearest neighbours.
_NEIGHBOURS = 3
_NEIGHBOUR_RECALL = 0.8
_SMOOTHING_PASSES = 2


def layout_2d(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Replace each valid `vector` with coordinates `x` and `y` and its nearest landmark, `region`.

    Cluster centres serve as landmarks and are embedded with t-SNE (van der Maaten and Hinton,
    2008) to set the global structure. Each row's position is interpolated from its nearest
    landmarks, then smoothed in Spark over the k-NN graph of all rows to recover local structure.
    """
    row_count = df.count()
    num_landmarks = min(cell_count(row_count, _LANDMARK_DENSITY), _MAX_LANDMARKS)
    landmarks = fit_cells(df, key_cols, row_count, num_landmarks).coarse
    landmark_positions = (
        _fit_tsne(landmarks) if len(landmarks) > 1 else np.zeros((1, 2))
    )

    @arrow_udf("x double, y double, region int")
    def interpolate_positions(vectors: pa.Array) -> pa.Array:
        sq_distances = squared_distances(to_matrix(vectors), landmarks)
        anchors = sq_distances.argsort(axis=1)[:, : _ANCHORS + 1].astype(np.int32)
        anchor_sq_distances = np.take_along_axis(sq_distances, anchors, 1)
        weights = (anchor_sq_distances[:, -1:] - anchor_sq_distances + _EPSILON) ** 2
        x, y = np.einsum(
            "ra,rac->cr",
            weights / weights.sum(axis=1, keepdims=True),
            landmark_positions[anchors],
        )
        return pa.StructArray.from_arrays([x, y, anchors[:, 0]], ["x", "y", "region"])

    nodes_df = df.withColumn("_node", to_json(struct(*key_cols)))
    initial_df = checkpoint(
        nodes_df.withColumn("_spot", interpolate_positions(VECTOR)).drop(VECTOR)
    )
    edges_df = knn_graph(
        nodes_df.select("_node", VECTOR), "_node", _NEIGHBOURS, _NEIGHBOUR_RECALL
    )
    smoothed_df = _smooth_positions(
        initial_df.select("_node", "_spot.x", "_spot.y"), edges_df
    )
    return initial_df.join(smoothed_df, "_node").select(
        *df.drop(VECTOR).columns, "x", "y", "_spot.region"
    )


def _smooth_positions(positions_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    edges_df = checkpoint(edges_df.select("_node", "neighbour__node"))
    means = avg("x").alias("x"), avg("y").alias("y")
    for _ in range(_SMOOTHING_PASSES):
        neighbours_df = edges_df.join(
            positions_df.withColumnRenamed("_node", "neighbour__node"),
            "neighbour__node",
        )
        neighbour_means_df = neighbours_df.groupBy("_node").agg(*means)
        positions_df = checkpoint(
            positions_df.union(neighbour_means_df).groupBy("_node").agg(*means)
        )
    return positions_df


def _fit_tsne(landmarks: np.ndarray) -> np.ndarray:
    affinity = _affinities(landmarks)
    positions = np.random.default_rng(0).normal(scale=0.01, size=(len(landmarks), 2))
    velocity = np.zeros_like(positions)
    for step in range(_STEPS):
        similarity = 1 / (1 + squared_distances(positions, positions))
        np.fill_diagonal(similarity, 0)
        attraction = affinity * (
            _EXAGGERATION if step < _EARLY_EXAGGERATION_STEPS else 1
        )
        force = (attraction - similarity / similarity.sum()) * similarity
        gradient = force.sum(axis=1, keepdims=True) * positions - force @ positions
        velocity = _MOMENTUM * velocity - gradient * len(positions) / _EXAGGERATION
        positions += velocity
    return positions


def _affinities(landmarks: np.ndarray) -> np.ndarray:
    """Return the symmetric matrix of pairwise landmark affinities, normalized to sum to 1."""
    sq_distances = squared_distances(landmarks, landmarks)
    np.fill_diagonal(sq_distances, np.inf)
    sq_distances -= sq_distances.min(axis=1, keepdims=True)
    scale = np.sort(sq_distances, axis=1)[
        :, [min(_AFFINITY_NEIGHBOURS, len(landmarks) - 1) - 1]
    ]
    weights = np.exp(-sq_distances / (scale + _EPSILON))
    weights /= weights.sum(axis=1, keepdims=True)
    return (weights + weights.T) / (2 * len(landmarks))
