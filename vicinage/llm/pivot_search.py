"""Exact top-k search by inner product, using a table of distances to pivots (LAESA).

By the triangle inequality, each pivot gives a lower bound on the distance from a query to a
candidate. The largest of these gives an upper bound on the inner product. Candidates are scored in
descending order of upper bound, until no remaining candidate can reach the k-th best score.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    isnotnull,
    lit,
    transform,
    when,
    xxhash64,
)

from vicinage.llm.arrays import Ragged, concat_ranges
from vicinage.llm.staging import bounded_sample
from vicinage.operators.matching import VECTOR
from vicinage.operators.ranking import top_k
from vicinage.operators.tiles import tiled_join

# Below this squared norm, no inner product overflows 64 bits.
_MAX_SQUARED_NORM = 2.0**62
# Widen the bounds by this fraction of the squared norms to allow for floating-point error.
_TOLERANCE = 1e-5


def quantize(vector: Column | str, scale: int) -> Column:
    """Return `floor(scale * x)` per component, or null if it is null, non-finite or too large."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < _MAX_SQUARED_NORM, floor(scaled))

    return transform(vector, quantize_component)


class PivotTable:
    """An index of candidate vectors and their precomputed distances to the pivots."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray) -> None:
        self._vectors = vectors
        self._pivots = pivots.astype(np.float64)
        self._squares = np.square(vectors, dtype=np.float64).sum(axis=1)
        self._table = np.array(
            [_distances_to_point(vectors, pivot) for pivot in self._pivots], np.float32
        )
        self._gaps = np.empty_like(self._table)
        self._scale = self._squares.max() + np.square(self._pivots).sum(axis=1).max()

    def search(
        self, query: np.ndarray, allowed: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top `k` allowed rows (ties by lowest index), scores and number of rows scored."""
        pivot_distances = _distances_to_point(self._pivots, query).astype(np.float32)
        lower_bounds = np.abs(
            np.subtract(self._table, pivot_distances[:, None], out=self._gaps),
            out=self._gaps,
        )
        squared_norm = np.square(query, dtype=np.float64).sum()
        upper_bounds = (
            squared_norm
            + self._squares
            - np.square(lower_bounds.max(axis=0), dtype=np.float64)
        ) / 2
        upper_bounds += _TOLERANCE * (squared_norm + self._scale)

        pending = np.flatnonzero(allowed)
        pending = pending[np.argsort(-upper_bounds[pending])]
        rows = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        num_scored = 0
        while len(pending):
            batch_rows, pending = np.split(pending, [max(2 * k, num_scored)])
            batch_scores = self._vectors[batch_rows] @ query
            num_scored = num_scored + len(batch_rows)
            meets_cutoff = batch_scores >= scores[-1] if len(rows) == k else slice(None)
            rows = np.append(rows, batch_rows[meets_cutoff])
            scores = np.append(scores, batch_scores[meets_cutoff])
            top_indices = np.lexsort((rows, -scores))[:k]
            rows = rows[top_indices]
            scores = scores[top_indices]
            if len(rows) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return rows, scores, num_scored


def choose_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots from the sample by farthest-first traversal, starting with the origin."""
    pivots = [np.zeros(sample.shape[1], np.int64)]
    min_distances = _distances_to_point(sample, pivots[0])
    while len(pivots) < num_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, _distances_to_point(sample, pivots[-1])
        )
    return np.array(pivots)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivots: int = 32,
    sample_rows: int = 2048,
) -> DataFrame:
    """Return each query's top `k` candidates: `query_id`, 1-based `rank`, `vec_id`, exact `score`.

    Both inputs have a `vec_id` and an integer `vector`. Candidates with the query's own id are
    skipped, and ties go to the smaller id. Pivots are chosen from at most `sample_rows` candidates
    and affect only performance. Queries and candidates are joined in blocks of bounded size.

    Rows are dropped if their id, vector or any component is null, or if the vector's norm is at
    least 2 ** 31. Vectors with fewer dimensions are zero-padded. Duplicate candidates each get a
    rank. Duplicate queries count once, and different vectors with one id are ranked separately.
    """
    candidates = _filter_valid_vectors(candidates)
    distinct_queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("version", xxhash64(VECTOR))
    )
    sample = bounded_sample(candidates.select(VECTOR), sample_rows).toArrow()[VECTOR]
    pivot_vectors = choose_pivots(_to_padded_matrix(Ragged.of_lists(sample), 0), pivots)
    schema = "query_id long, version long, vec_id long, score long"
    search = partial(_search_block, pivot_vectors, max(k, 1))
    hits = tiled_join(
        distinct_queries, ["vec_id", "version"], candidates, ["vec_id"], search, schema
    )
    top_hits = top_k(hits, ["query_id", "version"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed.filter(isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM)).toDF(
        "vec_id", VECTOR
    )


def _search_block(
    pivots: np.ndarray, k: int, queries: pa.Table, candidates: pa.Table
) -> Iterator[pa.RecordBatch]:
    candidates = candidates.sort_by("vec_id")
    query_vectors = Ragged.of_lists(queries[VECTOR])
    candidate_vectors = Ragged.of_lists(candidates[VECTOR])
    width = max(
        pivots.shape[1], query_vectors.sizes.max(), candidate_vectors.sizes.max()
    )
    pivots = np.pad(pivots, [(0, 0), (0, width - pivots.shape[1])])
    index = PivotTable(_to_padded_matrix(candidate_vectors, width), pivots)
    candidate_ids = candidates["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    rows, scores, _ = zip(
        *(
            index.search(query, candidate_ids != query_id, k)
            for query, query_id in zip(
                _to_padded_matrix(query_vectors, width), query_ids
            )
        )
    )
    hit_counts = list(map(len, rows))
    yield pa.record_batch(
        {
            "query_id": np.repeat(query_ids, hit_counts),
            "version": np.repeat(queries["version"].to_numpy(), hit_counts),
            "vec_id": candidate_ids[np.concatenate(rows)],
            "score": np.concatenate(scores),
        }
    )


def _to_padded_matrix(vectors: Ragged, min_width: int) -> np.ndarray:
    matrix = np.zeros(
        (len(vectors.sizes), vectors.sizes.max(initial=min_width)), np.int64
    )
    matrix.ravel()[
        concat_ranges(np.arange(len(matrix)) * matrix.shape[1], vectors.sizes)
    ] = vectors.values
    return matrix


def _distances_to_point(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    differences = np.subtract(vectors, point, dtype=np.float64)
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))
