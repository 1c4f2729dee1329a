"""Inverted file (IVF) partitioning of vector space, so that a query probes only nearby cells."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from vicinage.functions.distances import distances, squared_distances
from vicinage.functions.matrices import (
    masked_rows_to_lists,
    pieces,
    piecewise,
    to_matrix,
)
from vicinage.operators.kmeans import (
    MAX_SAMPLE_SIZE,
    fit_centres,
    nearest_centre,
    refine_centres,
)
from vicinage.operators.matching import SCOPE, SCOPES, VECTOR, Matcher
from vicinage.operators.ranking import RANK
from vicinage.operators.search import rank_hits, search_with_broadcast_queries
from vicinage.operators.selection import collect_sample

# Above this many cells, a second quantization level limits the number of centres sent to tasks.
MOST_CENTRES = 2048

_ROWS_PER_CELL = 4096
_SAMPLE_PER_CENTRE = 16
_MIN_SAMPLE_SIZE = 1024
_MIN_BEAM_WIDTH = 8
_NUM_TRIAL_QUERIES = 256
_REFINEMENT_PASSES = 2


@dataclass(frozen=True, eq=False)
class Cells:
    """A two-level quantizer where each cell centre is the sum of a `coarse` and a `fine` centre.

    Two small codebooks can describe millions of cells (residual quantization; Chen et al., 2010).
    Small collections have a single fine centre at zero. `sizes` holds each cell's row count.
    """

    coarse: np.ndarray
    fine: np.ndarray
    sizes: np.ndarray

    @classmethod
    def around(cls, coarse: np.ndarray, fine: np.ndarray) -> Self:
        """Create cells from the given centres, with placeholder row counts of 1."""
        return cls(coarse, fine, np.ones(len(coarse) * len(fine), np.int64))

    @property
    def count(self) -> int:
        """The number of non-empty cells."""
        return np.count_nonzero(self.sizes)

    def centres(self, cell_ids: np.ndarray) -> np.ndarray:
        coarse, fine = np.divmod(cell_ids, len(self.fine))
        return self.coarse[coarse] + self.fine[fine]

    def nearest(self, matrix: np.ndarray, k: int) -> np.ndarray:
        """Return each vector's `k` nearest non-empty cells, nearest first."""
        if self.count <= 1:
            return np.tile(
                np.flatnonzero(self.sizes).astype(np.int32), (len(matrix), 1)
            )
        k = min(k, self.count)
        beam_width = min(len(self.coarse), max(_MIN_BEAM_WIDTH, k))
        result = np.zeros((len(matrix), k), np.int32)
        for chunk in pieces(
            len(matrix), len(self.coarse) + beam_width * len(self.fine)
        ):
            result[chunk] = self._nearest_in_beam(matrix[chunk], k, beam_width)
        return result

    def visits(
        self, matrix: np.ndarray, probes: int | np.ndarray, rows: int
    ) -> pa.ListArray:
        """Return each vector's `probes` nearest cells, plus more if needed to cover `rows` rows."""
        ranked_cells = self.nearest(matrix, max(np.max(probes), rows))
        rows_before = self.sizes[ranked_cells].cumsum(axis=1) - self.sizes[ranked_cells]
        is_probed = np.arange(ranked_cells.shape[1]) < np.reshape(probes, (-1, 1))
        return masked_rows_to_lists(ranked_cells, is_probed | (rows_before < rows))

    def homes(self, matrix: np.ndarray) -> np.ndarray:
        """Greedily assign each vector a cell: nearest coarse centre, then nearest fine centre.

        Greedy assignment gives cells hyperplane boundaries, which `within_reach` relies on.
        """
        coarse = nearest_centre(matrix, self.coarse)
        return coarse * len(self.fine) + nearest_centre(
            matrix - self.coarse[coarse], self.fine
        )

    def within_reach(
        self, matrix: np.ndarray, radius: float | np.ndarray, stretch: float = 1
    ) -> pa.ListArray:
        """Return each vector's assigned cell and all cells whose boundary is within `radius`.

        For coarse centres other than the nearest, the fine-level radius is scaled by `stretch`.
        """
        radius = np.broadcast_to(radius, len(matrix))
        matches = [np.zeros((2, 0), np.int64)]
        for chunk in pieces(len(matrix), len(self.coarse)):
            nearest, in_range = _find_nearby_boundaries(
                matrix[chunk], self.coarse, self._spacing, radius[chunk]
            )
            rows, coarse = np.nonzero(in_range)
            fine_radius = radius[chunk][rows] * np.where(
                coarse == nearest[rows], 1, stretch
            )
            rows += chunk.start
            matches.append(self._fine_within(matrix, rows, coarse, fine_radius))
        rows, cell_ids = np.hstack(matches)
        offsets = np.searchsorted(rows, np.arange(len(matrix) + 1))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(cell_ids, pa.int32())
        )

    def _fine_within(
        self,
        matrix: np.ndarray,
        rows: np.ndarray,
        coarse: np.ndarray,
        radius: np.ndarray,
    ) -> np.ndarray:
        """Expand (row, coarse centre) pairs into the (row, cell) pairs within `radius`."""
        if len(self.fine) == 1:
            return np.stack([rows, coarse])
        matches = []
        for chunk in pieces(len(rows), len(self.fine) + matrix.shape[1]):
            residuals = matrix[rows[chunk]] - self.coarse[coarse[chunk]]
            _, in_range = _find_nearby_boundaries(
                residuals, self.fine, self._fine_spacing, radius[chunk]
            )
            pairs, fine = np.nonzero(in_range)
            matches.append(
                [rows[chunk][pairs], coarse[chunk][pairs] * len(self.fine) + fine]
            )
        return np.hstack(matches)

    def _nearest_in_beam(
        self, matrix: np.ndarray, k: int, beam_width: int
    ) -> np.ndarray:
        """Find each vector's `k` nearest cells under its `beam_width` nearest coarse centres."""
        coarse_dists = squared_distances(matrix, self.coarse)
        coarse_dists[:, ~self._coarse_in_use] = np.inf
        beam = _top_k_indices(coarse_dists, beam_width)
        cell_dists = (
            self._cross_terms[beam]
            + np.take_along_axis(coarse_dists, beam, 1)[:, :, None]
        )
        cell_dists -= 2 * (matrix @ self.fine.T)[:, None, :]
        beam_indices, fine = np.divmod(
            _top_k_indices(cell_dists.reshape(len(beam), -1), k), len(self.fine)
        )
        return np.take_along_axis(beam, beam_indices, 1) * len(self.fine) + fine

    @cached_property
    def _spacing(self) -> np.ndarray:
        return distances(self.coarse, self.coarse)

    @cached_property
    def _fine_spacing(self) -> np.ndarray:
        return distances(self.fine, self.fine)

    @cached_property
    def _coarse_in_use(self) -> np.ndarray:
        return self.sizes.reshape(len(self.coarse), -1).any(axis=1)

    @cached_property
    def _cross_terms(self) -> np.ndarray:
        """The query-independent terms of the squared distance to each cell."""
        terms = 2 * self.coarse @ self.fine.T + (self.fine**2).sum(axis=1)
        return np.where(self.sizes.reshape(terms.shape) > 0, terms, np.inf)


def _find_nearby_boundaries(
    matrix: np.ndarray,
    centres: np.ndarray,
    centre_dists: np.ndarray,
    radius: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centre and a mask of its boundaries within `radius`."""
    sq_dists = squared_distances(matrix, centres)
    nearest = sq_dists.argmin(axis=1)
    return (
        nearest,
        sq_dists - sq_dists.min(axis=1, keepdims=True)
        <= 2 * radius[:, None] * centre_dists[nearest],
    )


def _top_k_indices(costs: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's `count` lowest costs, lowest first."""
    columns = np.argpartition(costs, max(count - 1, 0), axis=1)[:, :count]
    return np.take_along_axis(
        columns, np.take_along_axis(costs, columns, 1).argsort(axis=1), 1
    )


def cell_count(rows: int, density: float) -> int:
    """Return the number of cells: `density * sqrt(rows)`, or more if cells would exceed a tile."""
    return round(max(density * math.sqrt(rows), rows / _ROWS_PER_CELL, 1))


def fit_cells(
    rows: DataFrame, key: Sequence[str], total_rows: int, count: int
) -> Cells:
    """Fit about `count` cells to the `total_rows` valid vectors in `rows`.

    Centres are initialized from a bounded sample, then refined over all rows in Spark.
    """
    coarse_count = max(min(count, MOST_CENTRES), math.isqrt(count))
    sample_size = min(
        max(coarse_count * _SAMPLE_PER_CENTRE, _MIN_SAMPLE_SIZE), MAX_SAMPLE_SIZE
    )
    sample = to_matrix(
        collect_sample(rows.select(*key, VECTOR), key, sample_size, total_rows)[VECTOR]
    )
    if not len(sample):
        return Cells.around(np.zeros((1, 0)), np.zeros((1, 0)))
    coarse = refine_centres(rows, fit_centres(sample, coarse_count), _REFINEMENT_PASSES)
    if count == coarse_count:
        return Cells.around(coarse, np.zeros_like(coarse[:1]))

    def compute_residuals(matrix: np.ndarray) -> np.ndarray:
        return matrix - coarse[nearest_centre(matrix, coarse)]

    fine = fit_centres(compute_residuals(sample), math.ceil(count / coarse_count))
    return Cells.around(
        coarse, refine_centres(rows, fine, _REFINEMENT_PASSES, compute_residuals)
    )


def assign(items: DataFrame, cells: Cells, greedy: bool = False) -> DataFrame:
    """Set each item's `scope` to its nearest cell, or to its `Cells.homes` cell if `greedy`."""

    @arrow_udf("int")
    @piecewise
    def assign_cell(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        return pa.array(
            cells.homes(matrix) if greedy else cells.nearest(matrix, 1)[:, 0]
        )

    return items.withColumn(SCOPE, assign_cell(VECTOR))


def with_cell_sizes(cells: Cells, assigned: DataFrame) -> Cells:
    """Return a copy of `cells` with `sizes` set to the number of items assigned to each cell."""
    counts = assigned.groupBy(SCOPE).count().toArrow()
    sizes = np.zeros_like(cells.sizes)
    sizes[counts[SCOPE].to_numpy()] = counts["count"].to_numpy()
    return replace(cells, sizes=sizes)


def route(queries: DataFrame, cells: Cells, probes: int, rows: int) -> DataFrame:
    """Set each query's `scopes` to its `probes` nearest cells, plus any needed for `rows` hits."""

    @arrow_udf("array<int>")
    @piecewise
    def select_probe_cells(vectors: pa.Array) -> pa.Array:
        return cells.visits(to_matrix(vectors), probes, rows)

    return queries.withColumn(SCOPES, select_probe_cells(VECTOR))


def sample_trial_queries(
    rows: DataFrame,
    key: Sequence[str],
    total_rows: int,
    count: int = _NUM_TRIAL_QUERIES,
) -> pa.ChunkedArray:
    """Sample query vectors for evaluating the cells, independently of the initialization sample."""
    return collect_sample(rows.select(*key, VECTOR), key, count, total_rows, seed=1)[
        VECTOR
    ]


def probes_for_recall(
    cells: Cells,
    assigned: DataFrame,
    trial_vectors: pa.ChunkedArray,
    ranks: range,
    recall: float,
) -> int:
    """Estimate how many cells a query must probe to reach the target `recall`.

    Ground truth comes from a single-scan exact search of the trial vectors, so the estimate adapts
    to the data: tight clusters need few probes and unclustered data needs many. Only hits at
    `ranks` are counted.
    """
    items = assigned.select(col(SCOPE).alias("cell"), VECTOR)
    queries = pa.table({"trial": np.arange(len(trial_vectors)), VECTOR: trial_vectors})
    matcher = Matcher(["cell"], k=ranks[-1])
    schema = matcher.schema(StructType().add("trial", "long"), items.schema)
    broadcast_queries = items.sparkSession.sparkContext.broadcast(queries)
    ranked = rank_hits(
        search_with_broadcast_queries(
            broadcast_queries, ["trial"], items, matcher, schema
        ),
        ["trial"],
        matcher,
    )
    hits = ranked.filter(col(RANK) >= ranks[0]).select("trial", "cell").toArrow()
    if not hits.num_rows:
        return 1
    matrix = to_matrix(trial_vectors)
    trial_ids = hits["trial"].to_numpy()
    cell_ids = hits["cell"].to_numpy()
    probes_needed = np.full(len(cell_ids), cells.count)
    depth = 0
    while (probes := int(np.quantile(probes_needed, recall, method="higher"))) > depth:
        depth = max(4 * depth, MOST_CENTRES)
        for trial_id, ranked_cells in enumerate(cells.nearest(matrix, depth)):
            hit_indices = np.flatnonzero(trial_ids == trial_id)
            matched, positions = np.nonzero(ranked_cells == cell_ids[hit_indices, None])
            probes_needed[hit_indices[matched]] = positions + 1
    return probes
