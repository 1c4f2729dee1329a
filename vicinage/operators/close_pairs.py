"""Distance self-join: find all pairs of rows within a radius without a cross join.

Every row is assigned to a home cell. If two close rows have different home cells, the boundary
between those cells lies between them, so one row is at most half the radius from it. Each row
therefore only needs to probe its home cell and the cells whose boundary is within that distance.

In each cell, `visitors` are the rows that probe it and `residents` are the rows assigned to it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    arrow_udf,
    col,
    count_if,
    struct,
    when,
)

from vicinage.functions.distances import (
    ROUNDING_TOLERANCE,
    find_pairs_within_radius,
    squared_distances,
)
from vicinage.functions.matrices import (
    pieces,
    piecewise,
    runs,
    squared_norms,
    to_matrix,
)
from vicinage.operators.aggregates import sum_batches
from vicinage.operators.cells import Cells, cell_count, sample_trial_queries, fit_cells
from vicinage.operators.components import UnionFind
from vicinage.operators.matching import SCOPE, SCOPES, VECTOR, Matcher, meetings
from vicinage.operators.neighbours import JOIN_CELL_DENSITY
from vicinage.operators.selection import adaptive_join
from vicinage.operators.tiles import tiled_join
from vicinage.runtime import Materialized, materialize

# In high dimensions the segment between two rows is rarely perpendicular to a cell boundary, so
# the nearer row is usually much closer to the boundary than half the radius. Approximate joins
# try these fractions of that probe distance.
_REACH_FRACTIONS = (0.1, 0.2, 0.3, 0.4, 0.6, 0.8)
_NUM_TRIAL_QUERIES = 1024
# Extra misses counted against each fraction, so that a small sample cannot meet the recall target.
_MISS_COUNT_MARGIN = 3


def close_pairs(
    rows: DataFrame, key: str, radius: float, exact: bool = True, recall: float = 0.985
) -> DataFrame:
    """Return one row per pair of distinct rows whose rounded distance `dst` is at most `radius`.

    The row with the smaller key is in the struct `a` and the other in `b`. If `exact` is false,
    rows probe only enough cells to reach the target `recall`, as measured on a sample. Pairs of
    identical vectors are never missed.
    """
    assigned_df = _place(rows, key, radius, None if exact else recall).rows
    payload = struct(*(name for name in rows.columns if name != VECTOR))
    visitors = assigned_df.select(
        key, payload.alias("visitor"), col(SCOPE).alias("home"), SCOPES, VECTOR
    )
    residents = assigned_df.select(
        col(key).alias("resident_key"),
        payload.alias("resident"),
        col(SCOPES).alias("resident_visits"),
        SCOPE,
        VECTOR,
    )
    matcher = Matcher(["resident_key"], radius=radius)
    schema = matcher.schema(visitors.schema, residents.schema)
    match_fn = partial(_match_in_chunks, matcher)
    pairing_fn = partial(meetings, in_runs=True)
    matches_df = tiled_join(
        visitors,
        [key],
        residents,
        matcher.tie_break,
        match_fn,
        schema,
        None,
        iter,
        pairing_fn,
    )

    visitor_first = col(key) < col("resident_key")
    is_one_way_match = ~array_contains("resident_visits", col("home"))
    return matches_df.filter(visitor_first | is_one_way_match).select(
        when(visitor_first, col("visitor")).otherwise(col("resident")).alias("a"),
        when(visitor_first, col("resident")).otherwise(col("visitor")).alias("b"),
        "dst",
    )


def close_links(rows: DataFrame, key: str, radius: float) -> DataFrame:
    """Return sparse (`node`, `parent`) edges with the same connectivity as all close pairs.

    The edge count is linear in the size of a duplicate group: each tile returns a spanning
    forest, and rows within half the radius of the same centre are linked without being compared.
    """
    assignments = _place(
        rows.select(col(key).alias("node"), VECTOR), "node", radius, recall=None
    )
    assigned_df = assignments.rows
    in_core = col("in_core")
    other_cells = array_remove(SCOPES, col(SCOPE))
    visitors = assigned_df.select(
        "node", VECTOR, when(in_core, other_cells).otherwise(col(SCOPES)).alias(SCOPES)
    )
    residents = assigned_df.select("node", VECTOR, SCOPE)
    schema = assigned_df.select("node", col("node").alias("parent")).schema
    edges_df = tiled_join(
        visitors,
        ["node"],
        residents,
        ["node"],
        partial(_spanning_forest_edges, radius),
        schema,
    )
    if not assignments.metrics["core_rows"]:
        return edges_df
    core_df = assigned_df.filter(in_core).select("node", SCOPE)
    roots_df = core_df.groupBy(SCOPE).agg(F.min("node").alias("parent"))
    return edges_df.unionByName(adaptive_join(core_df, roots_df, SCOPE).drop(SCOPE))


def _match_in_chunks(
    matcher: Matcher, visitors: pa.Table, residents: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Match a large cell in small chunks, which is safe because radius matches are independent."""
    for visitor_chunk, resident_chunk in product(
        runs(len(visitors)), runs(len(residents))
    ):
        yield from matcher(visitors[visitor_chunk], residents[resident_chunk])


def _spanning_forest_edges(
    radius: float, visitors: pa.Table, residents: pa.Table
) -> Iterator[pa.RecordBatch]:
    forest = UnionFind(
        pa.chunked_array([*visitors["node"].chunks, *residents["node"].chunks])
    )
    for visitor_chunk, resident_chunk in product(
        runs(len(visitors)), runs(len(residents))
    ):
        visitor_matrix = to_matrix(visitors[VECTOR][visitor_chunk], widen=False)
        resident_matrix = to_matrix(residents[VECTOR][resident_chunk], widen=False)
        rows, columns = find_pairs_within_radius(
            visitor_matrix, resident_matrix, radius
        )
        forest.link(
            rows + visitor_chunk.start, columns + resident_chunk.start + len(visitors)
        )
    yield forest.links()


def _place(
    rows: DataFrame, key: str, radius: float, recall: float | None
) -> Materialized:
    """Materialize the rows with their home cell (`scope`), probed cells (`scopes`) and `in_core`."""
    row_count = rows.count()
    fitted = fit_cells(rows, [key], row_count, cell_count(row_count, JOIN_CELL_DENSITY))
    cells = Cells.around(
        _drop_close_centres(fitted.coarse, radius),
        _drop_close_centres(fitted.fine, radius),
    )
    reach_fraction = 1.0
    if recall and row_count:
        queries = to_matrix(
            sample_trial_queries(rows, [key], row_count, _NUM_TRIAL_QUERIES),
            widen=False,
        )
        reach_fraction = _reach_fraction_for_recall(
            rows, cells, queries, radius, recall
        )

    @arrow_udf(f"{SCOPE} int, {SCOPES} array<int>, in_core boolean")
    @piecewise
    def assign_cells(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        home_cells = cells.homes(matrix)
        probed_cells = _cells_to_probe(cells, matrix, radius * reach_fraction)
        in_core = squared_norms(matrix - cells.centres(home_cells)) <= (radius / 2) ** 2
        return pa.StructArray.from_arrays(
            [home_cells, probed_cells, in_core], [SCOPE, SCOPES, "in_core"]
        )

    assigned_df = rows.withColumn("_place", assign_cells(VECTOR)).select(
        *rows.columns, "_place.*"
    )
    return materialize(assigned_df, core_rows=count_if("in_core"))


def _cells_to_probe(cells: Cells, matrix: np.ndarray, radius: float) -> pa.ListArray:
    """Return the cells that each row must probe.

    Outside its home cell a row searches the full radius, as the other row may not probe back.
    """
    return cells.within_reach(matrix, radius / 2 + ROUNDING_TOLERANCE, stretch=2)


def _reach_fraction_for_recall(
    rows: DataFrame, cells: Cells, queries: np.ndarray, radius: float, recall: float
) -> float:
    """Return the smallest probe distance fraction that achieves `recall` on the trial queries."""

    def probes_cell(
        matrix: np.ndarray,
        row_indices: np.ndarray,
        cell_ids: np.ndarray,
        fraction: float,
    ) -> np.ndarray:
        probes = _cells_to_probe(cells, matrix, radius * fraction)
        probe_keys = (
            pc.list_parent_indices(probes).to_numpy() << 32 | probes.values.to_numpy()
        )
        return np.isin(row_indices << 32 | cell_ids, probe_keys)

    def count_matches(batch: pa.RecordBatch) -> np.ndarray:
        candidates = to_matrix(batch[VECTOR], widen=False)
        counts = np.zeros(len(_REACH_FRACTIONS) + 1)
        for chunk in pieces(len(candidates), len(queries)):
            pairs = find_pairs_within_radius(queries, candidates[chunk], radius)
            (query_indices, left), (match_indices, right) = (
                np.unique(side, return_inverse=True) for side in pairs
            )
            left_matrix, right_matrix = queries[query_indices].astype(
                float
            ), candidates[chunk][match_indices].astype(float)
            left_cells, right_cells = (
                cells.homes(left_matrix)[left],
                cells.homes(right_matrix)[right],
            )
            found = [
                probes_cell(left_matrix, left, right_cells, f)
                | probes_cell(right_matrix, right, left_cells, f)
                for f in _REACH_FRACTIONS
            ]
            counts += [*np.sum(found, axis=1), len(left)]
        return counts

    counts = sum_batches(
        rows.select(VECTOR), count_matches, (len(_REACH_FRACTIONS) + 1,)
    )
    # Exclude each trial query's self-match.
    *found_counts, total_pairs = counts - len(queries)
    required = recall * total_pairs + _MISS_COUNT_MARGIN
    return next(
        (
            fraction
            for fraction, found in zip(_REACH_FRACTIONS, found_counts)
            if found >= required
        ),
        1.0,
    )


def _drop_close_centres(centres: np.ndarray, min_distance: float) -> np.ndarray:
    """Drop centres within `min_distance` of an earlier retained centre.

    Otherwise all rows in those cells would probe each other's cells.
    """
    too_close = squared_distances(centres, centres) < min_distance**2
    retained_indices: list[int] = []
    for i in range(len(centres)):
        if not too_close[i, retained_indices].any():
            retained_indices.append(i)
    return centres[retained_indices]
