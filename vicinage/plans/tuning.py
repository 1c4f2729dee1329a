"""Measure approximate search recall against the fraction of a collection scanned."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, explode, inline, lit

from vicinage.functions.matrices import masked_rows_to_lists, pieces, to_matrix
from vicinage.indexes.cell_index import CELL_DENSITY
from vicinage.operators.cells import (
    Cells,
    assign,
    cell_count,
    with_cell_sizes,
    fit_cells,
)
from vicinage.operators.matching import SCOPES, VECTOR, Matcher
from vicinage.operators.ranking import RANK
from vicinage.operators.search import QuerySet
from vicinage.plans.searches import SEARCH_ID, queries_from_vectors
from vicinage.runtime import checkpoint
from vicinage.store import Snapshot


@dataclass(frozen=True)
class RecallCurve:
    """Exact `hits` with a `found` flag for each budget, and one `summary` row per budget."""

    hits: DataFrame
    summary: DataFrame


def compute_recall_curve(
    searches: DataFrame,
    collection: Snapshot,
    budgets: Sequence[int] = (5, 10, 25, 50, 100),
    k: int = 10,
) -> RecallCurve:
    """Compute the recall of cell-based search against the exact top `k` at each budget.

    A budget is the maximum percentage of the vectors that a search may scan.
    """
    key, items = collection.key, collection.usable()
    item_count = items.count()
    cells = fit_cells(items, [key], item_count, cell_count(item_count, CELL_DENSITY))
    assigned = checkpoint(assign(items, cells))
    cells = with_cell_sizes(cells, assigned)

    queries = queries_from_vectors(searches, [collection])
    matcher = Matcher([key], k=k)
    query_keys = [SEARCH_ID, "budget_pct"]
    routed_queries = QuerySet(
        _route_by_budget(queries.rows, cells, sorted(budgets)), query_keys
    )
    approx_hits = routed_queries.find(assigned, matcher).select(
        *query_keys, key, lit(True).alias("found")
    )
    exact_hits = queries.find(items, matcher).withColumn(
        "budget_pct", explode(lit(list(budgets)))
    )
    flagged_hits = exact_hits.join(approx_hits, [*query_keys, key], "left").fillna(
        {"found": False}
    )
    hits = checkpoint(
        flagged_hits.select("budget_pct", SEARCH_ID, RANK, key, "dst", "found")
    )

    recall = hits.groupBy("budget_pct").agg(
        avg(col("found").cast("int")).alias("recall")
    )
    scan_stats = routed_queries.rows.groupBy("budget_pct").agg(
        avg("compared").alias("mean_compared"), F.max("compared").alias("most_compared")
    )
    return RecallCurve(hits, recall.join(scan_stats, "budget_pct"))


def _route_by_budget(
    queries: DataFrame, cells: Cells, budgets: Sequence[int]
) -> DataFrame:
    """Return one row per query and budget, with the cells to probe and `compared` vector count.

    Each budget keeps the previous budget's cells and adds the nearest cells that still fit.
    """
    scan_limits = [math.ceil(cells.sizes.sum() * budget / 100) for budget in budgets]
    plan_schema = f"struct<budget_pct: int, compared: bigint, {SCOPES}: array<int>>"
    field_names = [f"at_{budget}" for budget in budgets]

    def plan_chunk(vectors: pa.Array) -> pa.Array:
        cell_order = cells.nearest(to_matrix(vectors), cells.count)
        sizes = cells.sizes[cell_order]
        selected = np.zeros(cell_order.shape, bool)
        plans = []
        for budget, scan_limit in zip(budgets, scan_limits):
            remaining = scan_limit - (sizes * selected).sum(axis=1, keepdims=True)
            eligible = ~selected & (sizes <= remaining)
            selected = selected | (
                eligible & ((sizes * eligible).cumsum(axis=1) <= remaining)
            )
            budget_pct = np.full(len(cell_order), budget, np.int32)
            plan = [
                budget_pct,
                (sizes * selected).sum(axis=1),
                masked_rows_to_lists(cell_order, selected),
            ]
            plans.append(
                pa.StructArray.from_arrays(plan, ["budget_pct", "compared", SCOPES])
            )
        return pa.StructArray.from_arrays(plans, field_names)

    @arrow_udf(", ".join(f"{name} {plan_schema}" for name in field_names))
    def plan_probes(vectors: pa.Array) -> pa.Array:
        chunks = pieces(len(vectors), cells.count)
        return pa.concat_arrays([plan_chunk(vectors[chunk]) for chunk in chunks])

    planned = queries.withColumn("_plans", plan_probes(VECTOR))
    return planned.select(*queries.columns, inline(array("_plans.*")))
