"""Matching of a block of queries against a block of items within a single task.

Every search and join uses the same column conventions. Both sides have a `vector`. Items may
have a `scope` and queries an array of `scopes`; a query is then compared only with items in those
scopes. Queries may set their own limit in `max_hits`. All other columns pass through to the result.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import DoubleType, StructField, StructType

from vicinage.functions.distances import (
    ROUNDING_TOLERANCE,
    IndexPairs,
    map_to_first_duplicate,
    nonzero_pairs,
)
from vicinage.functions.matrices import (
    null_mask,
    pieces,
    round_half_away_from_zero,
    runs,
    to_matrix,
)
from vicinage.operators.metrics import EUCLIDEAN, EXCLUDED, Metric

VECTOR = "vector"
SCOPE = "scope"
SCOPES = "scopes"
MAX_HITS = "max_hits"
UNROUNDED = "unrounded"

# Builds a boolean mask of eligible query-item pairs from the non-vector columns.
EligibilityFilter = Callable[[pa.Table, pa.Table], np.ndarray]

_HITS_PER_BATCH = 10_000
# Buffered hits are merged after this many new ones, and flushed if over twice as many remain.
_HITS_WORTH_MERGING = 100_000
# Scoring and ranking a hit takes as much memory as this many estimates.
_CELLS_PER_HIT = 16
# Finding duplicate vectors costs about as much as comparing the items with this many queries.
_MIN_QUERIES_FOR_PRUNING = 128


@dataclass(frozen=True)
class Matcher:
    """Selects the hits for each query, so that a task emits only those pairs.

    Attributes:
        tie_break: item columns that break ties on the rounded value, ascending with nulls last.
        k: hits per query; if neither `k` nor `radius` is set, each query's `max_hits` is used.
        spare: extra hits to return beyond that limit.
        radius: return every item within this rounded distance instead of the top k.
        metric: the distance or similarity metric.
        per: an item column to group by; each group is ranked separately.
        one_per: an item column to deduplicate on, keeping the best item for each value.
        eligible: a per-pair filter, applied before ranking.
        keep_vector: also return the item's vector, for use in follow-up searches.
        bound: a query column of rounded Euclidean distances, beyond which hits may be pruned.
    """

    tie_break: Sequence[str]
    k: int | None = None
    spare: int = 0
    radius: float | None = None
    metric: Metric = EUCLIDEAN
    per: str | None = None
    one_per: str | None = None
    eligible: EligibilityFilter | None = None
    keep_vector: bool = False
    bound: str | None = None

    def __post_init__(self) -> None:
        if self.radius is not None and (
            self.k is not None or self.metric is not EUCLIDEAN
        ):
            raise ValueError("a radius goes with Euclidean distance, and not with k")

    def schema(self, queries: StructType, items: StructType) -> StructType:
        """Return the output schema: query columns, item columns, rounded and unrounded value."""
        passthrough = [queries[name] for name in self._query_columns(queries.names)]
        passthrough += [items[name] for name in self._item_columns(items.names)]
        fields = [StructField(field.name, field.dataType) for field in passthrough]
        metric_fields = [
            StructField(name, DoubleType()) for name in (self.metric.column, UNROUNDED)
        ]
        return StructType(fields + metric_fields)

    def ranking_key(self, query_key: Sequence[str]) -> list[str]:
        """Return the columns to group by when ranking hits."""
        return [*query_key, self.per] if self.per else list(query_key)

    def __call__(self, queries: pa.Table, items: pa.Table) -> Iterator[pa.RecordBatch]:
        if not queries.num_rows or not items.num_rows:
            return
        groups = positions_by_value(items[self.per]).values() if self.per else [None]
        for positions in groups:
            yield from self._match(
                queries, items if positions is None else items.take(positions)
            )

    def merge(
        self, query_key: Sequence[str], hit_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge one query block's hits from many item blocks, keeping only the top hits."""
        if self.radius is not None or self.one_per:
            yield from hit_batches
            return
        buffer, capacity = [], _HITS_WORTH_MERGING
        for hits in hit_batches:
            buffer.append(hits)
            capacity -= len(hits)
            if capacity < 0:
                buffer = [self._best(query_key, pa.concat_batches(buffer))]
                capacity = _HITS_WORTH_MERGING
                if len(buffer[0]) > 2 * capacity:
                    yield from pa.table(buffer.pop()).to_batches(_HITS_PER_BATCH)
        if buffer:
            top_hits = self._best(query_key, pa.concat_batches(buffer))
            yield from pa.table(top_hits).to_batches(_HITS_PER_BATCH)

    def _best(self, query_key: Sequence[str], hits: pa.RecordBatch) -> pa.RecordBatch:
        group_ids = np.zeros(len(hits), np.int64)
        for name in self.ranking_key(query_key):
            if pa.types.is_nested(hits[name].type):
                return hits
            codes = hits[name].dictionary_encode("encode").indices.to_numpy()
            group_ids = np.unique(group_ids * len(hits) + codes, return_inverse=True)[1]
        sort_keys = [
            (
                self.metric.column,
                "descending" if self.metric.descending else "ascending",
            )
        ]
        sort_keys += [(name, "ascending") for name in self.tie_break]
        keyed_hits = hits.append_column("_ranking", pa.array(group_ids))
        order = pc.sort_indices(
            keyed_hits, [("_ranking", "ascending"), *sort_keys]
        ).to_numpy()
        return hits.take(
            order[
                _positions_within_groups(group_ids[order])
                < self._limits(hits).max(initial=0)
            ]
        )

    def _query_columns(self, names: Sequence[str]) -> list[str]:
        return [name for name in names if name not in (VECTOR, SCOPES)]

    def _item_columns(self, names: Sequence[str]) -> list[str]:
        dropped = (SCOPE,) if self.keep_vector else (SCOPE, VECTOR)
        return [name for name in names if name not in dropped]

    def _match(self, queries: pa.Table, items: pa.Table) -> Iterator[pa.RecordBatch]:
        can_prune = self.radius is None and not self.eligible and not self.one_per
        if can_prune and len(queries) >= _MIN_QUERIES_FOR_PRUNING:
            items = self._first_copies(items, self._limits(queries).max(initial=1))
        query_matrix, item_matrix = _to_validated_matrices(
            queries[VECTOR], items[VECTOR]
        )
        item_null_mask = null_mask(items[VECTOR])
        tie_ranks = self._tie_order(items).argsort()
        dedup_groups = (
            list(positions_by_value(items[self.one_per]).values())
            if self.one_per
            else None
        )
        max_hits = (
            0 if self.radius is not None else int(self._limits(queries).max(initial=0))
        )
        for chunk in pieces(
            len(query_matrix),
            len(item_matrix) + _CELLS_PER_HIT * min(max_hits, len(item_matrix)),
        ):
            query_chunk = queries[chunk]
            estimates = self.metric.estimate(query_matrix[chunk], item_matrix)
            estimates[:, item_null_mask] = np.finfo(estimates.dtype).max
            estimates[null_mask(query_chunk[VECTOR])] = EXCLUDED
            if self.eligible:
                estimates[~self.eligible(query_chunk, items)] = EXCLUDED

            rows, columns = self._candidates(
                query_chunk, query_matrix[chunk], estimates, dedup_groups
            )
            values = self.metric.measure(
                query_matrix[chunk], item_matrix, (rows, columns), estimates
            )
            values[item_null_mask[columns]] = np.nan
            if dedup_groups:
                best = self._best_of_owners(
                    dedup_groups,
                    rows,
                    columns,
                    round_half_away_from_zero(values),
                    tie_ranks,
                )
                rows = rows[best]
                columns = columns[best]
                values = values[best]
            selected = self._winners(
                query_chunk, rows, round_half_away_from_zero(values), tie_ranks[columns]
            )
            yield from self._hits(
                query_chunk,
                items,
                (rows[selected], columns[selected]),
                values[selected],
            )

    def _tie_order(self, items: pa.Table) -> np.ndarray:
        return pc.sort_indices(
            items, [(name, "ascending") for name in self.tie_break]
        ).to_numpy()

    def _first_copies(self, items: pa.Table, limit: int) -> pa.Table:
        """Keep the first `limit` items per distinct vector; later duplicates cannot be hits."""
        tie_order = self._tie_order(items).astype(np.int64)
        first_occurrences = map_to_first_duplicate(
            to_matrix(items[VECTOR], widen=False), tie_order
        )
        group_ids = np.where(
            null_mask(items[VECTOR])[tie_order], len(items), first_occurrences
        )
        group_order = group_ids.argsort(stable=True)
        selected = tie_order[
            group_order[_positions_within_groups(group_ids[group_order]) < limit]
        ]
        return items if len(selected) == len(items) else items.take(selected)

    def _limits(self, queries: pa.Table) -> np.ndarray:
        limits = queries[MAX_HITS].to_numpy() if self.k is None else self.k
        return limits + np.full(len(queries), self.spare, np.int64)

    def _candidates(
        self,
        queries: pa.Table,
        query_matrix: np.ndarray,
        estimates: np.ndarray,
        dedup_groups: list | None,
    ) -> IndexPairs:
        """Return the pairs whose estimates do not rule them out as hits."""
        if self.radius is not None:
            return nonzero_pairs(estimates <= (self.radius + ROUNDING_TOLERANCE) ** 2)
        if self.bound:
            squared_bounds = (queries[self.bound].to_numpy() + ROUNDING_TOLERANCE) ** 2
            within_bound = estimates < squared_bounds[:, None]
            if np.count_nonzero(within_bound) <= self._limits(queries).sum():
                return nonzero_pairs(within_bound)
        ranking_estimates = estimates
        if dedup_groups:
            ranking_estimates = np.column_stack(
                [estimates[:, group].min(axis=1) for group in dedup_groups]
            )
        limits = np.clip(self._limits(queries), 1, ranking_estimates.shape[1])
        top_estimates = np.sort(
            np.partition(ranking_estimates, limits.max() - 1)[:, : limits.max()]
        )
        cutoffs = self.metric.cutoff(
            query_matrix, top_estimates[np.arange(len(limits)), limits - 1]
        )
        finite_cutoffs = np.minimum(cutoffs, np.finfo(estimates.dtype).max).astype(
            estimates.dtype
        )
        return nonzero_pairs(estimates <= finite_cutoffs[:, None])

    def _best_of_owners(
        self,
        dedup_groups: list[np.ndarray],
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        tie_ranks: np.ndarray,
    ) -> np.ndarray:
        """Return the index of the best candidate per query and item group, ordered by `rows`."""
        group_ids = np.empty(len(tie_ranks), np.int64)
        group_ids[np.concatenate(dedup_groups)] = np.repeat(
            np.arange(len(dedup_groups)), list(map(len, dedup_groups))
        )
        dedup_keys = rows * len(dedup_groups) + group_ids[columns]
        order = np.lexsort(
            (tie_ranks[columns], -values if self.metric.descending else values)
        )
        return order[np.unique(dedup_keys[order], return_index=True)[1]]

    def _winners(
        self,
        queries: pa.Table,
        rows: np.ndarray,
        values: np.ndarray,
        tie_ranks: np.ndarray,
    ) -> np.ndarray:
        """Select the hits among the candidates. `rows` must be sorted; NaN marks a null vector."""
        if self.radius is not None:
            return values <= self.radius
        order = np.lexsort(
            (tie_ranks, -values if self.metric.descending else values, rows)
        )
        return order[_positions_within_groups(rows) < self._limits(queries)[rows]]

    def _hits(
        self, queries: pa.Table, items: pa.Table, pairs: IndexPairs, values: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        query_table = queries.select(self._query_columns(queries.column_names))
        item_table = items.select(self._item_columns(items.column_names))
        names = [
            *query_table.column_names,
            *item_table.column_names,
            self.metric.column,
            UNROUNDED,
        ]
        for start in range(0, len(values), _HITS_PER_BATCH):
            rows, columns, unrounded = (
                array[start:][:_HITS_PER_BATCH] for array in (*pairs, values)
            )
            metric_arrays = [
                pa.array(array, mask=np.isnan(unrounded))
                for array in (round_half_away_from_zero(unrounded), unrounded)
            ]
            passthrough = [
                *query_table.take(rows).columns,
                *item_table.take(columns).columns,
            ]
            yield from pa.table(passthrough + metric_arrays, names).to_batches()


def meetings(
    queries: pa.Table, blocks: Iterable[pa.Table], in_runs: bool = False
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield the (queries, items) to compare for each scope in each block of items.

    With `in_runs`, each scope's queries are copied and yielded in small chunks.
    """
    if SCOPES not in queries.column_names:
        yield from ((queries, items) for items in blocks)
        return
    scopes, queries = queries[SCOPES].combine_chunks(), queries.drop_columns(SCOPES)
    parent_indices = pc.list_parent_indices(scopes).to_numpy()
    positions_by_scope = positions_by_value(scopes.flatten())
    for items in blocks:
        for scope, item_indices in positions_by_value(items[SCOPE]).items():
            if scope is not None and scope in positions_by_scope:
                query_indices = parent_indices[positions_by_scope[scope]]
                for chunk in runs(len(query_indices)) if in_runs else [slice(None)]:
                    chunk_indices = query_indices[chunk]
                    yield take_rows(queries, chunk_indices), take_rows(
                        items.drop_columns(SCOPE), item_indices
                    )
        # Release this block before reading the next one.
        del items


def take_rows(table: pa.Table, positions: np.ndarray) -> pa.Table:
    """Select rows like `Table.take`, but avoid concatenating chunks if `positions` is sorted."""
    if (np.diff(positions) < 0).any():
        return table.take(positions)
    batches, start = [], 0
    for batch in table.to_batches():
        offsets = (
            positions[slice(*positions.searchsorted([start, start + len(batch)]))]
            - start
        )
        start += len(batch)
        if len(offsets):
            is_contiguous = (np.diff(offsets) == 1).all()
            batches.append(
                batch.slice(offsets[0], len(offsets))
                if is_contiguous
                else batch.take(offsets)
            )
    return pa.Table.from_batches(batches, table.schema)


def positions_by_value(values: pa.Array | pa.ChunkedArray) -> dict[object, np.ndarray]:
    """Map each distinct value in a column to its row positions."""
    indexed = pa.table({"value": values, "position": np.arange(len(values))})
    groups = indexed.group_by("value", use_threads=False).aggregate(
        [("position", "list")]
    )
    return dict(zip(groups["value"].to_pylist(), groups["position_list"].to_numpy()))


def _positions_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its group. `group_ids` must be sorted."""
    sizes = np.bincount(group_ids)
    return np.arange(len(group_ids)) - (sizes.cumsum() - sizes)[group_ids]


def _to_validated_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, checking that vectors are finite and equal in length."""
    matrices = [to_matrix(column, widen=False) for column in columns]
    widths = {
        matrix.shape[1]
        for matrix, column in zip(matrices, columns)
        if column.null_count < len(column)
    }
    if len(widths) > 1:
        raise ValueError(f"vectors differ in length: {min(widths)} and {max(widths)}")
    if not all(np.isfinite(matrix).all() for matrix in matrices):
        raise ValueError("a vector holds a null or non-finite element; see keep_usable")
    width = max(widths, default=0)
    return [
        matrix if matrix.size else np.zeros((len(matrix), width)) for matrix in matrices
    ]
