"""Exact nearest-neighbour search. See `vicinage.operators.matching` for the column names."""

from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import chain, starmap

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last
from pyspark.sql.types import StructType

from vicinage.functions.matrices import runs
from vicinage.operators.matching import MAX_HITS, SCOPE, SCOPES, Matcher, meetings
from vicinage.operators.ranking import RANK, rank_all, top_k
from vicinage.operators.selection import union_all
from vicinage.operators.tiles import tiled_join
from vicinage.runtime import materialize

# A longer list of scopes would slow down planning more than it speeds up the scan.
_MAX_LISTED_SCOPES = 10_000
# Matching copies the items several times, so a scan processes at most this many at once.
_ITEMS_PER_BATCH = 4096


class QuerySet:
    """Query vectors, materialized once for reuse across any number of item collections.

    If the queries fit in a few broadcasts, the items are scanned once per broadcast without a
    shuffle. Otherwise the search falls back to a tiled join.
    """

    def __init__(self, queries: DataFrame, key: Sequence[str]) -> None:
        """`key` lists the columns that uniquely identify a query."""
        metrics = {"most_hits": F.max(MAX_HITS)} if MAX_HITS in queries.columns else {}
        materialized = materialize(queries, **metrics)
        self.key = key
        self.rows = materialized.rows
        self.count = materialized.count
        self.most_hits = materialized.metrics.get("most_hits") or 0
        self._blocks = materialized.broadcast_blocks()

    @cached_property
    def scopes(self) -> list | None:
        """The distinct query scopes, if there are few enough to use as a scan filter."""
        if (
            SCOPES not in self.rows.columns
            or self._blocks is None
            or len(self._blocks) > 1
        ):
            return None
        distinct = pc.unique(pc.list_flatten(self._blocks[0].value[SCOPES]))
        return distinct.to_pylist() if len(distinct) <= _MAX_LISTED_SCOPES else None

    def find(self, items: DataFrame, matcher: Matcher) -> DataFrame:
        """Return each query's hits among `items`, with a 1-based `rank`."""
        schema = matcher.schema(self.rows.schema, items.schema)
        if self.scopes is not None:
            items = items.filter(col(SCOPE).isin(self.scopes))
        if self._blocks is None:
            merge = partial(matcher.merge, self.key)
            candidates_df = tiled_join(
                self.rows,
                self.key,
                items,
                matcher.tie_break,
                matcher,
                schema,
                merge=merge,
            )
        else:
            candidates_df = union_all(
                search_with_broadcast_queries(block, self.key, items, matcher, schema)
                for block in self._blocks
            )
        return rank_hits(candidates_df, self.key, matcher, self.most_hits)


def search_with_broadcast_queries(
    broadcast_queries: Broadcast,
    key: Sequence[str],
    items: DataFrame,
    matcher: Matcher,
    schema: StructType,
) -> DataFrame:
    """Return the top candidates for the broadcast queries from each partition of `items`."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[chunk]
            for batch in batches
            for chunk in runs(len(batch), _ITEMS_PER_BATCH)
        )
        block_pairs = meetings(broadcast_queries.value, map(pa.table, blocks))
        return matcher.merge(key, chain.from_iterable(starmap(matcher, block_pairs)))

    return items.mapInArrow(match_partition, schema)


def search_with_broadcast_items(
    queries: DataFrame, broadcast_items: Broadcast, matcher: Matcher, schema: StructType
) -> DataFrame:
    """Match each partition of `queries` against a broadcast table of items, without a shuffle."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from matcher(pa.table(batch), broadcast_items.value)

    return queries.mapInArrow(match_partition, schema)


def rank_hits(
    candidates_df: DataFrame, key: Sequence[str], matcher: Matcher, max_hits: int = 0
) -> DataFrame:
    """Merge the candidates from all tasks into one ranking per query."""
    group_cols = matcher.ranking_key(key)
    direction = desc_nulls_last if matcher.metric.descending else asc_nulls_last
    order_by = [
        direction(matcher.metric.column),
        *map(asc_nulls_last, matcher.tie_break),
    ]
    if matcher.one_per:
        candidates_df = top_k(
            candidates_df, [*group_cols, matcher.one_per], order_by, 1
        ).drop(RANK)
    if matcher.radius is not None:
        return rank_all(candidates_df, group_cols, order_by)
    if matcher.k is not None:
        return top_k(candidates_df, group_cols, order_by, matcher.k + matcher.spare)
    ranked_df = top_k(candidates_df, group_cols, order_by, max_hits + matcher.spare)
    return ranked_df.filter(col(RANK) - matcher.spare <= col(MAX_HITS))
