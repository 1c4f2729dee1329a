"""An inverted-file (IVF) index: vectors are clustered by cell so a query scans only a few cells."""

import json
import logging
import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, floor, lit, struct

from vicinage.functions.matrices import to_matrix
from vicinage.operators.cells import (
    Cells,
    assign,
    cell_count,
    with_cell_sizes,
    sample_trial_queries,
    fit_cells,
    probes_for_recall,
    route,
)
from vicinage.operators.matching import (
    SCOPE,
    SCOPES,
    VECTOR,
    EligibilityFilter,
    Matcher,
)
from vicinage.operators.ranking import RANK
from vicinage.operators.search import QuerySet
from vicinage.operators.selection import collect_sample, pending_rows, union_all
from vicinage.runtime import checkpoint, run_concurrently, with_join_hint, materialize
from vicinage.sources.models import load_arrays, save_arrays

_log = logging.getLogger(__name__)

CELL_DENSITY = 2

_PART, _SHARD = "part", "shard"
_ROWS_PER_SHARD = 1_000_000
# Real queries are further from the entries than entries are from each other, so the probe count
# tuned on entries is scaled up, as long as it remains a small fraction of all cells.
_HEADROOM_FACTOR = 4
_SMALL_FRACTION = 0.2
_MIN_PROBES = 8
_TUNING_TOP_K = 10
_TARGET_RECALL = 0.99
_ATTRIBUTE_SAMPLE_SIZE = 4096
# A filtered search with too few hits is retried with its probe count multiplied by this factor.
_EXPANSION_FACTOR = 8


@dataclass(frozen=True)
class _IndexVersion:
    """Metadata for one index snapshot. `parts` and `deletions` list the writes it includes."""

    key: str
    schema: str
    cells_per_shard: int
    number: int = 0
    name: str = ""
    probes: int = _MIN_PROBES
    parts: Sequence[str] = ()
    deletions: Sequence[str] = ()
    deleted_bytes: int = 0


@dataclass
class CellIndex:
    """An index stored as `entries`, `deleted` keys, and a versioned `model` and attribute `sample`.

    Entries are partitioned into shards of neighbouring cells and sorted by cell, which enables
    partition pruning and Parquet row group skipping. Changes only add files and are committed by
    appending a single line to the `versions` log. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    cells: Cells
    _version: _IndexVersion

    @classmethod
    def build(
        cls, items_df: DataFrame, key: str, folder: str, recall: float = _TARGET_RECALL
    ) -> Self:
        """Index valid vectors with unique keys in a new directory; other columns are attributes.

        The probe count is tuned to reach the target `recall`, using sampled entries as queries.
        """
        num_rows = items_df.count()
        cells = fit_cells(items_df, [key], num_rows, cell_count(num_rows, CELL_DENSITY))
        assigned_df = assign(items_df, cells)
        cells_per_shard = math.ceil(cells.count * _ROWS_PER_SHARD / max(num_rows, 1))
        initial_version = _IndexVersion(
            key, assigned_df.schema.toDDL(), cells_per_shard
        )
        index = cls(items_df.sparkSession, folder, cells, initial_version)
        index._publish(index._with_entries(assigned_df), recall)
        return index

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        log_df = spark.read.text(f"{folder}/versions")
        latest = log_df.agg(
            expr("max_by(value, int(get_json_object(value, '$.number')))")
        ).first()
        version = _IndexVersion(**json.loads(latest[0]))
        cells = Cells(**load_arrays(spark, f"{folder}/model/{version.name}"))
        return cls(spark, folder, cells, version)

    @property
    def key(self) -> str:
        return self._version.key

    @property
    def probes(self) -> int:
        return self._version.probes

    def entries(self) -> DataFrame:
        return self._entries(self._version).drop(_PART)

    def add(self, items_df: DataFrame, recall: float = _TARGET_RECALL) -> None:
        """Append the items whose keys are not indexed yet. Existing files are not modified."""
        new_items = materialize(pending_rows(items_df, self.entries(), self.key))
        if new_items.count:
            all_cells = Cells.around(self.cells.coarse, self.cells.fine)
            self._publish(self._with_entries(assign(new_items.rows, all_cells)), recall)

    def delete(self, keys_df: DataFrame, recall: float = _TARGET_RECALL) -> None:
        """Soft-delete entries by key. Unknown keys are ignored; deleted keys can be re-added."""
        version, name = self._version, uuid.uuid4().hex
        existing_df = self._entries(version).select(self.key, _PART)
        tombstones = materialize(existing_df.join(keys_df, self.key, "left_semi"))
        if tombstones.count:
            tombstones.rows.write.parquet(f"{self.folder}/deleted/{name}")
            size = version.deleted_bytes + sum(tombstones.column_bytes.values())
            new_version = replace(
                version, deletions=[*version.deletions, name], deleted_bytes=size
            )
            self._publish(new_version, recall)

    def compact(self, recall: float = _TARGET_RECALL) -> None:
        """Rewrite live entries as one part, so searches read fewer files and skip the anti join.

        Old files are retained for readers of earlier versions.
        """
        version = self._version
        if len(version.parts) > 1 or version.deletions:
            new_parts = self._with_entries(self.entries().drop(_SHARD)).parts[-1:]
            self._publish(
                replace(version, parts=new_parts, deletions=(), deleted_bytes=0), recall
            )

    def search(self, queries_df: DataFrame, key: str, k: int) -> DataFrame:
        """Return each query's approximate top `k` (all if fewer), ranked by exact distance."""
        routed_df = route(queries_df, self.cells, self._probes_for(k), k)
        return self._find(routed_df, key, Matcher([self.key], k=k))

    def search_where(
        self, queries_df: DataFrame, key: str, k: int, predicate: EligibilityFilter
    ) -> DataFrame:
        """Like `search`, but restricted to the entries that satisfy `predicate` for each query.

        More selective filters probe more cells. Queries with too few hits are retried with more
        probes, so fewer than `k` hits are returned only if fewer than `k` entries match the filter.
        """
        matcher = Matcher([self.key], k=k, eligible=predicate)
        probes, result_dfs = self._probes_for(k), []
        while True:
            routed_df = checkpoint(
                self._route_filtered(queries_df, probes, k, predicate)
            )
            hits_df = checkpoint(self._find(routed_df, key, matcher))
            retryable_df = routed_df.filter(F.size(SCOPES) < self.cells.count).drop(
                SCOPES
            )
            to_retry = materialize(
                pending_rows(retryable_df, hits_df.filter(col(RANK) == k), key)
            )
            if not to_retry.count:
                return union_all([*result_dfs, hits_df])
            result_dfs.append(pending_rows(hits_df, to_retry.for_join(), key))
            queries_df = to_retry.rows
            probes = probes * _EXPANSION_FACTOR

    def _find(self, routed_df: DataFrame, key: str, matcher: Matcher) -> DataFrame:
        query_set = QuerySet(routed_df, [key])
        entries_df = self.entries()
        if (probed_cells := query_set.scopes) is not None:
            shards = sorted(
                {cell // self._version.cells_per_shard for cell in probed_cells}
            )
            entries_df = entries_df.filter(col(_SHARD).isin(shards))
        return query_set.find(entries_df.drop(_SHARD), matcher)

    def _route_filtered(
        self, queries_df: DataFrame, probes: int, k: int, predicate: EligibilityFilter
    ) -> DataFrame:
        cells = self.cells
        sample = self.spark.read.parquet(
            f"{self.folder}/sample/{self._version.name}"
        ).toArrow()

        @arrow_udf("array<int>")
        def select_probe_cells(rows: pa.Array) -> pa.Array:
            query_table = pa.Table.from_struct_array(rows)
            match_counts = predicate(query_table, sample).sum(axis=1)
            scaled_probes = (
                probes * max(sample.num_rows, 1) / np.maximum(match_counts, 0.5)
            )
            probe_counts = np.minimum(np.ceil(scaled_probes), cells.count).astype(int)
            return cells.visits(to_matrix(query_table[VECTOR]), probe_counts, k)

        return queries_df.withColumn(
            SCOPES, select_probe_cells(struct(*queries_df.columns))
        )

    def _probes_for(self, k: int) -> int:
        return math.ceil(self.probes * max(1, k / _TUNING_TOP_K))

    def _entries(self, version: _IndexVersion) -> DataFrame:
        root = f"{self.folder}/entries"
        schema = f"{version.schema}, {_PART} string, {_SHARD} long"
        part_paths = (f"{root}/{_PART}={name}" for name in version.parts)
        entries_df = (
            self.spark.read.schema(schema).option("basePath", root).parquet(*part_paths)
        )
        if not version.deletions:
            return entries_df
        reader = self.spark.read.schema(entries_df.select(version.key, _PART).schema)
        deleted_df = reader.parquet(
            *(f"{self.folder}/deleted/{name}" for name in version.deletions)
        )
        return entries_df.join(
            with_join_hint(deleted_df, version.deleted_bytes),
            deleted_df.columns,
            "left_anti",
        )

    def _with_entries(self, assigned_df: DataFrame) -> _IndexVersion:
        """Write entries as a new part and return an uncommitted version that includes it."""
        version = self._version
        name = f"p{uuid.uuid4().hex}"
        sharded_df = assigned_df.withColumn(
            _SHARD, floor(col(SCOPE) / version.cells_per_shard)
        )
        clustered_df = sharded_df.hint("rebalance", SCOPE).sortWithinPartitions(
            _SHARD, SCOPE
        )
        clustered_df.write.partitionBy(_SHARD).parquet(
            f"{self.folder}/entries/{_PART}={name}"
        )
        return replace(version, parts=[*version.parts, name])

    def _publish(self, version: _IndexVersion, recall: float) -> None:
        """Recompute cell sizes, tune the probe count and commit `version` as the current one."""
        entries_df = self._entries(version).drop(_PART, _SHARD)
        name = uuid.uuid4().hex
        cells = with_cell_sizes(self.cells, entries_df)
        num_rows = int(cells.sizes.sum())

        def tune_probes() -> int:
            trial_queries = sample_trial_queries(entries_df, [self.key], num_rows)
            ranks = range(2, _TUNING_TOP_K + 2)
            probes = probes_for_recall(cells, entries_df, trial_queries, ranks, recall)
            scaled_probes = min(
                probes * _HEADROOM_FACTOR, int(cells.count * _SMALL_FRACTION)
            )
            return max(probes, scaled_probes, _MIN_PROBES)

        def save_sample() -> None:
            sample = collect_sample(
                entries_df.drop(VECTOR, SCOPE),
                [self.key],
                _ATTRIBUTE_SAMPLE_SIZE,
                num_rows,
            )
            sample_df = self.spark.createDataFrame(sample).coalesce(1)
            sample_df.write.parquet(f"{self.folder}/sample/{name}")

        def save_model() -> None:
            model = {"coarse": cells.coarse, "fine": cells.fine, "sizes": cells.sizes}
            save_arrays(self.spark, f"{self.folder}/model/{name}", model)

        probes, *_ = run_concurrently(
            self.spark, [tune_probes, save_sample, save_model]
        )
        mode = "append" if version.number else "errorifexists"
        version = replace(version, number=version.number + 1, name=name, probes=probes)
        commit_df = self.spark.range(1, numPartitions=1).select(
            lit(json.dumps(asdict(version)))
        )
        commit_df.write.mode(mode).text(f"{self.folder}/versions")
        self.cells, self._version = cells, version
        _log.info("a search visits %d of %d cells", probes, cells.count)
