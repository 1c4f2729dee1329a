"""A merge-on-read catalog table with atomic writes.

Plain Parquet tables support neither transactions nor MERGE, so each write goes to its own
partition of `<name>__commits` and is then published in the view `<name>`, which exposes the current
rows to plain SQL. Failed writes are never visible, files are immutable, and a previously read
DataFrame stays valid until its partitions are dropped. Concurrent writers are not supported.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from vicinage.runtime import BROADCAST_BYTES, Setting, bytes_in

COMMIT = "commit_no"
COMMITS_SUFFIX = "__commits"

# Compact automatically after this many upserts and deletes to keep reads cheap.
COMPACT_AFTER = Setting("spark.vicinage.compactAfter", 64)

_STATE_PROPERTY = "vicinage.state"

# Commit numbers as inclusive [first, last] ranges, to encode consecutive commits compactly.
_CommitRanges = list[list[int]]


@dataclass(frozen=True)
class TableState:
    """Table metadata, persisted as a property of the view.

    Attributes:
        key: the columns that upserts and deletes match on.
        notes: small metadata values that writers commit together with their rows.
        last_commit: the latest allocated commit number, whether or not its write completed.
        shown: the commits whose rows are visible to readers.
        overriding: the commits whose keys supersede rows in earlier commits.
        overriding_bytes: the measured size of those keys.
        writer: the ID of the Spark application that wrote last.
        writer_since: the first commit in that application's uninterrupted sequence of writes.
    """

    key: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    last_commit: int = 0
    shown: _CommitRanges = field(default_factory=list)
    overriding: _CommitRanges = field(default_factory=list)
    overriding_bytes: int = 0
    writer: str = ""
    writer_since: int = 0


@dataclass(frozen=True)
class KeyedTable:
    """A table whose append, upsert and delete costs scale with rows changed, not table size."""

    spark: SparkSession
    name: str

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        name: str,
        schema: str,
        key: Sequence[str],
        **notes: Any,
    ) -> Self:
        """Return the table, creating it if it does not exist."""
        table = cls(spark, name)
        state = TableState(list(key), notes)
        if not spark.catalog.tableExists(name):
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table._commits} ({schema}, {COMMIT} int) "
                f"USING parquet PARTITIONED BY ({COMMIT})"
            )
            spark.sql(
                f"CREATE VIEW IF NOT EXISTS {name} TBLPROPERTIES ('{_STATE_PROPERTY}' = :state) "
                f"AS {table._query(state)}",
                args={"state": json.dumps(asdict(state))},
            )
        return table

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._commits}")
        self.spark.sql(f"DROP VIEW {self.name}")

    def state(self) -> TableState:
        """Load the current state, which is empty for a table not created by this class."""
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        return TableState(**json.loads(properties.get(_STATE_PROPERTY, "{}")))

    def read(self, state: TableState | None = None, after: int = 0) -> DataFrame:
        """Read the rows as of `state` (default: current), excluding commits through `after`."""
        state = state or self.state()
        if not state.key:
            return self.spark.table(self.name)
        return self.spark.sql(self._query(state, after))

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows without checking for key conflicts."""
        self._publish(_mark_last_commit_visible(self._write(rows, notes)))

    def upsert(self, rows: DataFrame, **notes: Any) -> None:
        """Insert rows, replacing all existing rows with the same keys."""
        self._publish(
            _mark_last_commit_visible(self._write(rows, notes, overrides=True))
        )

    def delete(self, keys: DataFrame) -> None:
        """Delete rows by writing tombstones for their keys. Key matching is null-safe."""
        empty_df = self.spark.table(self._commits).drop(COMMIT).limit(0)
        tombstones = empty_df.unionByName(keys, allowMissingColumns=True)
        self._publish(self._write(tombstones, {}, overrides=True))

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table with `rows`."""
        state = self._write(rows, notes)
        self._publish(
            _mark_last_commit_visible(
                replace(state, shown=[], overriding=[], overriding_bytes=0)
            )
        )

    def compact(self) -> None:
        """Rewrite the current rows into well-sized files so that reads need no anti join."""
        self.replace(self.read().hint("rebalance"))

    def add_columns(self, column_types: Mapping[str, str], **notes: Any) -> None:
        """Add any missing columns, given a mapping of column names to SQL types."""
        for column, data_type in column_types.items():
            if column not in self.spark.table(self._commits).columns:
                self.spark.sql(
                    f"ALTER TABLE {self._commits} ADD COLUMN `{column}` {data_type}"
                )
        state = self.state()
        self._publish(replace(state, notes=state.notes | notes))

    def free_retired(self) -> None:
        """Drop retired partitions written by the current application. Older ones are retained."""
        state = self.state()
        if state.writer == self.spark.sparkContext.applicationId:
            for commit_no in self.retired_commits():
                if commit_no >= state.writer_since:
                    partition = f"PARTITION ({COMMIT} = {commit_no})"
                    self.spark.sql(f"ALTER TABLE {self._commits} DROP {partition}")

    def retired_commits(self) -> list[int]:
        """List the commit partitions that no new reader needs, which an administrator may drop."""
        state = self.state()
        live_ranges = [*state.shown, *state.overriding]
        max_live_commit = max((last for _, last in live_ranges), default=0)
        partitions = self.spark.sql(f"SHOW PARTITIONS {self._commits}").collect()
        commits = sorted(
            int(row.partition.removeprefix(f"{COMMIT}=")) for row in partitions
        )
        return [
            commit_no
            for commit_no in commits
            if commit_no < max_live_commit
            and not any(first <= commit_no <= last for first, last in live_ranges)
        ]

    @property
    def _commits(self) -> str:
        database, _, table = self.name.rpartition(".")
        return f"{database}.`{table.strip('`')}{COMMITS_SUFFIX}`".removeprefix(".")

    def _query(self, state: TableState, after: int = 0) -> str:
        """Build the SQL that selects visible rows not superseded by a later upsert or delete."""

        def build_subquery(columns: str, ranges: _CommitRanges) -> str:
            in_range = " OR ".join(
                f"{COMMIT} BETWEEN {first} AND {last}" for first, last in ranges
            )
            predicate = f"{COMMIT} > {after} AND ({in_range or 'false'})"
            return f"(SELECT {columns} FROM {self._commits} WHERE {predicate})"

        rows_sql = f"* EXCEPT ({COMMIT}) FROM {build_subquery('*', state.shown)}"
        if not state.overriding:
            return f"SELECT {rows_sql}"
        join_key = f"struct({', '.join(f'`{name}`' for name in state.key)})"
        overrides_sql = build_subquery(
            f"{join_key} AS _key, {COMMIT} AS _at", state.overriding
        )
        hint = (
            "BROADCAST"
            if state.overriding_bytes < BROADCAST_BYTES.get(self.spark)
            else "MERGE"
        )
        return (
            f"SELECT /*+ {hint}(later) */ {rows_sql} AS shown "
            f"LEFT ANTI JOIN {overrides_sql} AS later ON {join_key} = _key AND {COMMIT} < _at"
        )

    def _write(
        self, rows: DataFrame, notes: dict[str, Any], overrides: bool = False
    ) -> TableState:
        """Write rows to a new commit partition without publishing it.

        The commit number is reserved first, so files left by a failed write never become visible.
        """
        state = self.state()
        state = replace(state, last_commit=state.last_commit + 1)
        if state.writer != (app_id := self.spark.sparkContext.applicationId):
            state = replace(state, writer=app_id, writer_since=state.last_commit)
        self._save(state)

        columns = self.spark.table(self._commits).columns
        commit_rows = rows.withColumn(COMMIT, lit(state.last_commit)).select(*columns)
        if overrides and state.shown:
            observation = Observation()
            key_bytes = (bytes_in(rows.schema[name]) for name in state.key)
            commit_rows.observe(observation, *key_bytes).write.insertInto(self._commits)
            state = replace(
                state,
                overriding=_extended(state.overriding, state.last_commit),
                overriding_bytes=state.overriding_bytes + sum(observation.get.values()),
            )
        else:
            commit_rows.write.insertInto(self._commits)
        return replace(state, notes=state.notes | notes)

    def _publish(self, state: TableState) -> None:
        """Update the view, then save the state. If the save fails, a rerun repeats the write."""
        self.spark.sql(f"ALTER VIEW {self.name} AS {self._query(state)}")
        self._save(state)
        num_overrides = sum(last - first + 1 for first, last in state.overriding)
        if num_overrides and num_overrides >= COMPACT_AFTER.get(self.spark):
            # Partitions retired by this compaction are kept for active readers until the next one.
            self.free_retired()
            self.compact()

    def _save(self, state: TableState) -> None:
        self.spark.sql(
            f"ALTER VIEW {self.name} SET TBLPROPERTIES ('{_STATE_PROPERTY}' = :state)",
            args={"state": json.dumps(asdict(state))},
        )


def _mark_last_commit_visible(state: TableState) -> TableState:
    return replace(state, shown=_extended(state.shown, state.last_commit))


def _extended(ranges: _CommitRanges, commit_no: int) -> _CommitRanges:
    if ranges and ranges[-1][1] == commit_no - 1:
        return [*ranges[:-1], [ranges[-1][0], commit_no]]
    return [*ranges, [commit_no, commit_no]]
