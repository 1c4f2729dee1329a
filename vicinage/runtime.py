"""Session configuration, shared work directories and size-aware materialization."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import urlsplit

from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)


@dataclass(frozen=True)
class Setting:
    """An integer tuning parameter read from the session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Broadcast threshold in bytes, compared against the measured data size.
BROADCAST_BYTES = Setting("spark.vicinage.broadcastBytes", 32 * 1024 * 1024)
# Maximum blocks of that size for one side of a search. Each requires a scan of the other side.
BROADCAST_BLOCKS = Setting("spark.vicinage.broadcastBlocks", 16)
# Maximum vectors per task from either side of a tiled join.
TILE_ROWS = Setting("spark.vicinage.tileRows", 16_384)

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with adaptive execution enabled; `options` override the defaults."""
    settings = {**_SESSION_DEFAULTS, **(options or {})}
    return SparkSession.builder.appName("vicinage").config(map=settings).getOrCreate()


@contextmanager
def configured_with(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the URI of this application's directory under `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir:
        if f"{urlsplit(configured_dir).path.rstrip('/')}/" not in current_dir:
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vicinage-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def with_join_hint(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if the size is below the threshold, otherwise a sort-merge join."""
    can_broadcast = size_bytes < BROADCAST_BYTES.get(rows.sparkSession)
    return broadcast(rows) if can_broadcast else rows.hint("merge")


@dataclass(frozen=True)
class Materialized:
    """A checkpointed DataFrame and the statistics collected while writing it."""

    rows: DataFrame
    count: int
    column_bytes: Mapping[str, int]
    metrics: Mapping[str, Any]

    def fits_broadcast(self, *columns: str) -> bool:
        """Return whether `columns` (default: all) fit under the broadcast threshold."""
        return self._bytes(columns) < BROADCAST_BYTES.get(self.rows.sparkSession)

    def broadcast_blocks(self) -> list[Broadcast] | None:
        """Broadcast the rows as Arrow tables sized to the threshold; None if too many are needed."""
        spark = self.rows.sparkSession
        size_bytes = self._bytes(())
        if size_bytes >= BROADCAST_BYTES.get(spark) * BROADCAST_BLOCKS.get(spark):
            return None
        num_blocks = size_bytes // BROADCAST_BYTES.get(spark) + 1
        block_id = monotonically_increasing_id() % num_blocks
        blocks = (self.rows.filter(block_id == i) for i in range(num_blocks))
        return [spark.sparkContext.broadcast(block.toArrow()) for block in blocks]

    def for_join(self, *columns: str) -> DataFrame:
        """Select `columns` (default: all) for a join, with a broadcast hint if they fit."""
        return with_join_hint(
            self.rows.select(*columns) if columns else self.rows, self._bytes(columns)
        )

    def narrow(self, other: DataFrame, *key: str) -> DataFrame:
        """Prefilter `other` with a semi join on `key`, unless that would require a shuffle."""
        if self.fits_broadcast(*key):
            return other.join(self.for_join(*key), list(key), "left_semi")
        return other

    def _bytes(self, columns: Sequence[str]) -> int:
        return sum(self.column_bytes[name] for name in columns or self.column_bytes)


def materialize(rows: DataFrame, **metrics: Column) -> Materialized:
    """Checkpoint `rows`, collecting the row count, column sizes and `metrics` in the same pass."""
    observation = Observation()
    metric_exprs = (
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    )
    checkpointed = checkpoint(
        rows.observe(observation, *metric_exprs, *map(bytes_in, rows.schema))
    )
    observed = observation.get
    column_bytes = {name: observed.pop(f"bytes in {name}") for name in rows.columns}
    return Materialized(checkpointed, observed.pop("rows"), column_bytes, observed)


def bytes_in(column: StructField) -> Column:
    """Build an aggregate expression that estimates a column's in-memory size in bytes."""
    size_sql = _size_estimate_sql(f"`{column.name}`", column.dataType)
    return expr(f"coalesce(sum({size_sql}), 0) AS `bytes in {column.name}`")


def _size_estimate_sql(value: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's in-memory size, assuming eight bytes for most numbers."""
    match data_type:
        case StringType() | BinaryType():
            size_sql = f"octet_length({value})"
        case ArrayType(elementType=FloatType()):
            size_sql = f"array_size({value}) * 4L"
        case ArrayType(elementType=NumericType()):
            size_sql = f"array_size({value}) * 8L"
        case ArrayType(elementType=element_type):
            size_sql = f"aggregate({value}, 0L, (sum, item) -> sum + {_size_estimate_sql('item', element_type)})"
        case StructType(fields=fields):
            size_sql = " + ".join(
                _size_estimate_sql(f"{value}.`{f.name}`", f.dataType) for f in fields
            )
        case MapType() | VariantType():
            size_sql = f"octet_length(to_json({value}))"
        case _:
            return "8L"
    return f"8L + coalesce({size_sql}, 0)"


def ensure_parallelism(rows: DataFrame, at_most: int | None = None) -> DataFrame:
    """Repartition to use all cores before an expensive per-row step, if partitions are too few.

    Intended for file scans and checkpoints, whose partition count is known without running a job.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    target_partitions = num_cores if at_most is None else min(num_cores, at_most)
    if target_partitions > 1 and rows.rdd.getNumPartitions() < target_partitions:
        return rows.repartition(target_partitions)
    return rows


def run_concurrently[R](
    spark: SparkSession, actions: Iterable[Callable[[], R]]
) -> list[R]:
    """Run a few independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
