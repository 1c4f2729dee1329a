"""Vector tables materialized once to shared storage, as files that many tasks can read."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    get,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from vicinage.operators.matching import (
    SCOPE,
    SCOPES,
    VECTOR,
    positions_by_value,
    take_rows,
)
from vicinage.runtime import TILE_ROWS, checkpoint, work_folder
from vicinage.sources.deliveries import open_folder

# Maps a block of queries to the scopes that each query should search.
Router = Callable[[pa.Table], pa.ListArray]

# Reading a scope fragmented into runs of fewer rows than this costs more than shuffling it.
_MIN_RUN_LENGTH = 256
# Keep reads small, as decoding uses several times the memory of the decoded rows.
_ROWS_PER_READ = 256
_BYTES_PER_READ = 1 << 20


@dataclass(frozen=True)
class BlockReader:
    """Reads a table's Parquet files from within a task."""

    folder: str
    schema: pa.Schema

    def __call__(self, file: str) -> pa.Table:
        return pa.concat_tables(self._runs(file))

    def by_scope(self, file: str) -> Iterator[pa.Table]:
        """Read a file of items one scope at a time."""
        if SCOPE not in self.schema.names:
            yield self(file)
            return
        parts = (
            (scope, take_rows(batch, indices))
            for batch in self._runs(file)
            for scope, indices in positions_by_value(batch[SCOPE]).items()
        )
        for _, scope_parts in groupby(parts, key=itemgetter(0)):
            yield pa.concat_tables(table for _, table in scope_parts)

    def _runs(self, file: str) -> Iterator[pa.Table]:
        file_system, root = open_folder(self.folder)
        with file_system.open_input_file(f"{root}/{file}") as source:
            parquet_file = pq.ParquetFile(
                source, buffer_size=_BYTES_PER_READ, coerce_int96_timestamp_unit="us"
            )
            for batch in parquet_file.iter_batches(_ROWS_PER_READ, use_threads=False):
                yield pa.table(batch).cast(self.schema)


@dataclass(frozen=True)
class _ReroutingReader(BlockReader):
    """Reads the rows that have annotations in the `notes` folder and recomputes their scopes."""

    notes: str
    route: Router

    def __call__(self, file: str) -> pa.Table:
        file_system, root = open_folder(self.notes)
        annotations = pq.read_table(
            f"{root}/file={file}", filesystem=file_system, partitioning=None
        )
        annotations = annotations.sort_by("row")
        table = take_rows(super().__call__(file), annotations["row"].to_numpy())
        for field, values in zip(
            annotations["note"].type, annotations["note"].flatten()
        ):
            table = table.append_column(field.name, values)
        return table.set_column(
            table.column_names.index(SCOPES), SCOPES, self.route(table)
        )


@dataclass(frozen=True)
class Blocks:
    """One side of a join, stored as `count` rows across `files` Parquet files of bounded size.

    `listing` has a row per `file` and `scope` it contains or searches, with the row count as `size`.
    """

    rows: DataFrame
    listing: DataFrame
    read: BlockReader
    count: int
    files: int

    @property
    def schema(self) -> StructType:
        return self.rows.schema

    @classmethod
    def write(cls, df: DataFrame, key: Sequence[str]) -> Self:
        """Write items clustered by scope, or queries clustered by their first scope.

        Rows are sorted within partitions, and shuffled only if the scopes remain fragmented.
        """
        if not {SCOPE, SCOPES} & set(df.columns):
            return cls._in_order(df)
        primary_scope = get(SCOPES, 0) if SCOPES in df.columns else col(SCOPE)
        blocks = cls._in_order(df.sortWithinPartitions(primary_scope))
        scope_files = blocks.rows.select(
            primary_scope.alias("home"), "_metadata.file_name"
        ).distinct()
        num_runs, num_scopes = scope_files.agg(
            F.count("home"), count_distinct("home")
        ).first()
        if num_runs <= max(
            blocks.count / _MIN_RUN_LENGTH, 2 * (num_scopes + blocks.files)
        ):
            return blocks
        range_keys = primary_scope, row_hash(key)
        num_partitions = math.ceil(blocks.count / TILE_ROWS.get(df.sparkSession))
        return cls._in_order(
            blocks.rows.repartitionByRange(
                num_partitions, *range_keys
            ).sortWithinPartitions(primary_scope)
        )

    def rerouted(
        self, annotations: DataFrame, key: Sequence[str], router: Router
    ) -> Self:
        """Inner join the queries with `annotations` (one row per key) and recompute their scopes.

        The vectors are not rewritten. Only the annotations are written, partitioned by file.
        `router` computes the scopes each time a task reads a file, so `rows` does not include them.
        """
        spark = annotations.sparkSession
        added_columns = annotations.drop(*key).columns
        folder = work_folder(spark, "notes")
        location = expr(
            "struct(_metadata.file_name AS file, _metadata.row_index AS row) AS _place"
        )
        joined = (
            self.rows.select(*key, location).hint("merge").join(annotations, list(key))
        )
        by_file = joined.select(
            "_place.*", struct(*added_columns).alias("note")
        ).repartition("file")
        by_file.write.partitionBy("file").parquet(folder)

        reader = _ReroutingReader(self.read.folder, self.read.schema, folder, router)
        saved = spark.read.schema(by_file.schema).parquet(folder)
        files = saved.select("file").distinct().repartition(max(self.files, 1))
        listing = checkpoint(
            files.mapInArrow(partial(_list_file_scopes, reader), self.listing.schema)
        )
        rows = (
            self.rows.join(annotations, list(key))
            .select(*self.rows.columns, *added_columns)
            .drop(SCOPES)
        )
        return replace(
            self, rows=rows, listing=listing, read=reader, count=saved.count()
        )

    @classmethod
    def _in_order(cls, df: DataFrame) -> Self:
        spark = df.sparkSession
        folder = work_folder(spark, "blocks")
        rows_per_file = math.ceil(TILE_ROWS.get(spark) / 2)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            folder, compression="snappy"
        )
        saved = spark.read.schema(df.schema).parquet(folder)
        file_scopes = saved.select(
            col("_metadata.file_name").alias("file"), explode_scopes(saved)
        )
        listing = checkpoint(
            file_scopes.groupBy("file", SCOPE).agg(F.count("*").alias("size"))
        )
        reader = BlockReader(folder, to_arrow_schema(saved.schema))
        return cls(saved, listing, reader, saved.count(), len(saved.inputFiles()))


def _list_file_scopes(
    read: BlockReader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch["file"].to_pylist():
            scopes, sizes = pc.value_counts(
                read(file)[SCOPES].combine_chunks().flatten()
            ).flatten()
            yield pa.record_batch(
                {"file": pa.repeat(file, len(scopes)), SCOPE: scopes, "size": sizes}
            )


def explode_scopes(df: DataFrame) -> Column:
    """Return a `scope` column: a query's exploded scopes, an item's scope, or 0 if unscoped."""
    if SCOPES in df.columns:
        return explode(SCOPES).alias(SCOPE)
    return col(SCOPE) if SCOPE in df.columns else lit(0).alias(SCOPE)


def row_hash(key: Sequence[str]) -> Column:
    """Hash the key columns, including the vector for null keys to avoid skew."""
    return xxhash64(*key, when(isnull(key[0]), col(VECTOR)))
