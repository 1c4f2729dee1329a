"""Snapshot reads and constraint-checked writes for a vector collection."""

import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import combinations
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)

from vicinage.embedders.base import Embedder
from vicinage.errors import ConstraintError
from vicinage.functions.vectors import keep_usable
from vicinage.operators.matching import VECTOR
from vicinage.operators.selection import first_per_key, pending_rows, union_all
from vicinage.operators.validation import (
    REASON,
    first_failure_reason,
    find_key_conflicts,
)
from vicinage.store.specs import CollectionSpec, Field
from vicinage.store.table import KeyedTable, TableState

_CONSTRAINT_VIOLATION_PATTERN = re.compile(r"a row breaks a rule \((\w+: \w+)\)")


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a collection, used as storage-agnostic input to read-only jobs."""

    spec: CollectionSpec
    rows: DataFrame

    @property
    def key(self) -> str:
        return self.spec.key.name

    @property
    def label(self) -> Column:
        """The collection name as the literal column `collection`."""
        return lit(self.spec.name).alias("collection")

    @property
    def item_key(self) -> Column:
        """The key cast to the string column `item_key`, so that collections can be unioned."""
        return col(self.key).cast("string").alias("item_key")

    def view(self, vector_col: str) -> Self:
        """Return a snapshot of the same rows that uses `vector_col` as its search vector."""
        return replace(self, spec=replace(self.spec, vectors=(vector_col,)))

    def vectors(self, *extra_cols: Column | str) -> DataFrame:
        """Select the key, `extra_cols` and the first vector column, aliased to `vector`."""
        return self.rows.select(
            self.key, *extra_cols, col(self.spec.vectors[0]).alias(VECTOR)
        )

    def usable(self, *extra_cols: Column | str) -> DataFrame:
        """Like `vectors`, but keep only rows with a non-null key and a complete, finite vector."""
        keyed_rows = self.vectors(*extra_cols).filter(isnotnull(self.key))
        return keep_usable(keyed_rows, VECTOR, self.spec.dimension)

    def labelled(self) -> DataFrame:
        """Return the usable rows as (`collection`, `item_key`, `vector`)."""
        return self.usable().select(self.label, self.item_key, VECTOR)


def common_dimension(collections: Sequence[Snapshot]) -> int:
    """Check that the collections share an embedding space and return its dimension."""
    for left, right in combinations(collections, 2):
        left.spec.require_same_space(right.spec.model, right.spec.dimension)
    return collections[0].spec.dimension


@dataclass(frozen=True)
class Collection:
    """A stored collection. A write that violates a constraint fails and commits nothing."""

    table: KeyedTable

    @property
    def spec(self) -> CollectionSpec:
        return _parse_spec(self.table.state())

    @property
    def last_commit(self) -> int:
        return self.table.state().last_commit

    def read(self, after: int = 0) -> DataFrame:
        """Read the current rows, optionally only those written since commit `after`."""
        return self.table.read(after=after)

    def snapshot(self, after: int = 0) -> Snapshot:
        """Like `read`, but include the spec (constraints and model) from the same table state."""
        state = self.table.state()
        return Snapshot(_parse_spec(state), self.table.read(state, after))

    def add_attributes(self, *fields: Field) -> None:
        """Add any missing `fields` to the schema. Existing rows are null in the new columns."""
        spec = self.spec
        if new_fields := [field for field in fields if field.name not in spec.columns]:
            column_types = {field.name: field.data_type for field in new_fields}
            self.table.add_columns(
                column_types, spec=asdict(spec.with_attributes(*new_fields))
            )

    def insert(self, rows: DataFrame, made_by: Embedder | None = None) -> None:
        """Append rows, raising `ConstraintError` if a key already exists or is duplicated."""
        snapshot = self.snapshot()
        if conflict := find_key_conflicts(rows, snapshot.rows, snapshot.key).first():
            raise ConstraintError(
                f"{self.table.name}: key {conflict[0]!r} is {conflict[REASON]}"
            )
        self.append(rows, made_by)

    def insert_new(self, rows: DataFrame, order: Sequence[Column | str]) -> None:
        """Append the first row by `order` for each new key, leaving existing rows unchanged."""
        key = self.spec.key.name
        deduped = first_per_key(rows.filter(isnotnull(key)), key, order)
        self.append(
            union_all(
                [pending_rows(deduped, self.read(), key), rows.filter(isnull(key))]
            )
        )

    def append(self, rows: DataFrame, made_by: Embedder | None = None) -> None:
        """Append rows. The caller must ensure that their keys are new and unique."""
        self._write(self.table.append, rows, self._spec_after(made_by))

    def upsert(self, rows: DataFrame, made_by: Embedder | None = None) -> None:
        """Insert or replace rows by key. Input keys must be unique and non-null."""
        self._write(self.table.upsert, rows, self._spec_after(made_by))

    def replace(
        self, rows: DataFrame, model: str | None = None, dimension: int = 0
    ) -> None:
        """Overwrite the collection and record the embedding model. Input keys must be unique."""
        spec = self.spec
        spec = replace(spec, model=model, dimension=dimension or spec.dimension)
        self._write(self.table.replace, rows, spec)

    def delete(self, keys: DataFrame) -> None:
        self.table.delete(keys)

    def compact(self, keep_retired: bool = False) -> None:
        """Compact all commits into one and drop the retired ones written by this application.

        Set `keep_retired` while previously read DataFrames are still in use.
        """
        self.table.compact()
        if not keep_retired:
            self.table.free_retired()

    def _spec_after(self, made_by: Embedder | None) -> CollectionSpec:
        """Validate the embedder and return the spec to write. A new collection adopts its model."""
        state = self.table.state()
        spec = _parse_spec(state)
        if made_by is None:
            return spec
        spec.require_model(made_by)
        return spec if state.shown else replace(spec, model=made_by.name)

    def _write(
        self, write_fn: Callable[..., None], rows: DataFrame, spec: CollectionSpec
    ) -> None:
        """Validate rows as part of the write, aborting it on any constraint violation."""
        missing_cols = {
            field.name: lit(None).cast(field.data_type)
            for field in spec.attributes
            if field.name not in rows.columns
        }
        key = spec.key.name
        reason = first_failure_reason(spec.field_checks() | spec.vector_checks())
        failure = raise_error(format_string("a row breaks a rule (%s)", reason))
        checked_key = when(reason.isNull(), col(key)).otherwise(failure)
        try:
            write_fn(
                rows.withColumns(missing_cols).withColumn(key, checked_key),
                spec=asdict(spec),
            )
        except (PySparkException, Py4JJavaError) as error:
            if violation := _CONSTRAINT_VIOLATION_PATTERN.search(str(error)):
                raise ConstraintError(f"{self.table.name}: {violation[1]}") from None
            raise


def _parse_spec(state: TableState) -> CollectionSpec:
    return CollectionSpec.from_dict(state.notes["spec"])
