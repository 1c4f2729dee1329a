"""The vector store: a catalog database of collections and their auxiliary tables."""

import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, sha2, struct, to_json

from vicinage.errors import NotAVectorStoreError, UnknownCollectionError
from vicinage.operators.selection import union_all
from vicinage.operators.validation import REASON
from vicinage.store.collection import Collection
from vicinage.store.specs import STANDARD_SPECS, CollectionSpec
from vicinage.store.table import COMMITS_SUFFIX, KeyedTable

DEFAULT_STORE = "vectors"

_STORE_MARKER = "vicinage vector store"
_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
_REJECTED_SCHEMA = f"digest string, {REASON} string, record string"


@dataclass(frozen=True)
class VectorStore:
    """A database of managed tables with the same lifetime as the session's catalog.

    Files are stored in a new, dedicated directory under `root`, which defaults to the warehouse
    directory. A database not created by this class is never modified or dropped.
    """

    spark: SparkSession
    name: str = DEFAULT_STORE
    root: str | None = None

    def __post_init__(self) -> None:
        _validate_name(self.name)

    def exists(self) -> bool:
        if not self.spark.catalog.databaseExists(self.name):
            return False
        if self.spark.catalog.getDatabase(self.name).description != _STORE_MARKER:
            raise NotAVectorStoreError(
                f"the database {self.name!r} is not a vector store"
            )
        return True

    def create(self, specs: Iterable[CollectionSpec] = STANDARD_SPECS) -> None:
        """Create the store and any missing collections in `specs`, preserving existing data."""
        self._ensure_database()
        for spec in specs:
            self.ensure(spec)

    def ensure(self, spec: CollectionSpec) -> Collection:
        """Return the collection named by `spec`, creating it if it does not exist."""
        table = self.ensure_table(
            spec.name, spec.schema, [spec.key.name], spec=asdict(spec)
        )
        return Collection(table)

    def ensure_table(
        self, name: str, schema: str, key: Sequence[str], **metadata: Any
    ) -> KeyedTable:
        """Get or create an arbitrary table in the store, such as a job's output table."""
        self._ensure_database()
        return KeyedTable.ensure(self.spark, self._path(name), schema, key, **metadata)

    def collection(self, name: str) -> Collection:
        if name in self.table_names():
            table = KeyedTable(self.spark, self._path(name))
            if "spec" in table.state().notes:
                return Collection(table)
        raise UnknownCollectionError(
            f"the store {self.name!r} has no collection {name!r}"
        )

    def table_names(self) -> list[str]:
        if not self.exists():
            return []
        tables = self.spark.sql(f"SHOW TABLES IN `{self.name}`").collect()
        names = (row.tableName for row in tables if row.namespace == self.name)
        return sorted(name for name in names if not name.endswith(COMMITS_SUFFIX))

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table in the store."""
        return KeyedTable(self.spark, self._path(name)).read()

    def describe(self) -> DataFrame:
        """Return one row per table with its columns, key, vector dimension, model and row count."""
        if names := self.table_names():
            return union_all(map(self._describe, names))
        raise UnknownCollectionError(f"the store {self.name!r} has no tables yet")

    def reset_collection(self, name: str) -> None:
        """Drop a collection, recreate it empty, and create any missing standard collections."""
        collection = self.collection(name)
        spec = replace(collection.spec, model=None)
        collection.table.drop()
        self.create([spec, *STANDARD_SPECS])

    def reset(self, specs: Iterable[CollectionSpec] = STANDARD_SPECS) -> None:
        """Drop the store and all its tables if it exists, then recreate it empty."""
        root = self.root
        if self.exists():
            root = (
                root
                or self.spark.catalog.getDatabase(self.name).locationUri.rpartition(
                    "/"
                )[0]
            )
            self.spark.sql(f"DROP DATABASE `{self.name}` CASCADE")
        replace(self, root=root).create(specs)

    def reject(self, category: str, rows: DataFrame) -> None:
        """Upsert rows and their `reason` into `rejected_<category>`, keyed by record hash."""
        record = to_json(
            struct(*rows.drop(REASON).columns), {"ignoreNullFields": "false"}
        )
        entries = rows.select(
            sha2(record, 256).alias("digest"), REASON, record.alias("record")
        )
        self._rejected(category).upsert(entries)

    def rejected(self, category: str) -> DataFrame:
        """Return the `reason` and JSON `record` of every rejected row in `category`."""
        return self._rejected(category).read().drop("digest")

    def _describe(self, name: str) -> DataFrame:
        table = KeyedTable(self.spark, self._path(name))
        state = table.state()
        rows = table.read(state)
        spec = state.notes.get("spec", {})
        return rows.select(
            lit(name).alias("table_name"),
            lit(",".join(rows.columns)).alias("column_names"),
            lit(",".join(state.key)).alias("key_column"),
            lit(spec.get("dimension")).cast("int").alias("dimension"),
            lit(spec.get("model")).cast("string").alias("model"),
            count("*").alias("row_count"),
        )

    def _rejected(self, category: str) -> KeyedTable:
        return self.ensure_table(f"rejected_{category}", _REJECTED_SCHEMA, ["digest"])

    def _ensure_database(self) -> None:
        if not self.exists():
            root = self.root or self.spark.conf.get("spark.sql.warehouse.dir")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.name}` COMMENT '{_STORE_MARKER}' LOCATION :folder",
                args={"folder": f"{root}/{self.name}-{uuid.uuid4().hex[:12]}.db"},
            )

    def _path(self, table_name: str) -> str:
        return f"`{self.name}`.`{_validate_name(table_name)}`"


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a name of lower-case letters, digits and underscores"
        )
    if name.endswith(COMMITS_SUFFIX):
        raise ValueError(f"names that end in {COMMITS_SUFFIX!r} are reserved")
    return name
