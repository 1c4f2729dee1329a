"""Read and write collections over JDBC, serializing vectors as text such as '[0.5,-1.0]'."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Self
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import isnull

from vicinage.functions.vectors import format_vector, parse_vector
from vicinage.runtime import is_local
from vicinage.store import CollectionSpec, Snapshot

# Default VARCHAR length for string keys without a `max_length`.
_KEY_LENGTH = 255


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its options, and the maximum number of connections per job."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def embedded(cls, spark: SparkSession, database_dir: str) -> Self:
        """Configure an embedded Derby database in the driver JVM, with no server or port.

        Only the driver process can access it. On a cluster, use a database server URL instead.
        """
        if not is_local(spark):
            raise RuntimeError(
                "executors cannot see an embedded database; pass a JDBC URL"
            )
        path = urlsplit(database_dir).path
        spark.sparkContext.setSystemProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:{path};create=true")

    def write(self, collection: Snapshot, table: str) -> None:
        """Copy a collection to a new table. A required key becomes its primary key."""
        spark = collection.rows.sparkSession
        key = collection.spec.key
        writer = (
            _serialize_columns(collection)
            .limit(0)
            .write.format("jdbc")
            .options(**self._options(table))
        )
        if key.data_type == "string":
            key_type = f"{key.name} VARCHAR({key.max_length or _KEY_LENGTH})"
            writer = writer.option("createTableColumnTypes", key_type)
        writer.save()
        if key.required:
            # Spark only runs non-query statements at the start of a read (sessionInitStatement).
            for clause in ('ALTER COLUMN "{}" SET NOT NULL', 'ADD PRIMARY KEY ("{}")'):
                statement = f"ALTER TABLE {table} {clause.format(key.name)}"
                self._reader(spark, table).option(
                    "sessionInitStatement", statement
                ).load().first()
        self.append(collection, table)

    def append(self, collection: Snapshot, table: str) -> None:
        """Append rows to an existing table, using one transaction per connection."""
        df = _serialize_columns(collection)
        is_null_key = isnull(collection.key)
        # Derby rejects Spark's typed null for a VARCHAR, so omit the key column when it is null.
        subsets = [df.filter(~is_null_key), df.filter(is_null_key).drop(collection.key)]
        for subset in [df] if collection.spec.key.required else subsets:
            writer = subset.repartition(self.connections).write.format("jdbc")
            writer.options(**self._options(table)).mode("append").save()

    def read(self, spark: SparkSession, spec: CollectionSpec, table: str) -> Snapshot:
        """Read any table with the collection's columns, using one key range per connection."""
        predicates = self._key_ranges(spark, table, spec.key.name)
        df = spark.read.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.options)
        )
        vectors = {name: parse_vector(name) for name in spec.vectors}
        return Snapshot(spec, df.select(*spec.columns).withColumns(vectors))

    def _key_ranges(self, spark: SparkSession, table: str, key: str) -> list[str]:
        """Build predicates for evenly sized partitions, using the database's own sort order."""

        def fetch_scalar(query: str) -> object:
            return self._reader(spark, f"({query}) answer").load().first()[0]

        column_names = {
            name.lower(): name for name in self._reader(spark, table).load().columns
        }
        key = f'"{column_names[key.lower()]}"'
        key_count = int(fetch_scalar(f"SELECT count({key}) AS total FROM {table}"))
        sorted_keys_sql = (
            f"SELECT {key} FROM {table} WHERE {key} IS NOT NULL ORDER BY {key}"
        )
        offsets = sorted(
            {key_count * i // self.connections for i in range(self.connections)}
        )
        boundaries = [
            fetch_scalar(
                f"{sorted_keys_sql} OFFSET {offset} ROWS FETCH FIRST 1 ROW ONLY"
            )
            for offset in offsets[1:]
        ]
        bound_predicates = [
            "1 = 0",
            *(f"{key} < {_to_sql_literal(boundary)}" for boundary in boundaries),
            f"{key} IS NOT NULL",
        ]
        first, *rest = (
            f"NOT ({lower}) AND {upper}" for lower, upper in pairwise(bound_predicates)
        )
        return [f"{key} IS NULL OR ({first})", *rest]

    def _reader(self, spark: SparkSession, table: str) -> DataFrameReader:
        return spark.read.format("jdbc").options(**self._options(table))

    def _options(self, table: str) -> dict[str, str]:
        return {"url": self.url, "dbtable": table, **self.options}


def _serialize_columns(collection: Snapshot) -> DataFrame:
    serialized_vectors = {name: format_vector(name) for name in collection.spec.vectors}
    return collection.rows.select(*collection.spec.columns).withColumns(
        serialized_vectors
    )


def _to_sql_literal(value: object) -> str:
    """Format a key value as a standard SQL literal."""
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    )
