"""Input tables and scratch output stores for queries."""

import logging
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vicinage.plans.corpora import Corpus
from vicinage.runtime import run_concurrently, shared_folder, work_folder
from vicinage.sources.jdbc import Database
from vicinage.sources.parquet import save
from vicinage.store import STANDARD_SPECS, CollectionSpec, Snapshot, VectorStore

_log = logging.getLogger(__name__)

JDBC_URL_SETTING = "spark.vicinage.jdbcUrl"

SCHEMAS = {
    "source_files": "file_id bigint, path string, content binary",
    "dictionary_entries": "line_no bigint, word string, pos string, definition string",
    "lexicon_entries": (
        "line_no bigint, ortho string, lemme string, cgram string, genre string, nombre string, "
        "freq double"
    ),
    "articles": (
        "row_no bigint, id string, title string, content string, theme string, "
        "revised_at timestamp"
    ),
    "cards": (
        "row_no bigint, uuid string, name string, language string, type string, "
        "mana_cost string, mana_value double, text string, set_code string"
    ),
    "word_vectors": "word string, language string, embedding array<float>",
    "definition_vectors": "word string, language string, embedding array<float>",
    "article_vectors": "pageid string, embedding array<float>",
    "card_vectors": (
        "uuid string, name string, base_embedding array<float>, full_embedding array<float>"
    ),
    "model_responses": (
        "response_id bigint, batch_id bigint, received_at timestamp, collection string, "
        "item_key string, detail string, model string, body string"
    ),
    "saved_searches": (
        "search_id bigint, collection string, text string, max_hits int, card_type string, "
        "max_mana double, embedding array<float>, vector_text string"
    ),
    "search_requests": (
        "request_id bigint, asked_at timestamp, collection string, text string, max_hits int"
    ),
    "documents": "doc_id bigint, text string, lang string, source string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "benchmark": "item_id bigint, text string",
}

# Vector table and source table for each standard collection.
_VECTOR_TABLES = {
    "words": "word_vectors",
    "definitions": "definition_vectors",
    "articles": "article_vectors",
    "cards": "card_vectors",
}
_SOURCE_TABLES = {
    "words": "lexicon_entries",
    "definitions": "dictionary_entries",
    "articles": "articles",
    "cards": "cards",
}


@dataclass(frozen=True)
class Tables:
    """A directory containing each table in `SCHEMAS` as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def source(self, corpus: Corpus) -> DataFrame:
        return self[_SOURCE_TABLES[corpus.spec.name]]

    def snapshot(self, spec: CollectionSpec) -> Snapshot:
        return Snapshot(spec, self[_VECTOR_TABLES[spec.name]])

    def snapshots(self, *specs: CollectionSpec) -> list[Snapshot]:
        """Return snapshots of the given collections (default: all four standard collections)."""
        return [self.snapshot(spec) for spec in specs or STANDARD_SPECS]

    def new_store(self, *seed_specs: CollectionSpec) -> VectorStore:
        """Create a scratch store and seed the given collections from their vector tables."""
        store = VectorStore(
            self.spark, f"run_{uuid.uuid4().hex}", shared_folder(self.spark)
        )

        def seed_collection(spec: CollectionSpec) -> None:
            store.ensure(spec).append(self.snapshot(spec).rows)

        run_concurrently(
            self.spark, [partial(seed_collection, spec) for spec in seed_specs]
        )
        return store

    def new_database_table(self, spec: CollectionSpec) -> tuple[Database, str]:
        """Write a collection's stored vectors to a new table; return the database and table name.

        Uses the database at `spark.vicinage.jdbcUrl` if set, otherwise an embedded database.
        """
        spark = self.spark
        table = f"{spec.name}_{uuid.uuid4().hex[:12]}"
        url = spark.conf.get(JDBC_URL_SETTING, None)
        database_dir = work_folder(spark, "database")
        database = Database(url) if url else Database.embedded(spark, database_dir)
        database.write(self.snapshot(spec), table)
        return database, table


def publish(df: DataFrame, label: str) -> DataFrame:
    """Write a result or report to a new work directory, log its path, and read it back."""
    output_dir = work_folder(df.sparkSession, label)
    _log.info("writing %s to %s", label, output_dir)
    return save(df, output_dir)
