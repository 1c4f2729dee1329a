"""Incremental indexing of streaming source rows into collections."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, length, struct
from pyspark.sql.streaming import DataStreamWriter

from vicinage.embedders import Embedder
from vicinage.operators.embedding import (
    add_embedding_columns,
    repartition_for_embedding,
)
from vicinage.operators.selection import first_per_key
from vicinage.operators.validation import first_failure_reason
from vicinage.plans.corpora import ENGLISH_CARDS, Corpus
from vicinage.plans.indexing import index_corpus
from vicinage.runtime import materialize
from vicinage.store import CARDS, CollectionSpec, Field, VectorStore

# Keyed by card name, with only the attributes needed to rank a printing against later ones.
CARDS_BY_NAME = CollectionSpec(
    "cards_by_name",
    Field("name", max_length=800, required=True),
    (CARDS.key, Field("text_length", "int"), Field("row_no", "bigint")),
    CARDS.vectors,
)


def index_new_rows(
    store: VectorStore, corpus: Corpus, embedder: Embedder, arrivals: DataFrame
) -> DataStreamWriter:
    """Index each micro-batch, keeping the first row per key and never replacing it.

    Rows are deduplicated against the collection itself, so there is no streaming state. Rows with
    a null key are rejected because a retried batch could not detect that they are already stored.
    """
    strict_corpus = corpus.rejecting_nulls()
    store.ensure(corpus.spec).add_attributes(*corpus.spec.attributes)

    def index_batch(batch: DataFrame, _: int) -> None:
        index_corpus(store, strict_corpus, batch, embedder, small_source=True)

    return arrivals.writeStream.foreachBatch(index_batch)


def index_best_printings(
    store: VectorStore,
    embedder: Embedder,
    arrivals: DataFrame,
    prompts: Mapping[str, str] = ENGLISH_CARDS.prompts,
) -> DataStreamWriter:
    """Upsert one entry per card name, re-embedding only when a higher-ranked printing arrives."""
    collection = store.ensure(CARDS_BY_NAME)
    spec = collection.spec
    spec.require_model(embedder)

    def upsert_batch(batch: DataFrame, _: int) -> None:
        sort_key = struct((-col("text_length")).alias("shortness"), "uuid", "row_no")
        printings = ENGLISH_CARDS.candidates(batch).withColumn(
            "text_length", length("text")
        )
        valid_printings = printings.filter(
            first_failure_reason(spec.field_checks()).isNull()
        )
        best_printings = materialize(first_per_key(valid_printings, "name", [sort_key]))
        stored = collection.read().select("name", sort_key.alias("stored_merit"))
        joined = best_printings.rows.join(
            best_printings.narrow(stored, "name"), "name", "left"
        )
        should_upsert = isnull("stored_merit") | (sort_key < col("stored_merit"))
        updates = materialize(joined.filter(should_upsert).drop("stored_merit"))
        if updates.count:
            rows = repartition_for_embedding(updates.rows, updates.count)
            collection.upsert(
                add_embedding_columns(rows, prompts, embedder), made_by=embedder
            )

    return arrivals.writeStream.foreachBatch(upsert_batch)
