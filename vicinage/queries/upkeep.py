"""Maintenance queries: create, reset, rebuild, merge, prune, export and quantize collections."""

from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    lit,
    substring_index,
    translate,
    when,
)

from vicinage import api, sql
from vicinage.functions.text import render_template
from vicinage.operators.quantization import quantize
from vicinage.operators.selection import first_per_key, union_all
from vicinage.plans import loading, maintenance
from vicinage.plans.corpora import (
    ARTICLE_PAGES,
    ENGLISH_CARDS,
    ENGLISH_NOUNS,
    STANDARD_CORPORA,
    Corpus,
    first_listings,
)
from vicinage.queries.tables import SCHEMAS, Tables, publish
from vicinage.runtime import checkpoint, run_concurrently, work_folder
from vicinage.sources.dump import write_dump
from vicinage.store import (
    ARTICLES,
    CARDS,
    DEFINITIONS,
    STANDARD_SPECS,
    WORDS,
    VectorStore,
)


def _row_counts(store: VectorStore) -> dict[str, int]:
    return dict(store.describe().select("table_name", "row_count").collect())


def _compare_row_counts(
    counts_before: Mapping[str, int], store: VectorStore
) -> DataFrame:
    """Return before and after row counts for every table, including created and dropped ones."""
    previous = pa.table(
        {"table_name": list(counts_before), "rows_before": list(counts_before.values())}
    )
    current = store.describe().withColumnRenamed("row_count", "rows_after")
    return current.join(store.spark.createDataFrame(previous), "table_name", "full")


def create_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the missing collections to a store with only words and cards, then describe them all."""
    store = Tables(spark, data_dir).new_store(WORDS, CARDS)
    counts_before = _row_counts(store)
    api.create_collections(store)
    return _compare_row_counts(counts_before, store).select(
        col("table_name").alias("collection"),
        "column_names",
        "key_column",
        "dimension",
        "rows_before",
        "rows_after",
    )


def reset_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate articles in a fully seeded store and show that other collections are unchanged."""
    store = Tables(spark, data_dir).new_store(*STANDARD_SPECS)
    counts_before = _row_counts(store)
    api.reset_collection(ARTICLES.name, store)
    name = col("table_name").alias("collection")
    return _compare_row_counts(counts_before, store).select(
        name, "column_names", "rows_before", "rows_after"
    )


def reset_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a fully seeded store with an extra searches table and compare row counts per table."""
    tables = Tables(spark, data_dir)
    store = tables.new_store(*STANDARD_SPECS)
    searches = store.ensure_table("searches", SCHEMAS["saved_searches"], ["search_id"])
    searches.append(tables["saved_searches"])
    counts_before = _row_counts(store)
    api.reset_database(store)
    return _compare_row_counts(counts_before, store).select(
        "table_name", "column_names", "rows_before", "rows_after"
    )


def rebuild_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-embed all definitions and return the new collection, flagging previously stored words."""
    tables = Tables(spark, data_dir)
    store = tables.new_store(DEFINITIONS)
    old_words = store.read(DEFINITIONS.name).select(
        "word", lit(True).alias("was_stored")
    )
    maintenance.rebuild_collection(
        store, ENGLISH_NOUNS, tables.source(ENGLISH_NOUNS), api.DEFAULT_EMBEDDER
    )
    rebuilt = store.read(DEFINITIONS.name).join(old_words, "word", "left").fillna(False)
    return rebuilt.select("word", "language", "was_stored", "embedding")


def refresh_revised_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new pages, re-embed revised pages, and return the changes."""
    tables = Tables(spark, data_dir)
    collection = tables.new_store(ARTICLES).collection(ARTICLES.name)
    return maintenance.refresh_articles(
        collection, tables["articles"], api.DEFAULT_EMBEDDER
    )


def reindex_changed_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate cards to single-line prompts that omit null costs; return the updated vectors."""
    tables = Tables(spark, data_dir)
    card_fields = first_listings(
        tables["cards"], "name", "type", "mana_cost", "mana_value", "text"
    )
    cost = when(
        isnotnull("mana_cost"),
        render_template(", cost {mana_cost} (total {mana_value:.1f})"),
    )
    derived_columns = {"line": translate("text", "\n", " "), "cost": cost.otherwise("")}
    templates = {
        "base_embedding": "[{name}] {line}",
        "full_embedding": 'Game card "{name}". Type "{type}"{cost}. Description: {line}',
    }
    changes = maintenance.change_prompts(
        tables.new_store(CARDS).collection(CARDS.name),
        card_fields.withColumns(derived_columns),
        ENGLISH_CARDS.prompts,
        templates,
        api.DEFAULT_EMBEDDER,
    )
    view = substring_index("vector_column", "_", 1).alias("view")
    return changes.select("uuid", view, "prompt", "embedding")


def sql_on_stored_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the articles table in SQL: initially, then after an upsert, a prune and an overwrite.

    The new vectors come from the latest valid response for each page.
    """
    tables = Tables(spark, data_dir)
    collection = tables.new_store(ARTICLES).collection(ARTICLES.name)
    article_responses = tables["model_responses"].filter(
        col("collection") == ARTICLES.name
    )
    valid = loading.check_responses(article_responses, [ARTICLES]).filter(
        loading.is_valid_response()
    )
    entries = (
        loading.to_collection_entries(valid, ARTICLES)
        .select("response_id", *ARTICLES.columns)
        .dropna()
    )
    latest_entries = checkpoint(first_per_key(entries, "pageid", [desc("response_id")]))
    stage_hits = []

    def run_search() -> None:
        hits = sql.search_stored(collection, tables["saved_searches"])
        stage_hits.append(
            checkpoint(hits.select(lit(len(stage_hits) + 1).alias("stage"), "*"))
        )

    run_search()
    collection.upsert(latest_entries)
    run_search()
    maintenance.prune_orphans(collection, ARTICLE_PAGES, tables["articles"])
    run_search()
    collection.replace(latest_entries)
    run_search()
    return union_all(stage_hits)


def merge_term_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge French and English nouns into one vocabulary, preferring French on key conflicts."""
    tables = Tables(spark, data_dir)
    snapshots = tables.snapshots(WORDS, DEFINITIONS)
    return maintenance.merge_collections(tables.new_store(), "vocabulary", *snapshots)


def prune_orphan_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete entries with no source row from all four collections and return them."""
    tables = Tables(spark, data_dir)
    store = tables.new_store(*STANDARD_SPECS)

    def prune(corpus: Corpus) -> DataFrame:
        return maintenance.prune_orphans(
            store.ensure(corpus.spec), corpus, tables.source(corpus)
        )

    return union_all(
        run_concurrently(spark, [partial(prune, corpus) for corpus in STANDARD_CORPORA])
    )


def sync_and_compact_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and prune the articles, compact the changes into one commit, and return all rows."""
    tables = Tables(spark, data_dir)
    collection = tables.new_store(ARTICLES).collection(ARTICLES.name)
    maintenance.refresh_articles(collection, tables["articles"], api.DEFAULT_EMBEDDER)
    maintenance.prune_orphans(collection, ARTICLE_PAGES, tables["articles"])
    collection.compact()
    return collection.read().select(ARTICLES.columns)


def dump_and_restore_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cards as text files, restore them into an empty store, and return its rows."""
    tables = Tables(spark, data_dir)
    dump_dir = work_folder(spark, "dump")
    write_dump(tables.snapshot(CARDS), dump_dir)
    return maintenance.restore(tables.new_store(), dump_dir).read()


def quantize_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write definition vectors quantized to one byte per element, with their quantization error."""
    vectors = Tables(spark, data_dir).snapshot(DEFINITIONS).usable()
    return publish(quantize(vectors), "compact-definitions")
