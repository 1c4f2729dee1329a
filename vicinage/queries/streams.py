"""Streaming queries. Each replays a full table in three batches, restarting between batches."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from vicinage.api import DEFAULT_EMBEDDER
from vicinage.operators.selection import union_all
from vicinage.plans.corpora import ARTICLE_PAGES, FRENCH_NOUNS, Corpus
from vicinage.plans.searches import queries_from_vectors
from vicinage.queries.tables import Tables
from vicinage.runtime import work_folder
from vicinage.store import (
    ARTICLES,
    CARDS,
    DEFINITIONS,
    STANDARD_SPECS,
    WORDS,
    Field,
    Snapshot,
)
from vicinage.streaming.inbox import (
    StreamingJob,
    replay,
    waves_in_any_order,
    split_into_ordered_batches,
)
from vicinage.streaming.indexing import (
    CARDS_BY_NAME,
    index_best_printings,
    index_new_rows,
)
from vicinage.streaming.responses import PROGRESS, track_progress, upsert_newest
from vicinage.streaming.search import (
    REQUEST_HITS,
    STANDING_HITS,
    answer_requests,
    keep_standing_hits,
)


def _replay_as_stream(rows: DataFrame, key: str, job: StreamingJob) -> None:
    replay(waves_in_any_order(rows, key), job, work_folder(rows.sparkSession, "stream"))


def _index_from_stream(tables: Tables, corpus: Corpus) -> DataFrame:
    """Stream a corpus into its stored collection in source order and return the inserted rows."""
    store = tables.new_store(corpus.spec)
    collection = store.ensure(corpus.spec)
    start_commit = collection.last_commit
    batches = split_into_ordered_batches(tables.source(corpus), *corpus.position)
    job = partial(index_new_rows, store, corpus, DEFAULT_EMBEDDER)
    replay(batches, job, work_folder(tables.spark, "stream"))
    return collection.read(after=start_commit)


def stream_index_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index articles as they arrive, storing the source row number with each vector."""
    corpus = replace(
        ARTICLE_PAGES, spec=ARTICLES.with_attributes(Field("row_no", "bigint"))
    )
    return _index_from_stream(Tables(spark, data_dir), corpus)


def stream_index_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each new French noun once as lexicon records arrive."""
    return _index_from_stream(Tables(spark, data_dir), FRENCH_NOUNS)


def stream_index_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an index of the best printing per card name as printings arrive."""
    tables = Tables(spark, data_dir)
    store = tables.new_store()
    _replay_as_stream(
        tables["cards"],
        "row_no",
        partial(index_best_printings, store, DEFAULT_EMBEDDER),
    )
    return store.read(CARDS_BY_NAME.name).select(
        "name", "uuid", "row_no", *CARDS.vectors
    )


def stream_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each incoming search request once and return the hits."""
    tables = Tables(spark, data_dir)
    store = tables.new_store()
    job = partial(answer_requests, store, tables.snapshots, DEFAULT_EMBEDDER)
    _replay_as_stream(tables["search_requests"], "request_id", job)
    return store.read(REQUEST_HITS)


def stream_standing_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five articles for each saved search as vectors arrive."""
    tables = Tables(spark, data_dir)
    store = tables.new_store()
    articles = tables.snapshot(ARTICLES)
    searches = queries_from_vectors(tables["saved_searches"], [articles])
    _replay_as_stream(
        articles.rows, "pageid", partial(keep_standing_hits, store, searches, ARTICLES)
    )
    return store.read(STANDING_HITS)


def stream_upsert_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming responses into three collections and return the inserted and updated rows."""
    tables = Tables(spark, data_dir)
    specs = (WORDS, DEFINITIONS, ARTICLES)
    store = tables.new_store(*specs)
    job = partial(upsert_newest, store, [spec.name for spec in specs])
    _replay_as_stream(tables["model_responses"], "response_id", job)

    def get_upserted_rows(initial: Snapshot) -> DataFrame:
        existing_keys = initial.rows.select(initial.key, lit("update").alias("action"))
        upserted = store.read(initial.spec.name).filter(isnotnull("response_id"))
        changes = upserted.join(existing_keys, initial.key, "left").fillna(
            {"action": "insert"}
        )
        return changes.select(
            initial.label, initial.item_key, "response_id", "action", "embedding"
        )

    return union_all(map(get_upserted_rows, tables.snapshots(*specs)))


def stream_embedding_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly throughput and failures per collection as responses arrive."""
    tables = Tables(spark, data_dir)
    store = tables.new_store()
    job = partial(track_progress, store, [spec.name for spec in STANDARD_SPECS])
    _replay_as_stream(tables["model_responses"], "response_id", job)
    return store.read(PROGRESS)
