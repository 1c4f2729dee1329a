"""Ingest source files, embed text and populate collections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vicinage import api
from vicinage.embedders import Embedder, InProcessService, OnnxEmbedder, ServiceEmbedder
from vicinage.functions.text import render_prompt
from vicinage.functions.vectors import is_nonzero
from vicinage.operators.embedding import embed
from vicinage.operators.matching import VECTOR, Matcher
from vicinage.operators.ranking import RANK
from vicinage.operators.search import QuerySet
from vicinage.operators.selection import adaptive_join, union_all
from vicinage.plans.corpora import (
    ARTICLE_PAGES,
    ENGLISH_NOUNS,
    FRENCH_NOUNS,
    STANDARD_CORPORA,
    Corpus,
)
from vicinage.plans.indexing import index_corpora, index_corpus
from vicinage.plans.retrieval import search_named_collections
from vicinage.plans.searches import DEFAULT_HITS
from vicinage.queries.tables import Tables, publish
from vicinage.runtime import run_concurrently, ensure_parallelism, work_folder
from vicinage.sources.deliveries import land_files
from vicinage.sources.dictionary import read_dictionary
from vicinage.sources.lexicon import read_lexicon
from vicinage.store import (
    ARTICLES,
    CARDS,
    DEFINITIONS,
    WORDS,
    CollectionSpec,
    Field,
    Snapshot,
)

# Spark config key for the pretrained model directory.
NEURAL_MODEL_SETTING = "spark.vicinage.neuralModel"

DOCUMENTS = Corpus(
    CollectionSpec(
        "documents", Field("doc_id", "bigint"), (Field("lang"),), dimension=1024
    ),
    prompts={"embedding": "{text}"},
    position=("doc_id",),
)


def _stage_source_files(tables: Tables, *suffixes: str) -> str:
    """Stage the source files matching `suffixes` in a new directory and return its path."""
    staging_dir = work_folder(tables.spark, "deliveries")
    land_files(tables["source_files"], staging_dir, suffixes)
    return staging_dir


def _stage_files_and_store(tables: Tables, suffix: str, spec: CollectionSpec) -> list:
    """Concurrently stage the source files and create a store containing their target collection."""
    tasks = [
        partial(_stage_source_files, tables, suffix),
        partial(tables.new_store, spec),
    ]
    return run_concurrently(tables.spark, tasks)


def load_dictionary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dictionary source files into one table of numbered records."""
    records = read_dictionary(
        spark, _stage_source_files(Tables(spark, data_dir), ".csv")
    )
    return publish(records.drop("file"), "dictionary-records")


def load_lexicon_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plain and zipped lexicon files into one table and report the unusable files."""
    lexicon = read_lexicon(
        spark, _stage_source_files(Tables(spark, data_dir), ".tsv", ".zip")
    )
    records, _ = run_concurrently(
        spark,
        [
            lambda: publish(lexicon.records.drop("file"), "lexicon-records"),
            lambda: publish(lexicon.unusable, "unusable-files"),
        ],
    )
    return records


def index_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index new nouns from the dictionary source files and return them with their prompts."""
    staging_dir, store = _stage_files_and_store(
        Tables(spark, data_dir), ".csv", DEFINITIONS
    )
    run = api.index_definitions(staging_dir, store)
    prompt = render_prompt(ENGLISH_NOUNS.prompts["embedding"]).alias("prompt")
    return run.added.select("word", "language", prompt, "embedding")


def index_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index new French nouns from the lexicon archives and return them."""
    staging_dir, store = _stage_files_and_store(Tables(spark, data_dir), ".zip", WORDS)
    return api.index_words(staging_dir, store).added.select(*WORDS.columns)


def index_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index new articles and return them with their source row numbers."""
    tables = Tables(spark, data_dir)
    run = api.index_articles(tables.path("articles"), tables.new_store(ARTICLES))
    return run.added.select("row_no", *ARTICLES.columns)


def index_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index one printing per new card name in both views and return the new entries."""
    tables = Tables(spark, data_dir)
    run = api.index_cards(tables.path("cards"), tables.new_store(CARDS))
    return run.added.select(*CARDS.columns)


def index_cards_in_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index new card names into a database table and return all its rows with an `added` flag."""
    tables = Tables(spark, data_dir)
    database, table = tables.new_database_table(CARDS)
    run = api.index_cards_in_database(
        tables.path("cards"), database, table, tables.new_store()
    )
    added = run.added.select("uuid", lit(True).alias("added"))
    cards = adaptive_join(
        database.read(spark, CARDS, table).rows, added, "uuid", "left"
    ).fillna(False)
    return cards.select("uuid", "name", "added", *CARDS.vectors)


def resume_interrupted_indexing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index three corpora, interrupt each after the first of two commits, then resume.

    Returns all rows added by the two runs, read back from the store.
    """
    tables = Tables(spark, data_dir)
    corpora = [FRENCH_NOUNS, ENGLISH_NOUNS, ARTICLE_PAGES.rejecting_nulls()]
    sources = [(corpus, tables.source(corpus)) for corpus in corpora]
    store = tables.new_store(*(corpus.spec for corpus in corpora))
    collections = [store.ensure(corpus.spec) for corpus in corpora]
    start_commits = [collection.last_commit for collection in collections]

    index_corpora(store, sources, api.DEFAULT_EMBEDDER, commits=2, stop_after=1)
    index_corpora(store, sources, api.DEFAULT_EMBEDDER)

    added = (
        collection.snapshot(after=commit)
        for collection, commit in zip(collections, start_commits)
    )
    return union_all(
        snapshot.rows.select(snapshot.label, snapshot.item_key, "embedding")
        for snapshot in added
    )


def embed_through_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed all articles using batched JSON requests to an in-process embedding service."""
    model = api.DEFAULT_EMBEDDER
    service = ServiceEmbedder(
        "in-process", model.name, transport=InProcessService(model)
    )
    articles = ensure_parallelism(
        Tables(spark, data_dir)["articles"].select("row_no", "content")
    )
    return articles.select("row_no", embed("content", service).alias("embedding"))


def index_and_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index a custom, declaratively defined corpus, then search it with a table of query texts."""
    tables = Tables(spark, data_dir)
    embedder = api.DEFAULT_EMBEDDER
    store = tables.new_store()
    index_corpus(store, DOCUMENTS, tables["documents"], embedder)

    query_vectors = tables["benchmark"].select(
        "item_id", embed("text", embedder).alias(VECTOR)
    )
    queries = QuerySet(query_vectors.filter(is_nonzero(VECTOR)), ["item_id"])
    documents = (
        store.collection("documents")
        .snapshot()
        .usable("lang")
        .filter(is_nonzero(VECTOR))
    )
    hits = queries.find(documents, Matcher(["doc_id"], k=DEFAULT_HITS))
    return hits.select("item_id", RANK, "doc_id", "lang", "dst")


def _index_all_corpora(tables: Tables, embedder: Embedder) -> list[Snapshot]:
    """Index all four corpora from source into an empty store and return their snapshots."""
    store = tables.new_store()
    index_corpora(
        store,
        [(corpus, tables.source(corpus)) for corpus in STANDARD_CORPORA],
        embedder,
    )
    return [store.ensure(corpus.spec).snapshot() for corpus in STANDARD_CORPORA]


def index_all_and_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty store from all four sources and run the saved text searches against it."""
    tables = Tables(spark, data_dir)
    embedder = api.DEFAULT_EMBEDDER
    collections = _index_all_corpora(tables, embedder)
    return search_named_collections(
        tables["saved_searches"], collections, embedder
    ).hits


def index_with_neural_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all four corpora with the pretrained model set in `spark.vicinage.neuralModel`."""
    embedder = OnnxEmbedder.distribute(spark, spark.conf.get(NEURAL_MODEL_SETTING))
    collections = _index_all_corpora(Tables(spark, data_dir), embedder)
    return union_all(snapshot.labelled() for snapshot in collections).withColumnRenamed(
        VECTOR, "embedding"
    )
