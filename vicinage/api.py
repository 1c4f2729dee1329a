"""High-level API for setting up a store, indexing a source and running a single text query.

Where optional, `store` defaults to the current session's default store and `embedder` to the
feature hashing model.
"""

from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame

from vicinage.embedders import Embedder, HashingEmbedder
from vicinage.operators.ranking import RANK
from vicinage.plans import card_search, chains, retrieval
from vicinage.plans.corpora import (
    ARTICLE_PAGES,
    ENGLISH_CARDS,
    ENGLISH_NOUNS,
    FRENCH_NOUNS,
)
from vicinage.plans.indexing import IndexRun, index_corpus, index_into_database
from vicinage.plans.searches import DEFAULT_HITS, SEARCH_ID, create_single_search
from vicinage.runtime import build_session, run_concurrently
from vicinage.sources.dictionary import read_dictionary
from vicinage.sources.jdbc import Database
from vicinage.sources.lexicon import DEFAULT_MEMBER, read_lexicon
from vicinage.sources.parquet import read_with_row_numbers
from vicinage.store import VectorStore

DEFAULT_EMBEDDER = HashingEmbedder()
REJECTED_FILES_NAME = "files"


def default_store() -> VectorStore:
    return VectorStore(build_session())


def create_collections(store: VectorStore | None = None) -> None:
    """Create any of the four standard collections that are missing, preserving existing data."""
    (store or default_store()).create()


def reset_collection(name: str, store: VectorStore | None = None) -> None:
    """Drop a collection and recreate it empty. Raise an error if the name is unknown."""
    (store or default_store()).reset_collection(name)


def reset_database(store: VectorStore | None = None) -> None:
    """Drop the entire store and recreate it with four empty collections."""
    (store or default_store()).reset()


def index_definitions(
    folder: str,
    store: VectorStore,
    embedder: Embedder = DEFAULT_EMBEDDER,
    **options: Any,
) -> IndexRun:
    """Index each new English noun from the dictionary files in `folder` by its first definition.

    Files are ordered by file ID, falling back to file name. As in the other indexing functions,
    `options` accepts the keyword arguments of `index_corpus`.
    """
    corpus = replace(ENGLISH_NOUNS, position=("file_id", "file", "record_no"))
    return index_corpus(
        store, corpus, read_dictionary(store.spark, folder), embedder, **options
    )


def index_words(
    folder: str,
    store: VectorStore,
    embedder: Embedder = DEFAULT_EMBEDDER,
    member: str = DEFAULT_MEMBER,
    **options: Any,
) -> IndexRun:
    """Index the new lemmas of French singular nouns from the lexicon files in `folder`.

    Invalid files are recorded in `store.rejected("files")`.
    """
    corpus = replace(FRENCH_NOUNS, position=("file", "record_no"))
    columns = ("lemme", "cgram", "nombre")
    lexicon = read_lexicon(
        store.spark, folder, member, columns, keep=corpus.is_selected()
    )
    index_run, _ = run_concurrently(
        store.spark,
        [
            lambda: index_corpus(store, corpus, lexicon.records, embedder, **options),
            lambda: store.reject(REJECTED_FILES_NAME, lexicon.unusable),
        ],
    )
    return index_run


def index_articles(
    path: str, store: VectorStore, embedder: Embedder = DEFAULT_EMBEDDER, **options: Any
) -> IndexRun:
    """Index the full `content` of each new `id` in a Parquet source as a single vector."""
    return index_corpus(
        store,
        ARTICLE_PAGES,
        read_with_row_numbers(store.spark, path),
        embedder,
        **options,
    )


def index_cards(
    path: str,
    store: VectorStore,
    embedder: Embedder = DEFAULT_EMBEDDER,
    prompts: Mapping[str, str] | None = None,
    **options: Any,
) -> IndexRun:
    """Index one printing per new card name in a Parquet catalogue, with two embedding views.

    `prompts` overrides the prompt template for `base_embedding`, `full_embedding` or both.
    """
    corpus = replace(
        ENGLISH_CARDS, prompts={**ENGLISH_CARDS.prompts, **(prompts or {})}
    )
    return index_corpus(
        store, corpus, read_with_row_numbers(store.spark, path), embedder, **options
    )


def index_cards_in_database(
    path: str,
    database: Database,
    table: str,
    store: VectorStore | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
    **options: Any,
) -> IndexRun:
    """Like `index_cards`, but write to an existing JDBC table. Rejected cards go to the store."""
    store = store or default_store()
    source_df = read_with_row_numbers(store.spark, path)
    return index_into_database(
        store, ENGLISH_CARDS, source_df, embedder, database, table, **options
    )


def search(
    collection: str,
    text: str,
    limit: int = DEFAULT_HITS,
    store: VectorStore | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
    vector: str | None = None,
) -> DataFrame:
    """Return the nearest neighbors of `text` in a collection.

    `vector` names the vector column to search and defaults to the collection's first.
    """
    store = store or default_store()
    snapshot = store.collection(collection).snapshot()
    target = snapshot.view(vector) if vector else snapshot
    query_df = create_single_search(store.spark, text, collection)
    results = retrieval.search_named_collections(query_df, [target], embedder, limit)
    return results.hits.drop(SEARCH_ID).orderBy(RANK)


def search_cards(
    catalogue: str,
    text: str,
    limit: int = DEFAULT_HITS,
    store: VectorStore | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Return the cards nearest to `text` in each embedding view.

    Hits are enriched with the card name and text from the Parquet `catalogue`.
    """
    store = store or default_store()
    query_df = create_single_search(store.spark, text, limit=limit)
    cards = store.collection("cards").snapshot()
    printings_df = read_with_row_numbers(store.spark, catalogue)
    hits_df = card_search.search_cards(query_df, cards, printings_df, embedder)
    return hits_df.drop(SEARCH_ID).orderBy("view", RANK)


def related_terms(
    text: str,
    link_prefix: str = chains.LINK_PREFIX,
    store: VectorStore | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Return the article nearest to `text`, with that article's nearest words and definitions."""
    store = store or default_store()
    articles, *vocabularies = (
        store.collection(name).snapshot()
        for name in ("articles", "words", "definitions")
    )
    query_df = create_single_search(store.spark, text)
    terms_df = chains.find_related_terms(
        query_df, articles, vocabularies, embedder, link_prefix
    )
    return terms_df.drop(SEARCH_ID).orderBy("collection", RANK)
