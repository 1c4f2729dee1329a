"""Exact search queries, each run as a batch over the saved searches table."""

from pyspark.sql import DataFrame, SparkSession

from vicinage import sql
from vicinage.api import DEFAULT_EMBEDDER
from vicinage.plans import card_search, chains, passages, retrieval
from vicinage.queries.tables import Tables, publish
from vicinage.store import ARTICLES, CARDS, DEFINITIONS, WORDS


def search_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 nearest entries for each text search in its target collection."""
    tables = Tables(spark, data_dir)
    searches = tables["saved_searches"]
    collections = tables.snapshots()
    results = retrieval.search_named_collections(
        searches, collections, DEFAULT_EMBEDDER
    )
    publish(results.unanswerable, "unanswerable-searches")
    return results.hits


def search_all_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest entries per search across all four collections."""
    tables = Tables(spark, data_dir)
    return retrieval.search_across_collections(
        tables["saved_searches"], tables.snapshots()
    )


def sql_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the query texts and find their nearest articles in a single SQL statement."""
    tables = Tables(spark, data_dir)
    return sql.search_texts(
        tables.snapshot(ARTICLES), DEFAULT_EMBEDDER, tables["saved_searches"]
    )


def radius_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all articles at distance 1 or less from each query vector."""
    tables = Tables(spark, data_dir)
    return retrieval.search_within_radius(
        tables["saved_searches"], tables.snapshot(ARTICLES), radius=1.0
    )


def search_other_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 definitions per search by cosine similarity and by inner product."""
    tables = Tables(spark, data_dir)
    return retrieval.search_by_similarity(
        tables["saved_searches"], tables.snapshot(DEFINITIONS)
    )


def reverse_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 nouns that best match each description, with their definitions."""
    tables = Tables(spark, data_dir)
    return retrieval.reverse_dictionary(
        tables["saved_searches"],
        tables.snapshot(DEFINITIONS),
        tables["dictionary_entries"],
    )


def hybrid_search_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 articles per search by fusing vector and keyword rankings."""
    tables = Tables(spark, data_dir)
    snapshot = tables.snapshot(ARTICLES)
    return retrieval.hybrid_search(
        tables["saved_searches"], snapshot, tables["articles"]
    )


def article_content_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each phrase searched for in the articles and the distance to its best hit."""
    tables = Tables(spark, data_dir)
    snapshot = tables.snapshot(ARTICLES)
    return retrieval.find_content_gaps(
        tables["search_requests"], snapshot, DEFAULT_EMBEDDER
    )


def search_article_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index article passages and return the top 5 articles per search with their best passage."""
    tables = Tables(spark, data_dir)
    indexed_passages = passages.index_passages(
        tables.new_store(), tables["articles"], DEFAULT_EMBEDDER
    )
    return passages.search_passages(
        tables["saved_searches"], indexed_passages, DEFAULT_EMBEDDER
    )


def search_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest cards per query text in both views, with name and rules text."""
    tables = Tables(spark, data_dir)
    return card_search.search_cards(
        tables["saved_searches"],
        tables.snapshot(CARDS),
        tables["cards"],
        DEFAULT_EMBEDDER,
    )


def search_cards_in_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the card vectors to a relational database and search them joined to the catalogue."""
    tables = Tables(spark, data_dir)
    database, table = tables.new_database_table(CARDS)
    cards = database.read(spark, CARDS, table).view("full_embedding")
    return card_search.search_printings(
        tables["saved_searches"], cards, tables["cards"]
    )


def nearest_cards_by_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest cards for each query vector supplied as a string literal."""
    tables = Tables(spark, data_dir)
    cards = tables.snapshot(CARDS)
    results = card_search.search_by_literal(
        tables["saved_searches"], cards, tables["cards"]
    )
    publish(results.unanswerable, "unusable-literals")
    return results.hits


def filtered_card_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest cards matching each search's type and cost filters."""
    tables = Tables(spark, data_dir)
    cards = tables.snapshot(CARDS).view("full_embedding")
    return card_search.search_filtered(tables["saved_searches"], cards, tables["cards"])


def fused_card_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 cards per search by fusing the base and full view rankings."""
    tables = Tables(spark, data_dir)
    return card_search.search_fused(tables["saved_searches"], tables.snapshot(CARDS))


def compare_card_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each search's results differ between the base and full card prompts."""
    tables = Tables(spark, data_dir)
    return card_search.compare_views(tables["saved_searches"], tables.snapshot(CARDS))


def diverse_card_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 cards per search, balancing relevance and diversity."""
    tables = Tables(spark, data_dir)
    return card_search.search_diverse(tables["saved_searches"], tables.snapshot(CARDS))


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query text's nearest article and that article's 10 nearest words and definitions."""
    tables = Tables(spark, data_dir)
    articles, *vocabularies = tables.snapshots(ARTICLES, WORDS, DEFINITIONS)
    return chains.find_related_terms(
        tables["saved_searches"], articles, vocabularies, DEFAULT_EMBEDDER
    )


def card_hit_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each search's top 5 cards using their nearest words and definitions."""
    tables = Tables(spark, data_dir)
    cards = tables.snapshot(CARDS).view("full_embedding")
    vocabularies = tables.snapshots(WORDS, DEFINITIONS)
    return chains.explain_card_hits(tables["saved_searches"], cards, vocabularies)


def feedback_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the articles in three passes, refining each query with pseudo-relevance feedback."""
    tables = Tables(spark, data_dir)
    return chains.refine_by_feedback(
        tables["saved_searches"], tables.snapshot(ARTICLES)
    )


def article_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles within four hops of each search's best hit in the k-NN graph."""
    tables = Tables(spark, data_dir)
    return chains.expand_neighbourhoods(
        tables["saved_searches"], tables.snapshot(ARTICLES)
    )
