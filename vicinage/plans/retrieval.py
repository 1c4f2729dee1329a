"""Exact search over one or more collections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    lit,
    min_by,
)

from vicinage.embedders import Embedder
from vicinage.functions.text import tokens
from vicinage.operators.embedding import embed
from vicinage.operators.joined_search import find_joined
from vicinage.operators.keywords import bm25
from vicinage.operators.matching import SCOPE, SCOPES, VECTOR, Matcher
from vicinage.operators.metrics import COSINE, INNER_PRODUCT
from vicinage.operators.ranking import RANK, fuse_rankings, top_k
from vicinage.operators.search import QuerySet
from vicinage.operators.selection import union_all
from vicinage.operators.validation import REASON
from vicinage.plans.corpora import ENGLISH_NOUNS, first_revisions
from vicinage.plans.searches import (
    DEFAULT_HITS,
    SEARCH_ID,
    SearchResults,
    queries_from_text,
    queries_from_vectors,
    unanswerable_reason,
)
from vicinage.store import Snapshot


def search_named_collections(
    searches: DataFrame,
    collections: Sequence[Snapshot],
    embedder: Embedder,
    k: int = DEFAULT_HITS,
) -> SearchResults:
    """Return the `k` nearest entries for each text search in its target collection.

    Collections that no search targets are not read. Entries without a vector rank last.
    """
    validated = searches.withColumn(REASON, unanswerable_reason(collections))
    scopes = array("collection").alias(SCOPES)
    queries = queries_from_text(
        validated.filter(isnull(REASON)), collections, embedder, scopes
    )
    items = union_all(
        snapshot.vectors(
            snapshot.label.alias(SCOPE),
            snapshot.item_key,
            col(snapshot.spec.shown_as or snapshot.key).cast("string").alias("item"),
        ).drop(snapshot.key)
        for snapshot in collections
    )
    hits = queries.find(items, Matcher(["item_key"], k=k)).select(
        SEARCH_ID, RANK, "item", "dst"
    )
    return SearchResults(
        hits, validated.filter(isnotnull(REASON)).select(SEARCH_ID, REASON)
    )


def search_across_collections(
    searches: DataFrame, collections: Sequence[Snapshot], k: int = 10
) -> DataFrame:
    """Return the `k` nearest entries per query vector across the union of `collections`."""
    items = union_all(collection.labelled() for collection in collections)
    hits = queries_from_vectors(searches, collections).find(
        items, Matcher(["collection", "item_key"], k=k)
    )
    return hits.select(SEARCH_ID, RANK, "collection", "item_key", "dst")


def search_within_radius(
    searches: DataFrame, collection: Snapshot, radius: float
) -> DataFrame:
    """Rank all entries within `radius` of each query vector, with no limit on the hit count."""
    matcher = Matcher([collection.key], radius=radius)
    hits = queries_from_vectors(searches, [collection]).find(
        collection.usable(), matcher
    )
    return hits.select(SEARCH_ID, collection.key, col(RANK).cast("int"), "dst")


def search_by_similarity(
    searches: DataFrame, collection: Snapshot, k: int = DEFAULT_HITS
) -> DataFrame:
    """Return the top `k` entries per query vector by cosine similarity and by inner product."""
    queries = queries_from_vectors(searches, [collection])
    return union_all(
        queries.find(
            collection.usable(), Matcher([collection.key], k=k, metric=metric)
        ).select(SEARCH_ID, lit(name).alias("metric"), RANK, collection.key, "score")
        for name, metric in {"cosine": COSINE, "inner_product": INNER_PRODUCT}.items()
    )


def reverse_dictionary(
    searches: DataFrame,
    definitions: Snapshot,
    dictionary: DataFrame,
    k: int = DEFAULT_HITS,
) -> DataFrame:
    """Return the nearest nouns per query vector, with their first definition and sense count."""

    def aggregate_definitions(entries: DataFrame) -> DataFrame:
        first_definition = min_by("definition", "line_no").alias("definition")
        return entries.groupBy("word").agg(first_definition, count("*").alias("senses"))

    queries = queries_from_vectors(searches, [definitions])
    nouns = dictionary.filter(ENGLISH_NOUNS.is_selected())
    hits = find_joined(
        queries,
        definitions.usable(),
        Matcher(["word"], k=k),
        nouns,
        aggregate_definitions,
    )
    return hits.select(SEARCH_ID, RANK, "word", "definition", "senses", "dst")


def hybrid_search(
    searches: DataFrame,
    collection: Snapshot,
    articles: DataFrame,
    k: int = 10,
    depth: int = 50,
) -> DataFrame:
    """Fuse the top `depth` vector hits and the top `depth` BM25 hits for each search.

    Keyword search covers exact term matches and pages that are not indexed yet.
    """
    vector_hits = queries_from_vectors(searches, [collection]).find(
        collection.usable(), Matcher(["pageid"], k=depth)
    )
    documents = first_revisions(articles, col("content").alias("text"))
    relevance = bm25(searches, SEARCH_ID, documents, "pageid")
    keyword_hits = top_k(relevance, [SEARCH_ID], [desc("relevance"), "pageid"], depth)
    rankings = union_all(
        ranking.select(SEARCH_ID, "pageid", RANK, lit(name).alias("ranking"))
        for name, ranking in {"vector": vector_hits, "keyword": keyword_hits}.items()
    )
    rank_columns = {"vector": "vector_rank", "keyword": "keyword_rank"}
    return fuse_rankings(rankings, SEARCH_ID, "pageid", "ranking", rank_columns, k)


def find_content_gaps(
    requests: DataFrame, collection: Snapshot, embedder: Embedder
) -> DataFrame:
    """Return the request count, best hit and distance for each phrase searched in a collection.

    Requests are deduplicated by phrase first, so a frequent phrase is searched only once.
    """
    collection.spec.require_model(embedder)
    phrases = (
        requests.filter(col("collection") == collection.spec.name)
        .groupBy(array_join(tokens("text"), " ").alias("phrase"))
        .agg(count_distinct("request_id").alias("requests"))
        .filter(col("phrase") != "")
    )
    queries = QuerySet(
        phrases.withColumn(VECTOR, embed("phrase", embedder)), ["phrase"]
    )
    best_hits = queries.find(
        collection.usable(), Matcher([collection.key], k=1)
    ).select("phrase", col(collection.key).alias(f"best_{collection.key}"), "dst")
    return queries.rows.drop(VECTOR).join(best_hits, "phrase", "left")
