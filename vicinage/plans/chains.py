"""Multi-hop searches that reuse hits as queries. Each hop batches all searches into one scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnotnull, lit, zip_with

from vicinage.embedders import Embedder
from vicinage.functions.text import render_template
from vicinage.operators.aggregates import mean_vectors
from vicinage.operators.matching import VECTOR, Matcher
from vicinage.operators.ranking import RANK, top_k
from vicinage.operators.search import QuerySet
from vicinage.operators.selection import union_all
from vicinage.plans.searches import (
    DEFAULT_HITS,
    SEARCH_ID,
    queries_from_text,
    queries_from_vectors,
)
from vicinage.runtime import materialize
from vicinage.store import Snapshot

LINK_PREFIX = "https://catalog.example/serie/"

_TERM_LABEL = "[{language}] ({unrounded:.3f}) {word}"


def _nearest_terms_matcher(k: int) -> Matcher:
    """Build a matcher for the `k` nearest words per vocabulary in a union of vocabularies."""
    return Matcher(["word", "language"], k=k, per="collection")


def find_related_terms(
    searches: DataFrame,
    articles: Snapshot,
    vocabularies: Sequence[Snapshot],
    embedder: Embedder,
    link_prefix: str = LINK_PREFIX,
    k: int = 10,
) -> DataFrame:
    """Find each text's nearest article, then that article's `k` nearest terms per vocabulary."""
    queries = queries_from_text(searches, [articles, *vocabularies], embedder)
    pages = articles.vectors().filter(isnotnull(VECTOR))
    nearest_articles = queries.find(pages, Matcher(["pageid"], k=1, keep_vector=True))
    article_queries = QuerySet(
        nearest_articles.select(SEARCH_ID, "pageid", VECTOR), [SEARCH_ID]
    )
    terms = union_all(vocab.vectors("language", vocab.label) for vocab in vocabularies)
    return article_queries.find(terms, _nearest_terms_matcher(k)).select(
        SEARCH_ID,
        "pageid",
        concat(lit(link_prefix), render_template("{pageid}")).alias("url"),
        "collection",
        RANK,
        "word",
        "language",
        "dst",
        render_template(_TERM_LABEL).alias("label"),
    )


def explain_card_hits(
    searches: DataFrame,
    cards: Snapshot,
    vocabularies: Sequence[Snapshot],
    num_hits: int = DEFAULT_HITS,
    k: int = 10,
) -> DataFrame:
    """Find each search's nearest cards, then each card's `k` nearest terms per vocabulary.

    Terms are computed once per card, even if several searches return it.
    """
    queries = queries_from_vectors(searches, [cards, *vocabularies])
    nearest_cards = queries.find(cards.usable(), Matcher(["uuid"], k=num_hits))
    hits = materialize(
        nearest_cards.select(SEARCH_ID, col(RANK).alias("card_rank"), "uuid")
    )
    card_queries = QuerySet(
        cards.vectors().join(hits.for_join(), "uuid", "left_semi"), ["uuid"]
    )
    terms = union_all(vocab.usable("language", vocab.label) for vocab in vocabularies)
    card_terms = card_queries.find(terms, _nearest_terms_matcher(k)).join(
        hits.for_join(), "uuid"
    )
    return card_terms.select(
        SEARCH_ID, "card_rank", "uuid", "collection", RANK, "word", "dst"
    )


def refine_by_feedback(
    searches: DataFrame,
    collection: Snapshot,
    num_rounds: int = 3,
    k: int = DEFAULT_HITS,
    weight: float = 0.5,
) -> DataFrame:
    """Refine queries by pseudo-relevance feedback (Rocchio, 1971) and return every round's hits.
    Each new query interpolates by `weight` from the original vector to the previous hits' mean.
    """
    key = collection.key
    original = queries_from_vectors(searches, [collection])
    queries, results = original, []
    for round_no in range(1, num_rounds + 1):
        hits = queries.find(collection.usable(), Matcher([key], k=k))
        hits = hits.select(SEARCH_ID, lit(round_no).alias("round_no"), RANK, key, "dst")
        if round_no < num_rounds:
            materialized = materialize(hits)
            hits = materialized.rows
            means = mean_vectors(
                collection.vectors().join(materialized.for_join(), key),
                SEARCH_ID,
                VECTOR,
            )
            updated = zip_with(
                VECTOR, "mean", lambda x, mean: (1 - weight) * x + weight * mean
            )
            refined = original.rows.join(means, SEARCH_ID).select(
                SEARCH_ID, updated.alias(VECTOR)
            )
            queries = QuerySet(refined, [SEARCH_ID])
        results.append(hits)
    return union_all(results)


def expand_neighbourhoods(
    searches: DataFrame,
    collection: Snapshot,
    max_hops: int = 4,
    num_neighbours: int = 5,
) -> DataFrame:
    """Return the entries within `max_hops` of each search's top hit in the k-NN graph.

    Edges are computed only for the breadth-first frontier, so the cost is linear rather than
    quadratic in the collection size.
    """
    key, items = collection.key, collection.usable()
    seeds = queries_from_vectors(searches, [collection]).find(
        items, Matcher([key], k=1)
    )
    visited = materialize(seeds.select(SEARCH_ID, key, lit(0).alias("hops")))
    targets = items.withColumnRenamed(key, "target")
    for hop in range(max_hops):
        frontier = visited.for_join().filter(col("hops") == hop)
        queries = QuerySet(collection.vectors().join(frontier, key, "left_semi"), [key])
        hits = queries.find(targets, Matcher(["target"], k=num_neighbours + 1))
        neighbours = hits.filter(col(key) != col("target"))
        edges = top_k(neighbours, [key], ["dst", "target"], num_neighbours).join(
            frontier, key
        )
        next_hop = edges.select(SEARCH_ID, "target", lit(hop + 1)).toDF(
            SEARCH_ID, key, "hops"
        )
        min_hops = F.min("hops").alias("hops")
        visited = materialize(
            union_all([visited.rows, next_hop]).groupBy(SEARCH_ID, key).agg(min_hops)
        )
    return visited.rows
