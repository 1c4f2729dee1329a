"""Convert a table of searches into query vectors.

A search has a `search_id` and a `text` or an `embedding`. Some jobs also read its target
`collection` and its `max_hits`. A single search is represented as a one-row table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from vicinage.embedders import Embedder
from vicinage.functions.vectors import keep_usable
from vicinage.operators.embedding import embed
from vicinage.operators.matching import MAX_HITS, VECTOR
from vicinage.operators.search import QuerySet
from vicinage.store import Snapshot, common_dimension

SEARCH_ID = "search_id"
DEFAULT_HITS = 5


@dataclass(frozen=True)
class SearchResults:
    """Search `hits`, plus the `unanswerable` searches, each with a rejection `reason`."""

    hits: DataFrame
    unanswerable: DataFrame


def create_single_search(
    spark: SparkSession,
    text: str,
    collection: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        col("id").alias(SEARCH_ID),
        lit(collection).cast("string").alias("collection"),
        lit(text).cast("string").alias("text"),
        lit(limit).cast("int").alias(MAX_HITS),
    )


def limit_or_default() -> Column:
    """Return each search's hit limit, falling back to `DEFAULT_HITS` when it is null."""
    return coalesce(MAX_HITS, lit(DEFAULT_HITS)).alias(MAX_HITS)


def unanswerable_reason(collections: Sequence[Snapshot]) -> Column:
    """Return 'unknown_collection' or 'no_text' for an invalid search, otherwise null."""
    is_known = col("collection").isin(
        [collection.spec.name for collection in collections]
    )
    return when(~is_known.eqNullSafe(True), "unknown_collection").when(
        isnull("text"), "no_text"
    )


def queries_from_text(
    searches: DataFrame,
    targets: Sequence[Snapshot],
    embedder: Embedder,
    *extra_columns: Column | str
) -> QuerySet:
    """Embed each non-null text once. The model must be compatible with all `targets`."""
    for target in targets:
        target.spec.require_model(embedder)
    with_text = searches.filter(isnotnull("text"))
    vector = embed("text", embedder).alias(VECTOR)
    return QuerySet(with_text.select(SEARCH_ID, *extra_columns, vector), [SEARCH_ID])


def filter_valid_searches(
    searches: DataFrame, targets: Sequence[Snapshot], *extra_columns: Column | str
) -> DataFrame:
    """Keep the searches whose `embedding` is valid and matches the dimension of `targets`."""
    valid_searches = keep_usable(searches, "embedding", common_dimension(targets))
    return valid_searches.select(
        SEARCH_ID, *extra_columns, col("embedding").alias(VECTOR)
    )


def queries_from_vectors(
    searches: DataFrame, targets: Sequence[Snapshot], *extra_columns: Column | str
) -> QuerySet:
    """Build a query set from the valid client-supplied vectors."""
    return QuerySet(
        filter_valid_searches(searches, targets, *extra_columns), [SEARCH_ID]
    )
