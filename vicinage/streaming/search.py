"""Streaming search: new requests against stored vectors, and saved searches against new vectors."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    isnull,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.streaming import DataStreamWriter

from vicinage.embedders import Embedder
from vicinage.operators.embedding import embed
from vicinage.operators.matching import MAX_HITS, SCOPE, SCOPES, VECTOR, Matcher
from vicinage.operators.ranking import RANK, top_k
from vicinage.operators.search import QuerySet
from vicinage.operators.selection import adaptive_join, union_all
from vicinage.operators.validation import REASON
from vicinage.plans.searches import (
    DEFAULT_HITS,
    SEARCH_ID,
    limit_or_default,
    unanswerable_reason,
)
from vicinage.runtime import run_concurrently, configured_with, materialize
from vicinage.store import CollectionSpec, Snapshot, VectorStore
from vicinage.streaming.copies import deduplicate_stream

REQUEST_HITS = "request_hits"
REJECTED_REQUESTS = "requests"
STANDING_HITS = "standing_hits"


def answer_requests(
    store: VectorStore,
    current_collections: Callable[[], Sequence[Snapshot]],
    embedder: Embedder,
    requests: DataFrame,
) -> DataStreamWriter:
    """Deduplicate requests by `request_id` and append their hits to the `request_hits` table.

    Each micro-batch searches the current collection snapshots. Invalid requests are written to
    the store's rejected rows.
    """
    schema = f"request_id bigint, {RANK} int, item_key string, dst double"
    hits_table = store.ensure_table(REQUEST_HITS, schema, ["request_id", RANK])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        collections = current_collections()
        reason = unanswerable_reason(collections).when(
            col(MAX_HITS) < 1, "no_hits_wanted"
        )
        validated = materialize(
            batch_df.withColumn(REASON, reason), rejected=count(REASON)
        )
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        writes = []
        if hits_table.state().notes.get("batch") != [query_id, batch_id]:
            get_hits = partial(
                _hits, validated.rows.filter(isnull(REASON)), collections, embedder
            )
            writes.append(
                lambda: hits_table.append(get_hits(), batch=[query_id, batch_id])
            )
        if validated.metrics["rejected"]:
            rejected_df = validated.rows.filter(isnotnull(REASON))
            writes.append(lambda: store.reject(REJECTED_REQUESTS, rejected_df))
        # Stateful streaming disables adaptive query execution; re-enable it for these batch writes.
        with configured_with(
            batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"
        ):
            run_concurrently(store.spark, writes)

    return deduplicate_stream(requests, "request_id").writeStream.foreachBatch(
        process_batch
    )


def _hits(
    requests: DataFrame, collections: Sequence[Snapshot], embedder: Embedder
) -> DataFrame:
    """Search once per distinct (collection, text) pair and join the hits back to the requests."""
    for collection in collections:
        collection.spec.require_model(embedder)
    query_hash = sha2(to_json(struct("collection", "text")), 256).alias("question")
    keyed = requests.select(
        "request_id", "collection", "text", query_hash, limit_or_default()
    )
    deduped = keyed.groupBy("question", "collection", "text").agg(
        F.max(MAX_HITS).alias(MAX_HITS)
    )
    vector = embed("text", embedder).alias(VECTOR)
    queries = deduped.select(
        "question", MAX_HITS, array("collection").alias(SCOPES), vector
    )

    items = union_all(snap.labelled() for snap in collections).withColumnRenamed(
        "collection", SCOPE
    )
    hits = QuerySet(queries, ["question"]).find(items, Matcher(["item_key"]))
    request_hits = adaptive_join(
        keyed, hits.select("question", RANK, "item_key", "dst"), "question"
    )
    return request_hits.filter(col(RANK) <= col(MAX_HITS))


def keep_standing_hits(
    store: VectorStore,
    searches: QuerySet,
    spec: CollectionSpec,
    arrivals: DataFrame,
    k: int = DEFAULT_HITS,
) -> DataStreamWriter:
    """Maintain each saved search's `k` nearest neighbors so far in the `standing_hits` table.

    Only the vectors in the current micro-batch are scored. Their hits are merged with the stored
    top-k results, so no other state is needed.
    """
    key = spec.key.name
    schema = f"{SEARCH_ID} bigint, {RANK} int, `{key}` {spec.key.data_type}, dst double"
    hits_table = store.ensure_table(STANDING_HITS, schema, [SEARCH_ID, RANK])

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        new_hits = searches.find(Snapshot(spec, batch_df).usable(), Matcher([key], k=k))
        candidates = union_all(
            df.select(SEARCH_ID, key, "dst") for df in (new_hits, hits_table.read())
        )
        hits_table.free_retired()
        hits_table.replace(top_k(candidates.distinct(), [SEARCH_ID], ["dst", key], k))

    return arrivals.writeStream.foreachBatch(merge_batch)
