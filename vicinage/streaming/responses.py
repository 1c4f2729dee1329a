"""Streaming ingestion and progress tracking for responses from a long-running embedding job."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from vicinage.functions.responses import is_successful_response, parse_answers
from vicinage.operators.selection import first_per_key
from vicinage.plans.loading import (
    to_collection_entries,
    check_responses,
    first_violation,
    is_valid_response,
    reject_responses,
)
from vicinage.runtime import Materialized, run_concurrently, materialize
from vicinage.store import Collection, Field, VectorStore
from vicinage.streaming.copies import deduplicate_stream

PROGRESS = "embedding_progress"
REJECTED_UPSERTS = "upserts"

_VERSION_FIELDS = (Field("received_at", "timestamp"), Field("response_id", "bigint"))


def upsert_newest(
    store: VectorStore, names: Sequence[str], responses: DataFrame
) -> DataStreamWriter:
    """Upsert responses into the named collections, keeping the latest valid vector per key.

    The response timestamp and ID are stored in the same commit as the vector, so a late or
    duplicate response never overwrites a newer one. A null timestamp sorts as the oldest.
    Invalid responses are written to the store's `rejected_upserts` table.
    """
    collections = [store.collection(name) for name in names]
    for collection in collections:
        collection.add_attributes(*_VERSION_FIELDS)
    specs = [collection.spec for collection in collections]
    required_key_specs = [
        replace(spec, key=replace(spec.key, required=True)) for spec in specs
    ]

    def upsert_batch(batch: DataFrame, _: int) -> None:
        checked = materialize(
            check_responses(batch, required_key_specs),
            invalid=count_if(~is_valid_response()),
            targets=collect_set(when(is_valid_response(), col("collection"))),
        )
        writes = [
            partial(_upsert_if_newer, collection, checked)
            for collection, spec in zip(collections, specs)
            if spec.name in checked.metrics["targets"]
        ]
        if checked.metrics["invalid"]:
            reason = first_violation()
            writes.append(
                partial(reject_responses, store, REJECTED_UPSERTS, checked.rows, reason)
            )
        run_concurrently(store.spark, writes)

    return responses.filter(col("collection").isin(*names)).writeStream.foreachBatch(
        upsert_batch
    )


def _upsert_if_newer(collection: Collection, checked: Materialized) -> None:
    # Null fields sort first, so an entry not created from a response is older than any response.
    version = struct(*(field.name for field in _VERSION_FIELDS))
    snapshot = collection.snapshot()
    stored_versions = snapshot.rows.select(
        snapshot.item_key, version.alias("stored_version")
    )
    entries = to_collection_entries(
        checked.rows.filter(is_valid_response()), snapshot.spec
    )
    latest_entries = first_per_key(entries, "item_key", [version.desc()])
    joined = latest_entries.join(
        checked.narrow(stored_versions, "item_key"), "item_key", "left"
    )
    is_newer = isnull("stored_version") | (version > col("stored_version"))
    collection.upsert(joined.filter(is_newer))


def track_progress(
    store: VectorStore, names: Sequence[str], responses: DataFrame
) -> DataStreamWriter:
    """Maintain hourly counts per collection in the store's `embedding_progress` table.

    There is no watermark because arbitrarily late responses must still update their window. Each
    micro-batch upserts only the windows it changed. Collections not in `names` count as 'other'.
    """
    succeeded = is_successful_response()
    label = when(col("collection").isin(*names), col("collection")).otherwise("other")
    outcomes = parse_answers(responses.filter(isnotnull("received_at"))).select(
        "response_id",
        window("received_at", "1 hour")["start"].alias("hour_start"),
        label.alias("collection"),
        succeeded.alias("succeeded"),
        when(succeeded, col("total_duration")).alias("nanos"),
    )
    hourly_stats = (
        deduplicate_stream(outcomes, "response_id")
        .groupBy("hour_start", "collection")
        .agg(
            count("*").alias("responses"),
            count_if(~col("succeeded")).alias("failed"),
            coalesce(F.sum("nanos"), lit(0)).alias("model_nanos"),
        )
    )
    schema = ", ".join(f"{name} {data_type}" for name, data_type in hourly_stats.dtypes)
    progress_table = store.ensure_table(PROGRESS, schema, ["hour_start", "collection"])
    return hourly_stats.writeStream.outputMode("update").foreachBatch(
        lambda updates, _: progress_table.upsert(updates)
    )
