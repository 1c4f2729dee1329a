"""Load precomputed vectors from embedding service responses.

A response has a `response_id`, its target `collection`, an `item_key`, a `detail` (the value of
the collection's first text attribute), the `model` and a JSON `body`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from vicinage.functions.responses import get_response_vector, parse_answers
from vicinage.functions.vectors import is_valid_vector, invalid_vector_reason
from vicinage.operators.selection import adaptive_join, union_all
from vicinage.operators.validation import REASON, find_key_conflicts, violations
from vicinage.runtime import checkpoint, run_concurrently, materialize
from vicinage.sources.parquet import save
from vicinage.store import CollectionSpec, VectorStore

# Each loader has its own table of rejected rows, so the loaders can run concurrently.
REJECTED_RESPONSES = "responses"
REJECTED_BATCHES = "batches"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse response bodies, deduplicating by `response_id` first to avoid redundant parsing.

    If the duplicate ids are small enough to broadcast, only their bodies are shuffled.
    """
    id_counts = responses.groupBy("response_id").count()
    duplicate_ids = materialize(
        id_counts.filter(col("count") > 1).select("response_id")
    )
    deduped = duplicate_ids.narrow(responses, "response_id").dropDuplicates(
        ["response_id"]
    )
    if duplicate_ids.fits_broadcast():
        deduped = union_all(
            [
                responses.join(duplicate_ids.for_join(), "response_id", "left_anti"),
                deduped,
            ]
        )
    return parse_answers(deduped)


def extract_vectors(responses: DataFrame, dimension: int) -> DataFrame:
    """Return each response's vector count, first vector (if valid) and error."""
    first_vector = get_response_vector()
    return parse_responses(responses).select(
        "response_id",
        array_size("embeddings").alias("n_vectors"),
        array_size(first_vector).alias("dims"),
        when(is_valid_vector(first_vector, dimension), first_vector).alias("embedding"),
        "error",
    )


def check_responses(responses: DataFrame, specs: Sequence[CollectionSpec]) -> DataFrame:
    """Parse responses and add `violations`, with a (`field`, `reason`) for each failed check."""
    per_target = [
        when(col("collection") == s.name, violations(_build_checks(s))) for s in specs
    ]
    unknown = violations({"collection": lit("unknown")})
    return parse_responses(responses).withColumn(
        "violations", coalesce(*per_target, unknown)
    )


def _build_checks(spec: CollectionSpec) -> dict[str, Column]:
    checks = {"item_key": spec.key.problem("item_key")}
    if spec.detail:
        checks["detail"] = spec.detail.problem("detail")
    if spec.model:
        checks["model"] = when(~col("model").eqNullSafe(spec.model), "other_model")
    for index in range(len(spec.vectors)):
        vector = get_response_vector(index)
        checks[f"vector_{index + 1}"] = invalid_vector_reason(
            vector, spec.dimension, "missing"
        )
    return checks


def is_valid_response() -> Column:
    """Return whether a checked response has no violations."""
    return size("violations") == 0


def first_violation() -> Column:
    """Return a checked response's first violation as a string, or null if it has none."""
    violation = get("violations", 0)
    return concat(violation["field"], lit(": "), violation[REASON])


def to_collection_entries(responses: DataFrame, spec: CollectionSpec) -> DataFrame:
    """Filter checked responses to one target collection and add that collection's columns."""
    columns = {
        name: get_response_vector(index) for index, name in enumerate(spec.vectors)
    }
    columns[spec.key.name] = col("item_key").cast(spec.key.data_type)
    if spec.detail:
        columns[spec.detail.name] = col("detail")
    return responses.filter(col("collection") == spec.name).withColumns(columns)


def reject_responses(
    store: VectorStore, subject: str, responses: DataFrame, reason: Column
) -> None:
    """Write responses with a non-null `reason` to the store's table of rejected rows."""
    with_reason = responses.select(
        "response_id", "collection", "item_key", reason.alias(REASON)
    )
    store.reject(subject, with_reason.filter(isnotnull(REASON)))


def validate(
    responses: DataFrame, specs: Sequence[CollectionSpec], output_dir: str
) -> DataFrame:
    """Write `passing` and `failing` responses to a new directory, and return all violations."""
    checked = checkpoint(check_responses(responses, specs))
    _, failing = run_concurrently(
        responses.sparkSession,
        [
            lambda: save(
                checked.filter(is_valid_response()).drop("violations"),
                f"{output_dir}/passing",
            ),
            lambda: save(checked.filter(~is_valid_response()), f"{output_dir}/failing"),
        ],
    )
    return failing.select("response_id", inline("violations"))


def load_skipping_existing(
    store: VectorStore, responses: DataFrame, collection_names: Sequence[str]
) -> DataFrame:
    """Append the first valid response for each new key to the named collections.

    Returns each response's `outcome`: 'rejected', 'stored' (the key already exists and is left
    unchanged), 'repeat' or 'inserted'. Null keys never conflict.
    """
    collections = [store.collection(name) for name in collection_names]
    snapshots = [collection.snapshot() for collection in collections]
    matching = responses.filter(col("collection").isin(*collection_names))
    materialized = materialize(
        check_responses(matching, [snapshot.spec for snapshot in snapshots])
    )

    checked = materialized.rows
    join_keys = ["collection", "item_key"]
    first_ids = (
        checked.filter(is_valid_response())
        .groupBy(*join_keys)
        .agg(F.min("response_id").alias("first_id"))
    )
    stored_keys = union_all(s.rows.select(s.label, s.item_key) for s in snapshots)
    existing = materialized.narrow(stored_keys, *join_keys).withColumn(
        "is_stored", lit(True)
    )
    key_status = first_ids.join(existing, join_keys, "left")
    outcome = (
        when(~is_valid_response(), "rejected")
        .when(col("is_stored"), "stored")
        .when(col("first_id") < col("response_id"), "repeat")
        .otherwise("inserted")
    )
    outcomes = adaptive_join(checked, key_status, join_keys, "left").withColumn(
        "outcome", outcome
    )

    to_insert = outcomes.filter(col("outcome") == "inserted")
    writes = [
        partial(collection.append, to_collection_entries(to_insert, snapshot.spec))
        for collection, snapshot in zip(collections, snapshots)
    ]
    writes.append(
        partial(reject_responses, store, REJECTED_RESPONSES, checked, first_violation())
    )
    run_concurrently(store.spark, writes)
    return outcomes.select("response_id", *join_keys, "outcome")


def load_batches_strictly(
    store: VectorStore, responses: DataFrame, name: str
) -> DataFrame:
    """Append batches atomically, rejecting any batch with an invalid or conflicting response.

    A valid response conflicts if its key is already stored or shared with another valid response
    in any batch. All batches are validated together and the accepted ones share one commit.
    Returns one row per `batch_id`, with `rows_added` counted by reading back from the store.
    """
    collection = store.collection(name)
    snapshot = collection.snapshot()
    last_commit = collection.last_commit
    matching = responses.filter(col("collection") == name)
    materialized = materialize(check_responses(matching, [snapshot.spec]))

    checked = materialized.rows
    existing = materialized.narrow(snapshot.rows.select(snapshot.item_key), "item_key")
    conflicts = find_key_conflicts(
        checked.filter(is_valid_response()), existing, "item_key"
    )
    conflict = when(is_valid_response(), concat(lit("item_key: "), REASON))
    flagged = adaptive_join(checked, conflicts, "item_key", "left").withColumn(
        "conflict", conflict
    )
    batch_stats = flagged.groupBy("batch_id").agg(
        count("*").alias("responses"),
        count_if(~is_valid_response()).alias("invalid"),
        count("conflict").alias("conflicts"),
        bool_and(is_valid_response() & isnull("conflict")).alias("accepted"),
    )
    batches = checkpoint(batch_stats)
    accepted = adaptive_join(
        checked, batches.filter("accepted").select("batch_id"), "batch_id"
    )
    rejection_reason = coalesce(first_violation(), "conflict")
    run_concurrently(
        store.spark,
        [
            lambda: collection.append(to_collection_entries(accepted, snapshot.spec)),
            lambda: reject_responses(
                store, REJECTED_BATCHES, flagged, rejection_reason
            ),
        ],
    )

    inserted = accepted.join(
        collection.read(after=last_commit).select(snapshot.item_key), "item_key"
    )
    insert_counts = inserted.groupBy("batch_id").agg(count("*").alias("rows_added"))
    return batches.join(insert_counts, "batch_id", "left").fillna({"rows_added": 0})
