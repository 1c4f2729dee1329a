"""Read-only reports on indexing coverage, pending rows and vector quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from vicinage.functions.responses import is_successful_response, get_response_vector
from vicinage.functions.text import render_prompt
from vicinage.functions.vectors import (
    vector_fingerprint,
    is_valid_vector,
    l2_distance,
    l2_norm,
)
from vicinage.operators.matching import VECTOR
from vicinage.operators.selection import adaptive_join, union_all
from vicinage.operators.validation import REASON
from vicinage.plans.corpora import Corpus
from vicinage.plans.indexing import accepted, plan_entries
from vicinage.plans.loading import parse_responses
from vicinage.runtime import checkpoint
from vicinage.store import Snapshot, common_dimension


def coverage(corpus: Corpus, source: DataFrame, stored: Snapshot) -> DataFrame:
    """Return one row with the total, indexed and pending counts of the corpus's identity keys."""
    total = count("*")
    indexed = count("is_stored")
    identities = _count_by_identity(corpus, source.filter(corpus.is_selected()), stored)
    return identities.filter(isnotnull(corpus.identity)).select(
        stored.label,
        total.alias("total"),
        indexed.alias("done"),
        (total - indexed).alias("pending"),
        try_divide(100 * indexed, total).alias("pct"),
    )


def backlog(corpus: Corpus, source: DataFrame, stored: Snapshot) -> DataFrame:
    """Return one row with the number of entries `pending` embedding, excluding rejected rows."""
    entries = accepted(plan_entries(corpus, source, stored))
    return entries.select(stored.label, count("*").alias("pending"))


def estimate_remaining_time(backlogs: DataFrame, responses: DataFrame) -> DataFrame:
    """Estimate the model time for each corpus's pending entries from its mean response latency.

    Divide the estimate by the number of concurrent requests to get the wall-clock time.
    """
    duration_seconds = col("total_duration") / 1e9
    mean_latency = (
        parse_responses(responses)
        .filter(is_successful_response())
        .groupBy("collection")
        .agg(avg(duration_seconds).alias("seconds_each"))
    )
    remaining_seconds = (col("pending") * col("seconds_each")).alias("seconds_left")
    joined = backlogs.join(mean_latency, "collection", "left")
    return joined.select("collection", "pending", "seconds_each", remaining_seconds)


def preview_rejections(
    corpus: Corpus, source: DataFrame, stored: Snapshot
) -> DataFrame:
    """Return the `position` and `reason` for every source row that indexing would reject."""
    rejected = plan_entries(corpus, source, stored).rows.filter(isnotnull(REASON))
    return rejected.select(
        stored.label, col(corpus.position[-1]).alias("position"), REASON
    )


def funnel(corpus: Corpus, source: DataFrame, stored: Snapshot) -> DataFrame:
    """Return the source `row_count` for each pre-indexing `outcome`.

    In order of precedence: 'filtered', 'no_key', 'too_long' and 'stored'. Of the remaining rows,
    one per identity key counts as 'new' and its duplicates count as 'repeat'.
    """
    outcome = (
        when(isnull(corpus.identity), "no_key")
        .when(stored.spec.field_checks()[corpus.identity] == "too_long", "too_long")
        .when(col("is_stored"), "stored")
        .otherwise("new")
    )
    duplicate_count = when(outcome == "new", col("selected") - 1).otherwise(0)
    counts = create_map(
        *(lit("filtered"), col("filtered")),
        *(outcome, col("selected") - duplicate_count),
        *(lit("repeat"), duplicate_count),
    )
    return (
        _count_by_identity(corpus, source, stored)
        .select(explode(counts).alias("outcome", "rows"))
        .groupBy("outcome")
        .agg(F.sum("rows").alias("row_count"))
        .filter(col("row_count") > 0)
        .select(stored.label, "outcome", "row_count")
    )


def _count_by_identity(
    corpus: Corpus, source: DataFrame, stored: Snapshot
) -> DataFrame:
    """Count rows per identity key and flag stored keys. Unselected rows are grouped under null."""
    key = corpus.identity
    is_selected = col("_chosen")
    rows = corpus.renamed(
        source.withColumn("_chosen", corpus.is_selected().eqNullSafe(True))
    )
    counts = rows.groupBy(when(is_selected, col(key)).alias(key)).agg(
        count_if(is_selected).alias("selected"),
        count_if(~is_selected).alias("filtered"),
    )
    return counts.join(_stored_values(stored, key), key, "left")


def _stored_values(stored: Snapshot, column: str) -> DataFrame:
    return stored.rows.select(column).distinct().withColumn("is_stored", lit(True))


def _select_printings(corpus: Corpus, catalogue: DataFrame) -> DataFrame:
    """Return the row that indexing would select and the number of `printings` per card name."""
    rows = corpus.candidates(catalogue)
    preferred = min_by(struct(*rows.drop(corpus.identity).columns), corpus.preference())
    printing_count = count("*").alias("printings")
    per_name = rows.groupBy(corpus.identity).agg(
        preferred.alias("best"), printing_count
    )
    return per_name.select(corpus.identity, "printings", "best.*")


def preview_card_indexing(
    corpus: Corpus, catalogue: DataFrame, cards: Snapshot
) -> DataFrame:
    """Return the selected printing and both prompts per card name, without calling a model."""
    selected = _select_printings(corpus, catalogue)
    return selected.join(_stored_values(cards, "name"), "name", "left").select(
        "row_no",
        "name",
        "uuid",
        "printings",
        isnull("is_stored").alias("is_new"),
        render_prompt(corpus.prompts["base_embedding"]).alias("base_prompt"),
        render_prompt(corpus.prompts["full_embedding"]).alias("full_prompt"),
    )


def check_card_staleness(
    corpus: Corpus, catalogue: DataFrame, cards: Snapshot
) -> DataFrame:
    """Classify each stored card as 'current', 'superseded' by another printing, or 'no_source'."""
    selected = _select_printings(corpus, catalogue.filter(isnotnull("name")))
    preferred = selected.select("name", "printings", col("uuid").alias("best_uuid"))
    status = (
        when(isnull("printings"), "no_source")
        .when(col("best_uuid") == col("uuid"), "current")
        .otherwise("superseded")
    )
    printing_count = coalesce("printings", lit(0)).alias("printings")
    joined = adaptive_join(cards.rows.select("uuid", "name"), preferred, "name", "left")
    return joined.select(
        "uuid", "name", printing_count, "best_uuid", status.alias("status")
    )


def profile(
    stored: Snapshot, unit_range: tuple[float, float] = (0.9, 1.1)
) -> DataFrame:
    """Profile each vector column: null keys, L2 norms, and null, zero and unnormalised vectors."""
    norm = col("length")
    return union_all(
        stored.rows.select(stored.key, l2_norm(column).alias("length")).select(
            stored.label,
            lit(column).alias("vector_column"),
            count("*").alias("row_count"),
            count_if(isnull(stored.key)).alias("null_keys"),
            count_if(norm.isNull()).alias("null_vectors"),
            count_if(norm == 0).alias("zero_vectors"),
            count_if(~norm.between(*unit_range)).alias("off_unit"),
            F.min(norm).alias("min_length"),
            avg(norm).alias("mean_length"),
            F.max(norm).alias("max_length"),
        )
        for column in stored.spec.vectors
    )


def find_duplicate_vectors(collections: Sequence[Snapshot]) -> DataFrame:
    """Return every key whose vector is duplicated within its collection, with its duplicate group.

    Only keys and fingerprints are shuffled, never vectors.
    """
    rows = union_all(collection.labelled() for collection in collections)
    fingerprints = checkpoint(
        rows.select("collection", "item_key", vector_fingerprint(VECTOR).alias("mark"))
    )
    groups = fingerprints.groupBy("collection", "mark").agg(
        F.min("item_key").alias("first_key"), count("*").alias("group_size")
    )
    duplicate_groups = groups.filter(col("group_size") > 1)
    return adaptive_join(fingerprints, duplicate_groups, ["collection", "mark"]).drop(
        "mark"
    )


def measure_model_drift(
    responses: DataFrame, collections: Sequence[Snapshot], drift_threshold: float = 0.3
) -> DataFrame:
    """Summarise L2 distances between each key's new and stored vectors, by collection and model."""
    dimension = common_dimension(collections)
    incoming = parse_responses(responses).select(
        "collection", "item_key", "model", get_response_vector().alias("fresh")
    )
    stored = union_all(collection.labelled() for collection in collections)
    pairs = adaptive_join(
        stored,
        incoming.filter(is_valid_vector("fresh", dimension)),
        ["collection", "item_key"],
    )
    distances = pairs.select(
        "collection", "model", l2_distance("fresh", VECTOR).alias("dst")
    )
    return distances.groupBy("collection", "model").agg(
        count("*").alias("pairs"),
        count_if(col("dst") > drift_threshold).alias("moved"),
        avg("dst").alias("mean_dst"),
        F.max("dst").alias("max_dst"),
    )
