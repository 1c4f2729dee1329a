"""Read-only reports on corpora and stored vectors."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vicinage.operators.quantiles import distance_percentiles
from vicinage.operators.selection import union_all
from vicinage.plans import audit
from vicinage.plans.corpora import ENGLISH_CARDS, STANDARD_CORPORA, Corpus
from vicinage.queries.tables import Tables
from vicinage.store import CARDS, Snapshot


def _report_per_corpus(
    tables: Tables, build_report: Callable[[Corpus, DataFrame, Snapshot], DataFrame]
) -> DataFrame:
    return union_all(
        build_report(corpus, tables.source(corpus), tables.snapshot(corpus.spec))
        for corpus in STANDARD_CORPORA
    )


def index_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each corpus is indexed and how much is pending."""
    return _report_per_corpus(Tables(spark, data_dir), audit.coverage)


def index_remaining_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the inference time needed to finish indexing each corpus."""
    tables = Tables(spark, data_dir)
    return audit.estimate_remaining_time(
        _report_per_corpus(tables, audit.backlog), tables["model_responses"]
    )


def index_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome each source row would have if indexing ran now."""
    return _report_per_corpus(Tables(spark, data_dir), audit.funnel)


def preview_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source rows that would fail validation, so they can be fixed before indexing."""
    return _report_per_corpus(Tables(spark, data_dir), audit.preview_rejections)


def plan_card_indexing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the printing and prompts that indexing would use for each card name."""
    tables = Tables(spark, data_dir)
    return audit.preview_card_indexing(
        ENGLISH_CARDS, tables["cards"], tables.snapshot(CARDS)
    )


def stale_card_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored card still matches the printing that indexing would select."""
    tables = Tables(spark, data_dir)
    return audit.check_card_staleness(
        ENGLISH_CARDS, tables["cards"], tables.snapshot(CARDS)
    )


def profile_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics for each stored vector column."""
    return union_all(map(audit.profile, Tables(spark, data_dir).snapshots()))


def identical_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with duplicate vectors, which crowd out other search results."""
    duplicates = audit.find_duplicate_vectors(Tables(spark, data_dir).snapshots())
    return duplicates.select("collection", "item_key", "first_key", "group_size")


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each model version's new vectors and the stored vectors."""
    tables = Tables(spark, data_dir)
    return audit.measure_model_drift(tables["model_responses"], tables.snapshots())


def distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance percentiles within each collection to help choose a search radius."""
    entries = union_all(
        snapshot.labelled() for snapshot in Tables(spark, data_dir).snapshots()
    )
    return distance_percentiles(
        entries, "collection", "item_key", [1, 5, 25, 50, 75, 95]
    )
