"""Parse, validate and load saved embedding service responses."""

from pyspark.sql import DataFrame, SparkSession

from vicinage.embedders.base import DEFAULT_DIMENSION
from vicinage.plans import loading
from vicinage.queries.tables import Tables
from vicinage.runtime import work_folder
from vicinage.store import ARTICLES, CARDS, DEFINITIONS, STANDARD_SPECS, WORDS


def extract_response_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first vector or the error from each saved response."""
    return loading.extract_vectors(
        Tables(spark, data_dir)["model_responses"], DEFAULT_DIMENSION
    )


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each response against its collection spec and return all violations."""
    responses = Tables(spark, data_dir)["model_responses"]
    return loading.validate(responses, STANDARD_SPECS, work_folder(spark, "validated"))


def load_responses_keep_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load words, definitions and articles, skipping existing keys, and return each outcome."""
    tables = Tables(spark, data_dir)
    specs = (WORDS, DEFINITIONS, ARTICLES)
    names = [spec.name for spec in specs]
    return loading.load_skipping_existing(
        tables.new_store(*specs), tables["model_responses"], names
    )


def load_card_batches_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch of cards atomically and report the outcome per batch."""
    tables = Tables(spark, data_dir)
    store = tables.new_store(CARDS)
    return loading.load_batches_strictly(store, tables["model_responses"], CARDS.name)
