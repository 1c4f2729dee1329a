"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and
`sf_dir` is the directory containing the `labels` and `benchmark` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from vicinage.llm.credentials import redact_credentials
from vicinage.llm.decontamination import drop_contaminated
from vicinage.llm.jaccard import drop_near_duplicates
from vicinage.llm.packing import pack_documents
from vicinage.llm.quality import drop_low_quality
from vicinage.llm.queries import (
    QUALITY_THRESHOLD,
    TOKENIZER_FILE,
    quality_model,
    read_table,
)
from vicinage.llm.staging import stage
from vicinage.llm.tokens import WordEncoder, read_tokenizer
from vicinage.runtime import ensure_parallelism


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty text.

    If no document has a label, all documents are kept.
    """
    docs = ensure_parallelism(docs)
    return drop_low_quality(docs, quality_model(spark, docs, sf_dir), QUALITY_THRESHOLD)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID in each group.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def keep_unleaked_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited.

    Documents with no words are always kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` where the text changed. No rows are dropped."""
    redacted_df = redact_credentials(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    text_changed = col("text") != col("row.text")
    n_chars = when(text_changed, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all documents, treating null text as empty.

    Returns one row per document piece, with its token IDs.
    """
    pieces_df = pack_documents(
        docs, read_tokenizer(TOKENIZER_FILE), encoder=WordEncoder
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


PIPELINE_STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_unleaked_documents),
    ("secrets", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in PIPELINE_STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs
