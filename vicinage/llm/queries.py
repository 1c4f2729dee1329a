"""Corpus operators exposed as `(spark, data_dir)` queries with their production settings.

Large outputs, such as cleaned texts and token ids, are reported as digests.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha1,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from vicinage.llm import warc
from vicinage.llm.boosting import BoostedTrees
from vicinage.llm.credentials import DETECTORS, STRONG_DETECTORS, find_credentials
from vicinage.llm.decontamination import find_contamination
from vicinage.llm.jaccard import cluster_near_duplicates
from vicinage.llm.language import identify_language, train_language_model
from vicinage.llm.packing import pack_documents
from vicinage.llm.pivot_search import quantize, top_inner_products
from vicinage.llm.quality import quality_score, train_quality_model
from vicinage.llm.staging import stage
from vicinage.llm.substring_dedup import remove_repeated_passages
from vicinage.llm.suffix_dedup import remove_repeated_bytes
from vicinage.llm.tokens import WordEncoder, read_tokenizer
from vicinage.runtime import ensure_parallelism, work_folder

QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of documents held out from training. Evaluates to null for a null id."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> BoostedTrees:
    """Train the quality classifier on `docs` and the labels table, excluding the holdout set."""
    return train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding by quantised inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 1024).alias("vector"))
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of strong findings, plus the spans of all findings.

    A strong finding spans its whole match, so an assignment starts at its keyword.
    """
    kinds = lit([detector.kind for detector in DETECTORS])

    def to_span(finding: Column) -> Column:
        start = when(finding["strong"], finding["match_start"]).otherwise(
            finding["start"]
        )
        return struct(
            start.alias("start"),
            array_position(kinds, finding["kind"]).alias("order"),
            finding["kind"].alias("kind"),
            finding["end"].alias("end"),
        )

    def format_findings(findings: Column) -> Column:
        sorted_spans = sort_array(transform(findings, to_span))
        spans = transform(
            sorted_spans, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    def count_strong_findings(kind: str) -> Column:
        matches = F.filter(strong_findings, lambda finding: finding["kind"] == kind)
        return array_size(matches).cast("long").alias(f"n_{kind}")

    strong_findings = F.filter("findings", lambda finding: finding["strong"])
    return find_credentials(
        ensure_parallelism(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        *(count_strong_findings(detector.kind) for detector in STRONG_DETECTORS),
        sha2(format_findings(strong_findings), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and run it on every document."""
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"))
    model = train_language_model(docs.filter(~is_held_out()))
    return docs.select("doc_id", identify_language(model).alias("found")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.rejected",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2048-token training sequences."""
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"))
    chunks = pack_documents(docs, read_tokenizer(TOKENIZER_FILE), encoder=WordEncoder)
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on 80% of the labels and score every document."""
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"))
    score = quality_score(quality_model(spark, docs, data_dir)).alias("score")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier, and summarise the result per document."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        array_size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def leaked_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents contaminated by a benchmark item, with the item and the alignment."""
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"))
    return find_contamination(docs, read_table(spark, data_dir, "benchmark"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 over five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files and summarise each page's record."""
    archive_dir = work_folder(spark, "archives")
    now = datetime.now(UTC)
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, f"{now:%Y-%m-%dT%H:%M:%SZ}"
    )
    payload_cols = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = warc.read_archives(spark, archive_dir).withColumns(payload_cols)
    summary = records.select(
        "page_id", "record_type", "stated_digest", "error", *payload_cols
    )
    resolved = warc.resolve_revisits(stage(summary, "records"), list(payload_cols))
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents, and summarise the result per document."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)
