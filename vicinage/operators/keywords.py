"""BM25 keyword relevance scoring (Robertson and Zaragoza, 2009)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    log,
    posexplode_outer,
)

from vicinage.functions.matrices import DECIMALS
from vicinage.functions.text import tokens
from vicinage.operators.selection import adaptive_join
from vicinage.runtime import Materialized, materialize


def bm25(
    queries_df: DataFrame,
    query_key: str,
    documents_df: DataFrame,
    document_key: str,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Compute the rounded BM25 `relevance` of each query-document pair that shares a token.

    Both inputs need their key column and a `text` column. Documents are tokenized once, and only
    the frequencies of query terms are shuffled.
    """
    distinct_terms = explode(array_distinct(tokens("text"))).alias("term")
    query_terms = materialize(queries_df.select(query_key, distinct_terms))
    postings = _build_postings(
        documents_df, document_key, query_terms.for_join("term").distinct()
    )
    document_count = postings.metrics["documents"] or 1
    mean_length = (postings.metrics["tokens"] or 1) / document_count

    doc_freq = count("*")
    idf = log(1 + (document_count - doc_freq + 0.5) / (doc_freq + 0.5))
    weights_df = query_terms.rows.join(
        postings.rows.groupBy("term").agg(idf.alias("rarity")), "term"
    )
    tf = col("uses")
    saturated_tf = tf * (k1 + 1) / (tf + k1 * (1 - b + b * col("length") / mean_length))
    relevance = F.round(F.sum(col("rarity") * saturated_tf), DECIMALS).alias(
        "relevance"
    )
    return (
        adaptive_join(postings.rows, weights_df, "term")
        .groupBy(query_key, document_key)
        .agg(relevance)
    )


def _build_postings(
    documents_df: DataFrame, key: str, terms_df: DataFrame
) -> Materialized:
    """Materialize per-document frequencies of the given terms, with corpus totals as metrics.

    Each document keeps one marked row even if it matches no term, so it counts toward the totals.
    """
    occurrences_df = (
        documents_df.select(key, tokens("text").alias("tokens"))
        .select(key, array_size("tokens").alias("length"), "tokens")
        .select(key, "length", posexplode_outer("tokens").alias("position", "token"))
        .withColumn("marked", coalesce("position", lit(0)) == 0)
    )
    term_counts_df = (
        occurrences_df.join(terms_df, col("token") == col("term"), "left")
        .filter(isnotnull("term") | col("marked"))
        .groupBy(key, "length", "term")
        .agg(count("*").alias("uses"), count_if("marked").alias("marks"))
    )
    total_length = F.sum(col("marks") * col("length"))
    return materialize(term_counts_df, documents=F.sum("marks"), tokens=total_length)
