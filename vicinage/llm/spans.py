"""Merge and remove text spans, represented as half-open intervals [`start`, `end`)."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
)

from vicinage.llm.arrays import split_batches_by_text_size
from vicinage.llm.staging import select_id_and_text, doc_id_sort_key, text_digest

_DEDUPLICATED_SCHEMA = (
    "doc_id long, size long, n_removed long, spans array<struct<start: long, end: long>>, "
    "kept binary"
)


def merge_spans(spans: DataFrame, *key_cols: str) -> DataFrame:
    """Merge overlapping or adjacent spans for each key."""
    window_spec = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    runs = flagged.withColumn("run", count_if("opens").over(window_spec))
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return runs.groupBy(*key_cols, "run").agg(*bounds).drop("run")


def collect_sorted_spans() -> Column:
    """Aggregate a group's spans into a sorted array."""
    return sort_array(collect_list(struct("start", "end"))).alias("spans")


def remove_duplicate_spans(
    docs: DataFrame,
    texts: DataFrame,
    duplicate_spans: DataFrame,
    window: int,
    by_word: bool,
) -> DataFrame:
    """Remove the `duplicate_spans` found in the distinct `texts` from every row of `docs`.

    A later exact duplicate is emptied if it is at least one window long. Returns `doc_id`, its
    `size` and `n_removed` in bytes or words, the maximal removed `spans` and the `kept` bytes.
    """
    spans_by_text = (
        merge_spans(duplicate_spans, "text_no")
        .groupBy("text_no")
        .agg(collect_sorted_spans())
    )
    canonical_ids = texts.select(
        "digest", "text_no", doc_id_sort_key().alias("first_id")
    )
    span_lookup = canonical_ids.join(spans_by_text, "text_no", "left")
    docs_with_spans = (
        select_id_and_text(docs).select("*", text_digest()).join(span_lookup, "digest")
    )
    is_duplicate = (doc_id_sort_key() > col("first_id")).alias("is_copy")
    return docs_with_spans.select("doc_id", "text", "spans", is_duplicate).mapInArrow(
        partial(_remove_spans_from_batches, window, by_word), _DEDUPLICATED_SCHEMA
    )


def _remove_spans_from_batches(
    window: int, by_word: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        rows = zip(texts, batch["spans"].to_pylist(), batch["is_copy"].to_pylist())
        sizes, n_removed, spans, cleaned = zip(
            *(_remove_spans_from_text(*row, window, by_word) for row in rows)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": sizes,
                "n_removed": n_removed,
                "spans": pa.array(spans, batch["spans"].type),
                "kept": cleaned,
            }
        )


def _remove_spans_from_text(
    text: bytes,
    spans: list[dict] | None,
    is_duplicate: bool,
    window: int,
    by_word: bool,
) -> tuple[int, int, list[dict], bytes]:
    units = text.split() if by_word else text
    spans = (
        [{"start": 0, "end": len(units)}]
        if is_duplicate and len(units) >= window
        else spans or []
    )
    bounds = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(units),
    ]
    segments = [
        units[start:end] for start, end in zip(bounds[::2], bounds[1::2]) if start < end
    ]
    cleaned = b" ".join(map(b" ".join, segments)) if by_word else b"".join(segments)
    return len(units), len(units) - sum(map(len, segments)), spans, cleaned
