"""Reader for dictionary CSV files with positional word, part-of-speech and definition fields."""

from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)

from vicinage.operators.selection import adaptive_join
from vicinage.runtime import checkpoint
from vicinage.sources.deliveries import file_number, reader_for_suffix

_COLUMN_NAMES = ("word", "pos", "definition")

# Spark's CSV reader limits the field count and cannot distinguish a quoted CR from part of a CRLF.
_QUOTED = r'(?:[^"]++|"")*+'
_BARE = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED}"?)?+{_BARE}'
_RECORD_PATTERN = rf"\G(?:\A\ufeff)?+(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,2}}+)(?:,{_FIELD_PATTERN})*+"
# Matches the remainder of a record when the text starts inside a quoted field.
_CONTINUATION_PATTERN = rf'\A{_QUOTED}"?+{_BARE}(?:,{_FIELD_PATTERN})*+'
# Matches complete lines that end outside a quoted field.
_CLOSED_QUOTES_PATTERN = rf'\A(?:(?:"{_QUOTED}"|(?!")){_BARE}(?:,|\r?\n))*+\z'

_BLOCK_BYTES = 1 << 20
_BLOCK_KEY = ["file", "block"]
_BLOCK_SCHEMA = (
    "file string, size long, block struct<start: long, number: long>, text binary"
)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read dictionary records from the `.csv` files at `path`.

    Quoted fields may contain commas, doubled quotes and line breaks. There is no header, missing
    fields become empty strings, and empty lines are skipped. Output columns: `file`, `file_id`,
    `record_no` (1-based within each file), `word`, `pos` and `definition`.

    Files up to 1 MiB are read in a single scan without a shuffle. Larger files are read as
    parallel splits, so only individual records have to fit in one task.
    """
    file = col("_metadata.file_path").alias("file")
    size = col("_metadata.file_size")
    small_files = (
        reader_for_suffix(spark, ".csv")
        .text(path, wholetext=True)
        .filter(size <= _BLOCK_BYTES)
    )
    texts = small_files.select(
        file, col("value").alias("text"), lit(0).cast("long").alias("earlier")
    )
    large_files = (
        reader_for_suffix(spark, ".csv")
        .text(path, lineSep="\n")
        .filter(size > _BLOCK_BYTES)
    )
    if not large_files.isEmpty():
        line = col("value").cast("binary").alias("line")
        lines = large_files.select(file, size, "_metadata.file_block_start", line)
        blocks = checkpoint(
            lines.mapInArrow(
                partial(_group_lines_into_blocks, _BLOCK_BYTES), _BLOCK_SCHEMA
            )
        )
        texts = texts.unionByName(_align_blocks_to_records(blocks))

    exploded = posexplode(regexp_extract_all("text", lit(_RECORD_PATTERN))).alias(
        "before", "record"
    )
    records = texts.select(
        "file", file_number("file").alias("file_id"), "earlier", exploded
    )
    fields = regexp_extract_all(concat(lit(","), "record"), lit(f",({_FIELD_PATTERN})"))
    return records.withColumn("fields", fields).select(
        "file",
        "file_id",
        (col("earlier") + col("before") + 1).alias("record_no"),
        *(
            _unquote(get("fields", i)).alias(name)
            for i, name in enumerate(_COLUMN_NAMES)
        ),
    )


def _group_lines_into_blocks(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate the lines of each file split into numbered blocks of about `limit` bytes."""
    block_numbers = count()
    for batch in batches:
        files, sizes, split_offsets, lines = batch.columns
        buckets = (
            np.cumsum(pc.binary_length(lines).to_numpy() + 1, dtype=np.int64) // limit
        )
        is_boundary = pc.not_equal(files[1:], files[:-1]).to_numpy(False)
        is_boundary = (
            is_boundary
            | (np.diff(split_offsets.to_numpy()) != 0)
            | (np.diff(buckets) != 0)
        )
        for start, stop in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(batch)]):
            block_id = pa.record_batch(
                {
                    "start": split_offsets.slice(start, 1),
                    "number": [next(block_numbers)],
                }
            )
            yield pa.record_batch(
                {
                    "file": files.slice(start, 1),
                    "size": sizes.slice(start, 1),
                    "block": block_id.to_struct_array(),
                    "text": [b"\n".join([*lines[start:stop].to_numpy(False), b""])],
                }
            )


def _quote_states(blocks: DataFrame) -> DataFrame:
    """Flag blocks that start in a quoted field (`inside`) or had no final newline (`unended`)."""
    text = col("text").cast("string")
    transitions = blocks.select(
        *_BLOCK_KEY,
        "size",
        octet_length("text").alias("bytes"),
        (~text.rlike(_CLOSED_QUOTES_PATTERN)).cast("int").alias("opens"),
        (~concat(lit('"'), text).rlike(_CLOSED_QUOTES_PATTERN))
        .cast("int")
        .alias("stays_open"),
    )
    file_window = Window.partitionBy("file")
    block_window = file_window.orderBy("block")
    # Each block preserves, toggles or resets the quote state. Count toggles since the last reset.
    toggle_counts = transitions.withColumn(
        "flips", F.sum("opens").over(block_window) - col("opens")
    )
    last_reset = F.max(when(col("opens") == col("stays_open"), col("flips")))
    toggles_before_reset = coalesce(
        last_reset.over(block_window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    # Blocks terminate every line with a newline and exclude the three-byte byte order mark.
    extra_bytes = F.sum("bytes").over(file_window) - col("size")
    return toggle_counts.select(
        *_BLOCK_KEY,
        ((col("flips") - toggles_before_reset) % 2 == 1).alias("inside"),
        (isnull(lead("bytes").over(block_window)) & extra_bytes.isin(1, 1 - 3)).alias(
            "unended"
        ),
    )


def _align_blocks_to_records(blocks: DataFrame) -> DataFrame:
    """Return the full `text` of records starting in each block and their offset (`earlier`)."""
    text = col("text").cast("string")
    starts_in_quotes = col("inside")
    text = when(col("unended"), regexp_replace(text, r"\n\z", "")).otherwise(text)
    body = when(
        starts_in_quotes, regexp_replace(text, _CONTINUATION_PATTERN, "")
    ).otherwise(text)
    fragments = adaptive_join(blocks, _quote_states(blocks), _BLOCK_KEY).select(
        *_BLOCK_KEY,
        when(starts_in_quotes, regexp_extract(text, _CONTINUATION_PATTERN, 0)).alias(
            "rest"
        ),
        # Prepend an empty line so a leading U+FEFF is not mistaken for a byte order mark.
        concat(lit("\n"), body).alias("own"),
    )
    with_counts = fragments.withColumn(
        "records", regexp_count("own", lit(_RECORD_PATTERN))
    )
    with_counts = checkpoint(with_counts.drop("own"))

    block_window = Window.partitionBy("file").orderBy("block")
    offsets = with_counts.select(
        *_BLOCK_KEY,
        F.max(when(col("records") > 0, col("block"))).over(block_window).alias("owner"),
        (F.sum("records").over(block_window) - col("records")).alias("earlier"),
    ).withColumn("owner", lag("owner").over(block_window))
    continuations = with_counts.filter(isnotnull("rest")).join(offsets, _BLOCK_KEY)
    suffix = array_join(sort_array(collect_list(struct("block", "rest")))["rest"], "")
    suffixes = (
        continuations.groupBy("file", "owner").agg(suffix).toDF(*_BLOCK_KEY, "ending")
    )
    with_suffixes = adaptive_join(
        fragments, offsets.join(suffixes, _BLOCK_KEY, "left"), _BLOCK_KEY
    )
    return with_suffixes.select(
        "file", concat_ws("", "own", "ending").alias("text"), "earlier"
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return coalesce(
        when(field.startswith('"') & field.endswith('"'), unquoted), field, lit("")
    )
