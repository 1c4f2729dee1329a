"""Write pages to WARC archives and read them back, reassembling segmented records."""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    min_by,
    octet_length,
    sequence,
    sha1,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vicinage.llm import warc_format
from vicinage.llm.arrays import split_batches_by_text_size
from vicinage.llm.staging import stage
from vicinage.sources.deliveries import open_folder

# Column name to WARC header mappings. Page-ID is a custom header defined by this library.
_TEXT_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "origin_id": "warc-segment-origin-id",
}
_NUMERIC_HEADERS = {
    "page_id": "page-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RECORD_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in ("archive", *_TEXT_HEADERS, "error")),
        *((name, pa.int64()) for name in _NUMERIC_HEADERS),
        ("payload", pa.binary()),
    ]
)
_SEGMENT_COLUMNS = ("origin_id", "segment", "total_length")
_BATCH_BYTES = 1 << 22
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive, segment and HTTP chunk sizes, and the minimum payload to deduplicate, in bytes."""

    archive_bytes: int = 16 << 20
    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    revisit_bytes: int = 1000


def write_archives(
    pages: DataFrame, folder: str, date: str, layout: ArchiveLayout = ArchiveLayout()
) -> int:
    """Write (`page_id`, `url`, `html`) rows as WARC records to a new folder; return the page count.

    Identical payloads of at least `layout.revisit_bytes` are deduplicated: the page with the
    largest id is stored as a response and the rest as revisit records. Responses use chunked
    encoding, and those longer than a segment are split into continuation records, which may span
    archives. Each archive is written atomically, and task retries are idempotent.

    Null html is written as an empty payload and a null URL as 'about:blank'. Null ids sort lowest.
    Rows that tie for the largest id are all stored as responses.
    """
    file_system, root = open_folder(folder)
    file_system.create_dir(root)
    if file_system.get_file_info(fs.FileSelector(root)):
        raise FileExistsError(f"{folder} is not empty")
    payload = coalesce("html", lit("")).cast("binary")
    hashed = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("text"),
        sha1(payload).alias("digest"),
    )
    candidates = hashed.where(octet_length("text") >= layout.revisit_bytes)
    by_digest = candidates.groupBy("digest").agg(
        F.max(struct("page_id", "url")), count("*")
    )
    duplicates = (
        by_digest.toDF("digest", "stored", "copies").where("copies > 1").drop("copies")
    )
    refers_to = when(~col("page_id").eqNullSafe(col("stored.page_id")), col("stored"))
    joined = hashed.join(stage(duplicates, "payloads"), "digest", "left").withColumn(
        "stored", refers_to
    )
    ordered = joined.sortWithinPartitions("page_id", "digest", "url")
    page_counts = ordered.withColumn("part", spark_partition_id()).mapInArrow(
        partial(_write_partition, folder, date, layout), "pages long"
    )
    return page_counts.agg(F.sum("pages")).first()[0] or 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `folder`, one row per logical record.

    The columns are `archive`, `record_id`, `record_type`, `url`, `date`, `content_type`,
    `stated_digest`, `page_id`, `error` and `payload` (the decoded body for HTTP messages, otherwise
    the whole block). Segments are reassembled across archives and are the only rows shuffled.

    Corrupt data is never dropped silently. A record with missing segments, a wrong total length or
    malformed chunks gets an `error` and a null payload, and a corrupt archive adds one such row.
    Duplicate segments are dropped. Each archive is read by a single task and must be under 2 GB.
    """
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    archives = reader.format("binaryFile").load(folder).select("path", "content")
    schema = from_arrow_schema(_RECORD_SCHEMA)
    unsegmented = archives.mapInArrow(partial(_parse_archives, False), schema).drop(
        *_SEGMENT_COLUMNS
    )
    reassembled = _reassemble_segments(
        archives.mapInArrow(partial(_parse_archives, True), schema)
    ).select(unsegmented.columns)
    return unsegmented.union(
        reassembled.mapInArrow(partial(map, _decode_http_payloads), unsegmented.schema)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from its response and set `refers_to` to that page id.

    A revisit resolves to the error-free response with the same stated digest and the largest page
    id. Unmatched revisits get nulls. `records` is scanned several times, so stage it first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop(*columns)
    responses = records.where("record_type = 'response' AND error IS NULL").join(
        revisits.select("stated_digest").distinct(), "stated_digest", "left_semi"
    )
    canonical = F.max(struct(col("page_id").alias("refers_to"), *columns)).alias("best")
    targets = (
        responses.groupBy("stated_digest")
        .agg(canonical)
        .select("stated_digest", "best.*")
    )
    resolved = revisits.join(stage(targets, "revisited"), "stated_digest", "left")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _write_partition(
    folder: str, date: str, layout: ArchiveLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    page_count = partition_id = 0

    def iter_gzip_members() -> Iterator[bytes]:
        nonlocal page_count, partition_id
        for batch in split_batches_by_text_size(batches):
            for page in batch.to_pylist():
                page_count, partition_id = page_count + 1, page["part"]
                for record in _page_records(
                    page, f"{folder}/{partition_id}/{page_count}", date, layout
                ):
                    yield zlib.compress(record, level=1, wbits=31)

    file_system, root = open_folder(folder)
    members = iter_gzip_members()
    for archive_index, first_member in enumerate(members):
        temp_path = f"{root}/_{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                if stream.tell() >= layout.archive_bytes:
                    break
        file_system.move(
            temp_path, f"{root}/pages-{partition_id:05}-{archive_index:05}.warc.gz"
        )
    yield pa.record_batch({"pages": [page_count]})


def _page_records(
    page: dict, id_seed: str, date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    def escape_url(url: str | None) -> str:
        return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url or "about:blank")

    def make_record_id(segment: int) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{id_seed}#{segment}')}>"

    common_headers = {"WARC-Date": date, "WARC-Target-URI": escape_url(page["url"])}
    headers = {
        "WARC-Type": "revisit" if page["stored"] else "response",
        "WARC-Record-ID": make_record_id(1),
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["stored"]:
        headers["WARC-Profile"] = warc_format.REVISIT_PROFILE
        headers["WARC-Refers-To-Target-URI"] = escape_url(page["stored"]["url"])
        headers["WARC-Refers-To-Date"] = date
        yield warc_format.write_record(headers, warc_format.HTTP_HEAD)
        return

    block = warc_format.HTTP_HEAD + warc_format.chunk(page["text"], layout.chunk_bytes)
    starts = range(0, len(block), layout.segment_bytes)
    for segment, start in enumerate(starts, 1):
        if segment > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": make_record_id(segment),
                **common_headers,
                "WARC-Segment-Origin-ID": make_record_id(1),
                "WARC-Segment-Total-Length": (
                    len(block) if segment == len(starts) else None
                ),
            }
        headers["WARC-Segment-Number"] = segment if len(starts) > 1 else None
        yield warc_format.write_record(
            headers, block[start : start + layout.segment_bytes]
        )


def _parse_archives(
    segmented: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield raw segments if `segmented` is true, otherwise decoded unsegmented records."""

    def build_batch(rows: list[dict]) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
        return batch if segmented else _decode_http_payloads(batch)

    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for row in _archive_rows(content.as_py(), segmented):
                rows.append(row | {"archive": path})
                buffered_bytes += len(row.get("payload", b"")) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield build_batch(rows)
                    rows, buffered_bytes = [], 0
    yield build_batch(rows)


def _archive_rows(content: bytes, segmented: bool) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for headers, block in warc_format.read_records(stream):
            if ("warc-segment-number" in headers) == segmented:
                row = {
                    column: headers.get(name) for column, name in _TEXT_HEADERS.items()
                }
                for column, name in _NUMERIC_HEADERS.items():
                    row[column] = _parse_int(headers.get(name, ""))
                yield row | {"payload": block}
    except (ValueError, OverflowError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
        if not segmented:
            yield {"error": f"damaged archive: {exc}"}


def _parse_int(text: str) -> int | None:
    if text.removeprefix("-").isdecimal() and -(1 << 63) <= int(text) < 1 << 63:
        return int(text)
    return None


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments in order, validating their numbering and total length."""
    metadata_columns = [
        name for name in segments.columns if name not in ("payload", "error")
    ]
    origin = coalesce("origin_id", "record_id").alias("origin")
    deduplicated = segments.select("*", origin).dropDuplicates(["origin", "segment"])
    grouped = deduplicated.groupBy("origin").agg(
        min_by(struct(*metadata_columns), "segment").alias("first"),
        sort_array(collect_list("segment")).alias("numbers"),
        F.max("total_length").alias("total"),
        expr("listagg(payload) WITHIN GROUP (ORDER BY segment)").alias("block"),
    )
    is_contiguous = col("numbers") == sequence(
        lit(1).cast("long"), array_size("numbers")
    )
    error = when(~is_contiguous | isnull("total"), "missing segment").when(
        col("total") != octet_length("block"), "wrong total length"
    )
    payload = when(error.isNull(), col("block"))
    return grouped.select("first.*", error.alias("error"), payload.alias("payload"))


def _decode_http_payloads(records: pa.RecordBatch) -> pa.RecordBatch:
    """Replace each HTTP message with its body. Revisits hold only headers, so they get null."""
    errors = records["error"].to_pylist()
    payloads = records["payload"].to_pylist()
    types = zip(records["record_type"].to_pylist(), records["content_type"].to_pylist())
    for i, (record_type, content_type) in enumerate(types):
        if record_type == "revisit":
            payloads[i] = None
        elif not errors[i] and (content_type or "").startswith("application/http"):
            payloads[i] = warc_format.extract_http_payload(payloads[i])
            errors[i] = "broken HTTP framing" if payloads[i] is None else None
    columns = dict(zip(records.column_names, records.columns))
    return pa.record_batch(
        columns | {"error": errors, "payload": payloads}, schema=records.schema
    )
