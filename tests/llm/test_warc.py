import gzip

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.llm.corpora import sort_rows, generate_text, with_conflicting_columns
from vicinage.llm.staging import stage
from vicinage.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from vicinage.llm.warc_format import (
    HTTP_HEAD,
    chunk,
    extract_http_payload,
    write_record,
)

WARC_DATE = "2025-03-01T00:00:00Z"


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(df.coalesce(2))


@given(st.binary() | st.just(b"0\r\n\r\n" * 5), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, size):
    assert extract_http_payload(HTTP_HEAD + chunk(payload, size)) == payload


@pytest.mark.parametrize(
    ("response", "payload"),
    [
        (
            HTTP_HEAD + b"A;name=value\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n",
            b"0123456789",
        ),
        (b"HTTP/1.1 200 OK\r\n\r\n3\r\nabc", b"3\r\nabc"),
        (HTTP_HEAD + b"5\r\nabc\r\n0\r\n\r\n", None),
        (HTTP_HEAD + b"3\r\nabc\r\n", None),
    ],
)
def test_third_party_http_framing_is_decoded_or_rejected(response, payload):
    assert extract_http_payload(response) == payload


def test_pages_round_trip_through_segments_archives_and_revisits(spark, tmp_path):
    # These pages are synthetic, and one of them mimics WARC and HTTP chunk delimiters.
    large = "é" * 500
    small = "a" * 999
    adversarial = "\r\n\r\nWARC/1.1\r\n0\r\n\r\n\0" * 40
    rows = [
        (1, large),
        (9, large),
        (9, large),
        (None, large),
        (2, small),
        (3, small),
        (4, None),
    ]
    rows += [(5, ""), (-6, adversarial), (7, generate_text(100_000, 0)), (1, large)]
    pages_df = pages(
        spark, [(n, "http://a.test/é\r\nX: y" if n else None, html) for n, html in rows]
    )
    layout = ArchiveLayout(archive_bytes=50_000, segment_bytes=700, chunk_bytes=90)
    assert write_archives(pages_df, str(tmp_path), WARC_DATE, layout) == len(rows)
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path), WARC_DATE, layout)
    archives = list(tmp_path.iterdir())
    assert len(archives) > 5
    assert all(
        gzip.decompress(archive.read_bytes()).startswith(b"WARC/1.1\r\n")
        for archive in archives
    )

    records = resolve_revisits(
        stage(read_archives(spark, str(tmp_path)), "records")
    ).collect()
    expected = [
        (
            n,
            *(("revisit", 9) if n in (1, None) else ("response", None)),
            (html or "").encode(),
        )
        for n, html in rows
    ]
    actual = [
        (record.page_id, record.record_type, record.refers_to, record.payload)
        for record in records
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert {record.url for record in records} == {
        "http://a.test/é%0D%0AX:%20y",
        "about:blank",
    }


def test_task_retry_does_not_duplicate_records(spark, tmp_path, monkeypatch):
    def fail_on_first_attempt(payload, size):
        if payload == b"page 15" and not TaskContext.get().attemptNumber():
            raise ConnectionError("the executor is lost")
        return chunk(payload, size)

    monkeypatch.setattr("vicinage.llm.warc.warc_format.chunk", fail_on_first_attempt)
    rows = [(n, None, f"page {n}") for n in range(20)]
    write_archives(
        pages(spark, rows), str(tmp_path), WARC_DATE, ArchiveLayout(archive_bytes=700)
    )
    assert sorted(
        row.page_id for row in read_archives(spark, str(tmp_path)).collect()
    ) == [*range(20)]


def test_reassembles_segments_in_order_and_reports_corruption(spark, tmp_path):
    def make_segment(origin_id, segment_number, block, total_length=None):
        first_headers = {"WARC-Type": "resource", "WARC-Record-ID": origin_id}
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Segment-Origin-ID": origin_id,
        }
        segment_headers = {
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": total_length,
        }
        headers = (
            (first_headers if segment_number == 1 else continuation_headers)
            | segment_headers
            | {"WARC-Target-URI": origin_id}
        )
        return write_record(headers, block)

    # All records except 'whole' are deliberately corrupt.
    complete = [
        make_segment("whole", n, b"%d," % n, 24 if n == 11 else None)
        for n in range(11, 0, -1)
    ]
    incomplete = [
        make_segment("gap", 1, b"a"),
        make_segment("gap", 3, b"c", 2),
        make_segment("open", 1, b"a"),
    ]
    wrong_length = [make_segment("short", 1, b"a"), make_segment("short", 2, b"b", 3)]
    (tmp_path / "a.warc").write_bytes(b"".join([*complete[:6], *incomplete]))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(b"".join([*complete[5:], *wrong_length]))
    )
    (tmp_path / "c.warc").write_bytes(
        write_record({"WARC-Type": "resource"}, b"cut off")[:-8]
    )
    assert set(
        read_archives(spark, str(tmp_path)).select("url", "payload", "error").collect()
    ) == {
        ("whole", b"1,2,3,4,5,6,7,8,9,10,11,", None),
        ("gap", None, "missing segment"),
        ("open", None, "missing segment"),
        ("short", None, "wrong total length"),
        (None, None, "damaged archive: the record is cut off"),
    }


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(pages(spark, []), f"{tmp_path}/new", WARC_DATE) == 0
    assert read_archives(spark, f"{tmp_path}/new").collect() == []
