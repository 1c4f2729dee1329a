"""Serialization and parsing of WARC 1.1 records and the HTTP responses they contain."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


def chunk(payload: bytes, chunk_size: int) -> bytes:
    """Encode the payload with HTTP chunked transfer encoding."""
    parts = (
        payload[start : start + chunk_size]
        for start in range(0, len(payload), chunk_size)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"
    )


def extract_http_payload(response: bytes) -> bytes | None:
    """Return the HTTP response body with any chunked encoding removed, or None if malformed."""
    headers, separator, body = response.partition(b"\r\n\r\n")
    if not _CHUNKED.search(headers):
        return body if separator else None
    chunks, offset = [], 0
    while chunk_header := _CHUNK_SIZE.match(body, offset):
        chunk_size = int(chunk_header[1], 16)
        if not chunk_size:
            return b"".join(chunks)
        offset = chunk_header.end() + chunk_size + 2
        if body[offset - 2 : offset] != b"\r\n":
            break
        chunks.append(body[chunk_header.end() : offset - 2])
    return None


def write_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (names lowercased) and block. Raise `ValueError` if malformed."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not the start of a record")
        headers, name = {}, None
        while header_line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if name and header_line[0] in " \t":
                headers[name] += f" {header_line.strip()}"
            else:
                name, _, value = header_line.partition(":")
                headers[name := name.lower()] = value.strip()
        length = int(headers.get("content-length", ""))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError("the record is cut off")
        yield headers, block
