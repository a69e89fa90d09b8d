"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

Headers = Mapping[str, object]

_CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 1 << 24
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


def record_id(name: str) -> str:
    """Derive a deterministic record id from the name, so retried tasks write the same id."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def serialize_record(headers: Headers, block: bytes) -> bytes:
    """Serialize one record, omitting headers whose value is None."""
    header_items = {**headers, "Content-Length": len(block)}.items()
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in header_items if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), 2 * _CRLF, block, 2 * _CRLF])


def segment_record(
    headers: Headers, block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield the serialized record, split into segments if its block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield serialize_record(headers, block)
        return
    yield serialize_record({**headers, "WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = headers["WARC-Record-ID"]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        end = start + segment_bytes
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id}{segment_number}"),
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if end >= len(block) else None,
        }
        yield serialize_record(continuation_headers, block[start:end])


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield ``(headers, block)`` for each record in a file, with lowercase header names.

    Gzipped files are decompressed one record at a time. Data between records is skipped. The block
    is None if the record is truncated or has no content length, or if the gzip stream is corrupt.
    A corrupt stream also stops parsing.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    headers = {}
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                headers = _read_headers(stream)
                yield headers, _read_block(
                    stream, parse_int_header(headers, "content-length")
                )
                headers = {}
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield headers, None


def parse_int_header(headers: Mapping[str, str], name: str) -> int | None:
    """Parse a header as a non-negative integer, or return None if it is missing or invalid."""
    value = headers.get(name, "")
    return int(value) if value.isdecimal() and len(value) < 19 else None


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    return headers


def _read_block(stream: BinaryIO, length: int | None) -> bytes | None:
    # Read in bounded chunks so a corrupt length cannot trigger a huge allocation.
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks) if length == 0 else None


def build_http_response(
    payload: bytes, content_type: str, chunk_bytes: int
) -> tuple[bytes, bytes]:
    """Build a response's header section and body, chunking payloads larger than ``chunk_bytes``."""
    framing_header = f"Content-Length: {len(payload)}"
    body = payload
    if len(payload) > chunk_bytes:
        chunks = (
            payload[offset : offset + chunk_bytes]
            for offset in range(0, len(payload), chunk_bytes)
        )
        framing_header = "Transfer-Encoding: chunked"
        body = b"".join(
            b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b"")
        )
    return (
        f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\n{framing_header}\r\n\r\n".encode(),
        body,
    )


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the de-chunked body of an HTTP message, or None if the message is malformed."""
    header_end = _END_OF_HEAD.search(message)
    if not header_end:
        return None
    if not _CHUNKED.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, previous_match = [], header_end
    while previous_match and (
        size_match := _CHUNK_SIZE.match(message, previous_match.end())
    ):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        chunks.append(message[size_match.end() : end])
        previous_match = _LINE_END.match(message, end)
    return None
