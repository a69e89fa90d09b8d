import gzip
import zlib
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from studbook.llm.warc import read_warc, resolve_revisits, write_warc
from studbook.llm.warc_format import (
    extract_http_payload,
    build_http_response,
    parse_records,
    serialize_record,
)
from tests.llm.support import frame, prose, has_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"


@given(st.binary(max_size=60), st.integers(1, 20))
def test_http_payload_round_trip(payload, chunk_bytes):
    assert (
        extract_http_payload(
            b"".join(build_http_response(payload, "text/html", chunk_bytes))
        )
        == payload
    )


@pytest.mark.parametrize(
    "body, payload",
    [
        (
            b"A;note=1\r\n0123\r\n6789\r\n1\nx\n0\r\nExpires: never\r\n\r\n",
            b"0123\r\n6789x",
        ),
        (b"5\r\nabc", None),
        (b"3\r\nabc\r\n", None),
        (b"2\r\nabc\r\n0\r\n\r\n", None),
        (b"zz\r\n", None),
    ],
)
def test_accepts_chunk_extensions_and_rejects_malformed_chunks(body, payload):
    assert extract_http_payload(CHUNKED_RESPONSE_HEADER + body) == payload


def test_pages_round_trip_when_segmented_across_files(spark, tmp_path, as_if_huge):
    adversarial_html = (
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00é😀\r\n0\r\n\r\n"
    )
    pages = [(n, f"http://a.com/{n}", "x" * 1000) for n in (1, 30, 2, None)]
    pages += [(n, "http://a.com/ é\r\nWARC-Type: lie", "y" * 999) for n in (4, 5)]
    pages += [
        (6, None, None),
        (7, "", ""),
        (8, "u", adversarial_html * 9),
        (8, "u", adversarial_html * 9),
    ]
    pages += [(9, "u", prose(9, 20_000))]
    output_dir = str(tmp_path / "archives")
    write_warc(
        frame(spark, pages, PAGE_SCHEMA),
        output_dir,
        1000,
        150,
        64,
        records_per_file=100,
    )

    records_df = resolve_revisits(read_warc(spark, output_dir))
    actual_df = records_df.selectExpr(
        "bigint(headers['page-id'])",
        "record_type",
        "string(coalesce(payload, original.payload))",
    )
    record_types = dict.fromkeys((1, 2, None), "revisit")
    assert has_same_rows(
        actual_df,
        [(n, record_types.get(n, "response"), html or "") for n, _, html in pages],
    )

    archives = list(Path(output_dir).glob("*.warc.gz"))
    assert len(archives) > 9
    for archive in archives:
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n" * 2)
            assert decompressor.eof and len(list(parse_records(record))) == 1


def test_segments_are_reassembled_in_order_and_validated(spark, tmp_path):
    # These records are intentionally corrupted.
    message = CHUNKED_RESPONSE_HEADER + b"3\r\nabc\r\n2\r\nde\r\n0\r\n\r\n"

    def make_segments(record_id, block=message, total=len(message)):
        first = {"WARC-Type": "response", "WARC-Record-ID": record_id}
        first["Content-Type"] = "application/http"
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": "c",
            "WARC-Segment-Origin-ID": record_id,
        }
        headers = [
            first,
            continuation,
            continuation | {"WARC-Segment-Total-Length": total},
        ]
        segments = zip((1, 2, 3), headers, (block[:9], block[9:50], block[50:]))
        return [
            serialize_record(h | {"WARC-Segment-Number": n}, b) for n, h, b in segments
        ]

    valid = make_segments("sound")
    unsegmented = serialize_record({"WARC-Record-ID": "\r\n  plain"}, b"as it is")
    conflicting = make_segments("conflict", message.replace(b"de", b"DE"))[2]
    records = [
        *make_segments("gap")[::2],
        *make_segments("open")[:2],
        *make_segments("length", total=3),
        conflicting,
    ]
    records += [
        *make_segments("conflict"),
        *make_segments("http", message.replace(b"3", b"9")),
    ]
    records += [valid[2], valid[1], unsegmented]
    (tmp_path / "a.warc").write_bytes(
        b"".join(records) + unsegmented.replace(b"plain", b"cut")[:-8]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid[1] + valid[0] + make_segments("orphan")[2])
    )
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(unsegmented)[:12])

    assert has_same_rows(
        read_warc(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        [
            ("sound", b"abcde", None),
            ("plain", b"as it is", None),
            ("gap", None, "missing_segment"),
            ("open", None, "missing_segment"),
            ("c", None, "missing_segment"),
            ("length", None, "wrong_total_length"),
            ("conflict", None, "conflicting_segments"),
            ("http", None, "broken_http"),
            ("cut", None, "unreadable"),
            (None, None, "unreadable"),
        ],
    )
