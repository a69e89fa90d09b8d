"""Read and write WARC archives, with support for revisits, segments and chunked responses.

Spark handles the file I/O, so any storage it supports works, and output from failed tasks is never
visible. Each read task holds one compressed file in memory at a time.
"""

import gzip
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from itertools import batched
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studbook.functions.sql import aliased_columns, quoted
from studbook.llm import warc_format
from studbook.llm.frames import (
    bytes_or_empty,
    quoted_col,
    text_or_empty,
    with_derived_columns,
)
from studbook.llm.tasks import Batches, map_batches, make_row_udf
from studbook.operators.joins import lookup_join
from studbook.sources import files

RESPONSE, REVISIT = "response", "revisit"
PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MIN_REVISIT_BYTES = 1000
CHUNK_BYTES = 8 * 1024
# Together these cap the total block size per file at 256 MiB, regardless of page size.
SEGMENT_BYTES = 32 * 1024
RECORDS_PER_FILE = 8192

_RECORDS_PER_BATCH = 256
_STORED_SCHEMA = "headers map<string, string>, block binary, origin string, number long, total_length long"


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per row to ``.warc.gz`` files in a new directory, one gzip member each.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is
    written as a response, and the others as revisits of it. Blocks larger than ``segment_bytes``
    are split into segments, which may span files. The id is percent-encoded in ``Page-ID``.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a null id has no
    header and ranks lowest. Rows with the same id, URL and HTML are written as identical records.
    """
    rows = pages.select(
        quoted_col(id_col).alias("id"),
        text_or_empty(url_col).alias("url"),
        bytes_or_empty(html_col).alias("payload"),
    )
    rows = rows.select("*", *aliased_columns(content="sha2(payload, 256)"))
    rows = rows.select(
        "*", *aliased_columns(capture="sha2(to_json(struct(id, url, content)), 256)")
    )
    duplicate_payloads = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            *aliased_columns(
                original="max(struct(id, capture)).capture", copies="count(*)"
            )
        )
        .where("copies > 1")
    )
    rows = lookup_join(
        rows,
        duplicate_payloads.drop("copies"),
        ["content"],
        "left",
        spread_by=["capture"],
    )

    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode_gzip_members(*page_fields) -> list[bytes]:
        headers, block = _build_page_record(
            *page_fields, date=date, chunk_bytes=chunk_bytes
        )
        return list(
            map(
                _gzip_without_last_byte,
                warc_format.segment_record(headers, block, segment_bytes),
            )
        )

    encode_udf = make_row_udf(pages.sparkSession, encode_gzip_members, "array<binary>")
    records = encode_udf(
        F.col("id").cast("string"), "url", "payload", "capture", "original"
    )
    # The text writer copies bytes unchanged, and its line separator completes each gzip member.
    lines = rows.select(F.explode(records.cast("array<string>")))
    writer = lines.write.options(
        maxRecordsPerFile=records_per_file, **files.SUCCESS_MARKER_OPTIONS
    )
    writer.text(path, compression="none", lineSep="\0")
    files.rename_text_parts(pages.sparkSession, path, ".warc.gz")


def _build_page_record(
    page_id: str | None,
    url: str,
    payload: bytes,
    capture_hash: str,
    original_hash: str | None,
    date: str,
    chunk_bytes: int,
) -> tuple[warc_format.Headers, bytes]:
    """Build the WARC headers and content block for a page."""
    headers = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": warc_format.record_id(capture_hash),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{sha1(payload).hexdigest()}",
        PAGE_ID_HEADER: page_id and quote(page_id),
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers, body = warc_format.build_http_response(
        payload, "text/html; charset=utf-8", chunk_bytes
    )
    if original_hash in (None, capture_hash):
        return headers, http_headers + body
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": warc_format.record_id(original_hash),
    }
    return headers | {"WARC-Type": REVISIT} | revisit_headers, http_headers


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip the record and strip the zero byte that ends every member under 16 MiB uncompressed."""
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under the path, one row per reassembled record.

    The columns are ``record_id``, ``record_type``, ``target_uri``, ``refers_to``, all ``headers``
    with lowercase names, ``payload`` and ``problem``. The payload is the de-chunked body for an
    HTTP message, and null for a revisit.

    Corrupt records are kept, with a null payload and ``problem`` set to ``unreadable``,
    ``missing_segment``, ``conflicting_segments``, ``wrong_total_length`` or ``broken_http``.
    Duplicate records produce one row per copy.
    """
    reader = spark.read.format("binaryFile")
    reader = reader.options(pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True)
    archives = reader.load(path).select("content")
    schema = to_arrow_schema(StructType.fromDDL(_STORED_SCHEMA))

    # Parse the files twice to avoid shuffling unsegmented records, which are the vast majority.
    unsegmented, segments = (
        map_batches(
            archives,
            partial(_parse_archive_batches, schema=schema, segmented=segmented),
            _STORED_SCHEMA,
        )
        for segmented in (False, True)
    )
    unsegmented = unsegmented.select(
        "headers", "block", *aliased_columns(problem="nvl2(block, NULL, 'unreadable')")
    )
    return _with_payloads(unsegmented.unionByName(_reassemble_segments(segments)))


def _parse_archive_batches(
    batches: Batches, schema: pa.Schema, segmented: bool
) -> Batches:
    rows = (
        (
            headers,
            block,
            headers.get("warc-segment-origin-id", headers.get("warc-record-id")),
            warc_format.parse_int_header(headers, "warc-segment-number"),
            warc_format.parse_int_header(headers, "warc-segment-total-length"),
        )
        for batch in batches
        for archive in batch["content"]
        for headers, block in warc_format.parse_records(archive.as_py())
        if segmented
        == ("warc-segment-number" in headers and "warc-record-id" in headers)
    )
    for batch_rows in batched(rows, _RECORDS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate segments in order per origin, deduplicating first so a group holds one record."""
    part = "nvl2(block, struct(number, string(block) AS data), NULL)"
    grouped = segments.groupBy("origin").agg(
        *aliased_columns(
            parts=f"sort_array(collect_set({part}))",
            headers="min_by(headers, coalesce(number, 0))",
            total_length="max(total_length)",
            copies="greatest(count_if(number = 1), 1)",
        )
    )
    problem = """CASE
        WHEN size(array_distinct(parts.number)) < size(parts) THEN 'conflicting_segments'
        WHEN total_length IS NULL OR parts.number != sequence(1L, size(parts))
            THEN 'missing_segment'
        WHEN total_length != aggregate(parts, 0L, (bytes, part) -> bytes + octet_length(part.data))
            THEN 'wrong_total_length'
    END"""
    block = "if(problem IS NULL, binary(concat_ws('', parts.data)), NULL)"
    records = grouped.select("*", *aliased_columns(problem=problem)).select(
        "*", *aliased_columns(block=block)
    )
    with_duplicates = records.select(
        "*", *aliased_columns(copy="explode(sequence(1, copies))")
    )
    return with_duplicates.select("headers", "block", "problem")


def _with_payloads(records: DataFrame) -> DataFrame:
    headers, block = F.col("headers"), F.col("block")
    is_revisit = headers["warc-type"].eqNullSafe(REVISIT)
    is_http = (
        F.lower(headers["content-type"]).startswith("application/http") & ~is_revisit
    )

    def extract_body(message: bytes | None) -> bytes | None:
        return message and warc_format.extract_http_payload(message)

    def build_columns(body: Column) -> dict[str, Column]:
        return {
            "payload": F.when(is_http, body).when(~is_revisit, block),
            "problem": F.coalesce(
                "problem", F.when(is_http & body.isNull(), "broken_http")
            ),
        }

    http_body = make_row_udf(records.sparkSession, extract_body, "binary")(
        F.when(is_http, block)
    )
    return with_derived_columns(records, http_body, build_columns).select(
        headers["warc-record-id"].alias("record_id"),
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("target_uri"),
        headers["warc-refers-to"].alias("refers_to"),
        "headers",
        "payload",
        "problem",
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add ``original``, a struct of the given columns of the response that a revisit refers to.

    It is null for other record types, or if the response is missing. ``records`` is scanned
    several times, so materialize it first with only the required columns.
    """
    has_reference = (
        F.col("record_type").eqNullSafe(REVISIT) & F.col("refers_to").isNotNull()
    )
    records = records.drop("original")
    revisits = records.where(has_reference)
    referenced_ids = revisits.select(F.col("refers_to").alias("record_id")).distinct()
    responses = records.where(F.col("record_type") == RESPONSE).join(
        referenced_ids, "record_id", "semi"
    )
    originals = responses.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max(F.struct(*map(quoted, columns))).alias("original")
    )
    resolved = lookup_join(
        revisits, originals, ["refers_to"], "left", spread_by=["record_id"]
    )
    return records.where(~has_reference).unionByName(resolved, allowMissingColumns=True)
