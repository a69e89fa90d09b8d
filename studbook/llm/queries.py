"""Corpus jobs for a directory with ``documents``, ``pages``, ``labels`` and ``benchmark`` tables.

Each job applies one operator to a full table and returns per-row results, replacing large outputs
with digests. Tokenizer files are loaded from ``TOKENIZER_DIR`` unless a directory is specified.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studbook.functions.sql import aliased_columns
from studbook.llm import warc
from studbook.llm.bpe import encode_and_decode
from studbook.llm.decontamination import decontaminate
from studbook.llm.html_extraction import extract_main_text
from studbook.llm.line_dedup import remove_repeated_lines
from studbook.llm.quality_rules import (
    BASE_COUNTS,
    apply_quality_rules,
    learn_quality_rules,
)
from studbook.llm.simhash import cluster_by_simhash
from studbook.llm.substring_dedup import remove_repeated_substrings
from studbook.llm.token_counts import count_tokens
from studbook.llm.url_filters import ALLOW, BLOCK, UrlRule, filter_urls
from studbook.scratch import checkpoint, new_scratch_path
from studbook.sources import files
from studbook.sources.tables import read_table, table_path

DOCUMENTS = "documents"
PAGES = "pages"
LABELS = "labels"
BENCHMARK = "benchmark"
BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
SMALL_TABLE_BYTES = 256 * 1024 * 1024

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for CPU-heavy processing, repartitioning it if it has only a few small files.

    Spark cannot split a row group, so such a table would otherwise leave most cores idle.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.size_in_bytes(spark, table_path(data_dir, name)) <= SMALL_TABLE_BYTES
    )
    return (
        df.repartition(num_cores)
        if is_small and len(df.inputFiles()) < num_cores
        else df
    )


def archived_pages(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, read them back and return each page's record metadata."""
    pages = read_table(spark, data_dir, PAGES)
    archive_dir = destination or new_scratch_path(spark, "archives")
    warc.write_warc(pages, archive_dir)

    page_id = F.url_decode(F.col("headers")[warc.PAGE_ID_HEADER.lower()])
    records = warc.read_warc(spark, archive_dir).select(
        page_id.cast(pages.schema["page_id"].dataType).alias("page_id"),
        *aliased_columns(
            payload_bytes="bigint(length(payload))", payload_digest="sha1(payload)"
        ),
        *("record_id", "record_type", "refers_to", "problem"),
    )
    payload_cols = ("payload_bytes", "payload_digest")
    return warc.resolve_revisits(
        checkpoint(records), ("page_id", *payload_cols)
    ).select(
        "page_id",
        *aliased_columns(
            **{name: f"coalesce({name}, original.{name})" for name in payload_cols}
        ),
        *aliased_columns(
            record_type="record_type", refers_to="original.page_id", problem="problem"
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark."""
    docs = read_texts(spark, data_dir, DOCUMENTS)
    benchmark = read_table(spark, data_dir, BENCHMARK)
    digest_expr = "sha2(concat_ws(',', item_ids), 256)"
    item_cols = aliased_columns(
        n_items="bigint(size(item_ids))", items_sha256=digest_expr
    )
    contamination = decontaminate(docs, benchmark)
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labelled documents and apply them to all documents."""
    docs = read_texts(spark, data_dir, DOCUMENTS)
    labels = read_table(spark, data_dir, LABELS)
    classified = apply_quality_rules(docs, learn_quality_rules(docs, labels))
    return classified.select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "rule", "toxic_rule"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings across the corpus and return per-document statistics."""
    deduped = remove_repeated_substrings(read_table(spark, data_dir, DOCUMENTS))
    digests = aliased_columns(
        n_spans="bigint(size(removed_spans))", kept_sha256="sha2(kept, 256)"
    )
    return deduped.select("doc_id", "n_bytes", "n_removed", *digests)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line passages across the corpus and return the remaining text."""
    deduped = remove_repeated_lines(read_table(spark, data_dir, DOCUMENTS))
    n_spans = aliased_columns(n_spans="bigint(size(removed_lines))")
    return deduped.select("doc_id", "n_lines", "n_removed_lines", *n_spans, "text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the tokens and the decoded text."""
    return tokenize_documents(
        read_texts(spark, data_dir, DOCUMENTS), tokenizer_dir
    ).drop("token_ids")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count and digests of the ids and decoded text."""
    tokenized = encode_and_decode(docs, _get_tokenizer_path(tokenizer_dir, BPE_FILE))
    digests = aliased_columns(
        ids_sha256="sha2(packed_ids, 256)", decoded_sha256="sha2(decoded, 256)"
    )
    return tokenized.select("doc_id", "n_tokens", *digests, "token_ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    A page inherits the quality label of the document whose id ends its path, e.g. ``/en/42.html``.
    """
    pages = read_table(spark, data_dir, PAGES).select("page_id", "url")
    trailing_id = F.regexp_extract(
        "url", r"://[^?#]*/([0-9]+)(?:\.html|/)?(?:[?#]|$)", 1
    )
    doc_urls = (
        pages.select("url", trailing_id.try_cast("long").alias("doc_id"))
        .dropna()
        .distinct()
    )
    labels = read_table(spark, data_dir, LABELS).select(
        "doc_id", *aliased_columns(bad="quality = 0")
    )
    return filter_urls(pages, doc_urls.join(labels, "doc_id"), URL_RULES).drop("url")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using the tokenizer and the optimal unigram segmentation."""
    docs = read_texts(spark, data_dir, DOCUMENTS)
    path = _get_tokenizer_path(tokenizer_dir, PIECES_FILE)
    return count_tokens(docs, path).select("doc_id", "n_tokens", "n_unigram_tokens")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate cluster's minimum id."""
    clusters = cluster_by_simhash(read_texts(spark, data_dir, DOCUMENTS))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = extract_main_text(read_texts(spark, data_dir, PAGES))
    return pages.select("page_id", "url", "text", "n_chars")


def _get_tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
