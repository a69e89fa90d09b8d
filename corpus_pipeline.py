"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve their input columns. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studbook.llm.decontamination import decontaminate
from studbook.llm.line_dedup import remove_repeated_lines
from studbook.llm.quality_rules import apply_quality_rules, learn_quality_rules
from studbook.llm.queries import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    read_texts,
    tokenize_documents,
)
from studbook.llm.simhash import drop_near_duplicates
from studbook.scratch import new_scratch_path
from studbook.sources.tables import read_table
from studbook.sources.versions import list_active_versions, write_version


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base thresholds (e.g. null text), quality or toxicity rules."""
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, LABELS))
    return (
        apply_quality_rules(_pack_rows(docs), rules)
        .filter("kept AND toxic_rule IS NULL")
        .select("row.*")
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans, and drop documents left blank as a result."""
    deduped_df = remove_repeated_lines(_pack_rows(docs, keep_text=False))
    has_text_left = (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    return _unpack_rows(deduped_df.filter(has_text_left), F.col("text"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash group, and drop duplicate rows."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents, and remove benchmark passages from the rest."""
    flagged_df = decontaminate(
        _pack_rows(docs, keep_text=False), read_table(spark, sf_dir, BENCHMARK)
    )
    return _unpack_rows(flagged_df.filter("NOT contaminated"), F.col("clean_text"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ids, with digests of the ids and the decoded text."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet.

    Pass the destination of an interrupted run to resume after its last completed stage.
    """
    destination = destination or new_scratch_path(spark, "corpus")
    docs = read_texts(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        path = f"{destination}/{name}"
        version_paths = list_active_versions(spark, path) or [
            write_version(stage(spark, docs, sf_dir), path)
        ]
        docs = spark.read.parquet(*version_paths)
    return docs


def _pack_rows(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Select the id and text, nesting all columns in ``row`` so operators cannot overwrite them."""
    row = F.struct("*") if keep_text else F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", row.alias("row"))


def _unpack_rows(packed_df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing its text and updating ``n_chars`` if present."""
    row = F.col("row").withField("text", text)
    row_type = packed_df.schema["row"].dataType
    if "n_chars" in row_type.names:
        row = row.withField(
            "n_chars", F.length(text).cast(row_type["n_chars"].dataType)
        )
    return packed_df.select(row.alias("row")).select("row.*")
