"""Input tables, each stored in the data directory as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from studbook.catalogue import HISTORY_COLUMNS, OPTIONAL_ATTRIBUTES
from studbook.functions.sql import quoted
from studbook.sources import files

HISTORY = "breed_history"
RESPONSES = "breed_payloads"
RECORDS = "breed_records"
NOTES = "history_notes"
LOAD_RUNS = "load_runs"
CHART_FILTERS = "chart_filters"
FLAG_RULES = "flag_rules"
ALLOWED_VALUES = "allowed_values"

HISTORY_SCHEMA = ", ".join(
    f"{column} string" for column in HISTORY_COLUMNS + OPTIONAL_ATTRIBUTES
)
RESPONSE_SCHEMA = (
    "fetch_id bigint, load_id string, fetched_at timestamp, landed_at timestamp, "
    "http_status int, body string"
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read an input table. With an explicit ``schema``, columns missing from a file are null.

    The history table gains columns over time, so its file schemas are merged if none is given.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name), mergeSchema=name == HISTORY)


def parquet_relation(spark: SparkSession, path: str) -> str:
    """Return a SQL ``FROM`` relation that reads Parquet files directly, with schema merging."""
    return (
        f"parquet.{quoted(files.absolute_path(spark, path))} WITH (mergeSchema = true)"
    )
