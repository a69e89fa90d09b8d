"""Entry points for the ingest jobs. Each writes to a new directory unless given a destination."""

from pyspark.sql import DataFrame, SparkSession

from studbook.catalogue import DEFAULT_DATASET, HISTORY_COLUMNS, OPTIONAL_ATTRIBUTES
from studbook.ingest.extract import extract
from studbook.scratch import new_scratch_path
from studbook.sources.tables import HISTORY, RECORDS, RESPONSES, read_table

# A load id is the fetch time in Unix epoch seconds. Decoded records do not include it.
NEWEST_FETCH_LOAD_ID = "1742436000.000000"


def extract_to_json(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export the fetched records as JSON, preserving nesting and nulls, and read them back."""
    responses = read_table(spark, data_dir, RESPONSES)
    return extract(
        responses, destination or new_scratch_path(spark, "export"), "json"
    ).records


def extract_to_csv(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export the fetched records as flat CSV, and read them back."""
    responses = read_table(spark, data_dir, RESPONSES)
    return extract(
        responses, destination or new_scratch_path(spark, "export"), "csv"
    ).records
