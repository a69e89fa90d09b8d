"""Run streaming jobs on all available files. Reusing a destination resumes from its checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from studbook.catalogue import ATTRIBUTE_COLUMNS, OPTIONAL_ATTRIBUTES
from studbook.scratch import new_scratch_path
from studbook.session import shuffle_partitions
from studbook.sources.tables import (
    HISTORY,
    HISTORY_SCHEMA,
    RESPONSE_SCHEMA,
    RESPONSES,
    table_path,
)
from studbook.streaming import monitors, warehouse
from studbook.streaming.stream import (
    BATCH_BYTES_PER_PARTITION,
    Stream,
    read_parquet_stream,
)

_SCHEMAS = {HISTORY: HISTORY_SCHEMA, RESPONSES: RESPONSE_SCHEMA}


def _process_available_files(
    job: Callable[[DataFrame, str], Stream],
    spark: SparkSession,
    data_dir: str,
    table: str,
    destination: str | None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    path = table_path(data_dir, table)
    source_df = read_parquet_stream(
        spark, path, _SCHEMAS[table], bytes_per_batch=bytes_per_batch
    )
    return job(source_df, destination or new_scratch_path(spark, "stream")).catch_up()


def stream_current_state(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Maintain each breed's latest non-null values, handling out-of-order raw rows."""
    batch_bytes = BATCH_BYTES_PER_PARTITION * shuffle_partitions(spark)
    return _process_available_files(
        warehouse.current_state, spark, data_dir, HISTORY, destination, batch_bytes
    )


def stream_gold_refresh(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Refresh the dimension and quarantine tables, and return the weight-class summary."""
    return _process_available_files(
        warehouse.gold_refresh, spark, data_dir, HISTORY, destination
    )


def stream_load_quality(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Count incoming rows that fail data quality checks, per load."""
    return _process_available_files(
        monitors.load_quality, spark, data_dir, HISTORY, destination
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Track fetch errors, volume and late arrivals per hour."""
    return _process_available_files(
        monitors.fetch_health, spark, data_dir, RESPONSES, destination
    )


def stream_duplicate_name_alerts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Alert on every breed name that appears with more than one id."""
    return _process_available_files(
        monitors.duplicate_name_alerts, spark, data_dir, HISTORY, destination
    )
