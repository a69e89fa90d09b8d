"""Streaming jobs that populate the warehouse's raw, current-state and gold tables."""

from pyspark.sql import DataFrame

from studbook.catalogue import ATTRIBUTE_COLUMNS, HISTORY_COLUMNS, LINEAGE_COLUMNS
from studbook.ingest.load import load_responses, loaded_records
from studbook.plans import gold
from studbook.plans.incremental import GoldStore
from studbook.plans.models import SUMMARY
from studbook.plans.silver import current_values
from studbook.scratch import staged
from studbook.sources.keyed_table import KeyedTable
from studbook.sources.raw_table import RawTable
from studbook.streaming.stream import Stream, build_upsert_stream


def continuous_load(responses: DataFrame, folder: str) -> Stream:
    """Append records from incoming responses to the raw table exactly once.

    The raw table tracks which records are already loaded, so the stream is stateless and can
    safely share the table with earlier or later batch loads.
    """
    raw_table = RawTable(responses.sparkSession, folder)
    return Stream(
        responses,
        lambda batch_df: load_responses(batch_df, raw_table),
        lambda: loaded_records(raw_table),
        f"{folder}/checkpoint",
    )


def current_state(rows: DataFrame, folder: str) -> Stream:
    """Maintain the latest non-null values for each id, regardless of arrival order."""
    current_df = current_values(rows, (*LINEAGE_COLUMNS, *ATTRIBUTE_COLUMNS))
    return build_upsert_stream(current_df.selectExpr(*HISTORY_COLUMNS), ["id"], folder)


def gold_refresh(rows: DataFrame, folder: str) -> Stream:
    """Refresh the dimension, quarantine and weight-class summary tables to match a full rebuild."""
    spark = rows.sparkSession
    store = GoldStore(spark, folder)
    summary_table = KeyedTable(spark, f"{folder}/{SUMMARY}", ["weight_class"])

    def process_batch(batch_df: DataFrame) -> None:
        with staged(spark, batch_df) as staged_df:
            store.apply(staged_df)
        summary_table.replace(gold.weight_class_summary(store.dimension.read()))

    def read_summary() -> DataFrame:
        return gold.small_to_giant(summary_table.read())

    return Stream(
        current_values(rows, gold.GOLD_INPUTS),
        process_batch,
        read_summary,
        f"{folder}/checkpoint",
    )
