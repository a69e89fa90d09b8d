"""Streaming monitors for data quality and ingestion health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studbook.catalogue import LIFE_SPAN_BOUNDS_YEARS
from studbook.functions.ranges import min_number, extract_numbers
from studbook.functions.sql import aliased_columns
from studbook.operators.joins import Lookup
from studbook.scratch import staged
from studbook.sources.keyed_table import KeyedTable
from studbook.streaming.stream import Stream, build_running_totals_stream


def load_quality(rows: DataFrame, folder: str) -> Stream:
    """Count raw rows with null required fields or out-of-range measurements, per load."""
    min_years, max_years = LIFE_SPAN_BOUNDS_YEARS
    is_out_of_range = (
        f"years -> years < {min_years - 0.5} OR years >= {max_years + 0.5}"
    )
    checks = {
        "null_ids": "id IS NULL",
        "null_names": "name IS NULL",
        "null_temperaments": "temperament IS NULL",
        "bad_life_spans": f"exists({extract_numbers('life_span')}, {is_out_of_range})",
        "bad_sizes": f"{min_number('weight__metric')} = 0 OR {min_number('height__metric')} = 0",
    }
    metrics_df = rows.select(
        "raw_row_id", "load_id", *aliased_columns(num_rows="1", **checks)
    )
    return build_running_totals_stream(
        metrics_df.fillna(False), "raw_row_id", "load_id", folder
    )


def fetch_health(responses: DataFrame, folder: str) -> Stream:
    """Count fetches, failures, late arrivals and bytes per UTC hour of the request."""
    metrics_df = responses.select(
        "fetch_id",
        F.window("fetched_at", "1 hour").start.alias("hour_start"),
        *aliased_columns(
            num_fetches="1",
            num_failed="http_status IS NULL OR http_status >= 400",
            num_late="landed_at > fetched_at + INTERVAL 1 HOUR",
            body_bytes="coalesce(octet_length(body), 0)",
        ),
    )
    return build_running_totals_stream(metrics_df, "fetch_id", "hour_start", folder)


def duplicate_name_alerts(rows: DataFrame, folder: str) -> Stream:
    """Maintain one alert per name seen with multiple ids, upserting only new or changed alerts."""
    spark = rows.sparkSession
    first_seen_df = (
        rows.filter("id IS NOT NULL AND name IS NOT NULL")
        .groupBy("name", "id")
        .agg(*aliased_columns(load_id="min(load_id)"))
    )
    name_ids = KeyedTable(
        spark, f"{folder}/name_bearers", ["name", "id"], first_seen_df.schema
    )
    alerts = KeyedTable(
        spark, f"{folder}/table", ["name"], _find_duplicate_names(first_seen_df).schema
    )

    def process_batch(batch_df: DataFrame) -> None:
        with staged(spark, batch_df) as staged_df:
            name_ids.upsert(staged_df)
            name_lookup = Lookup(staged_df.select("name").distinct())
        affected_df = name_lookup.join_to(
            name_ids.read(), ["name"], "left_semi", spread_by=["id"]
        )
        duplicates_df = _find_duplicate_names(affected_df)
        alerts.upsert(
            duplicates_df.join(alerts.read(), duplicates_df.columns, "left_anti")
        )

    return Stream(first_seen_df, process_batch, alerts.read, f"{folder}/checkpoint")


def _find_duplicate_names(name_ids_df: DataFrame) -> DataFrame:
    """Return names with multiple ids, and the load in which each first became a duplicate.

    Ids are pre-aggregated by first load, so the window processes one row per name and load.
    """
    return (
        name_ids_df.groupBy("name", "load_id")
        .agg(*aliased_columns(new_ids="count(*)", least_id="min(id)"))
        .select(
            "*",
            *aliased_columns(
                so_far="sum(new_ids) OVER (PARTITION BY name ORDER BY load_id)"
            ),
        )
        .groupBy("name")
        .agg(
            *aliased_columns(
                num_ids="sum(new_ids)",
                least_id="min(least_id)",
                since_load_id="min(if(so_far > 1, load_id, NULL))",
            )
        )
        .filter("num_ids > 1")
    )
