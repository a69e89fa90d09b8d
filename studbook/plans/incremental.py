"""Incremental updates to silver and gold from new rows, without rescanning the history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studbook.functions.ordering import sort_key, sortable_number
from studbook.functions.sql import any_of, aliased_columns
from studbook.ingest.validation import FETCH_KEY_SCHEMA, judge_fetches, triage
from studbook.operators.collapse import scan_in_slices, latest_cells, latest_non_null
from studbook.operators.diff import diff_rows
from studbook.operators.joins import lookup_join, null_safe_join
from studbook.operators.projection import (
    create_literal_df,
    ensure_columns,
    flatten_structs,
)
from studbook.plans import gold
from studbook.plans.gold import GOLD_INPUTS
from studbook.plans.models import DIMENSION, QUARANTINE
from studbook.plans.silver import RAW_COLUMNS, parse_breeds
from studbook.scratch import checkpoint, checkpoint_with_metrics, staged
from studbook.sources.keyed_table import KeyedTable
from studbook.sources.load_folders import append_by_load, read_all_loads, stored_loads
from studbook.sources.raw_table import RawTable
from studbook.sources.responses import decode_records, records_of

log = logging.getLogger(__name__)

_LOAD_SIZE_SCHEMA = "load_id string, size bigint"


class SilverStore:
    """Stores the current raw values per id, each with the version of its source row.

    Merging keeps the newer cell in each column, so a late-arriving load only overwrites older
    values. Merges are idempotent and independent of load order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.cells = KeyedTable(spark, f"{folder}/current_state", ["id"])
        self.ledger_path = f"{folder}/merged_fetches"
        self.quarantine_path = f"{folder}/rejected_responses"
        self.merged_loads = KeyedTable(spark, f"{folder}/merged_loads", ["load_id"])

    def seed(self, history: DataFrame) -> None:
        """Initialize the store from the raw history, unless it already exists."""
        if not self.cells.exists():
            self._merge(
                _collapse_to_cells(scan_in_slices(history, ["id"]), generation=0)
            )

    def merge_responses(self, responses: DataFrame) -> list[str]:
        """Merge responses one load at a time in arrival order, and return the merged load ids.

        Each load's fetches are recorded in a ledger after the merge. A restarted run skips them
        but still picks up late-arriving pages of the same load.
        """
        with staged(self.spark, judge_fetches(self.unmerged(responses))) as fetches_df:
            load_ids = triage(fetches_df, self.quarantine_path).load_ids
            for load_id in load_ids:
                load_df = fetches_df.filter(F.col("load_id") == load_id)
                self._merge(_collapse_to_cells(_flatten_fetches(load_df), generation=1))
                append_by_load(load_df.select("fetch_id", "load_id"), self.ledger_path)
                log.info("Merged load %s", load_id)
        return load_ids

    def unmerged(self, responses: DataFrame) -> DataFrame:
        """Return the responses whose ``fetch_id`` is not yet in the ledger."""
        if not stored_loads(self.spark, self.ledger_path):
            return responses
        ledger_df = read_all_loads(self.spark, self.ledger_path, FETCH_KEY_SCHEMA)
        # Deduplicate first to avoid join skew: all deliveries of a fetch would go to one task.
        return responses.dropDuplicates(["fetch_id"]).join(
            ledger_df, "fetch_id", "left_anti"
        )

    def catch_up(self, raw_table: RawTable) -> list[str]:
        """Merge the loads of a raw table that are new or have grown since the last call.

        The table is append-only, so changes can be detected from a load's size. Only changed loads
        are read. Returns their ids.
        """
        sizes = raw_table.bytes_per_load()
        merged_sizes = (
            dict(self.merged_loads.read().collect())
            if self.merged_loads.exists()
            else {}
        )
        pending = [
            load_id
            for load_id, size in sizes.items()
            if merged_sizes.get(load_id) != size
        ]
        if pending or not self.cells.exists():
            self._merge(
                _collapse_to_cells(
                    scan_in_slices(raw_table.read(pending), ["id"]), generation=0
                )
            )
            ledger = [
                {"load_id": load_id, "size": size} for load_id, size in sizes.items()
            ]
            self.merged_loads.replace(
                create_literal_df(self.spark, ledger, _LOAD_SIZE_SCHEMA)
            )
        return pending

    def silver(self) -> DataFrame:
        """Build the silver model from all data merged so far."""
        value_exprs = {column: f"{column}.value" for column in RAW_COLUMNS}
        return parse_breeds(
            self.cells.read().select("id", *aliased_columns(**value_exprs))
        )

    def _merge(self, cells_df: DataFrame) -> None:
        self.cells.upsert(cells_df, merge_by="greatest")


def _collapse_to_cells(rows: DataFrame, generation: int) -> DataFrame:
    """Aggregate raw rows into versioned cells. Within a load, a higher ``generation`` is newer."""
    version = sort_key("load_id", f"concat('{generation}', raw_row_id)")
    versioned_df = ensure_columns(rows, RAW_COLUMNS).select(
        "*", *aliased_columns(version=version)
    )
    return latest_cells(versioned_df, ["id"], ["version"], RAW_COLUMNS)


def _flatten_fetches(fetches_df: DataFrame) -> DataFrame:
    """Flatten the records of validated fetches, adding row ids that sort by fetch and position."""
    row_id = f"concat_ws('.', {sortable_number('fetch_id')}, {sortable_number('record_index')})"
    flattened_df = flatten_structs(decode_records(records_of(fetches_df)))
    return flattened_df.select("*", *aliased_columns(raw_row_id=row_id))


def snapshot_values(records_df: DataFrame, order_by: str) -> DataFrame:
    """Return a decoded snapshot's latest non-null values per id, for ``GoldStore.apply``."""
    flattened_df = ensure_columns(flatten_structs(records_df), GOLD_INPUTS)
    return latest_non_null(flattened_df, ["id"], order_by, GOLD_INPUTS)


class GoldStore:
    """Stores the dimension and quarantine tables along with the raw values they derive from."""

    def __init__(self, spark: SparkSession, folder: str):
        self.values = KeyedTable(spark, f"{folder}/current_values", ["id"])
        self.dimension = KeyedTable(spark, f"{folder}/{DIMENSION}", ["breed_id"])
        self.quarantine = KeyedTable(spark, f"{folder}/{QUARANTINE}", ["id"])

    def apply(self, updates_df: DataFrame) -> DataFrame:
        """Apply updates and return the dimension's changes in ``diff_rows`` format.

        ``updates_df`` has one row per ``id`` with the ``GOLD_INPUTS`` columns, where a null keeps
        the stored value. Only changed breeds and those sharing their old or new name are
        revalidated, and only differences are written. The raw values are written last, so an
        interrupted run can be completed by rerunning it.
        """
        if not self.values.exists():
            return self._start(checkpoint(updates_df))

        changed_df, metrics = checkpoint_with_metrics(
            self._changed_values(updates_df), rows="count(*)"
        )
        validated_df = checkpoint(
            gold.apply_quality_rules(parse_breeds(self._with_namesakes(changed_df)))
        )
        affected_ids_df = validated_df.select("id")
        diff_df = _sync_table(
            self.dimension,
            gold.dimension(validated_df),
            affected_ids_df.toDF("breed_id"),
        )
        _sync_table(self.quarantine, gold.quarantine(validated_df), affected_ids_df)
        if metrics["rows"]:
            self.values.upsert(changed_df.drop("former_name"))
        return diff_df

    def _start(self, values_df: DataFrame) -> DataFrame:
        validated_df = checkpoint(gold.apply_quality_rules(parse_breeds(values_df)))
        breeds_df = gold.dimension(validated_df)
        self.dimension.replace(breeds_df)
        self.quarantine.replace(gold.quarantine(validated_df))
        self.values.replace(values_df)
        return diff_rows(breeds_df.limit(0), breeds_df, self.dimension.keys)

    def _changed_values(self, updates_df: DataFrame) -> DataFrame:
        """Return the merged values and ``former_name`` for ids whose values have changed."""
        stored_df = self.values.read().select(
            "id", *aliased_columns(stored="struct(*)")
        )
        merge_exprs = {
            column: f"coalesce({column}, stored.{column})" for column in GOLD_INPUTS
        }
        return (
            null_safe_join(updates_df, stored_df, ["id"], "left")
            .filter(
                any_of(
                    f"NOT ({expr} <=> stored.{name})"
                    for name, expr in merge_exprs.items()
                )
            )
            .select("id", *aliased_columns(**merge_exprs, former_name="stored.name"))
        )

    def _with_namesakes(self, changed_df: DataFrame) -> DataFrame:
        """Add the stored breeds whose duplicate-name status may be affected by the changes."""
        names_df = (
            changed_df.selectExpr("explode(array(name, former_name)) AS name")
            .dropna()
            .distinct()
        )
        same_name_df = lookup_join(
            self.values.read(), names_df, ["name"], "left_semi", spread_by=["id"]
        )
        unchanged_df = null_safe_join(
            same_name_df, changed_df.select("id"), ["id"], "left_anti"
        )
        return changed_df.drop("former_name").unionByName(unchanged_df)


def _sync_table(table: KeyedTable, rows: DataFrame, scope: DataFrame) -> DataFrame:
    """Sync the table to ``rows`` for the keys in ``scope``, and return the diff."""
    stored_df = null_safe_join(table.read(), scope, table.keys, "left_semi")
    diff_df, metrics = checkpoint_with_metrics(
        diff_rows(stored_df, rows, table.keys), rows="count(*)"
    )
    if metrics["rows"]:
        upserts_df = diff_df.filter("after IS NOT NULL").select(*table.keys, "after.*")
        table.upsert(upserts_df, deleted=diff_df.filter("after IS NULL"))
    return diff_df
