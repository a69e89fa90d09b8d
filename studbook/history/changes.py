"""Change tracking and value lineage for the history table."""

from pyspark.sql import DataFrame

from studbook.catalogue import ATTRIBUTE_COLUMNS, VERSION_KEY
from studbook.functions.sql import (
    any_of,
    literal,
    aliased_columns,
    explode_structs,
    struct_of,
)
from studbook.operators.aggregates import distinct_rows
from studbook.operators.collapse import scan_in_slices, latest_cells, latest_row
from studbook.operators.joins import null_safe_join
from studbook.operators.windows import with_window_columns, previous_non_null


def build_change_log(history: DataFrame) -> DataFrame:
    """Return one row each time an attribute changes from the id's previous non-null value.

    A duplicate row sorts right after its original, so it never counts as a change.
    """
    previous_values = {
        f"old_{column}": previous_non_null(column) for column in ATTRIBUTE_COLUMNS
    }
    fields = (
        struct_of(
            column_name=literal(column), old_value=f"old_{column}", new_value=column
        )
        for column in ATTRIBUTE_COLUMNS
    )
    any_change = any_of(f"{column} != old_{column}" for column in ATTRIBUTE_COLUMNS)
    fields_if_changed = f"inline(if({any_change}, array({', '.join(fields)}), NULL))"
    return (
        with_window_columns(
            history, ["id"], VERSION_KEY, previous_values, may_drop_copies=True
        )
        .selectExpr("id", "load_id", "raw_row_id", fields_if_changed)
        .filter("old_value != new_value")
        .selectExpr(
            "id", "column_name", "load_id", "raw_row_id", "old_value", "new_value"
        )
    )


def compute_volatility(changes: DataFrame) -> DataFrame:
    """Count changes and reverts to an earlier value per attribute in ``build_change_log`` output.

    A high ``num_reverts`` indicates a flapping source, whose latest value is unreliable.
    """
    values = changes.selectExpr(
        "column_name", "id", "explode(array(old_value, new_value)) AS value"
    )
    per_id = values.groupBy("column_name", "id").agg(
        *aliased_columns(
            changes="count(*) div 2", novelties="count(DISTINCT value) - 1"
        )
    )
    return per_id.groupBy("column_name").agg(
        *aliased_columns(
            changed_ids="count(*)",
            num_changes="sum(changes)",
            flapping_ids="count_if(changes > novelties)",
            num_reverts="sum(changes - novelties)",
        )
    )


def find_forward_filled_values(history: DataFrame) -> DataFrame:
    """Return current values that predate the id's latest load, with their staleness in loads."""
    rows = scan_in_slices(history, ["id"])
    order_by = ["load_id", "raw_row_id"]
    cells = latest_cells(
        rows, ["id"], order_by, ATTRIBUTE_COLUMNS, loads="collect_set(load_id)"
    )
    fields = (
        struct_of(column_name=literal(column), cell=column)
        for column in ATTRIBUTE_COLUMNS
    )
    return (
        cells.select(
            "id",
            "loads",
            *aliased_columns(newest="array_max(loads)"),
            explode_structs(fields),
        )
        .filter("cell.load_id < newest")
        .selectExpr(
            "id",
            "column_name",
            "cell.value",
            "cell.load_id AS source_load_id",
            "cell.raw_row_id AS source_row_id",
            "bigint(size(filter(loads, load -> load > cell.load_id))) AS loads_behind",
        )
    )


def get_latest_rows(history: DataFrame) -> DataFrame:
    """Return the latest raw row for each id, with its version and load counts."""
    counts = (
        distinct_rows(history, ["id", "load_id", "raw_row_id"])
        .groupBy("id", "load_id")
        .count()
        .groupBy("id")
        .agg(*aliased_columns(num_versions="sum(count)", num_loads="count(*)"))
    )
    latest = latest_row(scan_in_slices(history, ["id"]), ["id"], VERSION_KEY)
    return null_safe_join(latest, counts, ["id"], "inner")
