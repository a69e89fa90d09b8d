"""History compaction and rollback. Both write new tables and never modify the raw table."""

from pyspark.sql import DataFrame

from studbook.catalogue import ATTRIBUTE_COLUMNS, LINEAGE_COLUMNS, VERSION_KEY
from studbook.functions.sql import (
    any_of,
    literal,
    aliased_columns,
    quoted,
    explode_structs,
    struct_of,
)
from studbook.ingest.load import PROVENANCE
from studbook.operators.collapse import scan_in_slices, latest_cells
from studbook.operators.joins import Lookup, null_safe_join
from studbook.operators.windows import (
    group_last,
    with_window_columns,
    previous_non_null,
)
from studbook.sources.raw_table import RawTable


def drop_redundant_rows(history: DataFrame) -> DataFrame:
    """Deduplicate rows and keep each id's earliest, latest and those that set or change a value.

    Collapsing the result gives the same current state as collapsing the full history. Columns added
    through schema evolution are also compared.
    """
    columns = [
        quoted(c)
        for c in history.columns
        if c not in ("id", *LINEAGE_COLUMNS, *PROVENANCE)
    ]
    previous_values = {
        f"_old_{i}": previous_non_null(column) for i, column in enumerate(columns)
    }
    row_ids = {
        "_previous_row": previous_non_null("raw_row_id"),
        "_newest_row": group_last("raw_row_id"),
    }
    rows = with_window_columns(
        history, ["id"], VERSION_KEY, previous_values | row_ids, may_drop_copies=True
    )
    change_conditions = (
        f"nullif({column}, {old}) IS NOT NULL"
        for column, old in zip(columns, previous_values)
    )
    return (
        rows.filter("NOT (raw_row_id <=> _previous_row)")
        .filter(
            any_of(
                [
                    "_previous_row IS NULL",
                    "raw_row_id = _newest_row",
                    *change_conditions,
                ]
            )
        )
        .selectExpr(*map(quoted, history.columns))
    )


def compact(history: DataFrame, target: RawTable) -> DataFrame:
    """Write the output of ``drop_redundant_rows`` to a new raw table and return it."""
    return target.import_history(
        drop_redundant_rows(history).hint("rebalance", "load_id")
    )


def roll_back(
    history: DataFrame, load_runs: DataFrame, target: RawTable, quarantine: RawTable
) -> DataFrame:
    """Split the history into new raw tables: failed loads in ``quarantine``, others in ``target``.

    Returns the current values changed by the rollback, as ``value_before`` and ``value_after``.
    """
    failed_loads = Lookup(load_runs.filter("run_status = 'failed'").select("load_id"))

    def write_and_collapse(table: RawTable, how: str, alias: str) -> DataFrame:
        rows = failed_loads.join_to(history, ["load_id"], how, spread_by=["raw_row_id"])
        stored = table.import_history(rows).select(
            "*", *aliased_columns(version=VERSION_KEY)
        )
        cells = latest_cells(
            scan_in_slices(stored, ["id"]), ["id"], ["version"], ATTRIBUTE_COLUMNS
        )
        return cells.select("id", *aliased_columns(**{alias: "struct(*)"}))

    # Write the quarantine table first, so a complete target implies the removed rows were saved.
    removed = write_and_collapse(quarantine, "left_semi", "removed")
    retained = write_and_collapse(target, "left_anti", "kept")
    fields = (
        struct_of(
            column_name=literal(column), bad=f"removed.{column}", good=f"kept.{column}"
        )
        for column in ATTRIBUTE_COLUMNS
    )
    return (
        null_safe_join(removed, retained, ["id"], "left")
        .select("id", explode_structs(fields))
        .selectExpr(
            "id",
            "column_name",
            "greatest(bad, good).value AS value_before",
            "good.value AS value_after",
        )
        .filter("NOT (value_before <=> value_after)")
    )
