"""Load-level audits for issues that the silver layer would mask by forward-filling older values."""

from pyspark.sql import DataFrame

from studbook.catalogue import ATTRIBUTE_COLUMNS
from studbook.functions.sql import literal, aliased_columns, explode_structs, struct_of
from studbook.operators.aggregates import distinct_rows
from studbook.operators.joins import lookup_join
from studbook.plans.silver import current_values


def audit_loads(history_df: DataFrame, load_runs_df: DataFrame) -> DataFrame:
    """Reconcile the load log with stored rows, classifying loads as unlogged, empty, short or ok.

    A load is short if it has fewer than half the ids of the largest earlier load. A missed day
    shows in ``hours_since_previous``. The unpartitioned windows process only one row per load.
    """
    load_counts_df = (
        history_df.groupBy("load_id", "id", "raw_row_id")
        .agg(*aliased_columns(copies="count(*)"))
        .groupBy("load_id", "id")
        .agg(*aliased_columns(copies="sum(copies)", originals="count(*)"))
        .groupBy("load_id")
        .agg(
            *aliased_columns(
                num_rows="sum(copies)",
                num_distinct_rows="sum(originals)",
                num_ids="count(id)",
            )
        )
    )
    gap_micros_expr = (
        "unix_micros(started_at) - unix_micros(lag(started_at) OVER (ORDER BY load_id))"
    )
    load_log_df = load_runs_df.selectExpr(
        "load_id",
        "run_status",
        "true AS logged",
        f"({gap_micros_expr}) / 3600e6 AS hours_since_previous",
    )
    running_max_expr = "max(num_ids) OVER (ORDER BY load_id)"
    status_expr = (
        "CASE WHEN logged IS NULL THEN 'unlogged' WHEN num_rows = 0 THEN 'empty' "
        f"WHEN 2 * num_ids < {running_max_expr} THEN 'short' ELSE 'ok' END"
    )
    count_columns = ["num_rows", "num_distinct_rows", "num_ids"]
    loads_df = load_counts_df.join(load_log_df, "load_id", "full").fillna(
        0, count_columns
    )
    return loads_df.selectExpr(
        "load_id",
        "run_status",
        *count_columns,
        "hours_since_previous",
        f"{status_expr} AS verdict",
    )


def compute_null_rates(history_df: DataFrame) -> DataFrame:
    """Compute each column's null rate per load. ``outage`` flags a column that is newly all null."""
    columns = ("id", *ATTRIBUTE_COLUMNS)
    # Encode nulls as a bitmask, one bit per column, to keep rows small during deduplication.
    null_mask_expr = " | ".join(
        f"if({name} IS NULL, {1 << bit}, 0)" for bit, name in enumerate(columns)
    )
    count_structs = (
        struct_of(
            column_name=literal(name),
            num_rows="count(*)",
            num_nulls=f"sum(getbit(nulls, {bit}))",
        )
        for bit, name in enumerate(columns)
    )
    previous_rate_expr = (
        "lag(null_rate) OVER (PARTITION BY column_name ORDER BY load_id)"
    )
    return (
        history_df.select(
            "raw_row_id", "load_id", *aliased_columns(nulls=null_mask_expr)
        )
        .distinct()
        .groupBy("load_id")
        .agg(explode_structs(count_structs))
        .selectExpr("*", "num_nulls / num_rows AS null_rate")
        .selectExpr("*", f"{previous_rate_expr} AS previous_rate")
        .selectExpr(
            "*", "coalesce(null_rate = 1 AND previous_rate < 1, false) AS outage"
        )
    )


def find_removed_ids(history_df: DataFrame, load_runs_df: DataFrame) -> DataFrame:
    """Return named breeds that no longer appear in complete loads, with the count of missed loads."""
    complete_loads_df = load_runs_df.filter("run_status = 'loaded'").selectExpr(
        "load_id", "true AS complete"
    )
    later_loads_window = (
        "ORDER BY load_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    superseded_loads_df = (
        distinct_rows(history_df, ["load_id"])
        .join(complete_loads_df, "load_id", "full")
        .selectExpr(
            "load_id AS last_load_id",
            f"count(complete) OVER ({later_loads_window}) AS loads_missed",
        )
        .filter("loads_missed > 0")
    )
    breeds_df = current_values(
        history_df.filter("id IS NOT NULL"),
        ["name"],
        first_load_id="min(load_id)",
        last_load_id="max(load_id)",
    ).filter("name IS NOT NULL")
    return lookup_join(
        breeds_df, superseded_loads_df, ["last_load_id"], spread_by=["id"]
    ).selectExpr(
        "id", "name AS breed_name", "first_load_id", "last_load_id", "loads_missed"
    )
