"""Point-in-time views of the catalogue as of each load.

Rows are first aggregated to one per id and load, so each window partition holds at most one row
per load, regardless of how many raw rows an id has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from studbook.catalogue import ATTRIBUTE_COLUMNS, ROW_RULES
from studbook.functions.ordering import nulls_first
from studbook.functions.sql import any_of, listed, aliased_columns
from studbook.operators.aggregates import distinct_rows
from studbook.operators.collapse import latest_non_null
from studbook.operators.joins import broadcast_if_small
from studbook.plans.gold import weight_class_summary
from studbook.plans.silver import parse_breeds

TRACKED_COLUMNS = ("name", "breed_group", "temperament", "life_span", "weight__metric")

_LOAD_WINDOW = "PARTITION BY id ORDER BY load_id"
_CUMULATIVE_WINDOW = f"{_LOAD_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_SUMMARY_INPUTS = (
    "name",
    "temperament",
    "life_span",
    "weight__metric",
    "height__metric",
)


def _forward_fill_states(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each id's latest non-null values as of every load that contains it."""
    per_load = latest_non_null(history, ["id", "load_id"], "raw_row_id", columns)
    fill_exprs = {
        column: f"last({column}, true) OVER ({_CUMULATIVE_WINDOW})"
        for column in columns
    }
    return per_load.select("id", "load_id", *aliased_columns(**fill_exprs))


def _with_validity_intervals(states: DataFrame) -> DataFrame:
    """Rename ``load_id`` to ``valid_from`` and add ``valid_to`` from the id's next state, if any."""
    valid_to = aliased_columns(valid_to=f"lead(load_id) OVER ({_LOAD_WINDOW})")
    return states.select("*", *valid_to).withColumnRenamed("load_id", "valid_from")


def _expand_intervals_by_load(intervals: DataFrame, history: DataFrame) -> DataFrame:
    """Explode each interval into one row per ``load_id`` in ``[valid_from, valid_to)``.

    Numbering the loads turns this range join into equi-joins.
    """
    index_cols = aliased_columns(
        number="row_number() OVER (ORDER BY load_id)", total="count(*) OVER ()"
    )
    loads = broadcast_if_small(
        distinct_rows(history, ["load_id"]).select("*", *index_cols)
    )
    starts = loads.selectExpr(
        "load_id AS valid_from", "number AS _first", "total AS _total"
    )
    ends = loads.selectExpr("load_id AS valid_to", "number - 1 AS _last")
    return (
        intervals.join(starts, "valid_from")
        .join(ends, "valid_to", "left")
        .selectExpr(
            "*", "explode(sequence(_first, int(coalesce(_last, _total)))) AS number"
        )
        .join(loads, "number")
        .select("load_id", *intervals.columns)
    )


def get_states_as_of_loads(
    history: DataFrame, columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return the state of every known id as of each load; ``listed`` flags ids in that load."""
    states = _expand_intervals_by_load(
        _with_validity_intervals(_forward_fill_states(history, columns)), history
    )
    return states.selectExpr(
        "load_id", "id", *columns, "load_id = valid_from AS listed"
    )


def build_scd2_versions(
    history: DataFrame, columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 table: one row per id and range of loads with an unchanged state."""
    state = f"struct({listed(columns)})"
    changes = (
        _forward_fill_states(history, columns)
        .select("*", *aliased_columns(_before=f"lag({state}) OVER ({_LOAD_WINDOW})"))
        .filter(f"NOT ({state} <=> _before)")
        .select("*", *aliased_columns(version_no=f"row_number() OVER ({_LOAD_WINDOW})"))
    )
    return _with_validity_intervals(changes).selectExpr(
        "id",
        "version_no",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        *columns,
    )


def summarize_by_load(history: DataFrame) -> DataFrame:
    """Compute the weight-class summary as it would have been published after each load.

    Breeds are parsed and validated once per version, not once per load. Only deduplication by
    name runs per load, using an aggregate that tolerates skew from very common names.
    """
    versions = parse_breeds(
        build_scd2_versions(history, _SUMMARY_INPUTS), carry=["valid_from", "valid_to"]
    )
    measures = "struct(weight_metric_max_kg, weight_metric_avg_kg, life_span_avg_years)"
    validated = versions.select(
        "breed_name",
        "valid_from",
        "valid_to",
        *aliased_columns(
            precedence=nulls_first("id"),
            accepted=f"if({any_of(ROW_RULES.values())}, NULL, {measures})",
        ),
    )
    deduplicated = (
        _expand_intervals_by_load(validated, history)
        .groupBy("breed_name", "load_id")
        .agg(*aliased_columns(accepted="min_by(accepted, precedence)"))
    )
    breeds = deduplicated.filter("accepted IS NOT NULL").select("load_id", "accepted.*")
    return weight_class_summary(breeds, within=["load_id"])


def compare_snapshots(history: DataFrame) -> DataFrame:
    """Count each load's added, removed, changed and unchanged ids relative to the previous load.

    Rows are compared by a SHA-256 digest of their attributes to avoid shuffling long text columns.
    """
    digest = f"unhex(sha2(to_json(array({listed(ATTRIBUTE_COLUMNS)})), 256))"
    row_hashes = (
        history.select("id", "load_id", "raw_row_id", *aliased_columns(content=digest))
        .groupBy("id", "load_id")
        .agg(*aliased_columns(content="max_by(content, raw_row_id)"))
    )
    counts = (
        row_hashes.select(
            "id",
            "load_id",
            *aliased_columns(
                last_listed=f"lag(load_id) OVER ({_LOAD_WINDOW})",
                same=f"content = lag(content) OVER ({_LOAD_WINDOW})",
            ),
        )
        .groupBy("load_id", "last_listed")
        .agg(*aliased_columns(ids="count(id)", unchanged="count(if(same, id, NULL))"))
    )
    # Ids shared with the previous load, if there are any, have the greatest last_listed.
    loads = counts.groupBy("load_id").agg(
        *aliased_columns(
            listed="sum(ids)", recent="max(struct(last_listed, ids, unchanged))"
        )
    )
    return (
        loads.select(
            "*",
            *aliased_columns(
                previous_load_id="lag(load_id) OVER (ORDER BY load_id)",
                listed_before="lag(listed) OVER (ORDER BY load_id)",
            ),
        )
        .filter("previous_load_id IS NOT NULL")
        .selectExpr("*", "bigint(recent.last_listed <=> previous_load_id) AS adjacent")
        .selectExpr(
            "load_id",
            "previous_load_id",
            "listed - adjacent * recent.ids AS num_added",
            "listed_before - adjacent * recent.ids AS num_removed",
            "adjacent * (recent.ids - recent.unchanged) AS num_changed",
            "adjacent * recent.unchanged AS num_unchanged",
        )
    )
