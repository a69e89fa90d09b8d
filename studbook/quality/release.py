"""Release quarantined breeds whose invalid measures can be repaired from the load history.

A raw value is a safe replacement if it passes its measure's rules and appears in at least two loads
for that breed, so an error in a single load is never used. The published models are not modified.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from studbook.catalogue import LIFE_SPAN_BOUNDS_YEARS, VERSION_KEY
from studbook.functions.ordering import nulls_first
from studbook.functions.ranges import max_number, min_number, safe_long
from studbook.functions.sql import literal, aliased_columns, explode_structs, struct_of
from studbook.operators.assertions import check_reconciled
from studbook.operators.joins import lookup_join
from studbook.operators.quarantine import REASONS_COLUMN, quarantined_rows
from studbook.plans import gold
from studbook.plans.data_tests import BODY_RANGES, LIFE_RANGE
from studbook.plans.models import DIMENSION, QUARANTINE, materialize_validated_inputs
from studbook.plans.silver import DERIVED_VALUES, build_silver
from studbook.quality.measures import METRIC_FACTORS
from studbook.scratch import checkpoint
from studbook.sources.versions import write_version


@dataclass(frozen=True)
class Measure:
    """A measure's silver bound columns, raw source column and optional imperial source column."""

    low: str
    high: str
    text: str
    imperial_text: str | None = None
    imperial_unit: float = 1.0


MEASURES = {
    "life_span": Measure(*LIFE_RANGE, "life_span"),
    **{
        name: Measure(low, high, f"{name}__metric", f"{name}__imperial", factor)
        for (name, factor), (low, high) in zip(METRIC_FACTORS.items(), BODY_RANGES)
    },
}


def release_quarantined(history_df: DataFrame, output_dir: str) -> DataFrame:
    """Write dimension and quarantine tables with repairs applied and return a repair report.

    The report has one row per quarantined breed with its bounds, the source of each repaired
    measure (``imperial`` or ``earlier``), its ``remaining_reasons`` and a ``released`` flag.
    """
    spark = history_df.sparkSession
    validated_df = materialize_validated_inputs(build_silver(history_df))
    repaired_df = checkpoint(repair_bounds(quarantined_rows(validated_df), history_df))

    def write_and_read_keys(
        model: str, df: DataFrame, key_column: str
    ) -> tuple[DataFrame, str]:
        written_df = spark.read.parquet(write_version(df, f"{output_dir}/{model}"))
        return written_df.select(*aliased_columns(key=nulls_first(key_column))), "key"

    accepted_df = gold.dimension(validated_df).unionByName(gold.dimension(repaired_df))
    outputs = [
        write_and_read_keys(DIMENSION, accepted_df, "breed_id"),
        write_and_read_keys(QUARANTINE, gold.quarantine(repaired_df), "id"),
    ]
    if not check_reconciled(
        validated_df.select(*aliased_columns(key=nulls_first("id"))), outputs, "key"
    ).isEmpty():
        raise RuntimeError(
            f"The tables in {output_dir} do not hold every breed exactly once"
        )

    measure_columns = (
        c for name, m in MEASURES.items() for c in (f"{name}_source", m.low, m.high)
    )
    status_columns = aliased_columns(
        remaining_reasons=REASONS_COLUMN, released=f"size({REASONS_COLUMN}) = 0"
    )
    return repaired_df.select("id", "breed_name", *measure_columns, *status_columns)


def repair_bounds(quarantined_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Replace invalid bounds with confirmed values and remove the resolved rejection reasons."""
    breeds_df = quarantined_df.join(
        _latest_valid_bounds(quarantined_df.select("id"), history_df), "id", "left"
    )
    dtypes = dict(quarantined_df.dtypes)
    for name, measure in MEASURES.items():
        source_column, is_measure_reason = (
            f"{name}_source",
            f"startswith(reason, '{name}')",
        )
        imperial_bounds = (
            f"safe.{measure.imperial_text}" if measure.imperial_text else "NULL"
        )
        source_expr = (
            f"CASE WHEN NOT exists({REASONS_COLUMN}, reason -> {is_measure_reason}) THEN NULL "
            f"WHEN {imperial_bounds} IS NOT NULL THEN 'imperial' "
            f"WHEN safe.{measure.text} IS NOT NULL THEN 'earlier' END"
        )
        bounds_expr = f"coalesce({imperial_bounds}, safe.{measure.text})"
        factor_expr = (
            f"if({source_column} = 'imperial', {literal(measure.imperial_unit)}, 1)"
        )
        updates = {
            column: f"nvl2({source_column}, cast({bounds_expr}.{bound} * {factor_expr} AS {dtypes[column]}), {column})"
            for bound, column in (("low", measure.low), ("high", measure.high))
        }
        updates[REASONS_COLUMN] = (
            f"filter({REASONS_COLUMN}, reason -> {source_column} IS NULL OR NOT {is_measure_reason})"
        )
        breeds_df = _replace_columns(
            breeds_df.select("*", *aliased_columns(**{source_column: source_expr})),
            updates,
        )
    return _replace_columns(breeds_df.drop("safe"), DERIVED_VALUES)


def _replace_columns(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    return df.withColumns(dict(zip(exprs, aliased_columns(**exprs))))


def _latest_valid_bounds(ids_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return each id's latest valid, confirmed bounds per raw column in a ``safe`` struct.

    An imperial value is used only if it is also the current value.
    """
    metric_columns = [measure.text for measure in MEASURES.values()]
    imperial_columns = [
        measure.imperial_text for measure in MEASURES.values() if measure.imperial_text
    ]
    field_structs = (
        struct_of(field=literal(column), text=column)
        for column in metric_columns + imperial_columns
    )
    candidates_df = (
        lookup_join(history_df, ids_df, ["id"], "left_semi", spread_by=["raw_row_id"])
        .select(
            "id",
            "load_id",
            *aliased_columns(version=VERSION_KEY),
            explode_structs(field_structs),
        )
        .filter("text IS NOT NULL")
        .groupBy("id", "field", "text")
        .agg(
            *aliased_columns(
                confirmed="min(load_id) < max(load_id)", version="max(version)"
            )
        )
    )

    def cast_bound(number_expr: str) -> str:
        return (
            f"if(field = 'life_span', double({safe_long(number_expr)}), {number_expr})"
        )

    min_years, max_years = LIFE_SPAN_BOUNDS_YEARS
    is_valid = (
        f"if(field = 'life_span', low >= {min_years} AND high <= {max_years}, low > 0)"
    )
    parsed_bounds = aliased_columns(
        low=cast_bound(min_number("text")), high=cast_bound(max_number("text"))
    )
    valid_bounds = aliased_columns(
        bounds=f"if(confirmed AND {is_valid}, struct(low, high), NULL)"
    )
    candidate_filters = dict.fromkeys(
        metric_columns, "bounds IS NOT NULL"
    ) | dict.fromkeys(imperial_columns, "true")
    latest_exprs = {
        column: f"max_by(bounds, if(field = '{column}' AND {condition}, version, NULL))"
        for column, condition in candidate_filters.items()
    }
    validated_df = candidates_df.select("*", *parsed_bounds).select("*", *valid_bounds)
    return validated_df.groupBy("id").agg(
        *aliased_columns(safe=struct_of(**latest_exprs))
    )
