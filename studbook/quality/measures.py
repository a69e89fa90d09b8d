"""Anomaly detection for weights, heights and life spans, beyond the fixed quality rules."""

from pyspark.sql import DataFrame

from studbook.functions.ranges import extract_numbers
from studbook.functions.sql import literal, aliased_columns, explode_structs, struct_of
from studbook.operators.joins import lookup_join
from studbook.operators.quantiles import order_statistics
from studbook.plans.gold import group_bridge
from studbook.scratch import checkpoint

# Kilograms per pound and centimetres per inch.
METRIC_FACTORS = {"weight": 0.45359237, "height": 2.54}

OUTLIER_MEASURES = ("weight_metric_avg_kg", "life_span_avg_years")


def _mismatch_condition(converted: str, metric: str) -> str:
    """Build a predicate for a difference above the rounding tolerance (the larger of 2 and 10%)."""
    return f"abs({converted} - {metric}) > greatest(2, {metric} / 10)"


def _unpivot_measures(silver_df: DataFrame) -> DataFrame:
    """Unpivot to one row per breed and ``measure``, with the parsed imperial and metric values."""
    measure_structs = (
        struct_of(
            measure=literal(measure),
            metric_text=f"{measure}_metric",
            imperial=extract_numbers(f"{measure}_imperial"),
            metric=extract_numbers(f"{measure}_metric"),
            factor=literal(factor),
        )
        for measure, factor in METRIC_FACTORS.items()
    )
    return silver_df.select("id", "breed_name", explode_structs(measure_structs))


def find_unit_mismatches(silver_df: DataFrame) -> DataFrame:
    """Return measures whose converted imperial and metric maximums differ beyond the tolerance."""
    max_columns = aliased_columns(
        imperial_max="array_max(imperial)",
        metric_max="array_max(metric)",
        converted_max="array_max(imperial) * factor",
    )
    comparison_df = _unpivot_measures(silver_df).select(
        "id", "breed_name", "measure", *max_columns
    )
    return comparison_df.filter(_mismatch_condition("converted_max", "metric_max"))


def propose_repairs(silver_df: DataFrame) -> DataFrame:
    """Propose metric ranges derived from the imperial text, which the models do not parse.

    ``problem`` is ``missing`` if the metric text has no number, ``zero`` if it contains a zero
    (which excludes the breed from gold), and ``swapped`` if the metric and imperial values only
    agree when exchanged.
    """
    imperial_max = "array_max(imperial)"
    metric_max = "array_max(metric)"
    problem_expr = (
        f"CASE WHEN {metric_max} IS NULL THEN 'missing' WHEN array_min(metric) = 0 THEN 'zero' "
        f"WHEN {_mismatch_condition(f'{imperial_max} * factor', metric_max)} "
        f"AND NOT {_mismatch_condition(f'{metric_max} * factor', imperial_max)} THEN 'swapped' END"
    )
    proposed_bounds = {
        f"proposed_{bound}": f"array_{bound}(imperial) * if(problem = 'swapped', 1, factor)"
        for bound in ("min", "max")
    }
    return (
        _unpivot_measures(silver_df)
        .select("*", *aliased_columns(problem=problem_expr))
        .filter("problem IS NOT NULL AND array_min(imperial) > 0")
        .select(
            "id",
            "breed_name",
            "measure",
            "metric_text",
            "problem",
            *aliased_columns(**proposed_bounds),
        )
    )


def find_group_outliers(breeds_df: DataFrame) -> DataFrame:
    """Return values more than 1.5 * IQR below Q1 or above Q3 of their breed group."""
    measure_structs = (
        struct_of(measure=literal(name), value=name) for name in OUTLIER_MEASURES
    )
    values_df = (
        checkpoint(group_bridge(breeds_df, carry=OUTLIER_MEASURES))
        .select(
            "breed_group", "breed_id", "breed_name", explode_structs(measure_structs)
        )
        .filter("value IS NOT NULL")
    )
    group_keys = ["breed_group", "measure"]
    quartiles_df = order_statistics(
        values_df, group_keys, "value", q1="ceil(n / 4)", q3="ceil(3 * n / 4)"
    )
    # Compare in whole tenths so floating-point error never flags a value exactly on the threshold.
    value, q1, q3 = (f"rint({column} * 10)" for column in ("value", "q1", "q3"))
    return (
        lookup_join(values_df, quartiles_df, group_keys, spread_by=["breed_name"])
        .filter(f"greatest({q1} - {value}, {value} - {q3}) > 1.5 * ({q3} - {q1})")
        .selectExpr(*group_keys, "breed_id", "breed_name", "value", "q1", "q3")
    )
