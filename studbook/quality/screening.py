"""Pre-load validation against the gold quality rules, and exclusion counts per rule."""

from pyspark.sql import DataFrame

from studbook.functions.ranges import extract_numbers, safe_long
from studbook.functions.sql import aliased_columns
from studbook.functions.text import parse_tags
from studbook.operators.projection import project_paths
from studbook.operators.quarantine import REASONS_COLUMN
from studbook.plans.gold import apply_quality_rules

_RECORD_FIELDS = {
    "record_no": "record_no",
    "id": "id",
    "breed_name": "name",
    "temperament": "temperament",
    "life_span": "life_span",
    "weight": "weight.metric",
    "height": "height.metric",
}


def validate_records(records_df: DataFrame) -> DataFrame:
    """Apply the gold quality rules to each decoded record and return its rejection ``reasons``.

    Silver sorts the numbers in a range, which hides inverted ranges. Here they stay in source
    order: the first number is the lower bound and the second is the upper bound.
    """

    def lower_bound(numbers: str) -> str:
        return f"get({numbers}, 0)"

    def upper_bound(numbers: str) -> str:
        return f"coalesce(get({numbers}, 1), get({numbers}, 0))"

    parsed_df = project_paths(records_df, _RECORD_FIELDS).select(
        "*",
        *aliased_columns(
            years=extract_numbers("life_span"),
            kg=extract_numbers("weight"),
            cm=extract_numbers("height"),
        ),
    )
    typed_df = parsed_df.select(
        "*",
        *aliased_columns(
            temperament_list=parse_tags("temperament"),
            life_span_min_years=safe_long(lower_bound("years")),
            life_span_max_years=safe_long(upper_bound("years")),
            weight_metric_min_kg=lower_bound("kg"),
            weight_metric_max_kg=upper_bound("kg"),
            height_metric_min_cm=lower_bound("cm"),
            height_metric_max_cm=upper_bound("cm"),
        ),
    )
    validated_df = apply_quality_rules(typed_df, precedence=["id", "record_no"])
    return validated_df.selectExpr(
        "record_no", "id", "breed_name AS name", f"{REASONS_COLUMN} AS reasons"
    )


def summarize_exclusions(validated_df: DataFrame) -> DataFrame:
    """Return the count and percentage of breeds failing each rule, and how many fail no other."""
    # Accepted breeds are kept with a null reason, so counting first rows gives the breed total.
    reasons_df = validated_df.selectExpr(
        f"posexplode_outer({REASONS_COLUMN}) AS (position, reason)",
        f"size({REASONS_COLUMN}) AS num_reasons",
    )
    counts_df = reasons_df.groupBy("reason").agg(
        *aliased_columns(
            num_breeds="count(*)",
            only_reason_breeds="count_if(num_reasons = 1)",
            first_rows="count_if(coalesce(position, 0) = 0)",
        )
    )
    pct_expr = "100 * num_breeds / sum(first_rows) OVER () AS pct_of_silver"
    return counts_df.selectExpr("* EXCEPT (first_rows)", pct_expr).filter(
        "reason IS NOT NULL"
    )
