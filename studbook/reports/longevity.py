"""Life span rankings and correlation with weight, computed from the breed dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.operators.aggregates import correlate
from studbook.operators.ranking import top_k, top_k_per_group
from studbook.plans.gold import group_bridge


def _longevity_sort_order() -> list[Column]:
    return [
        F.desc("life_span_avg_years"),
        F.desc("life_span_max_years"),
        F.asc("breed_name"),
    ]


def longest_lived(breeds: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` breeds by predicted life span, the midpoint of their range."""
    return top_k(
        breeds.filter("life_span_avg_years IS NOT NULL"), _longevity_sort_order(), k
    ).selectExpr(
        "place",
        "breed_name",
        "breed_group",
        "life_span_min_years",
        "life_span_max_years",
        "life_span_avg_years AS predicted_life_span_years",
    )


def longest_lived_by_group(breeds: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` longest-lived breeds per group. A breed is ranked in each of its groups."""
    with_life_span = breeds.filter("life_span_avg_years IS NOT NULL")
    members = group_bridge(
        with_life_span, carry=["life_span_avg_years", "life_span_max_years"]
    )
    return top_k_per_group(
        members, ["breed_group"], _longevity_sort_order(), k
    ).selectExpr(
        "breed_group", "place", "breed_id", "breed_name", "life_span_avg_years"
    )


def weight_correlation(breeds: DataFrame) -> DataFrame:
    """Correlate weight with life span, using both the range maxima and the range midpoints."""
    column_pairs = {
        "maxima": ("weight_metric_max_kg", "life_span_max_years"),
        "midpoints": ("weight_metric_avg_kg", "life_span_avg_years"),
    }
    return correlate(breeds, column_pairs)
