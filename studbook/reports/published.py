"""Reports on the published gold tables. They never trigger a build or read the history."""

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from studbook.functions.sql import (
    literal,
    aliased_columns,
    quoted,
    explode_structs,
    struct_of,
)
from studbook.operators.joins import union_all
from studbook.plans import gold
from studbook.plans.models import DIMENSION, SUMMARY, WIDE_TABLE
from studbook.reports import dashboard, longevity, sketches, traits
from studbook.sources.warehouse import Warehouse

# Maps each report name to its source table and transformation.
REPORTS = {
    "longest_lived_breeds": (DIMENSION, longevity.longest_lived),
    "longest_lived_per_group": (DIMENSION, longevity.longest_lived_by_group),
    "size_life_span_correlation": (DIMENSION, longevity.weight_correlation),
    "family_trait_frequency": (DIMENSION, traits.common_family_traits),
    "family_trait_lift": (DIMENSION, traits.family_lift),
    "flag_trait_sensitivity": (DIMENSION, traits.flag_sensitivity),
    "trait_cooccurrence": (DIMENSION, traits.trait_pairs),
    "frequent_trait_sets": (DIMENSION, traits.trait_sets),
    "similar_breeds": (DIMENSION, traits.similar_temperaments),
    "dashboard_totals": (DIMENSION, dashboard.totals),
    "group_scorecard": (WIDE_TABLE, dashboard.scorecard),
    "approx_breeds_per_slice": (WIDE_TABLE, sketches.breeds_per_slice),
    "gold_weight_class_summary": (SUMMARY, gold.small_to_giant),
}

# Maps each standard report to the column that labels its rows.
STANDARD_REPORTS = {
    "longest_lived_breeds": "breed_name",
    "gold_weight_class_summary": "weight_class",
    "family_trait_frequency": "trait",
    "size_life_span_correlation": "basis",
    "group_scorecard": "breed_group",
}


def report(warehouse: Warehouse, name: str) -> DataFrame:
    """One of the ``REPORTS``. It fails if the table that it needs has not been published."""
    model, transform = REPORTS[name]
    return transform(warehouse.stored_table(model))


def standard_report_metrics(warehouse: Warehouse) -> DataFrame:
    """Unpivot the standard reports' metrics into ``report``, ``item``, ``metric`` and ``value``."""

    def unpivot_report(name: str, label_col: str) -> DataFrame:
        df = report(warehouse, name)
        metrics = (
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        )
        structs = (
            struct_of(metric=literal(m), value=f"double({quoted(m)})") for m in metrics
        )
        return df.select(
            *aliased_columns(report=literal(name), item=label_col),
            explode_structs(structs),
        )

    return union_all(
        unpivot_report(name, label_col) for name, label_col in STANDARD_REPORTS.items()
    )
