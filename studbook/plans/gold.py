"""Gold layer: the quality-filtered breed dimension, its quarantine table and derived tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from studbook import catalogue
from studbook.catalogue import (
    FLAGS,
    BREED_GROUPS_EXPR,
    MEASURE_COLUMNS,
    WEIGHT_CLASS_EXPR,
)
from studbook.functions.ordering import nulls_first
from studbook.functions.sql import aliased_columns
from studbook.operators.aggregates import summarize_buckets, order_groups
from studbook.operators.bridges import array_bridge, compound_bridge
from studbook.operators.joins import lookup_join
from studbook.operators.quarantine import (
    REASONS_COLUMN,
    accepted_rows,
    quarantined_rows,
    with_exclusion_reasons,
)
from studbook.operators.ranking import flag_first_row

# The raw columns that gold depends on, and the dimension's non-key columns.
GOLD_INPUTS = (
    "name",
    "breed_group",
    "species_id",
    "temperament",
    "life_span",
    "weight__metric",
    "height__metric",
    "image__url",
)
DIMENSION_VALUES = (
    "breed_name",
    "breed_group",
    "species_id",
    *MEASURE_COLUMNS,
    "temperament_list",
    *FLAGS,
    "image_url",
)

_BREED_COLUMNS = ("breed_id", "breed_name")


def apply_quality_rules(
    silver_df: DataFrame, precedence: Sequence[str] = ("id",)
) -> DataFrame:
    """Add ``exclusion_reasons`` to silver rows.

    Among rows with the same name, all but the first by ``precedence`` are flagged as duplicates,
    even if the first row is itself rejected.
    """
    return _with_rule_and_duplicate_reasons(
        flag_first_row(silver_df, ["breed_name"], precedence, "_owns_name")
    )


def apply_quality_rules_without_shuffle(silver_df: DataFrame) -> DataFrame:
    """Apply the same rules as ``apply_quality_rules`` without shuffling the full rows.

    Use this when silver is materialized or very wide. The ids and names are scanned a second time
    to find the lowest id for each duplicated name.
    """
    aggregates = aliased_columns(_owner=f"min({nulls_first('id')})", ids="count(*)")
    duplicate_names_df = (
        silver_df.groupBy("breed_name").agg(*aggregates).filter("ids > 1").drop("ids")
    )
    joined_df = lookup_join(
        silver_df, duplicate_names_df, ["breed_name"], "left", spread_by=["id"]
    )
    is_first_expr = f"coalesce(_owner = {nulls_first('id')}, true) AS _owns_name"
    return _with_rule_and_duplicate_reasons(
        joined_df.selectExpr(*silver_df.columns, is_first_expr)
    )


def _with_rule_and_duplicate_reasons(ranked_df: DataFrame) -> DataFrame:
    duplicate_rule = {
        catalogue.DUPLICATE_NAME_REASON: "breed_name IS NOT NULL AND NOT _owns_name"
    }
    return with_exclusion_reasons(ranked_df, catalogue.ROW_RULES | duplicate_rule).drop(
        "_owns_name"
    )


def dimension(screened: DataFrame) -> DataFrame:
    """Return the accepted breeds, which are unique by name."""
    return accepted_rows(screened).selectExpr("id AS breed_id", *DIMENSION_VALUES)


def quarantine(screened: DataFrame) -> DataFrame:
    """Return the rejected breeds with all their exclusion reasons."""
    return quarantined_rows(screened).selectExpr("id", "breed_name", REASONS_COLUMN)


def temperament_bridge(breeds: DataFrame) -> DataFrame:
    """Return one row per breed and trait, for tools that cannot filter on an array."""
    return array_bridge(breeds, _BREED_COLUMNS, "temperament_list", "trait")


def group_bridge(breeds: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per breed and group, so ``Spitz & Sledge`` appears under both groups."""
    separator = catalogue.GROUP_SEPARATOR
    aliases = catalogue.GROUP_ALIASES
    return compound_bridge(
        breeds, [*_BREED_COLUMNS, *carry], "breed_group", separator, aliases
    )


def breed_facets(breeds: DataFrame) -> DataFrame:
    """Return the wide table's breeds before exploding, with ``groups`` and ``weight_class``."""
    complete_df = breeds.filter("breed_id IS NOT NULL AND breed_group IS NOT NULL")
    return complete_df.select(
        "*", *aliased_columns(groups=BREED_GROUPS_EXPR, weight_class=WEIGHT_CLASS_EXPR)
    )


def attribute_table(breeds: DataFrame) -> DataFrame:
    """Return one row per breed, group and trait, to support cross-filtering between charts.

    This is equivalent to joining the dimension to both bridge tables. All three derive from the
    same rows, so no join or shuffle is needed.
    """
    return breed_facets(breeds).selectExpr(
        *_BREED_COLUMNS,
        "explode(groups) AS breed_group",
        "explode(temperament_list) AS trait",
        "weight_class",
        "species_id",
        *MEASURE_COLUMNS,
        *FLAGS,
        "image_url",
    )


def weight_class_summary(breeds: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute the count, share, mean weight and mean life span of each non-empty weight class."""
    classified_df = breeds.select("*", *aliased_columns(weight_class=WEIGHT_CLASS_EXPR))
    means = {
        "avg_weight_kg": "weight_metric_avg_kg",
        "avg_life_span_years": "life_span_avg_years",
    }
    return summarize_buckets(classified_df, "weight_class", "num_breeds", means, within)


def small_to_giant(summary: DataFrame) -> DataFrame:
    """Sort the summary by ascending weight class, with the unknown class last."""
    return order_groups(summary, "weight_class", catalogue.WEIGHT_CLASSES)
