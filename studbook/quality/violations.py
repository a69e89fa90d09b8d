"""Find the rows and values that fail data tests, labelled for troubleshooting."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from studbook.catalogue import LIFE_SPAN_BOUNDS_YEARS
from studbook.functions.sql import any_of, literal, aliased_columns, quoted
from studbook.functions.text import normalize_alphanumeric
from studbook.operators import assertions
from studbook.operators.assertions import Relations
from studbook.operators.joins import lookup_join, union_all
from studbook.plans import models
from studbook.plans.data_tests import (
    BODY_RANGES,
    DATA_TESTS,
    LIFE_RANGE,
    NOT_NULL_COLUMNS,
)

# The (relation, column) pairs that have a list of accepted values.
ACCEPTED_VALUE_COLUMNS = (
    (models.SILVER, "species_id"),
    (models.SILVER, "country_code"),
    (models.GROUP_BRIDGE, "breed_group"),
    (models.TRAIT_BRIDGE, "trait"),
    (models.SUMMARY, "weight_class"),
)

_ROW_LABELS = {models.RAW: "raw_row_id", models.SUMMARY: "weight_class"}


def find_null_violations(relations: Relations) -> DataFrame:
    """Count not-null violations by relation, column and row label."""
    violation_dfs = (
        assertions.check_not_null(relations[name], columns).select(
            *aliased_columns(relation=literal(name)),
            "column_name",
            *aliased_columns(row_label=_ROW_LABELS.get(name, "breed_name")),
        )
        for name, columns in NOT_NULL_COLUMNS.items()
    )
    violations = union_all(violation_dfs)
    return violations.groupBy(*violations.columns).agg(
        *aliased_columns(num_rows="count(*)")
    )


def find_duplicate_values(
    relations: Relations, tests: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Find duplicate values for uniqueness tests given as (relation, column, severity)."""
    return union_all(
        assertions.check_unique(relations[name], column).select(
            *aliased_columns(relation=literal(name), column_name=literal(column)),
            "*",
            *aliased_columns(severity=literal(severity)),
        )
        for name, column, severity in tests
    )


def find_unlisted_values(relations: Relations, allowed_values: DataFrame) -> DataFrame:
    """Find values missing from their column's accepted list. Without a list, all values fail."""
    observed_values = union_all(
        relations[name].select(
            *aliased_columns(column_name=literal(column), value=quoted(column))
        )
        for name, column in ACCEPTED_VALUE_COLUMNS
    )
    return assertions.check_relationship(
        observed_values, "value", allowed_values, "allowed_value", by=["column_name"]
    )


def suggest_listed_values(unlisted: DataFrame, allowed_values: DataFrame) -> DataFrame:
    """Suggest accepted values for the output of ``find_unlisted_values``.

    Matching ignores case, spacing and punctuation.
    """
    suggestions = (
        allowed_values.groupBy(
            "column_name",
            *aliased_columns(bare=normalize_alphanumeric("allowed_value")),
        )
        .agg(*aliased_columns(suggestion="min(allowed_value)"))
        .filter("bare != ''")
    )
    normalized = unlisted.select(
        "*", *aliased_columns(bare=normalize_alphanumeric("value"))
    )
    return lookup_join(
        normalized, suggestions, ["column_name", "bare"], spread_by=["value"]
    ).drop("bare")


def find_orphan_keys(
    relations: Relations, foreign_keys: Iterable[tuple[str, str, str, str]]
) -> DataFrame:
    """Find orphans for foreign keys given as (child, child column, parent, parent column)."""
    return union_all(
        assertions.check_relationship(
            relations[child], child_key, relations[parent], parent_key
        ).select(*aliased_columns(child=literal(f"{child}.{child_key}")), "*")
        for child, child_key, parent, parent_key in foreign_keys
    )


def find_invalid_body_measures(silver: DataFrame) -> DataFrame:
    """Find breeds whose weight or height is non-positive or inverted, with the source text."""
    weight_cols, height_cols = BODY_RANGES
    violations = assertions.check_positive_ranges(silver, BODY_RANGES)
    return violations.select(
        "id", "breed_name", "weight_metric", *weight_cols, "height_metric", *height_cols
    )


def find_invalid_life_spans(silver: DataFrame) -> DataFrame:
    """Find breeds whose life span is inverted or outside 1 to 25 years, with the source text."""
    violations = assertions.check_bounded_range(
        silver, *LIFE_RANGE, *LIFE_SPAN_BOUNDS_YEARS
    )
    return violations.selectExpr("id", "breed_name", "life_span", *LIFE_RANGE)


def find_breeds_without_traits(silver: DataFrame) -> DataFrame:
    """Find breeds with no recorded temperament, whose flags are therefore meaningless."""
    return assertions.check_non_empty(silver, "temperament_list").select(
        "id", "breed_name"
    )


def find_blocking_breeds(silver: DataFrame) -> DataFrame:
    """Find silver rows that fail a row-level error test and would stop a blocking build."""
    conditions = (
        test.violations
        for test in DATA_TESTS
        if test.relation == models.SILVER
        and test.severity == "error"
        and isinstance(test.violations, str)
    )
    return silver.filter(any_of(conditions))
