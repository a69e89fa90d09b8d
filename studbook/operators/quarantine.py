"""Split rows into accepted and quarantined sets, recording a reason for every exclusion."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from studbook.functions.rules import quality_reasons
from studbook.functions.sql import aliased_columns

REASONS_COLUMN = "exclusion_reasons"


def with_exclusion_reasons(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``exclusion_reasons``, the labels of all rules whose condition matches the row."""
    return df.select("*", *aliased_columns(**{REASONS_COLUMN: quality_reasons(rules)}))


def accepted_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows from ``with_exclusion_reasons`` that violate no rules."""
    return checked_df.filter(f"size({REASONS_COLUMN}) = 0").drop(REASONS_COLUMN)


def quarantined_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows from ``with_exclusion_reasons`` that violate at least one rule."""
    return checked_df.filter(f"size({REASONS_COLUMN}) > 0")
