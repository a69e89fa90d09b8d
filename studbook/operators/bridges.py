"""Bridge tables that store a multi-valued attribute as one row per value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from studbook.functions.sql import aliased_columns, quoted
from studbook.functions.text import canonical_parts


def array_bridge(
    df: DataFrame, keys: Sequence[str], array_expr: str, output_column: str
) -> DataFrame:
    """Explode an array expression into one row per element. Null or empty arrays yield no rows."""
    return df.select(
        *keys, *aliased_columns(**{output_column: f"explode({array_expr})"})
    )


def compound_bridge(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    pattern: str,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Split a delimited string into one row per distinct part, after resolving aliases."""
    return array_bridge(
        df, keys, canonical_parts(quoted(column), pattern, aliases), column
    )


def join_bridges(
    dimension: DataFrame, bridges: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Join a dimension to its bridge tables, giving one row per entity and combination of values.

    ``bridges`` maps each column to the bridge that supplies it, replacing any dimension column of
    the same name. Entities missing from any bridge are dropped.
    """
    joined_df = dimension.drop(*bridges)
    for column, bridge in bridges.items():
        joined_df = joined_df.join(bridge.select(key, column), key)
    return joined_df
