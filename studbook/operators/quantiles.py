"""Exact order statistics without collecting a group's values in a single task.

Spark's exact ``percentile`` buffers every distinct value of a group in the memory of one task.
This module builds a histogram of the values instead and locates positions by cumulative count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from studbook.functions.sql import (
    array_of,
    literal,
    aliased_columns,
    quoted,
    explode_structs,
    struct_of,
)
from studbook.operators.windows import (
    group_sum,
    with_window_columns,
    exclusive_running_sum,
)
from studbook.scratch import checkpoint


def order_statistics(
    df: DataFrame, keys: Sequence[str], value_column: str, **positions: str
) -> DataFrame:
    """Return ``num_values``, ``num_nulls`` and the value at each named position, per key.

    Positions are 1-based in ascending order. Each is a SQL expression in ``n``, the number of
    non-null values, such as ``ceil(n / 4)``.
    """
    histogram = df.groupBy(
        *keys, *aliased_columns(_value=f"double({quoted(value_column)})")
    ).agg(*aliased_columns(_rows="count(*)", _values=f"count({quoted(value_column)})"))
    window_functions = {
        "_below": exclusive_running_sum("_values"),
        "n": group_sum("_values"),
    }
    cumulative_df = with_window_columns(
        checkpoint(histogram), keys, "coalesce(_value, 0)", window_functions
    )
    position_aggs = {
        name: f"min(if(_below + _values >= {position}, _value, NULL))"
        for name, position in positions.items()
    }
    return cumulative_df.groupBy(*keys).agg(
        *aliased_columns(
            num_values="sum(_values)", num_nulls="sum(_rows - _values)", **position_aggs
        )
    )


def profile_columns(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row of counts, min, max and exact median per numeric column, even for empty input."""
    unpivoted_df = df.select(
        explode_structs(
            struct_of(measure=literal(m), value=f"double({quoted(m)})")
            for m in measures
        )
    )
    stats_df = order_statistics(
        unpivoted_df,
        ["measure"],
        "value",
        least="1",
        low="(n + 1) div 2",
        high="n div 2 + 1",
        most="n",
    )
    measures_df = df.sparkSession.sql(
        f"SELECT explode({array_of(measures)}) AS measure"
    )
    return measures_df.join(stats_df, "measure", "left").select(
        "measure",
        *aliased_columns(
            num_values="coalesce(num_values, 0)",
            num_nulls="coalesce(num_nulls, 0)",
            min_value="least",
            median_value="low / 2 + high / 2",
            max_value="most",
        ),
    )
