"""Skew-tolerant window functions for groups that may be too large for one task.

A standard window sends each group to a single task. Here large groups are split into slices at
sampled boundaries, and the window runs on each slice. Results are combined across slices using one
summary row per slice. Sampling only affects load balancing, never the result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from studbook.functions.sql import (
    Scalar,
    aliased_exprs,
    listed,
    literal,
    aliased_columns,
    quoted,
    struct_of,
)
from studbook.functions.statistics import latest_value
from studbook.operators.joins import broadcast_if_small, null_safe_join
from studbook.session import shuffle_partitions

MIN_SLICE_ROWS = 10_000
MAX_SLICES = 8192
_SAMPLES_PER_SLICE = 32

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class GroupFunction:
    """A window function that can be computed by combining partial results from slices."""

    value: str
    """The input expression."""
    summary: str
    """The aggregate that reduces a slice to a single input value."""
    function: str
    """The function template applied to both rows and summaries, with ``{}`` for its argument."""
    frame: str
    combine: str = "coalesce({across}, {within})"
    """The template that combines the results ``within`` the row's slice and ``across`` slices."""

    def over(self, value: str, window: str) -> str:
        """Build the SQL expression that applies the function to ``value`` over ``window``."""
        return f"{self.function.format(value)} OVER ({window} {self.frame})"


def previous_non_null(value: str) -> GroupFunction:
    """Build a function that returns the last non-null value in the group's preceding rows."""
    summary = latest_value(value, "_position")
    return GroupFunction(
        value,
        summary,
        "last({}, true)",
        _PRECEDING_ROWS_FRAME,
        "coalesce({within}, {across})",
    )


def exclusive_running_sum(value: str) -> GroupFunction:
    """Build a function that sums the group's preceding rows, returning 0 for the first row."""
    combine_expr = "coalesce({within}, 0) + coalesce({across}, 0)"
    return GroupFunction(
        value, f"sum({value})", "sum({})", _PRECEDING_ROWS_FRAME, combine_expr
    )


def group_sum(value: str) -> GroupFunction:
    """Build a function that sums ``value`` over the whole group."""
    return GroupFunction(value, f"sum({value})", "sum({})", _UNBOUNDED_FRAME)


def group_first(value: str) -> GroupFunction:
    """Build a function that returns the group's first ``value``. The input must be non-null."""
    return GroupFunction(
        value, f"min_by({value}, _position)", "first({})", _UNBOUNDED_FRAME
    )


def group_last(value: str) -> GroupFunction:
    """Build a function that returns the group's last ``value``. The input must be non-null."""
    return GroupFunction(
        value, f"max_by({value}, _position)", "last({})", _UNBOUNDED_FRAME
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    outputs: Mapping[str, GroupFunction],
    may_drop_copies: bool = False,
) -> DataFrame:
    """Add one window column per output, partitioned by ``keys`` and sorted by ``order_by``.

    ``order_by`` must evaluate to a non-null string or number. Duplicate rows cannot be split
    across slices. If they are not needed, pass ``may_drop_copies`` to deduplicate them when there
    are enough to fill a slice.
    The DataFrame is scanned several times, so it should be a stored table or a checkpoint.
    """
    rows = df.select(
        "*", *aliased_columns(_group=f"xxhash64({listed(keys)})", _position=order_by)
    )
    boundaries = _choose_slice_boundaries(rows)
    if not boundaries:
        window = f"PARTITION BY {listed(keys)} ORDER BY _position"
        result_exprs = {
            name: func.combine.format(
                within=func.over(func.value, window), across="NULL"
            )
            for name, func in outputs.items()
        }
        return rows.selectExpr(*map(quoted, df.columns), *aliased_exprs(result_exprs))

    is_sliced = (
        f"_group IN ({', '.join(sorted({str(group) for group, _ in boundaries}))})"
    )
    rows = rows.select(
        "*",
        *aliased_columns(_slice=f"if({is_sliced}, {_slice_index_expr(boundaries)}, 0)"),
    )
    cross_slice_df = broadcast_if_small(
        _combine_slice_summaries(rows.filter(is_sliced), keys, outputs)
    )
    if may_drop_copies and len(set(boundaries)) < len(boundaries):
        rows = (
            rows.filter(is_sliced)
            .distinct()
            .unionByName(rows.filter(f"NOT {is_sliced}"))
        )

    window = f"PARTITION BY {listed(keys)}, _slice ORDER BY _position"
    within_exprs = {
        f"_within_{name}": func.over(func.value, window)
        for name, func in outputs.items()
    }
    result_exprs = {
        name: func.combine.format(within=f"_within_{name}", across=f"_across_{name}")
        for name, func in outputs.items()
    }
    windowed_df = rows.select("*", *aliased_columns(**within_exprs))
    joined_df = null_safe_join(windowed_df, cross_slice_df, [*keys, "_slice"], "left")
    return joined_df.selectExpr(*map(quoted, df.columns), *aliased_exprs(result_exprs))


def _choose_slice_boundaries(rows: DataFrame) -> list[tuple[int, Scalar]]:
    """Return up to about ``MAX_SLICES`` sorted (group, position) pairs that split large groups."""
    row_count = rows.count()
    num_slices = min(4 * shuffle_partitions(rows.sparkSession), MAX_SLICES)
    rows_per_slice = max(row_count // num_slices, MIN_SLICE_ROWS)
    if row_count <= 2 * rows_per_slice:
        return []
    fraction = min(_SAMPLES_PER_SLICE / rows_per_slice, 1.0)
    boundaries_df = (
        rows.sample(fraction, seed=0)
        .select("_group", "_position")
        .select(
            "*",
            *aliased_columns(
                n="row_number() OVER (PARTITION BY _group ORDER BY _position)"
            ),
        )
        .filter(f"n % {_SAMPLES_PER_SLICE} = 0")
        .drop("n")
    )
    return sorted(map(tuple, boundaries_df.collect()))


def _slice_index_expr(boundaries: Sequence[tuple[int, Scalar]]) -> str:
    """Build a binary search expression that counts the boundaries at or before the row."""
    pairs = (
        struct_of(g=f"bigint({group})", p=literal(position))
        for group, position in boundaries
    )
    probe = f"get(array({', '.join(pairs)}), passed + step - 1)"
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    advance = (
        f"if({probe} <= {struct_of(g='_group', p='_position')}, passed + step, passed)"
    )
    return f"aggregate(array({steps}), 0, (passed, step) -> {advance})"


def _combine_slice_summaries(
    rows: DataFrame, keys: Sequence[str], outputs: Mapping[str, GroupFunction]
) -> DataFrame:
    """Apply each function over a group's slice summaries, returning one row per slice."""
    summary_exprs = {f"_summary_{name}": func.summary for name, func in outputs.items()}
    window = f"PARTITION BY {listed(keys)} ORDER BY _slice"
    across_exprs = {
        f"_across_{name}": func.over(f"_summary_{name}", window)
        for name, func in outputs.items()
    }
    summaries_df = rows.groupBy(*keys, "_slice").agg(*aliased_columns(**summary_exprs))
    return summaries_df.select(*keys, "_slice", *aliased_columns(**across_exprs))
