"""Join helpers that handle skewed join keys."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studbook.functions.sql import listed, aliased_columns, quoted
from studbook.scratch import checkpoint_with_metrics
from studbook.session import shuffle_partitions

BROADCAST_BYTES = 32 * 1024 * 1024
MAX_SALTS = 1024
MAX_HOT_KEYS = 1000
_ROW_OVERHEAD_BYTES = 48


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with null keys matching each other. Only the left key columns are returned."""
    renamed = {key: f"_right_{key}" for key in on}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(right_key)}" for key, right_key in renamed.items()
    )
    joined_df = left.join(right.withColumnsRenamed(renamed), F.expr(condition), how)
    return joined_df.drop(*renamed.values())


class Lookup:
    """A lookup table with few rows per key, checkpointed and sized for joins to larger DataFrames."""

    def __init__(self, table: DataFrame):
        row_bytes = f"octet_length(string(struct({listed(table.columns)}))) + {_ROW_OVERHEAD_BYTES}"
        self.table, metrics = checkpoint_with_metrics(
            table, total=f"coalesce(sum({row_bytes}), 0)"
        )
        self.is_empty = metrics["total"] == 0
        self.is_small = metrics["total"] <= BROADCAST_BYTES

    def join_to(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        *,
        spread_by: Sequence[str],
        renamed: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Join possibly skewed ``rows`` to the lookup table, after applying ``renamed`` to the table.

        A small table is broadcast. Otherwise one extra pass over ``rows`` detects hot keys. Their
        rows are salted with a hash of the ``spread_by`` columns, and only their lookup entries are
        replicated for each salt. ``how`` must be inner, left, left_semi or left_anti.
        """
        table = self.table.withColumnsRenamed(dict(renamed or {}))
        if self.is_small:
            return rows.join(F.broadcast(table), list(on), how)

        num_partitions = shuffle_partitions(rows.sparkSession)
        key_hash = f"xxhash64({listed(on)})"
        hot_key_threshold = 1 / min(2 * num_partitions, MAX_HOT_KEYS)
        (hot_key_hashes,) = (
            rows.select(*aliased_columns(key=key_hash))
            .freqItems(["key"], hot_key_threshold)
            .first()
        )
        is_hot = (
            f"{key_hash} IN ({', '.join(map(str, hot_key_hashes))})"
            if hot_key_hashes
            else "false"
        )
        num_salts = min(4 * num_partitions, MAX_SALTS)
        row_salt_expr = f"if({is_hot}, pmod(hash({listed(spread_by)}), {num_salts}), 0)"
        all_salts_expr = f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0)))"
        salt_column = f"_salt_{uuid.uuid4().hex}"
        salted_df = rows.select("*", *aliased_columns(**{salt_column: row_salt_expr}))
        replicated_df = table.select(
            "*", *aliased_columns(**{salt_column: all_salts_expr})
        ).hint("merge")
        return salted_df.join(replicated_df, [*on, salt_column], how).drop(salt_column)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark the table for broadcast if its measured size allows; otherwise a join shuffles it."""
    lookup = Lookup(table)
    return F.broadcast(lookup.table) if lookup.is_small else lookup.table


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Shorthand for ``Lookup.join_to`` when the table is joined only once."""
    return Lookup(table).join_to(rows, on, how, spread_by=spread_by)
