"""First-row flags, ranking and top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studbook.functions.sql import listed, aliased_columns
from studbook.operators.windows import (
    GroupFunction,
    with_window_columns,
    exclusive_running_sum,
)

_NUM_SALT_BUCKETS = 4096
_FINAL_BUCKET = -1


def flag_first_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true only for the first row per key by ``order_by``, with nulls first.

    Each key's rows are ranked within up to 4096 salt buckets, then the first rows of those buckets
    are ranked together, so a hot key never ends up in a single task. ``df`` is read once.
    """

    def is_first_in_bucket(bucket_column: str) -> str:
        window = (
            f"PARTITION BY {listed(keys)}, {bucket_column} ORDER BY {listed(order_by)}"
        )
        return f"row_number() OVER ({window}) = 1"

    return (
        df.select(
            "*",
            *aliased_columns(
                _heat=f"pmod(hash({listed(order_by)}), {_NUM_SALT_BUCKETS})"
            ),
        )
        .select(
            "*",
            *aliased_columns(
                _next=f"if({is_first_in_bucket('_heat')}, {_FINAL_BUCKET}, _heat)"
            ),
        )
        .select(
            "*",
            *aliased_columns(
                **{
                    flag_column: f"_next = {_FINAL_BUCKET} AND {is_first_in_bucket('_next')}"
                }
            ),
        )
        .drop("_heat", "_next")
    )


def with_duplicate_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    rank_column: str,
    **extra_functions: GroupFunction,
) -> DataFrame:
    """Add ``rank_column``, each row's 1-based position within its key. See ``with_window_columns``."""
    windowed_df = with_window_columns(
        df, keys, order_by, {"_earlier": exclusive_running_sum("1"), **extra_functions}
    )
    return windowed_df.select(
        "*", *aliased_columns(**{rank_column: "_earlier + 1"})
    ).drop("_earlier")


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with a 1-based row number in ``place``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order_by``, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so even a large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {k}")
