"""Column helpers for adding an operator's output columns to a DataFrame of any schema."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.functions.sql import quoted


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(quoted_col(name).cast("string"), F.lit(""))


def bytes_or_empty(name: str) -> Column:
    """Encode a text column as UTF-8, replacing null with empty bytes."""
    return text_or_empty(name).cast("binary")


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that identifies and orders documents despite null or duplicate ids."""
    return F.struct(
        quoted_col(id_col).isNull().alias("anonymous"),
        quoted_col(id_col).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("version"),
    )


def make_struct(**fields: Column) -> Column:
    """Build a struct column with the given fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(length: Column) -> Column:
    """Return the indices from 0 to ``length - 1``, or an empty array if ``length <= 0``."""
    indices = F.sequence(F.lit(0), length - 1)
    return F.when(length > 0, indices).otherwise(F.array().cast("array<int>"))


def get_unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_spare_{suffix}") not in existing_names
    )


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add or replace the columns that ``derive`` builds from the expensive expression ``value``.

    The expression is wrapped in ``explode`` so that filter pushdown cannot evaluate it again.
    """
    temp_col = get_unused_column_name(df)
    exploded = df.select("*", F.explode(F.array(value)).alias(temp_col))
    return exploded.withColumns(derive(F.col(temp_col))).drop(temp_col)


def with_joined_derived_columns(
    docs: DataFrame,
    join_key: Column,
    lookup: DataFrame,
    compute: Callable[[Column], Column],
    derive: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``lookup``, then apply ``with_derived_columns`` to the result of ``compute``.

    ``lookup`` must have at most one row per ``doc`` key. ``compute`` receives the matching row as
    a struct, or null if there is no match.
    """
    temp_col = get_unused_column_name(docs)
    joined = docs.join(
        lookup.select(F.struct("*").alias(temp_col)),
        join_key == F.col(temp_col).doc,
        "left",
    )
    return with_derived_columns(joined, compute(F.col(temp_col)), derive).drop(temp_col)
