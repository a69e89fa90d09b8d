"""Aggregations for reporting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studbook.functions.sql import (
    array_of,
    listed,
    literal,
    aliased_columns,
    quoted,
    explode_structs,
    struct_of,
)
from studbook.functions.statistics import one_decimal_mean, one_decimal_ratio, pearson
from studbook.operators.ranking import top_k


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of the given columns."""
    return df.select(*columns).distinct()


def with_percent_of_total(
    df: DataFrame, count_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``pct_of_total`` to a small aggregate: each row's percentage of the total, to one decimal."""
    partition_clause = (
        f"PARTITION BY {listed(partition_cols)}" if partition_cols else ""
    )
    percentage = one_decimal_ratio(f"1000 * {quoted(count_col)}", "_total")
    with_total = df.select(
        "*",
        *aliased_columns(_total=f"sum({quoted(count_col)}) OVER ({partition_clause})"),
    )
    return with_total.select(*df.columns, *aliased_columns(pct_of_total=percentage))


def summarize_buckets(
    df: DataFrame,
    bucket_col: str,
    count_col: str,
    means: Mapping[str, str],
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the row count, percentage of rows and exact one-decimal means for each bucket."""
    mean_exprs = {
        name: one_decimal_mean(quoted(column)) for name, column in means.items()
    }
    buckets = df.groupBy(*partition_cols, bucket_col).agg(
        *aliased_columns(**{count_col: "count(*)"}, **mean_exprs)
    )
    with_percentages = with_percent_of_total(buckets, count_col, partition_cols)
    return with_percentages.select(
        *partition_cols, bucket_col, count_col, "pct_of_total", *means
    )


def order_groups(df: DataFrame, group_col: str, labels: Sequence[str]) -> DataFrame:
    """Sort a summary with one row per label to match the order of ``labels``."""
    position = F.expr(f"array_position({array_of(labels)}, {quoted(group_col)})")
    return df.orderBy(position)


def distinct_entity_metrics(
    df: DataFrame,
    entity_col: str,
    by: Sequence[str],
    flags: Mapping[str, str],
    means: Mapping[str, str],
) -> DataFrame:
    """Aggregate a fanned-out table so that each entity counts once per group.

    Returns ``num_rows``, ``num_entities``, an entity count per flag and a mean per measure.
    Flags and measures must be constant across all rows of an entity.
    """
    per_entity = df.groupBy(*by, entity_col, *flags.values(), *means.values()).count()
    return per_entity.groupBy(*by).agg(
        *aliased_columns(
            num_rows="sum(count)", num_entities=f"count({quoted(entity_col)})"
        ),
        *aliased_columns(
            **{name: f"count_if({quoted(flag)})" for name, flag in flags.items()}
        ),
        *aliased_columns(
            **{name: f"avg({quoted(measure)})" for name, measure in means.items()}
        ),
    )


def tag_frequency(
    df: DataFrame, tags_col: str, exclude: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` tags by row count, as ``place``, ``tag`` and ``count``."""
    exploded_tags = df.select(
        *aliased_columns(
            tag=f"explode(array_except({quoted(tags_col)}, {array_of(exclude)}))"
        )
    )
    return top_k(
        exploded_tags.groupBy("tag").count(), [F.desc("count"), F.asc("tag")], k
    )


def correlate(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Return one row per labelled column pair, with its Pearson correlation over non-null pairs."""
    results = []
    for label, columns in pairs.items():
        both_not_null = " AND ".join(
            f"{quoted(column)} IS NOT NULL" for column in columns
        )
        x, y = (
            f"if({both_not_null}, double({quoted(column)}), NULL)" for column in columns
        )
        results.append(
            struct_of(
                basis=literal(label), num_pairs=f"count({x})", correlation=pearson(x, y)
            )
        )
    return df.select(explode_structs(results))
