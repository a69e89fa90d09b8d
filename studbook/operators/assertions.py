"""Data quality checks. Each ``check_`` function returns the violations; an empty result passes."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from studbook.functions.sql import (
    Scalar,
    any_of,
    literal,
    aliased_columns,
    quoted,
    explode_structs,
    struct_of,
)
from studbook.operators.joins import union_all

Relations = Mapping[str, DataFrame]
# Computed values of the ``build_check_aggregates`` expressions, keyed by relation.
PrecomputedCounts = Mapping[str, Mapping[str, int]]

OUTCOME_SCHEMA = (
    "relation string, test string, subject string, violations bigint, status string, "
    "num_rows bigint"
)


def is_missing(column: str) -> str:
    """Return the SQL predicate for ``check_not_null`` violations."""
    return f"{quoted(column)} IS NULL"


def is_empty(array_col: str) -> str:
    """Return the SQL predicate for ``check_non_empty`` violations."""
    return f"coalesce(array_size({quoted(array_col)}), 0) = 0"


def is_not_accepted(column: str, values: Sequence[Scalar]) -> str:
    """Return the SQL predicate for ``check_accepted_values`` violations."""
    accepted = ", ".join(literal(value) for value in values if value is not None)
    return quoted(column) + (f" NOT IN ({accepted})" if accepted else " IS NOT NULL")


def is_not_positive(ranges: Iterable[tuple[str, str]]) -> str:
    """Return the SQL predicate for ``check_positive_ranges`` violations."""
    bounds = (map(quoted, pair) for pair in ranges)
    return any_of(
        f"least({low}, {high}) <= 0 OR {low} > {high}" for low, high in bounds
    )


def is_out_of_bounds(low: str, high: str, min_value: float, max_value: float) -> str:
    """Return the SQL predicate for ``check_bounded_range`` violations."""
    low, high = quoted(low), quoted(high)
    return f"least({low}, {high}) < {min_value} OR greatest({low}, {high}) > {max_value} OR {low} > {high}"


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in ``columns``, with the null column in ``column_name``."""
    null_columns = ", ".join(
        f"if({is_missing(name)}, {literal(name)}, NULL)" for name in columns
    )
    failing_rows = df.filter(any_of(map(is_missing, columns)))
    return failing_rows.select(
        "*",
        *aliased_columns(column_name=f"explode(array_compact(array({null_columns})))"),
    )


def check_non_empty(df: DataFrame, array_col: str) -> DataFrame:
    """Return rows whose array is null or empty."""
    return df.filter(is_empty(array_col))


def check_positive_ranges(
    df: DataFrame, ranges: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return rows where a (low, high) column pair is inverted or has a non-positive bound."""
    return df.filter(is_not_positive(ranges))


def check_bounded_range(
    df: DataFrame, low: str, high: str, min_value: float, max_value: float
) -> DataFrame:
    """Return rows whose range is inverted or extends outside ``[min_value, max_value]``."""
    return df.filter(is_out_of_bounds(low, high, min_value, max_value))


def _value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    values = df.select(*by, *aliased_columns(value=quoted(column))).filter(
        "value IS NOT NULL"
    )
    return values.groupBy(*by, "value").agg(*aliased_columns(num_rows="count(*)"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null ``value``, with its ``num_rows``."""
    return _value_counts(df, column).filter("num_rows > 1")


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[Scalar]
) -> DataFrame:
    """Return each non-null ``value`` that is not in ``values``, with its ``num_rows``."""
    return _value_counts(df.filter(is_not_accepted(column, values)), column)


def check_relationship(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    parent_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each non-null child ``value`` missing from the parent column, with its ``num_rows``.

    Columns in ``by`` are additional join keys. Both sides are deduplicated before the join, so a
    hot key contributes only one row.
    """
    parent_keys = parent.select(
        *by, *aliased_columns(value=quoted(parent_col))
    ).distinct()
    return _value_counts(child, column, by).join(
        parent_keys, [*by, "value"], "left_anti"
    )


def union_keys(parts: Iterable[tuple[DataFrame, str]], key: str) -> DataFrame:
    """Union the named column of each part as ``key``, keeping duplicates so they can be detected."""
    return union_all(
        part.select(*aliased_columns(**{key: quoted(column)})) for part, column in parts
    )


def check_reconciled(
    source: DataFrame, parts: Iterable[tuple[DataFrame, str]], key: str
) -> DataFrame:
    """Return source keys not found exactly once across the parts, with ``times_accounted_for``.

    Null keys never match. Keys found only in the parts are not reported.
    """
    expected = source.select(key, *aliased_columns(_expected="true"))
    actual = (
        union_keys(parts, key).dropna().select(key, *aliased_columns(_expected="false"))
    )
    return (
        expected.unionByName(actual)
        .groupBy(key)
        .agg(
            *aliased_columns(
                _known="bool_or(_expected)",
                times_accounted_for="count_if(NOT _expected)",
            )
        )
        .filter("_known AND times_accounted_for != 1")
        .drop("_known")
    )


def check_entity_count(
    wide_df: DataFrame, dimension_df: DataFrame, key: str
) -> DataFrame:
    """Return one row with ``wide_entities`` and ``dimension_rows`` if the two counts differ."""
    entity_count = wide_df.agg(
        *aliased_columns(wide_entities=f"count(DISTINCT {quoted(key)})")
    )
    row_count = dimension_df.agg(*aliased_columns(dimension_rows="count(*)"))
    return (
        entity_count.unionByName(row_count, allowMissingColumns=True)
        .agg(
            *aliased_columns(
                wide_entities="max(wide_entities)", dimension_rows="max(dimension_rows)"
            )
        )
        .filter("wide_entities != dimension_rows")
    )


@dataclass(frozen=True)
class Check:
    """A declarative data quality check on one relation."""

    relation: str
    test: str
    subject: str
    violations: str | Callable[[Relations], DataFrame]
    """A SQL predicate matching violating rows, or a function from all relations to the violations."""
    severity: str = "error"

    def outcome(self, violation_count: str, num_rows: str) -> str:
        """Build a report row from the aggregate expressions counting violations and tested rows."""
        return struct_of(
            relation=literal(self.relation),
            test=literal(self.test),
            subject=literal(self.subject),
            violations=violation_count,
            status=f"if({violation_count} = 0, 'pass', {literal(self.severity)})",
            num_rows=num_rows,
        )


def build_check_aggregates(checks: Iterable[Check], relation: str) -> dict[str, str]:
    """Build named aggregates for a relation's row count and its violation count per predicate."""
    rules = (check.violations for check in checks if check.relation == relation)
    counts = {rule: f"count_if({rule})" for rule in rules if isinstance(rule, str)}
    return counts | {"num_rows": "count(*)"}


def run_checks(
    checks: Iterable[Check],
    relations: Relations,
    precomputed_counts: PrecomputedCounts | None = None,
) -> DataFrame:
    """Return one row per check, with its violation count and a status of pass, warn or error.

    Predicate checks on a relation share a single scan, which also computes ``num_rows``. The scan
    is skipped if the counts are in ``precomputed_counts``, e.g. collected when it was written.
    """
    precomputed_counts = precomputed_counts or {}

    def get_source(name: str) -> DataFrame:
        df = relations[name]
        return (
            df.sparkSession.range(1, numPartitions=1)
            if name in precomputed_counts
            else df
        )

    predicate_outcomes = defaultdict(list)
    tagged_violations = []
    callable_outcomes = []
    for check_index, check in enumerate(checks):
        if isinstance(check.violations, str):
            counts = f"count_if({check.violations})", "count(*)"
            if check.relation in precomputed_counts:
                relation_counts = precomputed_counts[check.relation]
                counts = (
                    f"bigint({relation_counts[check.violations]})",
                    f"bigint({relation_counts['num_rows']})",
                )
            predicate_outcomes[check.relation].append(check.outcome(*counts))
        else:
            tagged_violations.append(
                check.violations(relations).selectExpr(f"{check_index} AS number")
            )
            callable_outcomes.append(
                check.outcome(f"count_if(number = {check_index})", "bigint(NULL)")
            )
    reports = [
        get_source(name).select(explode_structs(outcomes))
        for name, outcomes in predicate_outcomes.items()
    ]
    if tagged_violations:
        reports.append(
            union_all(tagged_violations).select(explode_structs(callable_outcomes))
        )
    return union_all(reports)
