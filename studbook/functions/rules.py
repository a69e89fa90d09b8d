"""Expressions for rule-based flags, bucketing and data quality checks."""

from collections.abc import Mapping, Sequence

from studbook.functions.sql import array_of, literal


def has_any_tag(tags: str, keywords: Sequence[str]) -> str:
    """Check whether the array contains any of the keywords. The result is never null."""
    return f"coalesce(arrays_overlap({tags}, {array_of(keywords)}), false)"


def matches_tag_rule(
    tags: str, any_of: Sequence[str], none_of: Sequence[str] = (), guard: str = "true"
) -> str:
    """Check that a tag is in ``any_of``, none is in ``none_of``, and ``guard`` is true (not null)."""
    has_included = has_any_tag(tags, any_of)
    has_excluded = has_any_tag(tags, none_of)
    return f"({has_included} AND NOT {has_excluded} AND coalesce({guard}, false))"


def bucketize(
    value: str, bounds: Sequence[float], labels: Sequence[str], null_label: str
) -> str:
    """Bucket a value by inclusive upper bounds. Values above every bound get the last label."""
    cases = " ".join(
        f"WHEN {value} <= {literal(bound)} THEN {literal(label)}"
        for bound, label in zip(bounds, labels[:-1], strict=True)
    )
    null_case = f"WHEN {value} IS NULL THEN {literal(null_label)}"
    return f"CASE {null_case} {cases} ELSE {literal(labels[-1])} END"


def quality_reasons(rules: Mapping[str, str]) -> str:
    """Return the labels of all rules whose condition is true, in order. Null counts as false."""
    reason_exprs = (
        f"if({condition}, {literal(label)}, NULL)" for label, condition in rules.items()
    )
    return f"array_compact(array({', '.join(reason_exprs)}))"
