"""Aggregate expressions whose result is exact, or null where it is undefined."""


def one_decimal_ratio(tenths: str, count: str) -> str:
    """Divide an integer number of tenths by a positive count, rounding half up to one decimal.

    Uses integer arithmetic so that floating-point error cannot affect how ties are rounded.
    """
    return f"((2 * {tenths} + {count}) div (2 * {count}) / 10)"


def one_decimal_mean(value: str) -> str:
    """Average non-negative one-decimal values, rounding half up, independently of row order.

    Values that overflow bigint when scaled by 10 have no fractional part and are averaged as doubles.
    """
    tenths = f"try_cast(rint({value} * 10) AS bigint)"
    exact_mean = one_decimal_ratio(
        f"sum(cast({tenths} AS decimal(20, 0)))", f"count({value})"
    )
    return (
        f"CASE WHEN count({tenths}) < count({value}) THEN round(avg({value}), 1) "
        f"WHEN count({value}) > 0 THEN {exact_mean} END"
    )


def pearson(x: str, y: str) -> str:
    """Compute Pearson's r for non-null columns. Null if either is constant, where ``corr`` fails."""
    ratio = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return (
        f"if(min({x}) < max({x}) AND min({y}) < max({y}), nanvl({ratio}, NULL), NULL)"
    )


def latest_value_struct(value: str, *order_by: str) -> str:
    """Return the latest non-null ``value`` by ``order_by``, as a struct of sort keys and value."""
    return f"max(if({value} IS NULL, NULL, struct({', '.join(order_by)}, {value} AS value)))"


def latest_value(value: str, version: str) -> str:
    """Return the non-null value with the highest version."""
    return f"{latest_value_struct(value, version)}.value"
