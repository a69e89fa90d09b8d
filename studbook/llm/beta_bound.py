"""Lower confidence bound of a beta distribution, using only built-in Spark functions.

With few observations the distribution is skewed, so a normal approximation is inaccurate. However,
its odds are a ratio of two gamma variables, whose cube roots are nearly normal (Paulson, 1942).
This fails only when the mass is concentrated near 1, where bisection on a series is used instead.
"""

from math import log, tau
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from studbook.llm.frames import let

MIN_CUBE_ROOT_BETA = 0.5
_HALVINGS, _SERIES_TERMS = 12, 64


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the rate's one-sided lower confidence bound. Bounds below 0.1 may be returned as 0."""
    # Increasing beta only lowers the bound, so this is also a safe starting point for bisection.
    initial_bound = _cube_root_lower_bound(
        alpha, F.greatest(beta, F.lit(MIN_CUBE_ROOT_BETA)), confidence
    )

    def bisect(lower: Column) -> Column:
        def refine_bound(bound: Column, iteration: Column) -> Column:
            def accept_if_valid(rate: Column) -> Column:
                return F.when(
                    _beta_upper_tail(rate, alpha, beta) >= confidence, rate
                ).otherwise(bound)

            return let(bound + (1 - lower) / 2.0**iteration, accept_if_valid)

        return F.aggregate(F.sequence(F.lit(1), F.lit(_HALVINGS)), lower, refine_bound)

    return F.when(beta < MIN_CUBE_ROOT_BETA, let(initial_bound, bisect)).otherwise(
        initial_bound
    )


def _cube_root_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    z = NormalDist().inv_cdf(confidence)
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    constant_term = mean_a**2 - z**2 * var_a
    sqrt_term = F.sqrt(constant_term * var_b + mean_b**2 * var_a)
    odds = alpha / beta * (constant_term / (mean_a * mean_b + z * sqrt_term)) ** 3
    return F.when(mean_a > z * F.sqrt(var_a), 1 - 1 / (1 + odds)).otherwise(0.0)


def _beta_upper_tail(rate: Column, alpha: Column, beta: Column) -> Column:
    """Approximate P(X > rate) by the incomplete beta series; truncation only underestimates it."""
    series = F.aggregate(
        F.sequence(F.lit(_SERIES_TERMS - 1), F.lit(0)),
        F.lit(1.0),
        lambda acc, n: 1 + acc * (1 - rate) * (alpha + beta + n) / (beta + 1 + n),
    )
    scale = F.exp(_log_gamma(alpha + beta) - _log_gamma(alpha) - _log_gamma(beta + 1))
    return scale * rate**alpha * (1 - rate) ** beta * series


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's formula, evaluated at ``x + 3`` for accuracy."""
    shifted = x + 3
    return (
        (shifted - 0.5) * F.log(shifted)
        - shifted
        + log(tau) / 2
        + 1 / (12 * shifted)
        - F.log(x * (x + 1) * (x + 2))
    )
