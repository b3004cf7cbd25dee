"""Weighted linear regression.

A history of n points is indexed x = 1..n, oldest first, and weighted by recency with the tricube
kernel. The weights depend only on n, so the slope, intercept and forecast are fixed linear
combinations of the observed values. The ``trend_*`` expressions use coefficients precomputed with
exact fractions, so a forecast needs only about a dozen multiplications and no aggregation.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The oldest point has zero weight, so fitting a line requires at least three points.
MIN_POINTS = 3


def tricube(distance: Column, n: Column) -> Column:
    """Return the tricube weight of the ``distance``-th most recent of ``n`` points, or null for a single point."""
    return F.when(n > 1, F.pow(1 - F.pow(distance / n, 3), 3))


def bisquare(residual: Column, cutoff: Column) -> Column:
    """Return the Tukey bisquare weight, which decreases from 1 at zero residual to 0 at ``cutoff``."""
    return F.pow(F.greatest(F.lit(0.0), 1 - F.pow(residual / cutoff, 2)), 2)


def weighted_line(
    x: Column, y: Column, weight: Column, sum_fn: Callable[[Column], Column] = F.sum
) -> tuple[Column, Column]:
    """Return aggregate expressions for the weighted least-squares slope and intercept.

    Both are null if the fit is underdetermined. Pass a windowed sum as ``sum_fn`` to
    get the slope and intercept on every row.
    """
    weight_sum = sum_fn(weight)
    mean_x = F.try_divide(sum_fn(weight * x), weight_sum)
    mean_y = F.try_divide(sum_fn(weight * y), weight_sum)
    ss_xx = sum_fn(weight * x * x) - weight_sum * mean_x * mean_x
    slope = F.when(
        ss_xx > 1e-12 * weight_sum,
        (sum_fn(weight * x * y) - weight_sum * mean_x * mean_y) / ss_xx,
    )
    return slope, mean_y - slope * mean_x


def trend_slope(history: Column, max_points: int) -> Column:
    """Return the slope of the tricube-weighted fit to the ``history`` array, which is ordered oldest first."""
    return _linear_combination(
        history,
        max_points,
        lambda n, x: _prediction_coefficient(n, x, 1)
        - _prediction_coefficient(n, x, 0),
    )


def trend_intercept(history: Column, max_points: int) -> Column:
    """Return the fitted value at x = 0."""
    return _newest(history) + _linear_combination(
        history, max_points, lambda n, x: _prediction_coefficient(n, x, 0)
    )


def trend_forecast(history: Column, max_points: int) -> Column:
    """Return the one-step-ahead forecast from the fitted line."""
    return _newest(history) + _linear_combination(
        history, max_points, lambda n, x: _prediction_coefficient(n, x, n + 1)
    )


@cache
def _weighted_moments(n: int) -> tuple[dict[int, Fraction], Fraction, Fraction]:
    """Return the normalized weights and the weighted mean and variance of x."""
    weights = {x: (1 - Fraction(n + 1 - x, n) ** 3) ** 3 for x in range(1, n + 1)}
    weight_sum = sum(weights.values())
    normalized_weights = {x: weight / weight_sum for x, weight in weights.items()}
    mean = sum(w * x for x, w in normalized_weights.items())
    return (
        normalized_weights,
        mean,
        sum(w * (x - mean) ** 2 for x, w in normalized_weights.items()),
    )


def _prediction_coefficient(n: int, x: int, target_x: int) -> Fraction:
    """Return the change in the prediction at ``target_x`` per unit change in the value of point ``x`` of ``n``."""
    normalized_weights, mean, variance = _weighted_moments(n)
    return normalized_weights[x] * (1 + (x - mean) * (target_x - mean) / variance)


def _newest(history: Column) -> Column:
    return F.try_element_at(history, F.lit(-1))


def _linear_combination(
    history: Column, max_points: int, coefficient_fn: Callable[[int, int], Fraction]
) -> Column:
    """Sum ``coefficient_fn(n, x) * (value - latest value)`` over ``history``; return null if it has too few points.

    Subtracting the latest value avoids floating-point error for a constant series.
    """

    def build_coefficients_sql(n: int) -> str:
        if n < MIN_POINTS:
            return "NULL"
        return f"array({', '.join(f'{float(coefficient_fn(n, x))!r}D' for x in range(1, n + 1))})"

    coefs_by_size = F.expr(
        f"array({', '.join(map(build_coefficients_sql, range(max(max_points, MIN_POINTS) + 1)))})"
    )
    terms = F.zip_with(
        history,
        F.get(coefs_by_size, F.size(history)),
        lambda y, coef: coef * (y - _newest(history)),
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
