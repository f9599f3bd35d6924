"""Column expressions for ratios, aggregates and the normal distribution."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    exp,
    expm1,
    expr,
    lit,
    log1p,
    signum,
    stddev_pop,
    try_divide,
    when,
)

SQRT_2PI = math.sqrt(2 * math.pi)

# Coefficients (highest power first) of Hart's rational approximation of the normal tail divided by
# exp(-x^2/2), and the threshold for switching to a continued fraction (Computer Approximations, 1968).
TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
FAR_TAIL_THRESHOLD = 7.07106781186547


def coalesce_zero(column: str) -> Column:
    """Replace nulls with 0, keeping the column name."""
    return coalesce(col(column), lit(0)).alias(column)


def sum_where(condition: Column, column: str) -> Column:
    """Aggregate: sum ``column`` over the rows matching ``condition``, or return 0 if none match."""
    return F.sum(when(condition, col(column)).otherwise(0))


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts, rounded half up to three decimals using exact integer arithmetic."""
    return expr(f"(2000 * {numerator} + {denominator}) div (2 * {denominator})") / 1000


def signed_log(value: Column) -> Column:
    """Return ``sign(x) * ln(1 + |x|)``, which compresses heavy tails on both sides of zero."""
    return signum(value) * log1p(F.abs(value))


def signed_exp(value: Column) -> Column:
    """Return the inverse of :func:`signed_log`."""
    return signum(value) * expm1(F.abs(value))


def integer_median(column: str) -> Column:
    """Aggregate: return the exact lower median of an integer column such as counts, days or scores.

    Spark keeps one counter per distinct value and combines them map-side, so the aggregation state per
    group is bounded by the value range rather than the row count.
    """
    return expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})").cast("long")


def correlation(x: str, y: str) -> Column:
    """Aggregate: return the Pearson correlation, or null if either column is constant."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    return reduce(lambda acc, coefficient: acc * x + coefficient, coefficients)


def normal_pdf(x: Column) -> Column:
    """Return the standard normal density at ``x``."""
    return exp(-x * x / 2) / SQRT_2PI


def mills_ratio(x: Column) -> Column:
    """Return the normal tail probability divided by the density at ``x >= 0``; finite even where both underflow."""
    near_tail = (
        _evaluate_polynomial(TAIL_NUMERATOR, x)
        / _evaluate_polynomial(TAIL_DENOMINATOR, x)
        * SQRT_2PI
    )
    far_tail = 1 / reduce(lambda acc, depth: x + depth / acc, range(8, 0, -1), x)
    return when(x < FAR_TAIL_THRESHOLD, near_tail).otherwise(far_tail)


def normal_cdf(x: Column) -> Column:
    """Return the standard normal cumulative probability at ``x``."""
    tail = normal_pdf(x) * mills_ratio(F.abs(x))
    return 0.5 + signum(x) * (0.5 - tail)
