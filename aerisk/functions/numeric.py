"""Exact means and half-away-from-zero rounding.

Float sums depend on order and 2.675 is not exactly representable, so means
that are rounded for display or compared with a threshold are taken over
decimals of 15 places, and the quotient is rounded with exact division.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: From here on a double has no decimals that a rounded mean would show.
_EXACT_LIMIT = 1e15


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _total(x: Column, weight: Column | None = None) -> Column:
    """Aggregate: the sum of finite values, exact to 15 decimals; NULL without any, or from 1e23 on."""
    exact = x.try_cast("decimal(38,15)")
    if weight is not None:
        # whole part and decimals apart, as their product with a weight would not fit one decimal
        whole = F.floor(exact).try_cast("decimal(16,0)")
        parts = (whole, (exact - whole).try_cast("decimal(16,15)"))
        exact = sum((part * weight.cast("decimal(19,0)")).try_cast("decimal(33,15)") for part in parts)
    return F.try_sum(exact)


def _average(x: Column, weight: Column | None = None) -> Column:
    """Aggregate: the mean in floating point."""
    return F.avg(x) if weight is None else F.sum(x * weight) / F.sum(F.when(x.isNotNull(), weight))


def _unusual(x: Column, weight: Column | None = None) -> Column:
    """Aggregate: the mean as a double where a value is NaN or infinite or the exact sum has no room, else NULL."""
    size = F.abs(x if weight is None else x * weight)
    odd = F.max((F.isnan(x) | (size >= _EXACT_LIMIT)).cast("int")) == 1
    return F.when(odd, _average(x, weight))


def _int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative decimals: the remainder is exact, so is the quotient."""
    return ((a - a % b) / b).cast("decimal(38,0)")


def round_ratio(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, as a double.

    ``num`` and ``den`` are integral; ``den`` must be positive (else NULL).
    """
    p = 10**digits
    n = num.cast("decimal(20,0)")
    d = den.cast("decimal(20,0)")
    q = _int_div(F.abs(n) * F.lit(2 * p) + d, d * F.lit(2))
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed.cast("double") / F.lit(float(p)))


def exact_mean(col: str | Column, digits: int, weight: Column | None = None) -> Column:
    """Aggregate: exact mean of non-NULL values, rounded half away from zero.

    A row counts ``weight`` times, a whole number of at least 1. NULL when the group has no value. NaN and infinite values count as in any
    floating-point mean, and so do values that are too large for decimals to
    matter.
    """
    x = _c(col).cast("double")
    p, total = 10**digits, _total(x, weight)
    count = F.count(x) if weight is None else F.sum(F.when(x.isNotNull(), weight))
    n = F.when(count > 0, count).cast("decimal(15,0)")
    # half of n is added before the division; the types leave room for all 15 decimals of sums below 1e15
    raised = F.abs(total).try_cast("decimal(30,15)") * F.lit(2 * p).cast("decimal(6,0)") + n
    rounded = _int_div(raised, n * F.lit(2)).cast("double") / F.lit(float(p))
    return F.coalesce(_unusual(x, weight), F.when(total < 0, -rounded).otherwise(rounded), _average(x, weight))


def _bound(x: Column, threshold: float) -> Column:
    return F.count(x).cast("decimal(15,0)") * F.lit(Decimal(str(threshold))).cast("decimal(18,6)")


def mean_at_least(col: str | Column, threshold: float) -> Column:
    """Aggregate: is the exact mean of non-NULL values >= threshold? NULL without values."""
    x = _c(col).cast("double")
    return F.coalesce(_unusual(x) >= threshold, _total(x) >= _bound(x, threshold))


def mean_above(col: str | Column, threshold: float) -> Column:
    """Aggregate: is the exact mean of non-NULL values > threshold? NaN means count as above."""
    x = _c(col).cast("double")
    return F.coalesce(_unusual(x) > threshold, _total(x) > _bound(x, threshold), F.lit(False))


def percent(count: Column, total: Column, digits: int = 1) -> Column:
    """100 * count / total, rounded half away from zero; NULL when total is 0."""
    return round_ratio(count * F.lit(100), total, digits)
