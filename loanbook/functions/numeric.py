"""Exact decimal helpers for money, ratios and averages.

Spark divides decimals to a fixed result scale, rounding half-up; rounding that
quotient again to two places can go wrong near a tie (12,344,960 out of
100,000,000 is 12.34%, but a quotient first rounded to a few places can show
12.35%).  ``round_ratio`` rounds in one step with SQL's exact integral division
(``div``), half away from zero, like the ``ROUND`` of the business rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integral_divide(a: Column, b: Column) -> Column:
    """SQL ``a div b``: the exact quotient truncated toward zero, as bigint."""
    return F.call_function("div", a, b)


def round_ratio(num: Column | str, den: Column | str, places: int = 2, scale: int = 1,
                operand_type: str = "decimal(20,2)") -> Column:
    """``num / den * scale`` rounded half away from zero to ``places`` decimals, as double.

    NULL when either side is NULL or the denominator is zero.  Both sides are
    cast to ``operand_type`` (exact for money and counts), and the rounded value
    in units of ``10**-places`` is ``(2*|num|*scale*10**places + |den|) div (2*|den|)``.
    """
    n = _col(num).cast(operand_type)
    d = _col(den).cast(operand_type)
    factor = scale * 10 ** places
    units = integral_divide(F.abs(n) * F.lit(2 * factor) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    value = signed.cast("double") / F.lit(float(10 ** places))
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(value)


def pct(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``part / whole * 100`` rounded half away from zero; NULL on a zero or NULL denominator."""
    return round_ratio(part, whole, places=places, scale=100)


def floor_at_zero(col: Column | str) -> Column:
    """``max(col, 0)`` that keeps NULL (Spark's ``greatest`` would skip a NULL)."""
    c = _col(col)
    return F.when(c.isNotNull(), F.greatest(c, F.lit(0)))
