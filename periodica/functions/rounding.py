"""Rounding and guarded arithmetic used by the analytics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, digits: int) -> Column:
    """Round a DOUBLE to ``digits`` decimals, halves away from zero.

    The value is scaled by a power of ten first and rounded to a whole number, so the
    decision is made on the scaled binary value rather than on the shortest decimal
    rendering of ``x`` (``round(x, n)`` on a double rounds the rendering).
    """
    scale = float(10 ** digits)
    return (F.round(x * F.lit(scale), 0) / F.lit(scale)).cast("double")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as DOUBLE, NULL when either is NULL or the divisor is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def growth_pct(current: Column, previous: Column, digits: int = 2) -> Column:
    """``100 * (current / previous - 1)`` rounded half away from zero; NULL on 0 or NULL."""
    return round_half_away(F.lit(100.0) * (safe_ratio(current, previous) - F.lit(1.0)), digits)
