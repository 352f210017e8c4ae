"""Exact means and half-away-from-zero rounding.

Stored measurements are decimals.  Spark's ``avg`` of a decimal keeps only a
few extra digits, so means are computed as ``sum / count`` in decimal
arithmetic, with operand precisions chosen so the quotient keeps at least 16
fractional digits, and rounded with ``round`` (HALF_UP on the exact decimal,
which is half away from zero).  Unrounded outputs are returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact_mean(col: Column | str, integral: bool = False, scale: int = 2) -> Column:
    """Exact decimal mean over non-null values; NULL when there are none.

    Values are widened before summing (to DECIMAL(12, ``scale``), or
    DECIMAL(10,0) for ``integral`` columns), so the sum has 20 integer digits
    and cannot overflow for any realistic row count, and the count is a
    DECIMAL(13,0); the quotient then keeps at least 14 fractional digits.
    """
    c = _c(col)
    widened = c.cast("decimal(10,0)") if integral else c.cast(f"decimal(12,{scale})")
    return F.try_divide(F.sum(widened), F.count(c).cast("decimal(13,0)"))


def mean_double(col: Column | str, integral: bool = False) -> Column:
    """Unrounded mean as a double, from the exact decimal mean."""
    return exact_mean(col, integral).cast("double")


def round_half_away(value: Column, places: int = 2) -> Column:
    """Round half away from zero, returned as double."""
    return F.round(value, places).cast("double")


def r2(value: Column) -> Column:
    return round_half_away(value, 2)


def percent(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` for counts, as an exact decimal; NULL when whole is 0."""
    return F.try_divide(part.cast("decimal(18,0)") * F.lit(100).cast("decimal(3,0)"),
                        whole.cast("decimal(18,0)"))


def ratio(part: Column, whole: Column) -> Column:
    """``part / whole`` for counts as a double; NULL when whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))
