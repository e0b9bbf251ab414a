"""Exact rounding of ratios of integers.

Reports round once, half away from zero, after computing each index from
unrounded integer parts. Doing the division in floating point first would let
values such as 2.675 round the wrong way, so the rounding is done on the exact
integer ratio with integral division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def _floordiv(a: Column, b: Column) -> Column:
    # a, b non-negative decimal(38,0); a - a % b is an exact multiple of b.
    return ((a - a % b) / b).cast("long")


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """round(num / den, places) half away from zero, for integral num and den, as DOUBLE.

    NULL when either side is NULL or den is 0.
    """
    scale = 10 ** places
    n = num.cast(_DEC)
    d = den.cast(_DEC)
    ad = F.abs(d)
    mag = _floordiv(F.abs(n) * F.lit(2 * scale).cast(_DEC) + ad, ad * F.lit(2).cast(_DEC))
    signed = F.when(F.signum(n) * F.signum(d) < 0, -mag).otherwise(mag)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))


def sqrt_pop_variance(n: Column, s: Column, ss: Column) -> Column:
    """Population standard deviation from count, sum and sum of squares of integers."""
    nd = n.cast(_DEC)
    numer = nd * ss.cast(_DEC) - s.cast(_DEC) * s.cast(_DEC)
    return F.when(n > 0, F.sqrt(numer.cast("double") / (n.cast("double") * n.cast("double"))))
