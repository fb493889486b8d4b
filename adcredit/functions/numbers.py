"""Exact ratios and percentages.

Reports show ratios rounded half away from zero to a fixed number of places,
from the exact quotient.  Doing that in floating point goes wrong near the
half (23/160*100 rounds to 14.37 in doubles, 14.38 exactly), and decimal
division keeps only six places, which is not enough once divisors pass ten
thousand.  So the rounding is done in integer arithmetic on DECIMAL(38,0):

    n = num * mult * 10^places
    k = sign(n) * sign(d) * floor((2*|n| + |d|) / (2*|d|))

and the result is k / 10^places as a double, the double nearest the rounded
decimal.  A zero divisor (or, where asked, a non-positive one) gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for non-negative integral decimals, as BIGINT."""
    return ((a - a % b) / b).cast("long")


def rounded_ratio(num, den, mult: int = 1, places: int = 2, positive_only: bool = False) -> Column:
    """round_half_away(num * mult / den, places) as DOUBLE; NULL on a bad divisor."""
    scale = 10**places
    n = _c(num).cast(_EXACT) * F.lit(mult * scale).cast(_EXACT)
    d = _c(den).cast(_EXACT)
    valid = (d > 0) if positive_only else (d != 0)
    magnitude = _floor_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    k = F.when(valid, (F.signum(n) * F.signum(d)).cast("long") * magnitude)
    return k.cast("double") / F.lit(float(scale))


def percent(num, den, places: int = 2, positive_only: bool = False) -> Column:
    """100 * num / den rounded half away from zero."""
    return rounded_ratio(num, den, mult=100, places=places, positive_only=positive_only)
