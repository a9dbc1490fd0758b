"""Exact money arithmetic and rounding.

Money is summed as decimals, never as binary floats, and every rounded ratio is
computed with integer arithmetic so that a value landing exactly on a half unit
rounds half away from zero, the same way on every engine:

    round(n / d, k) = sign(n / d) * floor((2 * |n| * 10^k + |d|) / (2 * |d|)) / 10^k

The floor is taken with an exact remainder (``pmod``), so no intermediate
quotient is rounded.  Results leave as doubles; a decimal that fits in 15
significant digits converts to the nearest double, which is what a client
reading ``123.45`` expects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDE = T.DecimalType(38, 6)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_div_floor(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative decimals a and positive b, exactly, as decimal(38,0)."""
    return ((a - F.pmod(a, b)) / b).cast(T.DecimalType(38, 0))


def round_ratio_dec(num, den, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as an exact decimal.

    NULL when either side is NULL or ``den`` is 0.  ``num`` and ``den`` may be
    integer or decimal columns; they are widened to decimal(38,6), which holds
    any money total below 10^32.
    """
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    scale = F.lit(2 * 10 ** places).cast(T.DecimalType(20, 0))
    a = F.abs(n) * scale + F.abs(d)
    b = F.abs(d) * F.lit(2).cast(T.DecimalType(1, 0))
    q = exact_div_floor(a, b)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    value = (signed / F.lit(10 ** places).cast(T.DecimalType(38, 0))).cast(T.DecimalType(38 - 6 + places, places))
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast(T.DecimalType(38 - 6 + places, places))).otherwise(value)


def round_ratio(num, den, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as double."""
    return round_ratio_dec(num, den, places).cast("double")


def round_money(x, places: int = 2) -> Column:
    """An exact decimal rounded half away from zero, as double."""
    return F.round(_col(x).cast(T.DecimalType(38, 6)), places).cast("double")


def round_double(x, places: int) -> Column:
    """A floating-point value (a standard deviation, a model output) rounded to ``places``."""
    return F.round(_col(x).cast("double"), places)


def pct(part, whole, places: int = 1) -> Column:
    """100 x part / whole, rounded half away from zero; NULL when whole is 0."""
    return round_ratio(_col(part).cast(_WIDE) * F.lit(100).cast(T.DecimalType(3, 0)), whole, places)


def money_sum(x) -> Column:
    """Exact sum of a decimal(18,2) money column as decimal(28,2)."""
    return F.sum(_col(x)).cast(T.DecimalType(28, 2))


def sample_stddev_from_moments(n: Column, s1: Column, s2: Column) -> Column:
    """Sample standard deviation from the count, sum and sum of squares.

    The moments are exact integers or decimals, so the variance numerator
    ``n * s2 - s1^2`` is exact; only the final square root is floating point.
    NULL for fewer than two values.
    """
    n_d = n.cast(_WIDE)
    num = n_d * s2.cast(_WIDE) - s1.cast(_WIDE) * s1.cast(_WIDE)
    den = n_d * (n_d - F.lit(1))
    return F.when(n >= 2, F.sqrt(num.cast("double") / den.cast("double")))
