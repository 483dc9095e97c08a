"""Exact rounding of ratios.

Report means and shares are ratios of an exact decimal total to a count.
Dividing two decimals in Spark first rounds the quotient to a fixed scale,
and rounding that again to two places can move a value that lies just below
a half up across it. These helpers do the whole computation on integers, so
the result is the correctly rounded ratio for any group size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT = T.DecimalType(38, 0)


def _as_col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _units(x, scale: int) -> Column:
    """An exact decimal with ``scale`` places as an integer count of its smallest unit."""
    return (_as_col(x) * F.lit(10 ** scale)).cast(_INT)


def _int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative integral decimals."""
    return ((a - a % b) / b).cast(T.LongType())


def round_ratio(num, den, places: int, num_scale: int = 2, den_scale: int = 0) -> Column:
    """``num / den`` rounded to ``places`` decimals, halves away from zero, as a double.

    ``num`` and ``den`` are exact values with ``num_scale`` and ``den_scale``
    decimal places (a price sum has 2, a rating sum 1, a count 0). NULL when
    either side is NULL or ``den`` is zero.
    """
    n = _units(num, num_scale) * F.lit(10 ** (places + den_scale))
    d = _units(den, den_scale) * F.lit(10 ** num_scale)
    d = F.when(d != 0, d)  # a zero divisor gives NULL, never an error
    an, ad = F.abs(n), F.abs(d)
    q = _int_div(an * 2 + ad, ad * 2)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return (sign * q).cast(T.DoubleType()) / F.lit(float(10 ** places))


def round_ratio_half_even(num, den, num_scale: int = 0) -> Column:
    """Non-negative ``num / den`` rounded to a whole number, halves to the even neighbour, as int."""
    n = _units(num, num_scale)
    d = _units(den, 0) * F.lit(10 ** num_scale)
    d = F.when(d != 0, d)  # a zero divisor gives NULL, never an error
    q = _int_div(n, d)
    r2 = (n % d) * 2
    up = (r2 > d) | ((r2 == d) & (q % 2 == 1))
    return (q + F.when(up, 1).otherwise(0)).cast(T.IntegerType())


def round_money(x, places: int = 0) -> Column:
    """An exact decimal total rounded half away from zero, as a double."""
    return F.round(_as_col(x), places).cast(T.DoubleType())


def percent(part, whole) -> Column:
    """Unrounded ``100 * part / whole`` as a double; NULL for a zero or NULL whole."""
    return F.try_divide(_as_col(part).cast("double") * F.lit(100.0), _as_col(whole).cast("double"))


def ratio_key(num, den, num_scale: int = 2) -> Column:
    """A text that orders as the exact value of ``num / den`` does, and is equal only for equal ratios.

    It spells the ratio with 36 decimals, which tells apart any two ratios of
    counts up to 10 ** 18. A fixed amount is added first so that negative ratios
    order too. NULL when either side is NULL or ``den`` is zero.
    """
    d = _as_col(den).cast(_INT)
    d = F.when(d != 0, d)
    parts, left = [], _units(num, num_scale).cast(_INT) + (d * F.lit(10 ** 18)).cast(_INT)
    for _ in range(3):
        parts.append(F.lpad(_int_div(left, d).cast("string"), 19, "0"))
        left = ((left % d) * F.lit(10 ** 18)).cast(_INT)
    return F.concat(*parts)
