"""Exact decimal ratios rounded half away from zero.

Spark's decimal division keeps a limited number of fractional digits, so
``round(a / b, 2)`` can round twice (0.0049999 -> 0.005 -> 0.01) and doubles
round ties the wrong way. Here both operands are turned into integers of
their smallest unit and the rounded quotient is found with exact integral
division (``div``), which Spark evaluates on unbounded decimals::

    q = sign * ((2 * k * |N| + |D|) div (2 * |D|))

where ``k = factor * 10**places``. The result is ``q / 10**places``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _units(c: Column, scale: int) -> Column:
    """The value as an integer count of 10**-scale units (exact)."""
    return (c.cast(f"decimal(38,{scale})") * F.lit(10**scale).cast("decimal(20,0)")).cast(
        "decimal(38,0)"
    )


def round_ratio(
    num: Column | str,
    den: Column | str,
    places: int = 2,
    factor: int = 1,
    in_scale: int = 2,
) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places``.

    Operands may be integers or decimals with at most ``in_scale`` fractional
    digits. Returns ``decimal(38, places)``; NULL when either side is NULL or
    the divisor is zero.
    """
    n = _units(_col(num), in_scale)
    d = _units(_col(den), in_scale)
    k = F.lit(2 * factor * 10**places).cast("decimal(20,0)")
    two = F.lit(2).cast("decimal(1,0)")
    magnitude = F.call_function("div", k * F.abs(n) + F.abs(d), two * F.abs(d))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    value = (signed.cast("decimal(38,0)") / F.lit(10**places)).cast(f"decimal(38,{places})")
    return F.when(d != 0, value)


def ratio(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero."""
    return round_ratio(num, den, places=places)


def pct(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero."""
    return round_ratio(num, den, places=places, factor=100)


def money(c: Column | str) -> Column:
    """Cast to the money type used by every report column."""
    return _col(c).cast(MONEY)
