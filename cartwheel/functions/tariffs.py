"""Cost tariffs and VAT rules.

The service's August 2022 and September 2022 tariffs are the defaults; any
other schedule can be passed to the finance operators.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tariff:
    """Costs in force from ``start`` (inclusive) until the next tariff."""

    start: dt.date
    fixed_per_day: Decimal
    assembly_per_order: Decimal
    pay_per_delivery: Decimal
    bonus: Decimal
    bonus_threshold: int


# The service's tariffs: fixed daily cost, assembly per valid order, courier
# pay per delivery, and the daily courier bonus for 5 or more deliveries.
AUGUST_2022 = Tariff(dt.date(1900, 1, 1), Decimal(120000), Decimal(140), Decimal(150), Decimal(400), 5)
SEPTEMBER_2022 = Tariff(dt.date(2022, 9, 1), Decimal(150000), Decimal(115), Decimal(150), Decimal(500), 5)
DEFAULT_TARIFFS: tuple[Tariff, ...] = (AUGUST_2022, SEPTEMBER_2022)

# VAT is included in prices: 20% by default, 10% for the listed names.
STANDARD_VAT = Decimal("0.20")
REDUCED_VAT = Decimal("0.10")


def tariff_value(date: Column, field: str, tariffs: tuple[Tariff, ...] = DEFAULT_TARIFFS) -> Column:
    """The ``field`` of the tariff in force on ``date``, as decimal(38,2)."""
    ordered = sorted(tariffs, key=lambda t: t.start)
    expr: Column | None = None
    for t in ordered:
        value = F.lit(getattr(t, field)).cast("decimal(38,2)")
        expr = value if expr is None else F.when(date >= F.lit(t.start), value).otherwise(expr)
    return expr


def bonus_threshold(date: Column, tariffs: tuple[Tariff, ...] = DEFAULT_TARIFFS) -> Column:
    ordered = sorted(tariffs, key=lambda t: t.start)
    expr: Column | None = None
    for t in ordered:
        value = F.lit(t.bonus_threshold)
        expr = value if expr is None else F.when(date >= F.lit(t.start), value).otherwise(expr)
    return expr


def included_tax(price: Column, rate: Column) -> Column:
    """VAT contained in a VAT-inclusive ``price``, rounded half away from zero
    to cents: ``round(price * r / (1 + r), 2)``.

    Uses exact integer arithmetic on cents and the rate in hundredths of a
    ten-thousandths, so it runs inside whole-stage codegen on longs.
    """
    cents = (price * 100).cast("long")
    r = (rate * 10000).cast("long")  # rate in ten-thousandths
    num = cents * r
    den = F.lit(10000).cast("long") + r
    mag = F.call_function("div", F.abs(num) * 2 + den, den * 2)
    signed = F.when(num < 0, -mag).otherwise(mag)
    return (signed.cast("decimal(20,0)") / F.lit(100)).cast("decimal(38,2)")
