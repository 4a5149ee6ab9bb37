"""Daily series: running totals and changes against the previous row.

These windows have no partition key, so Spark moves the rows to one task.
They are only ever applied after the data is reduced to one row per date
(a few hundred rows a year), never to raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.numeric import pct


def _window(order_by: str, partition_by: Sequence[str] = ()):
    w = Window.partitionBy(*partition_by) if partition_by else Window
    return w.orderBy(order_by)


def running_totals(
    df: DataFrame,
    columns: dict[str, str],
    order_by: str = "date",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``{output: input}`` running sums over this and earlier rows.

    NULLs are skipped; a total stays NULL until its first non-NULL input.
    """
    w = _window(order_by, partition_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({out: F.sum(src).over(w) for out, src in columns.items()})


def percent_change(
    df: DataFrame,
    columns: dict[str, str],
    order_by: str = "date",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``{output: input}`` = 100 * (x - prev) / prev, rounded to 2 places.

    ``prev`` is the value on the previous row, however many days back. NULL on
    the first row, when either value is NULL, or when ``prev`` is 0.
    """
    w = _window(order_by, partition_by)
    out = {}
    for name, src in columns.items():
        prev = F.lag(src).over(w)
        out[name] = pct(F.col(src) - prev, prev)
    return df.withColumns(out)
