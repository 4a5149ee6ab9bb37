"""How fully couriers are used. Each job is ``job(spark, root) -> DataFrame``.

An order is in hand from its acceptance to its delivery by the same courier,
cancelled orders included. Spans without an end, or ending before they start,
are ignored, and repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.operators import spans
from cartwheel.operators.joins import repartition_by_rows
from cartwheel.sources.schemas import ACCEPT_ORDER, DELIVER_ORDER
from cartwheel.sources.tables import TableSet

KINDS = ("orders", "shifts")


def courier_spans(courier_actions: DataFrame, courier_shifts: DataFrame) -> DataFrame:
    """Orders in hand and shifts: courier_id, kind, start, end.

    The log is dealt into parts of a bounded size, in which each order's times are found.
    """

    def when(action: str) -> Column:
        return F.min(F.when(F.col("action") == action, spans.micros("time")))

    log = repartition_by_rows(courier_actions, "courier_id", "order_id")
    orders = log.groupBy("courier_id", "order_id").agg(
        when(ACCEPT_ORDER).alias("start"), when(DELIVER_ORDER).alias("end")
    )
    shifts = courier_shifts.distinct().select(
        "courier_id", F.lit("shifts").alias("kind"), spans.micros("shift_start").alias("start"), spans.micros("shift_end").alias("end")
    )
    both = orders.select("courier_id", F.lit("orders").alias("kind"), "start", "end").unionByName(shifts)
    return both.where(F.col("end") > F.col("start"))


def _time(while_: Column) -> Column:
    return F.sum(F.when(while_, F.col("lasting")).otherwise(0))


def _levels(spark: SparkSession, root: str, every: int, slot: str) -> DataFrame:
    """Orders in hand and shifts running from one instant to the next, per courier and slot of time.

    Shifts are counted by the slots they touch: a long one has a part in each.
    """
    t = TableSet(spark, root)
    log, shifts = t.courier_actions, t.table("courier_shifts")
    parts = spans.cut(courier_spans(log, shifts), every, slot)
    touched = spans.cut(shifts.select(spans.micros("shift_start").alias("start"), spans.micros("shift_end").alias("end")), every, slot)
    counted = log.select("courier_id").unionByName(touched.select(F.col(slot).alias("courier_id")))
    return spans.running(repartition_by_rows(parts, slot, "courier_id", counted=counted), [slot, "courier_id"], KINDS)


def courier_utilisation_daily(spark: SparkSession, root: str) -> DataFrame:
    """Time on shift and with orders in hand per courier and date.

    Spans that cross midnight are split. ``order_minutes`` counts orders carried
    together each; ``utilisation`` is the share of the shift with an order in hand.
    """
    busy, on_shift = F.col("orders") > 0, F.col("shifts") > 0
    sums = _levels(spark, root, spans.DAY, "day").groupBy("courier_id", "day").agg(
        _time(on_shift).alias("shift"),
        _time(busy).alias("busy"),
        F.sum(F.col("lasting") * F.col("orders")).alias("carried"),
        _time(busy & on_shift).alias("both"),
    )
    return sums.select(
        "courier_id",
        F.date_from_unix_date((F.col("day") / spans.DAY).cast("int")).alias("date"),
        (F.col("shift") / spans.MINUTE).alias("shift_minutes"),
        (F.col("busy") / spans.MINUTE).alias("busy_minutes"),
        (F.col("carried") / spans.MINUTE).alias("order_minutes"),
        F.when(F.col("shift") > 0, F.col("both") / F.col("shift")).alias("utilisation"),
    )


def courier_demand_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Couriers and orders under way per clock hour against couriers on shift.

    Minutes are summed over couriers. The peaks are the most busy couriers and the
    most orders at one instant of the hour, also of spans begun earlier.
    """
    levels = _levels(spark, root, spans.HOUR, "hour")
    busy, on_shift = F.col("orders") > 0, F.col("shifts") > 0
    per_courier = levels.groupBy("hour", "courier_id").agg(_time(on_shift).alias("shift"), _time(busy).alias("busy"))
    minutes = per_courier.groupBy("hour").agg(
        F.count(F.when(F.col("shift") > 0, 1)).alias("couriers_on_shift"),
        (F.sum("shift") / spans.MINUTE).alias("shift_minutes"),
        (F.sum("busy") / spans.MINUTE).alias("busy_minutes"),
    )
    # Each courier's changes, added up per instant, give the level of the whole fleet.
    of_courier = Window.partitionBy("hour", "courier_id").orderBy("at")

    def change(level: Column) -> Column:
        return level - F.coalesce(F.lag(level).over(of_courier), F.lit(0))

    changes = levels.select(
        "hour", "at", change(busy.cast("int")).alias("couriers"), change(F.col("orders")).alias("orders")
    ).groupBy("hour", "at").agg(F.sum("couriers").alias("couriers"), F.sum("orders").alias("orders"))
    so_far = Window.partitionBy("hour").orderBy("at")
    peaks = (
        changes.select("hour", F.sum("couriers").over(so_far).alias("couriers"), F.sum("orders").over(so_far).alias("orders"))
        .groupBy("hour")
        .agg(F.max("couriers").alias("peak_busy_couriers"), F.max("orders").alias("peak_orders"))
    )
    return minutes.join(peaks, "hour").orderBy("hour").select(
        spans.timestamp("hour").alias("hour_start"),
        "couriers_on_shift",
        "shift_minutes",
        "busy_minutes",
        "peak_busy_couriers",
        "peak_orders",
    )
