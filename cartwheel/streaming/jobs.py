"""Streaming jobs: ``job(spark, root) -> DataFrame``.

Each run processes the raw files not processed before (Structured Streaming
with an ``availableNow`` trigger) and
returns the current table. Over the whole input the table equals the batch
job of the same report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.numeric import money
from cartwheel.operators import audience, finance, lifecycle, sales
from cartwheel.operators.joins import keep_matching
from cartwheel.plans.datasets import Datasets
from cartwheel.plans.operations import cancellation_rate
from cartwheel.sources.schemas import CANCEL_ORDER, DELIVER_ORDER
from cartwheel.streaming import first_seen
from cartwheel.streaming.incremental import Batch, IncrementalJob, run
from cartwheel.streaming.sources import ORDERS_PER_BLOCK


# One row per date: a month of them is rewritten at once.
MONTH = "date_format(date, 'yyyy-MM')"


def _cancelled_now(b: Batch) -> DataFrame:
    return b.new.user_actions.where(F.col("action") == CANCEL_ORDER).select("order_id")


def _order_dates(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", F.col("creation_time").cast("date").alias("date"))


def _dates_of_new_and_cancelled_orders(b: Batch) -> DataFrame:
    """Creation dates of this batch's orders and of orders it cancels."""
    new = _order_dates(b.new.shop_orders).select("date")
    hit = b.after.days_of(_cancelled_now(b), "shop_orders").select("date")
    return new.unionByName(hit)


def _orders_on(b: Batch, keys: DataFrame) -> DataFrame:
    """Orders created on the key dates, read by bronze date partition."""
    return b.after.on_dates("shop_orders", keys)


# -- daily revenue -----------------------------------------------------------


def _revenue_rows(b: Batch, keys: DataFrame) -> DataFrame:
    orders = _orders_on(b, keys)
    cancelled = b.after.cancellations_of(orders).select("order_id")
    valid = sales.distinct_orders(orders).join(cancelled, "order_id", "left_anti")
    values = sales.order_value(sales.order_items(valid, b.after.products))
    return sales.daily_revenue(values)


DAILY_REVENUE = IncrementalJob(
    name="stream_daily_revenue",
    tables=("shop_orders", "user_actions"),
    keys=("date",),
    affected=_dates_of_new_and_cancelled_orders,
    recompute=_revenue_rows,
    part=MONTH,
    order_by=("date",),
)


def stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue kept current from the order and action streams; a late
    cancellation withdraws its order's revenue from the order's date."""
    return run(spark, root, DAILY_REVENUE)


# -- cancellation rate -------------------------------------------------------


def _rate_rows(b: Batch, keys: DataFrame) -> DataFrame:
    orders = _orders_on(b, keys)
    return cancellation_rate(orders, b.after.cancellations_of(orders))


CANCELLATION_RATE = IncrementalJob(
    name="stream_cancellation_rate",
    tables=("shop_orders", "user_actions"),
    keys=("date",),
    affected=_dates_of_new_and_cancelled_orders,
    recompute=_rate_rows,
    part=MONTH,
    order_by=("date",),
)


def stream_cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    """Daily cancellation rate kept current as orders and late cancellations arrive."""
    return run(spark, root, CANCELLATION_RATE)


# -- courier earnings --------------------------------------------------------


def _delivery_days(courier_actions: DataFrame) -> DataFrame:
    return courier_actions.where(F.col("action") == DELIVER_ORDER).select(
        "courier_id", "order_id", F.col("time").cast("date").alias("date")
    )


def _cancelled_deliveries(b: Batch) -> DataFrame:
    """Deliveries, of any time, of orders that this batch cancels."""
    return b.after.days_of(_cancelled_now(b), "courier_actions").where(F.col("action") == DELIVER_ORDER)


def _courier_days_hit(b: Batch) -> DataFrame:
    new = _delivery_days(b.new.courier_actions).select("courier_id", "date")
    hit = _cancelled_deliveries(b).select(F.col("actor_id").alias("courier_id"), "date")
    return new.unionByName(hit)


def _earning_rows(b: Batch, keys: DataFrame) -> DataFrame:
    rows = b.after.on_dates("courier_actions", keys).withColumn("date", F.col("time").cast("date"))
    scoped = keep_matching(rows, keys, "courier_id", "date").drop("date")
    return finance.courier_daily_earnings(
        finance.courier_daily_deliveries(scoped, b.after.cancellations_of(scoped))
    )


COURIER_EARNINGS = IncrementalJob(
    name="stream_courier_daily_earnings",
    tables=("courier_actions", "user_actions"),
    keys=("courier_id", "date"),
    affected=_courier_days_hit,
    recompute=_earning_rows,
    part="date",
    order_by=("courier_id", "date"),
)


def stream_courier_daily_earnings(spark: SparkSession, root: str) -> DataFrame:
    """Courier earnings per day kept current; a late cancellation removes the
    delivery from its courier-day and can take the bonus away."""
    return run(spark, root, COURIER_EARNINGS)


# -- new users ---------------------------------------------------------------


def stream_daily_new_users(spark: SparkSession, root: str) -> DataFrame:
    """New users per day from the action stream; a user's earlier row arriving
    late moves the user to the earlier date."""
    return first_seen.daily_new_users(spark, root)


# -- daily audience ----------------------------------------------------------


def _audience_dates_hit(b: Batch) -> DataFrame:
    new = b.new.user_actions.select(F.col("time").cast("date").alias("date"))
    return new.unionByName(b.after.days_of(_cancelled_now(b), "user_actions").select("date"))


def _audience_rows(b: Batch, keys: DataFrame) -> DataFrame:
    scoped = b.after.on_dates("user_actions", keys)
    return audience.daily_audience(scoped, b.after.cancellations_of(scoped).select("order_id"))


AUDIENCE = IncrementalJob(
    name="stream_daily_audience",
    tables=("user_actions",),
    keys=("date",),
    affected=_audience_dates_hit,
    recompute=_audience_rows,
    part=MONTH,
    order_by=("date",),
)


def stream_daily_audience(spark: SparkSession, root: str) -> DataFrame:
    """Active users, paying users and valid orders per day from the action
    stream; a late cancellation turns an earlier paying order invalid."""
    return run(spark, root, AUDIENCE)


# -- order state -------------------------------------------------------------


def _orders_hit(b: Batch) -> DataFrame:
    return (
        b.new.shop_orders.select("order_id")
        .unionByName(b.new.user_actions.select("order_id"))
        .unionByName(b.new.courier_actions.select("order_id"))
    )


def _lifecycle_rows(b: Batch, keys: DataFrame) -> DataFrame:
    logs = ("shop_orders", "user_actions", "courier_actions")
    days = b.after.days_of(keys, *logs)
    return lifecycle.order_lifecycle(
        *[b.after.on_dates(log, days.where(F.col("src") == log)).join(keys, "order_id", "left_semi") for log in logs]
    )


ORDER_STATE = IncrementalJob(
    name="order_lifecycle_stream",
    tables=("shop_orders", "user_actions", "courier_actions"),
    keys=("order_id",),
    affected=_orders_hit,
    recompute=_lifecycle_rows,
    part=f"floor(order_id / {ORDERS_PER_BLOCK})",
    order_by=("order_id",),
)


def order_lifecycle_stream(spark: SparkSession, root: str) -> DataFrame:
    """The order state table upserted by order_id from the three logs read as
    streams; repeated and late events converge to the batch order state."""
    return run(spark, root, ORDER_STATE)


# -- gross profit ------------------------------------------------------------


def _profit_dates_hit(b: Batch) -> DataFrame:
    deliveries = _delivery_days(b.new.courier_actions).select("date")
    return _dates_of_new_and_cancelled_orders(b).unionByName(deliveries).unionByName(_cancelled_deliveries(b).select("date"))


def _profit_components(b: Batch, keys: DataFrame) -> DataFrame:
    """Per affected date: revenue, tax, valid orders created and courier pay."""
    created = _orders_on(b, keys)
    valid = sales.distinct_orders(created).join(
        b.after.cancellations_of(created).select("order_id"), "order_id", "left_anti"
    )
    items = sales.order_items(valid, sales.catalog(b.after.products, b.after.reduced_vat_names))
    revenue = items.groupBy("date").agg(
        money(F.sum("price")).alias("revenue"), money(F.sum("unit_tax")).alias("tax")
    )
    orders = sales.daily_order_count(valid)
    scoped = b.after.on_dates("courier_actions", keys)
    cancels = b.after.cancellations_of(scoped)
    pay = finance.daily_courier_pay(
        finance.courier_daily_earnings(finance.courier_daily_deliveries(scoped, cancels))
    ).select("date", "courier_pay")
    return (
        revenue.join(orders, "date", "full")
        .join(pay, "date", "full")
        .select("date", "revenue", "tax", F.col("orders").cast("long"), "courier_pay")
    )


def _profit_report(components: DataFrame) -> DataFrame:
    complete = components.where(
        F.col("revenue").isNotNull() & F.col("orders").isNotNull() & F.col("courier_pay").isNotNull()
    )
    counts = complete.select("date", "orders")
    pay = complete.select("date", F.lit(0).alias("deliveries"), "courier_pay")
    costs = finance.daily_costs(counts, pay).select("date", "costs")
    daily = complete.select("date", "revenue", "tax").join(costs, "date")
    return finance.profit_margins(daily)


GROSS_PROFIT = IncrementalJob(
    name="daily_gross_profit_incremental",
    tables=("shop_orders", "user_actions", "courier_actions"),
    keys=("date",),
    affected=_profit_dates_hit,
    recompute=_profit_components,
    part=MONTH,
    order_by=("date",),
    finish=_profit_report,
)


def daily_gross_profit_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The daily gross-profit table kept current as new and late events arrive.

    Per-date components (revenue, tax, valid orders, courier pay) are merged
    for the dates a batch touches; running totals and margins are then
    rederived from the components, one row per date.
    """
    return run(spark, root, GROSS_PROFIT)
