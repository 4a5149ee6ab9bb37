"""Operational reports: daily KPIs, cancellations, delivery times, audits,
order state and load. Each job is ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.numeric import money, pct
from cartwheel.operators import audience, lifecycle, sales
from cartwheel.operators.ranking import group_median
from cartwheel.plans.datasets import Datasets
from cartwheel.sources.schemas import CANCEL_ORDER, CREATE_ORDER, DELIVER_ORDER
from cartwheel.sources.sinks import TableStore
from cartwheel.sources.tables import TableSet


def _cancel_flags(user_actions: DataFrame) -> DataFrame:
    """order_id, first_cancel for every cancelled order."""
    return (
        user_actions.where(F.col("action") == CANCEL_ORDER)
        .groupBy("order_id")
        .agg(F.min("time").alias("first_cancel"))
    )


def _valid_delivery_dates(courier_actions: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Distinct (order_id, date) of deliver_order rows of valid orders."""
    return (
        courier_actions.where(F.col("action") == DELIVER_ORDER)
        .select("order_id", F.col("time").cast("date").alias("date"))
        .join(sales.cancelled_order_ids(user_actions), "order_id", "left_anti")
        .distinct()
    )


def daily_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """One operations row per order creation date: created, cancelled and
    valid orders, revenue, new and active users, valid deliveries."""
    d = Datasets(TableSet(spark, root))
    t = d.tables
    orders = sales.distinct_orders(t.shop_orders).select(
        "order_id", F.col("creation_time").cast("date").alias("date")
    )
    flagged = orders.join(
        _cancel_flags(t.user_actions).select("order_id", F.lit(1).alias("c")), "order_id", "left"
    )
    counts = flagged.groupBy("date").agg(
        F.count(F.lit(1)).alias("created_orders"),
        F.count("c").alias("cancelled_orders"),
    )
    revenue = sales.daily_revenue(d.order_values).select("date", "revenue")
    new_users = audience.daily_new_entities(
        audience.first_seen(t.user_actions, "user_id"), "user_id", "new_users"
    )
    active = t.user_actions.groupBy(F.col("time").cast("date").alias("date")).agg(
        F.count_distinct("user_id").alias("active_users")
    )
    deliveries = (
        _valid_delivery_dates(t.courier_actions, t.user_actions)
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )
    out = (
        counts.join(revenue, "date", "left")
        .join(new_users, "date", "left")
        .join(active, "date", "left")
        .join(deliveries, "date", "left")
    )
    return out.select(
        "date",
        "created_orders",
        "cancelled_orders",
        (F.col("created_orders") - F.col("cancelled_orders")).alias("valid_orders"),
        money(F.coalesce("revenue", F.lit(0))).alias("revenue"),
        F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
        F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
        F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
    ).orderBy("date")


def product_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue and orders per creation date and product name."""
    items = Datasets(TableSet(spark, root)).items
    per_order = items.groupBy("order_id", "date", "name").agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue")
    )
    return (
        per_order.groupBy("date", F.col("name").alias("product_name"))
        .agg(
            F.sum("units").cast("long").alias("units"),
            money(F.sum("revenue")).alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
        )
        .orderBy("date", "product_name")
    )


def cancellation_rate(orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Per creation date of ``orders``: created and cancelled orders, the rate,
    and cancellations that first came on a later date."""
    dated = sales.distinct_orders(orders).select(
        "order_id", F.col("creation_time").cast("date").alias("date")
    )
    flagged = dated.join(_cancel_flags(user_actions), "order_id", "left")
    daily = flagged.groupBy("date").agg(
        F.count(F.lit(1)).alias("created_orders"),
        F.count("first_cancel").alias("cancelled_orders"),
        F.count(F.when(F.col("first_cancel").cast("date") > F.col("date"), 1)).alias(
            "late_cancellations"
        ),
    )
    return daily.select(
        "date",
        "created_orders",
        "cancelled_orders",
        pct("cancelled_orders", "created_orders").alias("cancel_rate"),
        "late_cancellations",
    )


def cancellation_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Orders created per date, how many were cancelled (ever), the rate, and
    how many of those cancellations first came on a later date."""
    t = TableSet(spark, root)
    return cancellation_rate(t.shop_orders.select("order_id", "creation_time"), t.user_actions).orderBy("date")


def delivery_time_daily(spark: SparkSession, root: str) -> DataFrame:
    """Lead time from creation to first delivery of valid orders, by delivery
    date: count, mean, lower median, maximum and next-day deliveries.

    Minutes are fractional. The median is the value at position ceil(n / 2)
    of the date's ascending lead times, found with exact distributed ranks
    (:mod:`cartwheel.operators.ranking`) rather than by sorting a date's
    rows in one task.
    """
    d = Datasets(TableSet(spark, root))
    t = d.tables
    first_delivery = (
        t.courier_actions.where(F.col("action") == DELIVER_ORDER)
        .groupBy("order_id")
        .agg(F.min("time").alias("delivered_at"))
    )
    lead = d.valid_orders.select("order_id", "creation_time").join(first_delivery, "order_id")
    lead = lead.select(
        "order_id",
        F.col("delivered_at").cast("date").alias("date"),
        (F.timestamp_diff("MICROSECOND", "creation_time", "delivered_at") / F.lit(60_000_000.0)).alias(
            "minutes"
        ),
        (F.col("delivered_at").cast("date") > F.col("creation_time").cast("date")).alias("next"),
    )
    stats = lead.groupBy("date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg("minutes").alias("avg_minutes"),
        F.max("minutes").alias("max_minutes"),
        F.count(F.when(F.col("next"), 1)).alias("next_day"),
    )
    median = group_median(lead, ["date"], "minutes", "median_minutes")
    return (
        stats.join(median, "date")
        .select("date", "deliveries", "avg_minutes", "median_minutes", "max_minutes", "next_day")
        .orderBy("date")
    )


def cancelled_delivered_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders both cancelled and delivered, with who, when and the order value."""
    t = TableSet(spark, root)
    users = lifecycle.user_order_facts(t.user_actions).where(F.col("cancelled_at").isNotNull())
    couriers = lifecycle.courier_order_facts(t.courier_actions).where(
        F.col("delivered_at").isNotNull()
    )
    units = sales.order_items(sales.distinct_orders(t.shop_orders), t.products)
    value = sales.order_value(units).select("order_id", "revenue")
    return (
        users.join(couriers, "order_id")
        .join(value, "order_id", "left")
        .select(
            "order_id",
            "user_id",
            F.col("deliver_courier_id").alias("courier_id"),
            "cancelled_at",
            "delivered_at",
            (F.col("cancelled_at") < F.col("delivered_at")).alias("cancelled_first"),
            money(F.coalesce("revenue", F.lit(0))).alias("order_value"),
        )
        .orderBy("order_id")
    )


def undelivered_valid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders with no delivery event, with whether and by whom accepted."""
    t = TableSet(spark, root)
    couriers = lifecycle.courier_order_facts(t.courier_actions)
    return (
        sales.valid_orders(t.shop_orders.select("order_id", "creation_time"), t.user_actions)
        .join(couriers, "order_id", "left")
        .where(F.col("delivered_at").isNull())
        .select(
            "order_id",
            "creation_time",
            F.col("accepted_at").isNotNull().alias("accepted"),
            F.col("accept_courier_id").alias("courier_id"),
        )
        .orderBy("order_id")
    )


def hourly_order_load(spark: SparkSession, root: str) -> DataFrame:
    """Orders, valid orders and units of valid orders per creation date and hour."""
    t = TableSet(spark, root)
    orders = sales.distinct_orders(t.shop_orders).join(
        sales.cancelled_order_ids(t.user_actions).distinct().withColumn("c", F.lit(True)),
        "order_id",
        "left",
    )
    valid = F.col("c").isNull()
    return (
        orders.groupBy(
            F.col("creation_time").cast("date").alias("date"),
            F.hour("creation_time").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(valid, 1)).alias("valid_orders"),
            F.sum(F.when(valid, F.coalesce(F.array_size("product_ids"), F.lit(0))).otherwise(0))
            .cast("long")
            .alias("units"),
        )
        .select("date", F.col("hour").cast("int"), "orders", "valid_orders", "units")
        .orderBy("date", "hour")
    )


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders per basket size (NULL and empty baskets are size 0) and share."""
    valid = Datasets(TableSet(spark, root)).valid_orders
    sizes = valid.groupBy(
        F.coalesce(F.array_size("product_ids"), F.lit(0)).cast("long").alias("basket_size")
    ).agg(F.count(F.lit(1)).alias("orders"))
    total = sizes.agg(F.sum("orders")).scalar()
    return sizes.withColumn("share", pct(F.col("orders"), total)).orderBy("basket_size")


def order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every order from the order, user and courier logs, written as a table."""
    t = TableSet(spark, root)
    states = lifecycle.order_lifecycle(t.shop_orders, t.user_actions, t.courier_actions)
    return TableStore(spark).write("order_lifecycle", states)


def orphan_order_actions(spark: SparkSession, root: str) -> DataFrame:
    """User actions naming orders missing from shop_orders, one per order and action."""
    t = TableSet(spark, root)
    known = t.shop_orders.select("order_id")
    return (
        t.user_actions.join(known, "order_id", "left_anti")
        .dropDuplicates(["order_id", "action"])
        .select("order_id", "action", "user_id", "time")
        .orderBy("order_id", "action")
    )


def unknown_product_units(spark: SparkSession, root: str) -> DataFrame:
    """Per product id missing from the catalog: units, orders and units in valid orders."""
    t = TableSet(spark, root)
    orders = sales.distinct_orders(t.shop_orders).join(
        sales.cancelled_order_ids(t.user_actions).distinct().withColumn("c", F.lit(True)),
        "order_id",
        "left",
    )
    units = orders.select("order_id", "c", F.explode("product_ids").alias("product_id")).where(
        F.col("product_id").isNotNull()
    )
    unknown = units.join(t.products.select("product_id"), "product_id", "left_anti")
    per_order = unknown.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.count(F.when(F.col("c").isNull(), 1)).alias("valid_units"),
    )
    return (
        per_order.groupBy("product_id")
        .agg(
            F.sum("units").cast("long").alias("units"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("valid_units").cast("long").alias("valid_units"),
        )
        .orderBy("product_id")
    )


def orders_backlog_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Orders open (created, neither cancelled nor delivered) at each hour
    boundary, and how many of those were not yet accepted.

    Each order adds +1 at the first boundary at or after its creation and -1
    at the first boundary at or after it closes; summing these events per
    hour and running the total over the hour series gives the open count
    without pairing orders with hours.
    """
    t = TableSet(spark, root)
    life = lifecycle.order_lifecycle(t.shop_orders, t.user_actions, t.courier_actions).where(
        F.col("created_at").isNotNull()
    )

    def ceil_hour(c):
        trunc = F.date_trunc("hour", c).cast("timestamp_ntz")
        return F.when(trunc == c, trunc).otherwise(trunc + F.expr("INTERVAL 1 HOUR"))

    closed = F.least("cancelled_at", "delivered_at")
    unaccepted_end = F.least(closed, F.col("accepted_at"))
    events = life.select(
        F.explode(
            F.array(
                F.struct(ceil_hour(F.col("created_at")).alias("t"), F.lit(1).alias("open"), F.lit(1).alias("unacc")),
                F.struct(ceil_hour(closed).alias("t"), F.lit(-1).alias("open"), F.lit(0).alias("unacc")),
                F.struct(ceil_hour(unaccepted_end).alias("t"), F.lit(0).alias("open"), F.lit(-1).alias("unacc")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("t").isNotNull())
    deltas = events.groupBy("t").agg(
        F.sum("open").alias("d_open"), F.sum("unacc").alias("d_unacc")
    )
    bounds = life.agg(
        F.date_trunc("hour", F.min("created_at")).cast("timestamp_ntz").alias("lo"),
        ceil_hour(F.max("created_at")).alias("hi"),
    )
    hours = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    from cartwheel.operators.series import running_totals

    series = hours.join(deltas.withColumnRenamed("t", "hour_start"), "hour_start", "left").fillna(
        0, ["d_open", "d_unacc"]
    )
    out = running_totals(
        series, {"open_orders": "d_open", "unaccepted": "d_unacc"}, order_by="hour_start"
    )
    return out.select(
        "hour_start",
        F.col("open_orders").cast("long"),
        F.col("unaccepted").cast("long"),
    ).orderBy("hour_start")
