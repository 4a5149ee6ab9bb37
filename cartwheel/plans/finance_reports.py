"""Finance roll-ups: monthly statements, VAT by rate, lost courier bonuses.
Each job is ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.numeric import money, pct
from cartwheel.functions.tariffs import bonus_threshold, tariff_value
from cartwheel.operators import finance
from cartwheel.operators.sales import cancelled_order_ids
from cartwheel.plans import reports
from cartwheel.plans.datasets import Datasets
from cartwheel.sources.schemas import ACCEPT_ORDER, DELIVER_ORDER
from cartwheel.sources.tables import TableSet


def courier_monthly_earnings(spark: SparkSession, root: str) -> DataFrame:
    """Monthly earnings statement per courier from the daily earnings."""
    t = TableSet(spark, root)
    daily = finance.courier_daily_earnings(
        finance.courier_daily_deliveries(t.courier_actions, t.user_actions)
    )
    return (
        daily.groupBy("courier_id", F.trunc("date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days_worked"),
            F.sum("deliveries").cast("long").alias("deliveries"),
            F.count(F.when(F.col("bonus") > 0, 1)).alias("bonus_days"),
            money(F.sum("earnings")).alias("earnings"),
        )
        .orderBy("courier_id", "month")
    )


def monthly_gross_profit(spark: SparkSession, root: str) -> DataFrame:
    """The daily gross-profit report summed per calendar month."""
    d = Datasets(TableSet(spark, root))
    t = d.tables
    daily = reports.daily_gross_profit(d.valid_orders, d.catalog, t.courier_actions, t.user_actions)
    monthly = daily.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        money(F.sum("revenue")).alias("revenue"),
        money(F.sum("costs")).alias("costs"),
        money(F.sum("tax")).alias("tax"),
        money(F.sum("gross_profit")).alias("gross_profit"),
    )
    return monthly.withColumn("gross_profit_ratio", pct("gross_profit", "revenue")).orderBy("month")


def tax_by_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue, included VAT and net revenue per creation date and rate."""
    items = Datasets(TableSet(spark, root)).taxed_items
    return (
        items.groupBy("date", "vat_rate")
        .agg(
            F.count(F.lit(1)).alias("units"),
            money(F.sum("price")).alias("revenue"),
            money(F.sum("unit_tax")).alias("tax"),
        )
        .withColumn("net_revenue", money(F.col("revenue") - F.col("tax")))
        .orderBy("date", "vat_rate")
    )


def bonus_lost_after_midnight(spark: SparkSession, root: str) -> DataFrame:
    """Courier-days that missed the bonus only because deliveries of orders
    accepted that day landed after midnight."""
    t = TableSet(spark, root)
    deliveries = finance.courier_daily_deliveries(t.courier_actions, t.user_actions)
    per_order = (
        t.courier_actions.groupBy("courier_id", "order_id")
        .agg(
            F.min(F.when(F.col("action") == ACCEPT_ORDER, F.col("time"))).alias("accepted"),
            F.min(F.when(F.col("action") == DELIVER_ORDER, F.col("time"))).alias("delivered"),
        )
        .join(cancelled_order_ids(t.user_actions), "order_id", "left_anti")
    )
    spill = (
        per_order.where(F.col("delivered").cast("date") > F.col("accepted").cast("date"))
        .groupBy("courier_id", F.col("accepted").cast("date").alias("date"))
        .agg(F.count(F.lit(1)).alias("spillover"))
    )
    d = F.col("date")
    n = F.coalesce("deliveries", F.lit(0))
    threshold = bonus_threshold(d)
    return (
        spill.join(deliveries, ["courier_id", "date"], "left")
        .where((n < threshold) & (n + F.col("spillover") >= threshold))
        .select(
            "courier_id",
            "date",
            n.cast("long").alias("deliveries"),
            "spillover",
            tariff_value(d, "bonus").alias("lost_bonus"),
        )
        .orderBy("courier_id", "date")
    )


def daily_unit_economics(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost, included VAT and gross profit per valid order, per date
    of the daily gross-profit report: what one more order earns or loses."""
    from cartwheel.functions.numeric import ratio
    from cartwheel.operators import sales

    d = Datasets(TableSet(spark, root))
    t = d.tables
    daily = reports.daily_gross_profit(d.valid_orders, d.catalog, t.courier_actions, t.user_actions)
    orders = sales.daily_order_count(d.valid_orders)
    return (
        daily.join(orders, "date")
        .select(
            "date",
            "orders",
            ratio("revenue", "orders").alias("revenue_per_order"),
            ratio("costs", "orders").alias("cost_per_order"),
            ratio("tax", "orders").alias("tax_per_order"),
            ratio("gross_profit", "orders").alias("gross_profit_per_order"),
        )
        .orderBy("date")
    )
