"""Costs, courier pay, VAT and margins.

Courier pay and bonus book on the delivery date at that date's tariff;
assembly books on the creation date. Cancelled orders cost nothing, even
when delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.numeric import money, pct
from cartwheel.functions.tariffs import (
    DEFAULT_TARIFFS,
    REDUCED_VAT,
    Tariff,
    bonus_threshold,
    tariff_value,
)
from cartwheel.operators.joins import repartition_by_rows
from cartwheel.operators.sales import cancelled_order_ids
from cartwheel.operators.series import running_totals
from cartwheel.sources.schemas import DELIVER_ORDER


def courier_daily_deliveries(courier_actions: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Distinct valid orders each courier delivered per date: courier_id, date, deliveries.

    Only the ``cancel_order`` rows of ``user_actions`` are used. Deliveries are dealt
    by order_id into parts of a bounded size, in which the join and the distinct count run.
    """
    deliveries = courier_actions.where(F.col("action") == DELIVER_ORDER).select(
        "courier_id", "order_id", F.col("time").cast("date").alias("date")
    )
    valid = repartition_by_rows(deliveries, "order_id").distinct().join(cancelled_order_ids(user_actions), "order_id", "left_anti")
    return valid.groupBy("courier_id", "date").agg(
        F.count_distinct("order_id").alias("deliveries")
    )


def courier_daily_earnings(
    deliveries: DataFrame, tariffs: tuple[Tariff, ...] = DEFAULT_TARIFFS
) -> DataFrame:
    """Piece pay, bonus and earnings per courier-day."""
    d = F.col("date")
    piece = F.col("deliveries") * tariff_value(d, "pay_per_delivery", tariffs)
    bonus = F.when(
        F.col("deliveries") >= bonus_threshold(d, tariffs), tariff_value(d, "bonus", tariffs)
    ).otherwise(F.lit(0))
    return deliveries.select(
        "courier_id",
        "date",
        "deliveries",
        money(piece).alias("piece_pay"),
        money(bonus).alias("bonus"),
        money(piece + bonus).alias("earnings"),
    )


def daily_courier_pay(earnings: DataFrame) -> DataFrame:
    """Courier-days, bonus courier-days, deliveries and pay per delivery date."""
    return earnings.groupBy("date").agg(
        F.count(F.lit(1)).alias("couriers"),
        F.count(F.when(F.col("bonus") > 0, 1)).alias("bonus_couriers"),
        F.sum("deliveries").cast("long").alias("deliveries"),
        money(F.sum("earnings")).alias("courier_pay"),
    )


def daily_costs(
    order_counts: DataFrame, courier_pay: DataFrame, tariffs: tuple[Tariff, ...] = DEFAULT_TARIFFS
) -> DataFrame:
    """Fixed, assembly and courier costs on dates with both orders and deliveries."""
    d = F.col("date")
    fixed = tariff_value(d, "fixed_per_day", tariffs)
    assembly = F.col("orders") * tariff_value(d, "assembly_per_order", tariffs)
    return (
        order_counts.join(courier_pay.select("date", "deliveries", "courier_pay"), "date")
        .select(
            "date",
            "orders",
            "deliveries",
            money(fixed).alias("fixed_cost"),
            money(assembly).alias("assembly_cost"),
            "courier_pay",
        )
        .withColumn("costs", money(F.col("fixed_cost") + F.col("assembly_cost") + F.col("courier_pay")))
    )


def daily_vat(items: DataFrame) -> DataFrame:
    """VAT per creation date from items carrying ``vat_rate`` and ``unit_tax``."""
    return items.groupBy("date").agg(
        money(F.sum("unit_tax")).alias("tax"),
        money(F.sum(F.when(F.col("vat_rate") == F.lit(REDUCED_VAT), F.col("unit_tax")).otherwise(0))).alias(
            "reduced_tax"
        ),
    )


def profit_margins(daily: DataFrame) -> DataFrame:
    """Gross profit, running totals and margins from date, revenue, costs, tax."""
    base = daily.withColumn(
        "gross_profit", money(F.col("revenue") - F.col("costs") - F.col("tax"))
    )
    totals = running_totals(
        base,
        {
            "total_revenue": "revenue",
            "total_costs": "costs",
            "total_tax": "tax",
            "total_gross_profit": "gross_profit",
        },
    )
    return totals.select(
        "date",
        "revenue",
        "costs",
        "tax",
        "gross_profit",
        money("total_revenue").alias("total_revenue"),
        money("total_costs").alias("total_costs"),
        money("total_tax").alias("total_tax"),
        money("total_gross_profit").alias("total_gross_profit"),
        pct("gross_profit", "revenue").alias("gross_profit_ratio"),
        pct("total_gross_profit", "total_revenue").alias("total_gross_profit_ratio"),
    )
