"""The seven headline reports, as DataFrame functions.

Each takes prepared DataFrames (see :mod:`cartwheel.plans.datasets`) and
returns the report with its published column names and types. Some results
look surprising and are kept on purpose, because they are how the business
has always defined these numbers:

* growth_metrics only has dates with a new user; couriers first seen on other
  dates never reach ``total_couriers``.
* new_vs_returning_revenue leaves both shares NULL on a day without new-user
  revenue.
* campaign_payback divides by the all-time payer count from day 0 on.
* daily_gross_profit drops a date that lacks revenue, a valid order or a
  valid delivery, and its amounts never reach the running totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.numeric import money, pct, ratio
from cartwheel.functions.tariffs import DEFAULT_TARIFFS, Tariff
from cartwheel.operators import audience, campaigns, finance, sales, series
from cartwheel.operators.joins import broadcast_if_small


def product_revenue_share(
    items: DataFrame, min_share: float = 0.5, other_label: str = "OTHER"
) -> DataFrame:
    """Revenue and rounded share per product name, the long tail merged.

    A name whose rounded share is below ``min_share`` is relabelled
    ``other_label``; that row's share is the sum of its members' rounded
    shares. Sorted by revenue, largest first.
    """
    revenue = sales.product_revenue(items).select("product_name", "revenue")
    shares = sales.share_of_total(revenue, "revenue", "share_in_revenue")
    return sales.bucket_long_tail(
        shares, "product_name", "revenue", "share_in_revenue", min_share, other_label
    ).orderBy(F.col("revenue").desc(), F.col("product_name"))


def growth_metrics(user_actions: DataFrame, courier_actions: DataFrame) -> DataFrame:
    """New and cumulative users and couriers per date with percentage changes.

    Rows exist only for dates with a new user; ``new_couriers`` is NULL on
    such a date without new couriers, and each change compares with the
    previous row, however many days back.
    """
    users = audience.daily_new_entities(
        audience.first_seen(user_actions, "user_id"), "user_id", "new_users"
    )
    couriers = audience.daily_new_entities(
        audience.first_seen(courier_actions, "courier_id"), "courier_id", "new_couriers"
    )
    t = users.join(couriers, "date", "left")
    t = series.running_totals(t, {"total_users": "new_users", "total_couriers": "new_couriers"})
    t = series.percent_change(
        t,
        {
            "new_users_change": "new_users",
            "new_couriers_change": "new_couriers",
            "total_users_growth": "total_users",
            "total_couriers_growth": "total_couriers",
        },
    )
    return t.select(
        "date",
        F.col("new_users").cast("long"),
        F.col("new_couriers").cast("long"),
        F.col("total_users").cast("long"),
        F.col("total_couriers").cast("long"),
        "new_users_change",
        "new_couriers_change",
        "total_users_growth",
        "total_couriers_growth",
    ).orderBy("date")


def new_vs_returning_revenue(order_values: DataFrame, first_day: DataFrame) -> DataFrame:
    """Daily revenue split between orders placed on the user's first active
    day and all other orders, with each share rounded on its own."""
    flagged = order_values.join(
        first_day.select("order_id").withColumn("is_new", F.lit(True)), "order_id", "left"
    )
    daily = flagged.groupBy("date").agg(
        money(F.sum("revenue")).alias("revenue"),
        money(F.sum(F.when(F.col("is_new"), F.col("revenue")))).alias("new_users_revenue"),
    )
    new = F.col("new_users_revenue")
    return daily.select(
        "date",
        "revenue",
        "new_users_revenue",
        pct(new, "revenue").alias("new_users_revenue_share"),
        F.when(new.isNotNull(), pct(F.col("revenue") - new, F.col("revenue"))).alias(
            "old_users_revenue_share"
        ),
    ).orderBy("date")


def campaign_payback(
    campaign_members: DataFrame,
    orders: DataFrame,
    order_values: DataFrame,
    budget: int = campaigns.DEFAULT_BUDGET,
) -> DataFrame:
    """Cumulative revenue per payer against cost per payer, per campaign and day.

    Day 0 is the campaign's earliest payer activity; the divisor is the
    all-time payer count. ``orders`` is
    :func:`cartwheel.operators.campaigns.member_orders`. Sorted by campaign, then
    numeric day offset.
    """
    payers = campaigns.campaign_payers(campaign_members, orders)
    cac = campaigns.campaign_cac(payers, budget)
    cumulative = campaigns.campaign_cumulative_revenue(payers, orders, order_values)
    offset = F.datediff("date", "cohort_start")
    return (
        cumulative.join(cac, "ads_campaign")
        .withColumn("_offset", offset)
        .orderBy("ads_campaign", "_offset")
        .select(
            "ads_campaign",
            F.concat(F.lit("Day "), F.col("_offset").cast("string")).alias("day"),
            ratio("cumulative_revenue", "payers").alias("cumulative_arppu"),
            F.col("cac").cast("decimal(38,2)").alias("cac"),
        )
    )


def daily_gross_profit(
    valid: DataFrame,
    vat_catalog: DataFrame,
    courier_actions: DataFrame,
    user_actions: DataFrame,
    tariffs: tuple[Tariff, ...] = DEFAULT_TARIFFS,
) -> DataFrame:
    """Revenue, costs, included VAT and gross profit per date, running totals
    and margins. ``vat_catalog`` is :func:`cartwheel.operators.sales.catalog`.

    One pass over the valid orders gives revenue, VAT and the valid-order
    count per date: baskets are exploded keeping orders without priced units
    (they still cost assembly), reduced per order where the rows already sit
    (clustered by order_id), then per date.
    """
    units = valid.select(
        "order_id",
        F.col("creation_time").cast("date").alias("date"),
        F.explode_outer("product_ids").alias("product_id"),
    )
    priced = units.join(broadcast_if_small(vat_catalog), "product_id", "left")
    per_order = priced.groupBy("order_id", "date").agg(
        F.sum("price").alias("revenue"), F.sum("unit_tax").alias("tax")
    )
    per_date = per_order.groupBy("date").agg(
        F.count(F.lit(1)).alias("orders"),
        money(F.sum("revenue")).alias("revenue"),
        money(F.sum("tax")).alias("tax"),
    )
    deliveries = finance.courier_daily_deliveries(courier_actions, user_actions)
    pay = finance.daily_courier_pay(finance.courier_daily_earnings(deliveries, tariffs))
    costs = finance.daily_costs(per_date.select("date", "orders"), pay, tariffs)
    daily = (
        per_date.where(F.col("revenue").isNotNull())
        .select("date", "revenue", "tax")
        .join(costs.select("date", "costs"), "date")
    )
    return finance.profit_margins(daily).orderBy("date")


def daily_unit_revenue(order_values: DataFrame, user_actions: DataFrame) -> DataFrame:
    """ARPU, ARPPU and AOV per date: revenue by creation date over active
    users, paying users and valid orders by action date."""
    revenue = sales.daily_revenue(order_values).select("date", "revenue")
    people = audience.daily_audience(user_actions)
    return (
        revenue.join(people, "date")
        .select(
            "date",
            ratio("revenue", "all_users").alias("arpu"),
            ratio("revenue", "paying_users").alias("arppu"),
            ratio("revenue", "all_orders").alias("aov"),
        )
        .orderBy("date")
    )


def campaign_retention(
    campaign_members: DataFrame,
    user_actions: DataFrame,
    days: Sequence[int] = (0, 1, 7),
) -> DataFrame:
    """Share of each (campaign, start date) cohort active exactly N days after
    its start, for N in ``days``."""
    activity = campaigns.cohort_activity(campaign_members, user_actions)
    sizes = campaigns.cohort_sizes(campaign_members, user_actions)
    return (
        campaigns.cohort_retention(activity, sizes, ["ads_campaign", "start_date"], days)
        .select("ads_campaign", "start_date", F.col("day_number").cast("long"), "retention")
        .orderBy("ads_campaign", "start_date", "day_number")
    )


def revenue_trend(order_values: DataFrame) -> DataFrame:
    """Daily revenue with its running total and change from the previous day."""
    daily = sales.daily_revenue(order_values).select("date", "revenue")
    t = series.running_totals(daily, {"total_revenue": "revenue"})
    t = series.percent_change(t, {"revenue_change": "revenue"})
    return t.select(
        "date", "revenue", money("total_revenue").alias("total_revenue"), "revenue_change"
    ).orderBy("date")
