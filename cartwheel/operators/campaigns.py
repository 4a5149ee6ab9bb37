"""Advertising campaigns: members, payers, acquisition cost and cohorts.

Members are distinct (ads_campaign, user_id) pairs; a user in two campaigns
counts in both. Per-user facts (first active date, whether they ever paid)
are computed once per user and then joined to the membership, so the event
log is never multiplied by the number of campaigns a user belongs to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.numeric import money, ratio
from cartwheel.operators.audience import first_seen
from cartwheel.operators.sales import cancelled_order_ids, distinct_orders, order_items, order_value
from cartwheel.operators.series import running_totals
from cartwheel.sources.schemas import CREATE_ORDER

DEFAULT_BUDGET = 250000


def members(campaign_members: DataFrame) -> DataFrame:
    """Distinct (ads_campaign, user_id) pairs without NULLs."""
    return (
        campaign_members.where(F.col("ads_campaign").isNotNull() & F.col("user_id").isNotNull())
        .select("ads_campaign", "user_id")
        .distinct()
    )


def member_actions(campaign_members: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Action rows of users who belong to at least one campaign.

    Members are a small share of all users, so every per-user step of the
    campaign reports starts from this cut instead of the whole log.
    """
    users = members(campaign_members).select("user_id").distinct()
    return user_actions.join(users, "user_id", "left_semi")


def campaign_activity(campaign_members: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Distinct (ads_campaign, user_id, time) over every action of every member."""
    times = member_actions(campaign_members, user_actions).select("user_id", "time").distinct()
    return members(campaign_members).join(times, "user_id").select(
        "ads_campaign", "user_id", "time"
    )


def member_orders(campaign_members: DataFrame, user_actions: DataFrame) -> DataFrame:
    """One row per campaign member and order in their log: user_id, order_id,
    first_time and whether the member ``bought`` it (created, never cancelled).

    The payback figures need nothing else of the log. Materialise this small
    table where several of them are derived from it.
    """
    acts = member_actions(campaign_members, user_actions).groupBy("user_id", "order_id").agg(
        F.min("time").alias("first_time"), F.max(F.col("action") == CREATE_ORDER).alias("created")
    )
    cancelled = cancelled_order_ids(user_actions).distinct().withColumn("cancelled", F.lit(True))
    bought = F.coalesce("created", F.lit(False)) & F.col("cancelled").isNull()
    return acts.join(cancelled, "order_id", "left").select("user_id", "order_id", "first_time", bought.alias("bought"))


def bought_order_values(orders: DataFrame, shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Values of the orders that members bought, from :func:`member_orders`; no other order is priced."""
    wanted = orders.where("bought").select("order_id")
    return order_value(order_items(distinct_orders(shop_orders.join(wanted, "order_id", "left_semi")), products))


def campaign_payers(campaign_members: DataFrame, orders: DataFrame) -> DataFrame:
    """Members who ever bought an order, with the date of their earliest action
    of any kind: ads_campaign, user_id, start_date. ``orders`` is :func:`member_orders`.
    """
    payers = orders.groupBy("user_id").agg(
        F.min("first_time").cast("date").alias("start_date"), F.max("bought").alias("pays")
    )
    return members(campaign_members).join(payers.where("pays"), "user_id").select("ads_campaign", "user_id", "start_date")


def campaign_cac(payers: DataFrame, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """Per campaign with payers: cohort_start, payers, cac = budget / payers."""
    return (
        payers.groupBy("ads_campaign")
        .agg(F.min("start_date").alias("cohort_start"), F.count(F.lit(1)).alias("payers"))
        .withColumn("cac", ratio(F.lit(budget), F.col("payers")))
    )


def campaign_cumulative_revenue(payers: DataFrame, orders: DataFrame, order_values: DataFrame) -> DataFrame:
    """Revenue per campaign and creation date from its payers' valid orders,
    each order once per campaign, with the campaign's running total.
    """
    bought = orders.where("bought").select("user_id", "order_id")
    orders = bought.join(payers, "user_id").select("ads_campaign", "order_id").distinct()
    daily = (
        orders.join(order_values.select("order_id", "date", "revenue"), "order_id")
        .groupBy("ads_campaign", "date")
        .agg(money(F.sum("revenue")).alias("revenue"))
    )
    return running_totals(
        daily, {"cumulative_revenue": "revenue"}, order_by="date", partition_by=["ads_campaign"]
    ).withColumn("cumulative_revenue", money("cumulative_revenue"))


def active_days(user_actions: DataFrame) -> DataFrame:
    """Distinct (user_id, date) on which a user has any action."""
    return user_actions.select("user_id", F.col("time").cast("date").alias("date")).distinct()


def user_cohort_days(user_actions: DataFrame) -> DataFrame:
    """(user_id, start_date, date, day_number) for every active day of a user."""
    days = active_days(user_actions)
    first = first_seen(user_actions, "user_id").withColumnRenamed("first_date", "start_date")
    return days.join(first, "user_id").withColumn(
        "day_number", F.datediff("date", "start_date").cast("long")
    )


def cohort_activity(campaign_members: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Active days of each member: ads_campaign, user_id, start_date, date, day_number."""
    days = user_cohort_days(member_actions(campaign_members, user_actions))
    return (
        members(campaign_members)
        .join(days, "user_id")
        .select("ads_campaign", "user_id", "start_date", "date", "day_number")
    )


def cohort_sizes(campaign_members: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Members per (ads_campaign, start_date), members without actions ignored."""
    acts = member_actions(campaign_members, user_actions)
    first = first_seen(acts, "user_id").withColumnRenamed("first_date", "start_date")
    return (
        members(campaign_members)
        .join(first, "user_id")
        .groupBy("ads_campaign", "start_date")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def cohort_retention(
    activity: DataFrame,
    sizes: DataFrame,
    keys: Sequence[str],
    days: Sequence[int] | None = None,
) -> DataFrame:
    """Retained members per cohort and day offset with their share of the cohort.

    ``activity`` has ``keys`` + user_id + day_number with one row per member
    and active day; ``sizes`` has ``keys`` + users. Offsets nobody reached have
    no row. ``days`` restricts the offsets.
    """
    act = activity
    if days is not None:
        act = act.where(F.col("day_number").isin(list(days)))
    retained = act.groupBy(*keys, "day_number").agg(
        F.count(F.lit(1)).alias("retained_users")
    )
    return retained.join(sizes.withColumnRenamed("users", "cohort_size"), list(keys)).withColumn(
        "retention", ratio(F.col("retained_users"), F.col("cohort_size"))
    )
