"""Customer, cohort and campaign analyses. Each job is
``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.numeric import money, pct, ratio
from cartwheel.operators import audience, campaigns, customers, series
from cartwheel.operators.materialize import cut_lineage
from cartwheel.operators.ranking import cumulative_counts, value_histogram
from cartwheel.operators.sales import cancelled_order_ids
from cartwheel.plans import reports
from cartwheel.plans.datasets import Datasets
from cartwheel.sources.schemas import CREATE_ORDER
from cartwheel.sources.tables import TableSet


def _purchases(d: Datasets) -> DataFrame:
    return customers.purchases(d.valid_orders, d.tables.user_actions, d.order_values)


def user_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime summary of every user: active span, orders created,
    cancelled and valid, revenue and first purchase date."""
    d = Datasets(TableSet(spark, root))
    ua = d.tables.user_actions
    span = ua.groupBy("user_id").agg(
        F.min("time").cast("date").alias("first_active_date"),
        F.max("time").cast("date").alias("last_active_date"),
    )
    created = (
        ua.where(F.col("action") == CREATE_ORDER)
        .select("user_id", "order_id")
        .distinct()
        .join(cancelled_order_ids(ua).distinct().withColumn("c", F.lit(1)), "order_id", "left")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("created_orders"), F.count("c").alias("cancelled_orders"))
    )
    bought = _purchases(d).groupBy("user_id").agg(
        F.sum("value").alias("revenue"), F.min("date").alias("first_order_date")
    )
    created_n = F.coalesce("created_orders", F.lit(0))
    cancelled_n = F.coalesce("cancelled_orders", F.lit(0))
    return (
        span.join(created, "user_id", "left")
        .join(bought, "user_id", "left")
        .select(
            "user_id",
            "first_active_date",
            "last_active_date",
            created_n.cast("long").alias("created_orders"),
            cancelled_n.cast("long").alias("cancelled_orders"),
            (created_n - cancelled_n).cast("long").alias("valid_orders"),
            money(F.coalesce("revenue", F.lit(0))).alias("revenue"),
            "first_order_date",
        )
    )


def _scores(df: DataFrame, value: str, worse_is_higher: bool, out: str) -> DataFrame:
    """user_id + ``out``: 1 + floor(5 * users with a strictly worse value / users)."""
    ranked = cumulative_counts(value_histogram(df, [], value), [], value)
    worse = (
        F.col("total") - F.col("below") - F.col("cnt") if worse_is_higher else F.col("below")
    )
    score = (F.lit(1) + F.floor(F.lit(5) * worse / F.col("total"))).cast("int")
    return df.join(ranked.select(value, score.alias(out)), value).select("user_id", out)


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary scores (1 to 5) of every paying user.

    Over users with at least one purchase: recency_days = latest action date
    of the whole log minus the user's latest purchase date, frequency =
    purchases, monetary = their value. Each score is
    1 + floor(5 * (users with a strictly worse value) / users), so equal
    values share a score; more recency_days and less frequency or monetary
    are worse. segment = the three scores as digits, e.g. '451'.

    Scores come from exact ranks over all buyers, computed on value
    histograms with range partitioning rather than a single-task window.
    """
    d = Datasets(TableSet(spark, root))
    as_of = d.tables.user_actions.agg(F.max("time").cast("date")).scalar()
    per_user = _purchases(d).groupBy("user_id").agg(
        F.datediff(as_of, F.max("date")).cast("long").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        money(F.sum("value")).alias("monetary"),
    )
    # Read by four branches (three score histograms and the output).
    per_user = cut_lineage(per_user)
    r = _scores(per_user, "recency_days", True, "r_score")
    f = _scores(per_user, "frequency", False, "f_score")
    m = _scores(per_user, "monetary", False, "m_score")
    return (
        per_user.join(r, "user_id")
        .join(f, "user_id")
        .join(m, "user_id")
        .withColumn(
            "segment",
            F.concat(
                F.col("r_score").cast("string"),
                F.col("f_score").cast("string"),
                F.col("m_score").cast("string"),
            ),
        )
        .select(
            "user_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score", "segment"
        )
    )


def weekly_user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-week cohort active N weeks later.

    Weeks run Monday to Sunday and are named by their Monday; any action,
    cancellations included, makes a user active. Retention is rounded half
    away from zero to four places; week 0 is always 1.
    """
    ua = TableSet(spark, root).user_actions
    weeks = ua.select(
        "user_id", F.date_trunc("week", "time").cast("date").alias("week")
    ).distinct()
    first = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    activity = weeks.join(first, "user_id").withColumn(
        "day_number", (F.datediff("week", "cohort_week") / 7).cast("long")
    )
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("users"))
    out = campaigns.cohort_retention(activity, sizes, ["cohort_week"])
    return out.select(
        "cohort_week",
        F.col("day_number").alias("week_number"),
        F.col("cohort_size").cast("long"),
        F.col("retained_users").cast("long"),
        ratio("retained_users", "cohort_size", places=4).alias("retention"),
    ).orderBy("cohort_week", "week_number")


def daily_user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-day cohort active exactly N days later, every N."""
    ua = TableSet(spark, root).user_actions
    days = campaigns.user_cohort_days(ua)
    sizes = audience.first_seen(ua, "user_id").groupBy(F.col("first_date").alias("start_date")).agg(
        F.count(F.lit(1)).alias("users")
    )
    out = campaigns.cohort_retention(days, sizes, ["start_date"])
    return out.select(
        "start_date", "day_number", "cohort_size", "retained_users", "retention"
    ).orderBy("start_date", "day_number")


def campaign_retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """Campaign cohort retention on every day offset."""
    t = TableSet(spark, root)
    activity = campaigns.cohort_activity(t.campaign_members, t.user_actions)
    sizes = campaigns.cohort_sizes(t.campaign_members, t.user_actions)
    out = campaigns.cohort_retention(activity, sizes, ["ads_campaign", "start_date"])
    return out.select(
        "ads_campaign", "start_date", "day_number", "cohort_size", "retained_users", "retention"
    ).orderBy("ads_campaign", "start_date", "day_number")


def _with_first(d: Datasets) -> DataFrame:
    p = _purchases(d)
    return p.join(customers.first_purchases(p), "user_id")


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of first-time buyers who buy again within seven days of their
    first purchase date (inclusive), by that date.

    A purchase is a valid order present in shop_orders with a create_order
    row naming its user; the first purchase is the earliest creation_time,
    ties to the smallest order_id.
    """
    d = Datasets(TableSet(spark, root))
    p = _with_first(d)
    again = (F.col("order_id") != F.col("first_order_id")) & (
        F.datediff("date", "first_date") <= 7
    )
    per_user = p.groupBy("user_id", "first_date").agg(F.max(again.cast("int")).alias("rep"))
    return (
        per_user.groupBy("first_date")
        .agg(F.count(F.lit(1)).alias("buyers"), F.sum("rep").cast("long").alias("repeat_buyers"))
        .withColumn("repeat_rate", pct("repeat_buyers", "buyers"))
        .orderBy("first_date")
    )


def first_vs_repeat_aov(spark: SparkSession, root: str) -> DataFrame:
    """Average value of first purchases against later purchases per creation date."""
    d = Datasets(TableSet(spark, root))
    p = _with_first(d)
    is_first = F.col("order_id") == F.col("first_order_id")
    daily = p.groupBy("date").agg(
        F.count(F.when(is_first, 1)).alias("first_orders"),
        F.sum(F.when(is_first, F.col("value"))).alias("first_value"),
        F.count(F.when(~is_first, 1)).alias("repeat_orders"),
        F.sum(F.when(~is_first, F.col("value"))).alias("repeat_value"),
    )
    return daily.select(
        "date",
        "first_orders",
        ratio("first_value", "first_orders").alias("first_aov"),
        "repeat_orders",
        ratio("repeat_value", "repeat_orders").alias("repeat_aov"),
    ).orderBy("date")


def cohort_ltv_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative revenue per buyer by first-purchase cohort and day offset.

    One row per (first purchase date, day offset) on which a cohort purchase
    was created, even one worth 0; ltv = cumulative revenue / cohort buyers.
    """
    d = Datasets(TableSet(spark, root))
    p = _with_first(d)
    sizes = p.select("user_id", "first_date").distinct().groupBy("first_date").agg(
        F.count(F.lit(1)).alias("buyers")
    )
    daily = p.groupBy("first_date", F.datediff("date", "first_date").cast("long").alias("day_number")).agg(
        money(F.sum("value")).alias("revenue")
    )
    cum = series.running_totals(
        daily, {"cumulative_revenue": "revenue"}, order_by="day_number", partition_by=["first_date"]
    )
    return (
        cum.join(sizes, "first_date")
        .select(
            "first_date",
            "day_number",
            "buyers",
            "revenue",
            money("cumulative_revenue").alias("cumulative_revenue"),
            ratio("cumulative_revenue", "buyers").alias("ltv"),
        )
        .orderBy("first_date", "day_number")
    )


def campaign_summary(
    spark: SparkSession, root: str, budget: int = campaigns.DEFAULT_BUDGET
) -> DataFrame:
    """One row per campaign: reach, payers, CAC, payer revenue, ARPPU and the
    first day on which cumulative ARPPU reached CAC."""
    d = Datasets(TableSet(spark, root))
    joined, orders = d.tables.campaign_members, d.member_orders
    active_users = orders.select("user_id").distinct().withColumn("a", F.lit(1))
    reach = (
        campaigns.members(joined)
        .join(active_users, "user_id", "left")
        .groupBy("ads_campaign")
        .agg(F.count(F.lit(1)).alias("members"), F.count("a").alias("active_members"))
    )
    values = cut_lineage(d.member_order_values)
    payers = campaigns.campaign_payers(joined, orders)
    cac = campaigns.campaign_cac(payers, budget)
    cumulative = campaigns.campaign_cumulative_revenue(payers, orders, values)
    revenue = cumulative.groupBy("ads_campaign").agg(F.sum("revenue").alias("revenue"))
    payback = reports.campaign_payback(joined, orders, values, budget)
    payback_day = (
        payback.where(F.col("cumulative_arppu") >= F.col("cac"))
        .groupBy("ads_campaign")
        .agg(F.min(F.regexp_extract("day", r"(-?\d+)$", 1).cast("long")).alias("payback_day"))
    )
    return (
        reach.join(cac, "ads_campaign", "left")
        .join(revenue, "ads_campaign", "left")
        .join(payback_day, "ads_campaign", "left")
        .select(
            "ads_campaign",
            "members",
            "active_members",
            F.coalesce("payers", F.lit(0)).cast("long").alias("payers"),
            "cac",
            money(F.coalesce("revenue", F.lit(0))).alias("revenue"),
            ratio(F.coalesce("revenue", F.lit(0)), "payers").alias("arppu"),
            "payback_day",
        )
        .orderBy("ads_campaign")
    )


def campaign_lift(spark: SparkSession, root: str) -> DataFrame:
    """First-week revenue and day 7 retention of campaign members against users
    whom no campaign brought and who started on the same dates.

    Members without such a user on their start date are left out. Users are summed
    per campaign (none for organic ones) and start date, so the comparison itself
    only reads a row for each of these.
    """
    d = Datasets(TableSet(spark, root))
    ua = d.tables.user_actions
    # A user has at most one entry per date.
    days = ua.groupBy("user_id").agg(F.collect_set(F.col("time").cast("date")).alias("days"))
    start = F.array_min("days")
    users = days.select(
        "user_id", start.alias("start_date"), F.array_contains("days", F.date_add(start, 7)).cast("int").alias("retained")
    )
    created = ua.where(F.col("action") == CREATE_ORDER).select("user_id", "order_id").distinct()
    daily = created.join(d.order_values, "order_id").groupBy("user_id", "date").agg(F.sum("revenue").alias("revenue"))
    spent = (
        daily.join(users, "user_id")
        .where(F.datediff("date", "start_date").between(0, 6))
        .groupBy("user_id")
        .agg(F.sum("revenue").cast("double").alias("revenue"))
    )
    groups = (
        users.join(spent, "user_id", "left")
        .join(campaigns.members(d.tables.campaign_members), "user_id", "left")
        .groupBy("start_date", "ads_campaign")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"), F.sum("retained").alias("retained"))
    )
    same_start = Window.partitionBy("start_date")
    organic = F.col("ads_campaign").isNull()

    def organic_mean(value: str) -> Column:
        return F.max(F.when(organic, F.col(value) / F.col("n"))).over(same_start)

    compared = groups.withColumns(
        {"organic_revenue": organic_mean("revenue"), "organic_retained": organic_mean("retained")}
    ).where(~organic & F.col("organic_revenue").isNotNull())
    n = F.sum("n")
    return (
        compared.groupBy("ads_campaign")
        .agg(
            n.alias("members"),
            (F.sum("revenue") / n).alias("revenue_per_member"),
            (F.sum(F.col("organic_revenue") * F.col("n")) / n).alias("organic_revenue"),
            (F.sum("retained") / n).alias("retention"),
            (F.sum(F.col("organic_retained") * F.col("n")) / n).alias("organic_retention"),
        )
        .orderBy("ads_campaign")
    )


def daily_growth_all_days(spark: SparkSession, root: str) -> DataFrame:
    """New and cumulative users and couriers on every date either appears,
    with growth of the totals against the previous row."""
    t = TableSet(spark, root)
    users = audience.daily_new_entities(audience.first_seen(t.user_actions, "user_id"), "user_id", "new_users")
    couriers = audience.daily_new_entities(
        audience.first_seen(t.courier_actions, "courier_id"), "courier_id", "new_couriers"
    )
    both = users.join(couriers, "date", "full").fillna(0, ["new_users", "new_couriers"])
    s = series.running_totals(both, {"total_users": "new_users", "total_couriers": "new_couriers"})
    s = series.percent_change(s, {"users_growth": "total_users", "couriers_growth": "total_couriers"})
    return s.select(
        "date",
        F.col("new_users").cast("long"),
        F.col("new_couriers").cast("long"),
        F.col("total_users").cast("long"),
        F.col("total_couriers").cast("long"),
        "users_growth",
        "couriers_growth",
    ).orderBy("date")


def campaign_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Users shared by each pair of campaigns.

    Users are first grouped by the exact set of campaigns they belong to;
    pairs are then formed once per distinct set (at most a few hundred sets
    for a handful of campaigns), never per user.
    """
    members = campaigns.members(TableSet(spark, root).campaign_members)
    sets = (
        members.groupBy("user_id")
        .agg(F.array_sort(F.collect_set("ads_campaign")).alias("s"))
        .where(F.size("s") > 1)
        .groupBy("s")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    a = sets.select("s", "users", F.posexplode("s").alias("i", "campaign_a"))
    pairs = a.select("users", "campaign_a", F.explode(F.slice("s", F.col("i") + 2, F.size("s"))).alias("campaign_b"))
    shared = pairs.groupBy("campaign_a", "campaign_b").agg(F.sum("users").cast("long").alias("shared_users"))
    sizes = members.groupBy("ads_campaign").agg(F.count(F.lit(1)).alias("n"))
    return (
        shared.join(sizes.select(F.col("ads_campaign").alias("campaign_a"), F.col("n").alias("members_a")), "campaign_a")
        .join(sizes.select(F.col("ads_campaign").alias("campaign_b"), F.col("n").alias("members_b")), "campaign_b")
        .select("campaign_a", "campaign_b", "shared_users", "members_a", "members_b")
        .orderBy("campaign_a", "campaign_b")
    )


def product_repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Per product name: distinct buyers and buyers who bought it in two or more orders."""
    d = Datasets(TableSet(spark, root))
    p = _purchases(d).select("order_id", "user_id")
    names = d.items.select("order_id", "name").distinct()
    per_user = names.join(p, "order_id").groupBy("name", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_user.groupBy(F.col("name").alias("product_name"))
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_buyers"),
        )
        .withColumn("repeat_rate", pct("repeat_buyers", "buyers"))
        .orderBy("product_name")
    )
