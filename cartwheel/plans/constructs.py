"""Small jobs that pin the exact semantics of the relational constructs the
reports are built from: NULL handling of filtered aggregates, duplicate
handling of unions and explodes, rounding, date arithmetic, join kinds.

Each runs over the raw tables (so its work grows with them) and answers a
small real question; the tests compare each with cross-check SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.numeric import money, pct, round_ratio
from cartwheel.functions.tariffs import tariff_value
from cartwheel.operators import audience, campaigns, sales
from cartwheel.plans.datasets import Datasets
from cartwheel.sources.schemas import CANCEL_ORDER, CREATE_ORDER, DELIVER_ORDER, SCHEMAS
from cartwheel.sources.tables import TableSet

SEPTEMBER = dt.date(2022, 9, 1)


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every raw table, each read with its declared schema."""
    t = TableSet(spark, root)
    counts = [
        t.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in SCHEMAS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.orderBy("table_name")


def cte_pipeline(spark: SparkSession, root: str) -> DataFrame:
    """One named intermediate (valid orders) read by two branches and joined
    back: orders and priced orders per creation date."""
    d = Datasets(TableSet(spark, root))
    orders = sales.daily_order_count(d.valid_orders)
    priced = sales.daily_revenue(d.order_values).select("date", F.col("orders").alias("priced_orders"))
    return orders.join(priced, "date", "left").fillna(0, ["priced_orders"]).orderBy("date")


def project_alias(spark: SparkSession, root: str) -> DataFrame:
    """Catalog projection with computed columns: VAT rate, included VAT and
    net price of one unit."""
    t = TableSet(spark, root)
    cat = sales.catalog(t.products, t.reduced_vat_names)
    return cat.select(
        "product_id",
        "name",
        "price",
        "vat_rate",
        F.col("unit_tax").alias("vat"),
        money(F.col("price") - F.col("unit_tax")).alias("net_price"),
    )


def filter_compare(spark: SparkSession, root: str) -> DataFrame:
    """Courier-days with at least 5 valid deliveries before 2022-09-01."""
    t = TableSet(spark, root)
    days = _deliveries(t)
    return days.where((F.col("deliveries") >= 5) & (F.col("date") < F.lit(SEPTEMBER))).orderBy(
        "courier_id", "date"
    )


def _deliveries(t: TableSet) -> DataFrame:
    from cartwheel.operators import finance

    return finance.courier_daily_deliveries(t.courier_actions, t.user_actions)


def filter_in_list(spark: SparkSession, root: str) -> DataFrame:
    """Campaign members' active days that fall exactly 0, 1 or 7 days after
    their first active day."""
    t = TableSet(spark, root)
    act = campaigns.cohort_activity(t.campaign_members, t.user_actions)
    return act.where(F.col("day_number").isin(0, 1, 7))


def case_when(spark: SparkSession, root: str) -> DataFrame:
    """Per order creation date, the tariff in force (first matching branch)."""
    t = TableSet(spark, root)
    dates = t.shop_orders.select(F.col("creation_time").cast("date").alias("date")).distinct()
    d = F.col("date")
    return dates.select(
        "date",
        tariff_value(d, "fixed_per_day").alias("fixed_cost"),
        tariff_value(d, "assembly_per_order").alias("assembly_per_order"),
        tariff_value(d, "bonus").alias("bonus"),
    ).orderBy("date")


def select_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (user_id, date) pairs with any action."""
    return campaigns.active_days(TableSet(spark, root).user_actions)


def join_left(spark: SparkSession, root: str) -> DataFrame:
    """New users per date with new couriers on the same date, NULL when none."""
    t = TableSet(spark, root)
    users = audience.daily_new_entities(audience.first_seen(t.user_actions, "user_id"), "user_id", "new_users")
    couriers = audience.daily_new_entities(
        audience.first_seen(t.courier_actions, "courier_id"), "courier_id", "new_couriers"
    )
    return users.join(couriers, "date", "left").orderBy("date")


def join_cross_scalar(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product name next to the one-row grand total."""
    rev = sales.product_revenue(Datasets(TableSet(spark, root)).items).select("product_name", "revenue")
    total = rev.agg(money(F.sum("revenue"))).scalar()
    return rev.withColumn("total_revenue", total).orderBy(F.desc("revenue"), "product_name")


def join_semi(spark: SparkSession, root: str) -> DataFrame:
    """Users with at least one create_order of a valid order."""
    ua = TableSet(spark, root).user_actions
    payers = audience.valid_creations(ua).select("user_id")
    return ua.select("user_id").distinct().join(payers, "user_id", "left_semi")


def join_anti(spark: SparkSession, root: str) -> DataFrame:
    """Orders of shop_orders with no delivery event (cancelled or not)."""
    t = TableSet(spark, root)
    delivered = t.courier_actions.where(F.col("action") == DELIVER_ORDER).select("order_id")
    return sales.distinct_orders(t.shop_orders.select("order_id", "creation_time")).join(
        delivered, "order_id", "left_anti"
    )


def join_membership_flag(spark: SparkSession, root: str) -> DataFrame:
    """Every create_order row flagged by whether its order was ever cancelled;
    all rows are kept."""
    ua = TableSet(spark, root).user_actions
    cancelled = sales.cancelled_order_ids(ua).distinct().withColumn("cancelled", F.lit(True))
    creates = ua.where(F.col("action") == CREATE_ORDER).select("user_id", "order_id", "time")
    return creates.join(cancelled, "order_id", "left").select(
        "user_id", "order_id", "time", F.coalesce("cancelled", F.lit(False)).alias("cancelled")
    )


def correlated_scalar_subquery(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign member's cohort (campaign, start date) with its size."""
    t = TableSet(spark, root)
    first = audience.first_seen(t.user_actions, "user_id").withColumnRenamed("first_date", "start_date")
    members = campaigns.members(t.campaign_members).join(first, "user_id")
    sizes = campaigns.cohort_sizes(t.campaign_members, t.user_actions)
    return members.join(sizes, ["ads_campaign", "start_date"]).select(
        "ads_campaign", "user_id", "start_date", F.col("users").alias("cohort_size")
    )


def agg_global(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue, units and orders over all valid orders: one row."""
    values = Datasets(TableSet(spark, root)).order_values
    return values.agg(
        money(F.sum("revenue")).alias("revenue"),
        F.sum("units").cast("long").alias("units"),
        F.count(F.lit(1)).alias("orders"),
    )


def agg_min(spark: SparkSession, root: str) -> DataFrame:
    """First and last action time of every user."""
    ua = TableSet(spark, root).user_actions
    return ua.groupBy("user_id").agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))


def agg_count_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users and couriers active per date."""
    t = TableSet(spark, root)
    users = t.user_actions.groupBy(F.col("time").cast("date").alias("date")).agg(
        F.count_distinct("user_id").alias("users")
    )
    couriers = t.courier_actions.groupBy(F.col("time").cast("date").alias("date")).agg(
        F.count_distinct("courier_id").alias("couriers")
    )
    return users.join(couriers, "date", "full").fillna(0).orderBy("date")


def agg_filtered_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per creation date, revenue of orders created by campaign members;
    NULL (not 0) on dates without such revenue."""
    d = Datasets(TableSet(spark, root))
    t = d.tables
    member_users = campaigns.members(t.campaign_members).select("user_id").distinct()
    creators = t.user_actions.where(F.col("action") == CREATE_ORDER).select("order_id", "user_id").dropDuplicates(
        ["order_id"]
    )
    member_orders = creators.join(member_users, "user_id", "left_semi").select("order_id").withColumn("m", F.lit(True))
    flagged = d.order_values.join(member_orders, "order_id", "left")
    return flagged.groupBy("date").agg(
        money(F.sum("revenue")).alias("revenue"),
        money(F.sum(F.when(F.col("m"), F.col("revenue")))).alias("member_revenue"),
    ).orderBy("date")


def agg_filtered_count_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Per action date, distinct users who cancelled and distinct cancelled
    orders; 0 (not NULL) on dates without cancellations."""
    ua = TableSet(spark, root).user_actions
    is_cancel = F.col("action") == CANCEL_ORDER
    return ua.groupBy(F.col("time").cast("date").alias("date")).agg(
        F.count_distinct(F.when(is_cancel, F.col("user_id"))).alias("cancelling_users"),
        F.count_distinct(F.when(is_cancel, F.col("order_id"))).alias("cancelled_orders"),
    ).orderBy("date")


def agg_group_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Order rows before and after removing repeated copies, per creation date."""
    so = TableSet(spark, root).shop_orders
    raw = so.groupBy(F.col("creation_time").cast("date").alias("date")).agg(F.count(F.lit(1)).alias("rows"))
    dedup = sales.distinct_orders(so).groupBy(F.col("creation_time").cast("date").alias("date")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    return raw.join(dedup, "date").orderBy("date")


def agg_group_by_expression(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and orders grouped by tariff period (a CASE on the date)."""
    values = Datasets(TableSet(spark, root)).order_values
    period = F.when(F.col("date") < F.lit(SEPTEMBER), "august_tariff").otherwise("september_tariff")
    return values.groupBy(period.alias("period")).agg(
        money(F.sum("revenue")).alias("revenue"),
        F.sum("units").cast("long").alias("units"),
        F.count(F.lit(1)).alias("orders"),
    ).orderBy("period")


def agg_two_level(spark: SparkSession, root: str) -> DataFrame:
    """Per date, couriers working and the most and mean valid deliveries per
    courier: an aggregate of per courier-day aggregates."""
    days = _deliveries(TableSet(spark, root))
    return days.groupBy("date").agg(
        F.count(F.lit(1)).alias("couriers"),
        F.max("deliveries").alias("max_deliveries"),
        round_ratio(F.sum("deliveries"), F.count(F.lit(1))).alias("avg_deliveries"),
    ).orderBy("date")


def window_partition_min(spark: SparkSession, root: str) -> DataFrame:
    """Every action of a campaign member with the member's first active date
    (the minimum over all of the user's actions)."""
    t = TableSet(spark, root)
    act = campaigns.campaign_activity(t.campaign_members, t.user_actions)
    first = audience.first_seen(t.user_actions, "user_id").withColumnRenamed("first_date", "start_date")
    return act.join(first, "user_id").select("ads_campaign", "user_id", "time", "start_date")


def union_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order ids named by either event log (duplicates within and
    across the logs removed)."""
    t = TableSet(spark, root)
    return t.user_actions.select("order_id").union(t.courier_actions.select("order_id")).distinct()


def array_explode(spark: SparkSession, root: str) -> DataFrame:
    """Basket elements of distinct orders, one row per element, repeats kept;
    NULL and empty baskets give no rows."""
    return sales.basket_units(sales.distinct_orders(TableSet(spark, root).shop_orders))


def date_from_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Orders per calendar day of their creation time."""
    so = sales.distinct_orders(TableSet(spark, root).shop_orders.select("order_id", "creation_time"))
    return so.groupBy(F.col("creation_time").cast("date").alias("date")).agg(
        F.count(F.lit(1)).alias("orders")
    ).orderBy("date")


def date_diff_days(spark: SparkSession, root: str) -> DataFrame:
    """Whole days from creation date to first delivery date, per order."""
    t = TableSet(spark, root)
    first = (
        t.courier_actions.where(F.col("action") == DELIVER_ORDER)
        .groupBy("order_id")
        .agg(F.min("time").alias("delivered_at"))
    )
    return sales.distinct_orders(t.shop_orders.select("order_id", "creation_time")).join(first, "order_id").select(
        "order_id",
        F.datediff(F.col("delivered_at").cast("date"), F.col("creation_time").cast("date"))
        .cast("long")
        .alias("days"),
    )


def date_literal_compare(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders created before and from 2022-09-01."""
    t = TableSet(spark, root)
    v = sales.valid_orders(t.shop_orders.select("order_id", "creation_time"), t.user_actions)
    before = F.col("creation_time").cast("date") < F.lit(SEPTEMBER)
    return v.agg(
        F.count(F.when(before, 1)).alias("before"), F.count(F.when(~before, 1)).alias("from")
    )


def cast_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Per date, valid orders as a percentage of created orders, exact to
    two places (both counts as decimals, never integer division)."""
    t = TableSet(spark, root)
    created = sales.daily_order_count(sales.distinct_orders(t.shop_orders)).withColumnRenamed("orders", "created")
    valid = sales.daily_order_count(Datasets(t).valid_orders).withColumnRenamed("orders", "valid")
    return created.join(valid, "date", "left").fillna(0, ["valid"]).withColumn(
        "valid_share", pct("valid", "created")
    ).orderBy("date")


def decimal_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Per order, revenue net of VAT and its VAT share (decimal throughout)."""
    d = Datasets(TableSet(spark, root))
    per_order = d.taxed_items.groupBy("order_id").agg(
        F.sum("price").alias("revenue"), F.sum("unit_tax").alias("tax")
    )
    return per_order.select(
        "order_id",
        money("revenue").alias("revenue"),
        money(F.col("revenue") - F.col("tax")).alias("net_revenue"),
        pct("tax", "revenue").alias("vat_share"),
    )


def round_half_up(spark: SparkSession, root: str) -> DataFrame:
    """Average price per product name, rounded half away from zero."""
    p = TableSet(spark, root).products
    return p.groupBy("name").agg(
        round_ratio(F.sum("price"), F.count(F.lit(1))).alias("avg_price")
    )


def string_concat_cast(spark: SparkSession, root: str) -> DataFrame:
    """'Day N' labels of campaign members' active days since their start."""
    t = TableSet(spark, root)
    act = campaigns.cohort_activity(t.campaign_members, t.user_actions)
    return act.select(
        "ads_campaign",
        "user_id",
        "date",
        F.concat(F.lit("Day "), F.col("day_number").cast("string")).alias("day"),
    )
