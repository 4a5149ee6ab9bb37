"""Job entry points: ``job(spark, root) -> DataFrame``.

``root`` is the folder holding the raw tables (``<root>/<table>.parquet``).
Report jobs write their result as a new run of a table in the
:class:`~cartwheel.sources.sinks.TableStore` (replacing the previous run
atomically) and return the written rows; building-block jobs return their
DataFrame without writing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.tariffs import DEFAULT_TARIFFS, Tariff
from cartwheel.operators import audience, campaigns, finance, sales
from cartwheel.plans import reports
from cartwheel.plans.datasets import Datasets
from cartwheel.sources.sinks import TableStore
from cartwheel.sources.tables import TableSet


def publish(
    spark: SparkSession,
    name: str,
    df: DataFrame,
    order_by: Sequence[str] = (),
    store: TableStore | None = None,
) -> DataFrame:
    """Write ``df`` as the new run of table ``name`` and return it, sorted."""
    written = (store or TableStore(spark)).write(name, df)
    return written.orderBy(*order_by) if order_by else written


def _data(spark: SparkSession, root: str, **kw) -> Datasets:
    return Datasets(TableSet(spark, root), **kw)


# -- the seven reports ------------------------------------------------------


def product_revenue_share(
    spark: SparkSession, root: str, min_share: float = 0.5, other_label: str = "OTHER"
) -> DataFrame:
    """Revenue share per product name with the long tail merged; written as a table."""
    d = _data(spark, root)
    report = reports.product_revenue_share(d.items, min_share, other_label)
    return publish(spark, "product_revenue_share", report, [F.desc("revenue"), "product_name"])


def growth_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily new and cumulative users and couriers with changes; written as a table."""
    t = TableSet(spark, root)
    return publish(
        spark, "growth_metrics", reports.growth_metrics(t.user_actions, t.courier_actions), ["date"]
    )


def new_vs_returning_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue of first-day orders against the rest; written as a table."""
    d = _data(spark, root)
    report = reports.new_vs_returning_revenue(d.order_values, d.first_day_orders)
    return publish(spark, "new_vs_returning_revenue", report, ["date"])


def campaign_payback(
    spark: SparkSession, root: str, budget: int = campaigns.DEFAULT_BUDGET
) -> DataFrame:
    """Cumulative ARPPU against CAC per campaign and day; written as a table."""
    d = _data(spark, root)
    report = reports.campaign_payback(d.tables.campaign_members, d.member_orders, d.member_order_values, budget)
    written = publish(spark, "campaign_payback", report)
    offset = F.regexp_extract("day", r"(-?\d+)$", 1).cast("int")
    return written.orderBy("ads_campaign", offset)


def daily_gross_profit(
    spark: SparkSession, root: str, tariffs: tuple[Tariff, ...] = DEFAULT_TARIFFS
) -> DataFrame:
    """Daily revenue, costs, VAT, gross profit and margins; written as a table."""
    d = _data(spark, root)
    t = d.tables
    report = reports.daily_gross_profit(
        d.valid_orders, d.catalog, t.courier_actions, t.user_actions, tariffs
    )
    return publish(spark, "daily_gross_profit", report, ["date"])


def daily_unit_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily ARPU, ARPPU and AOV; written as a table."""
    d = _data(spark, root)
    report = reports.daily_unit_revenue(d.order_values, d.tables.user_actions)
    return publish(spark, "daily_unit_revenue", report, ["date"])


def campaign_retention(
    spark: SparkSession, root: str, days: Sequence[int] = (0, 1, 7)
) -> DataFrame:
    """Day 0, 1 and 7 retention per campaign cohort; written as a table."""
    t = TableSet(spark, root)
    report = reports.campaign_retention(t.campaign_members, t.user_actions, days)
    return publish(
        spark, "campaign_retention", report, ["ads_campaign", "start_date", "day_number"]
    )


def revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue with running total and change from the previous day."""
    return reports.revenue_trend(_data(spark, root).order_values)


# -- building blocks --------------------------------------------------------


def valid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders never cancelled, one row per order."""
    return _data(spark, root).valid_orders


def order_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per priced unit of a valid order."""
    return sales.item_columns(_data(spark, root).items)


def order_value(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units of each valid order."""
    return _data(spark, root).order_values


def product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and orders per product name."""
    return sales.product_revenue(_data(spark, root).items).orderBy(F.desc("revenue"))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and orders per creation date."""
    return sales.daily_revenue(_data(spark, root).order_values).orderBy("date")


def daily_order_count(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders per creation date."""
    return sales.daily_order_count(_data(spark, root).valid_orders).orderBy("date")


def first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First active date of every user and courier."""
    t = TableSet(spark, root)
    users = audience.first_seen(t.user_actions, "user_id").select(
        F.lit("user").alias("entity"), F.col("user_id").alias("entity_id"), "first_date"
    )
    couriers = audience.first_seen(t.courier_actions, "courier_id").select(
        F.lit("courier").alias("entity"), F.col("courier_id").alias("entity_id"), "first_date"
    )
    return users.unionByName(couriers)


def daily_new_entities(spark: SparkSession, root: str) -> DataFrame:
    """Users and couriers first seen per date."""
    first = first_seen(spark, root)
    return (
        first.groupBy("entity", F.col("first_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("new_entities"))
        .orderBy("entity", "date")
    )


def first_day_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders created on their user's first active day."""
    return audience.first_day_orders(TableSet(spark, root).user_actions)


def daily_audience(spark: SparkSession, root: str) -> DataFrame:
    """Active users, paying users and valid orders per action date."""
    return audience.daily_audience(TableSet(spark, root).user_actions).orderBy("date")


def courier_daily_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid orders delivered per courier and date."""
    t = TableSet(spark, root)
    return finance.courier_daily_deliveries(t.courier_actions, t.user_actions)


def courier_daily_earnings(spark: SparkSession, root: str) -> DataFrame:
    """Piece pay, bonus and earnings per courier and delivery date."""
    return finance.courier_daily_earnings(courier_daily_deliveries(spark, root))


def daily_courier_pay(spark: SparkSession, root: str) -> DataFrame:
    """Courier pay and bonus summed per delivery date."""
    return finance.daily_courier_pay(courier_daily_earnings(spark, root)).orderBy("date")


def daily_costs(spark: SparkSession, root: str) -> DataFrame:
    """Fixed, assembly and courier costs per date."""
    counts = sales.daily_order_count(_data(spark, root).valid_orders)
    pay = finance.daily_courier_pay(courier_daily_earnings(spark, root))
    return finance.daily_costs(counts, pay).orderBy("date")


def daily_vat(spark: SparkSession, root: str) -> DataFrame:
    """Included VAT per creation date, rounded per unit."""
    return finance.daily_vat(_data(spark, root).taxed_items).orderBy("date")


def campaign_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct action times of each campaign member."""
    t = TableSet(spark, root)
    return campaigns.campaign_activity(t.campaign_members, t.user_actions)


def campaign_payers(spark: SparkSession, root: str) -> DataFrame:
    """Paying campaign members with their first active date."""
    t = TableSet(spark, root)
    return campaigns.campaign_payers(t.campaign_members, campaigns.member_orders(t.campaign_members, t.user_actions))


def campaign_cac(
    spark: SparkSession, root: str, budget: int = campaigns.DEFAULT_BUDGET
) -> DataFrame:
    """Cohort start, payers and acquisition cost per campaign."""
    return campaigns.campaign_cac(campaign_payers(spark, root), budget).orderBy("ads_campaign")


def campaign_cumulative_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily and running revenue from each campaign's payers."""
    d = _data(spark, root)
    payers = campaigns.campaign_payers(d.tables.campaign_members, d.member_orders)
    return campaigns.campaign_cumulative_revenue(payers, d.member_orders, d.member_order_values).orderBy(
        "ads_campaign", "date"
    )


def cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    """Active days of campaign members with start date and day offset."""
    t = TableSet(spark, root)
    return campaigns.cohort_activity(t.campaign_members, t.user_actions)


def cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Members per campaign and start date."""
    t = TableSet(spark, root)
    return campaigns.cohort_sizes(t.campaign_members, t.user_actions).orderBy(
        "ads_campaign", "start_date"
    )


def exclude_cancelled(spark: SparkSession, root: str) -> DataFrame:
    """Rows of shop_orders whose order was never cancelled, repeats kept."""
    t = TableSet(spark, root)
    return t.shop_orders.join(sales.cancelled_order_ids(t.user_actions), "order_id", "left_anti")


def share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product name with its rounded % share of all revenue."""
    revenue = sales.product_revenue(_data(spark, root).items).select("product_name", "revenue")
    return sales.share_of_total(revenue, "revenue", "share_in_revenue").orderBy(
        F.desc("revenue"), "product_name"
    )


def bucket_long_tail(
    spark: SparkSession, root: str, min_share: float = 1.5, other_label: str = "OTHER"
) -> DataFrame:
    """Product revenue shares with names under ``min_share`` % merged into one row."""
    return reports.product_revenue_share(_data(spark, root).items, min_share, other_label)


def running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue, units and orders with their running totals."""
    from cartwheel.operators import series

    daily = sales.daily_revenue(_data(spark, root).order_values)
    out = series.running_totals(
        daily, {"total_revenue": "revenue", "total_units": "units", "total_orders": "orders"}
    )
    return out.select(
        "date",
        "revenue",
        "units",
        "orders",
        F.col("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.col("total_units").cast("long").alias("total_units"),
        F.col("total_orders").cast("long").alias("total_orders"),
    ).orderBy("date")


def percent_change(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue, units and orders with % change against the previous date."""
    from cartwheel.operators import series

    daily = sales.daily_revenue(_data(spark, root).order_values)
    return series.percent_change(
        daily,
        {"revenue_change": "revenue", "units_change": "units", "orders_change": "orders"},
    ).orderBy("date")
