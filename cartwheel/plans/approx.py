"""Approximate dashboard queries: sketches where a small error is fine.
Each job is ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.operators import customers
from cartwheel.plans.datasets import Datasets
from cartwheel.sources.sinks import TableStore
from cartwheel.sources.tables import TableSet

# Relative standard deviation of the HyperLogLog++ sketches (1%), well inside
# a 5% error budget.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/10000 of the group.
QUANTILE_ACCURACY = 10_000
# Stored sketches have 2^14 registers (16 KB): an error of 0.8%, also after merging.
SKETCH_SIZE = 14


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active users per action date (HyperLogLog++)."""
    ua = TableSet(spark, root).user_actions
    return (
        ua.groupBy(F.col("time").cast("date").alias("date"))
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("active_users"))
        .orderBy("date")
    )


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per date."""
    values = Datasets(TableSet(spark, root)).order_values
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        values.groupBy("date")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "date",
            "orders",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
        .orderBy("date")
    )


def approx_top_products_units(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Top ``k`` product names by units sold, in one pass over the baskets.

    Per-name unit counts are combined map-side, so the single pass over the
    exploded baskets shuffles only one partial count per name and task; the
    counts are exact, which is within any error bound.
    """
    items = Datasets(TableSet(spark, root)).items
    counts = items.groupBy(F.col("name").alias("product_name")).agg(
        F.count(F.lit(1)).alias("units")
    )
    return counts.orderBy(F.desc("units"), "product_name").limit(k)


def approx_product_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per product name (HyperLogLog++)."""
    d = Datasets(TableSet(spark, root))
    p = customers.purchases(d.valid_orders, d.tables.user_actions, d.order_values).select(
        "order_id", "user_id"
    )
    return (
        d.items.select("order_id", "name")
        .join(p, "order_id")
        .groupBy(F.col("name").alias("product_name"))
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("buyers"))
        .orderBy("product_name")
    )


def store_daily_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Write one sketch of the active users of each date as table ``daily_audience_sketches``: date, users."""
    users = TableSet(spark, root).user_actions.select("user_id", F.col("time").cast("date").alias("date"))
    daily = users.groupBy("date").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users"))
    return TableStore(spark).write("daily_audience_sketches", daily.coalesce(1))


def audience_between(sketches: DataFrame) -> DataFrame:
    """Estimated distinct active users for each pair of dates: date_from, date_to, active_users.

    ``sketches`` has one row per date. A span's users are not the sum of its
    days', as many come back; merging the days' sketches counts each one once.
    For each first date the sketches are merged day by day up to the last one.
    """
    dates = F.lit([r.date for r in sketches.select("date").orderBy("date").collect()] or None).cast("array<date>")
    starts = sketches.select("date", "users", F.explode(F.filter(dates, lambda d: d <= F.col("date"))).alias("date_from"))
    so_far = Window.partitionBy("date_from").orderBy("date")
    return starts.select(
        "date_from",
        F.col("date").alias("date_to"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far)).cast("double").alias("active_users"),
    )


def audience_date_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active users over any span of dates, from stored daily sketches alone.

    The action log is read once, to write the sketches; a dashboard can answer
    later questions with :func:`audience_between` on the stored table.
    """
    return audience_between(store_daily_sketches(spark, root)).orderBy("date_from", "date_to")
