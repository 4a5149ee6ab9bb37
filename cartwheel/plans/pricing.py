"""What price changes do to sales. Each job is ``job(spark, root) -> DataFrame``.

Orders are reduced to units per product and date first; prices then meet this
small table, never the single units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.numeric import money
from cartwheel.operators import sales
from cartwheel.plans.datasets import Datasets
from cartwheel.sources.schemas import CANCEL_ORDER
from cartwheel.sources.tables import TableSet


def _daily_units(d: Datasets) -> DataFrame:
    """Units of valid orders per product of the catalog and creation date."""
    return d.items.groupBy("product_id", "date").agg(F.count(F.lit(1)).alias("units"))


def _prices(d: Datasets) -> DataFrame:
    """Distinct price rows of the products in the catalog."""
    prices = d.tables.table("product_prices").distinct()
    return prices.join(d.tables.products.select("product_id"), "product_id", "left_semi")


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every price a product has had, with the units sold at it.

    A price holds from ``valid_from`` to the day before the product's next one.
    Units sold before the first price count at the catalog price, in a row
    without ``valid_from`` that exists only for products with such units.
    ``catalog_revenue`` values the same units at today's catalog price.
    """
    d = Datasets(TableSet(spark, root))
    catalog = d.tables.products.select("product_id", F.col("price").alias("catalog_price"))
    unpriced = catalog.select("product_id", F.lit(None).cast("date").alias("valid_from"), F.col("catalog_price").alias("price"))
    of_product = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("valid_from"))
    periods = unpriced.unionByName(_prices(d)).withColumn("valid_to", F.date_sub(F.lead("valid_from").over(of_product), 1))
    p, u = periods.alias("p"), _daily_units(d).alias("u")
    in_force = (
        (F.col("p.product_id") == F.col("u.product_id"))
        & (F.col("p.valid_from").isNull() | (F.col("u.date") >= F.col("p.valid_from")))
        & (F.col("p.valid_to").isNull() | (F.col("u.date") <= F.col("p.valid_to")))
    )
    sold = (
        p.join(u, in_force, "left")
        .groupBy("p.product_id", "valid_from", "valid_to", "price")
        .agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
        .where(F.col("valid_from").isNotNull() | (F.col("units") > 0))
    )
    return sold.join(catalog, "product_id").select(
        "product_id",
        "valid_from",
        "valid_to",
        "price",
        "units",
        money(F.col("units") * F.col("price")).alias("revenue"),
        money(F.col("units") * F.col("catalog_price")).alias("catalog_revenue"),
    )


def price_change_effect(spark: SparkSession, root: str, window_days: int = 7) -> DataFrame:
    """Units and share of all units in the days before and after each price change.

    A change is a price that differs from the product's previous one. Each window
    has ``window_days`` dates, the later one starting with the change itself. A
    share is NULL when nothing at all was sold in its window.
    """
    d = Datasets(TableSet(spark, root))
    previous = F.lag("price").over(Window.partitionBy("product_id").orderBy("valid_from"))
    changes = (
        _prices(d)
        .withColumn("old_price", previous)
        .where(F.col("old_price") != F.col("price"))
        .select("product_id", "valid_from", "old_price", F.col("price").alias("new_price"))
    )
    daily = _daily_units(d)
    around = F.explode(
        F.sequence(F.date_sub("valid_from", window_days), F.date_add("valid_from", window_days - 1))
    ).alias("date")

    def before_and_after(name: str) -> list:
        early = F.col("date") < F.col("valid_from")
        return [
            F.coalesce(F.sum(F.when(early, F.col("units"))), F.lit(0)).alias(f"{name}_before"),
            F.coalesce(F.sum(F.when(~early, F.col("units"))), F.lit(0)).alias(f"{name}_after"),
        ]

    own = (
        changes.select("*", around)
        .join(daily, ["product_id", "date"], "left")
        .groupBy("product_id", "valid_from", "old_price", "new_price")
        .agg(*before_and_after("units"))
    )
    everything = (
        changes.select("valid_from").distinct().select("*", around)
        .join(daily.groupBy("date").agg(F.sum("units").alias("units")), "date", "left")
        .groupBy("valid_from")
        .agg(*before_and_after("all"))
    )

    def share(part: str) -> Column:
        total = F.col(f"all_{part}")
        return F.when(total > 0, F.col(f"units_{part}").cast("double") / total).alias(f"share_{part}")

    return own.join(everything, "valid_from").select(
        "product_id", "valid_from", "old_price", "new_price", "units_before", "units_after", share("before"), share("after")
    )


def revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How each date's revenue shrinks as cancellations of its orders arrive.

    An order's value is withdrawn on the date of its first cancellation, or on
    its creation date if that is later. Each date has a row for ``days_later`` 0
    and one for every later number of days with a withdrawal; ``revenue`` is what
    then remains.
    """
    t = TableSet(spark, root)
    values = sales.order_value(sales.order_items(sales.distinct_orders(t.shop_orders), t.products))
    cancelled = (
        t.user_actions.where(F.col("action") == CANCEL_ORDER)
        .groupBy("order_id")
        .agg(F.min("time").cast("date").alias("cancelled"))
    )
    later = F.greatest(F.datediff("cancelled", "date"), F.lit(0)).cast("long")
    sums = (
        values.join(cancelled, "order_id", "left")
        .groupBy("date", F.when(F.col("cancelled").isNotNull(), later).alias("days_later"))
        .agg(F.sum("revenue").alias("value"))
    )
    # Every date gets a row for day 0; orders never cancelled have no days_later.
    kept = F.col("days_later").isNull()
    steps = sums.select(
        "date",
        F.coalesce("days_later", F.lit(0)).alias("days_later"),
        F.when(kept, F.lit(0)).otherwise(F.col("value")).alias("withdrawn"),
        "value",
    ).unionByName(sums.select("date").distinct().select("date", F.lit(0).cast("long").alias("days_later"), F.lit(0).alias("withdrawn"), F.lit(0).alias("value")))
    per_day = steps.groupBy("date", "days_later").agg(F.sum("withdrawn").alias("withdrawn"), F.sum("value").alias("value"))
    date = Window.partitionBy("date")
    so_far = date.orderBy("days_later").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    remaining = F.sum("value").over(date) - F.sum("withdrawn").over(so_far)
    return per_day.select(
        "date", "days_later", money("withdrawn").alias("withdrawn"), money(remaining).alias("revenue")
    ).orderBy("date", "days_later")
