"""Orders, units and revenue.

An order is *valid* when no ``cancel_order`` row names it, however late that
row arrives. Revenue is booked on the order's creation date. Repeated rows of
one order are copies and count once; repeats inside a basket are extra units.

Partitioning: ``valid_orders`` shuffles ``shop_orders`` once on ``order_id``
(which both deduplicates and drops cancelled orders). Everything downstream
that groups by ``order_id`` reuses that partitioning, and per-date or per-name
totals are reduced map-side before their small shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.numeric import money, pct
from cartwheel.functions.tariffs import REDUCED_VAT, STANDARD_VAT, included_tax
from cartwheel.operators.joins import broadcast_if_small, repartition_by_rows
from cartwheel.sources.schemas import CANCEL_ORDER


def cancelled_order_ids(user_actions: DataFrame) -> DataFrame:
    """Order ids with at least one ``cancel_order`` row (may repeat)."""
    return user_actions.where(F.col("action") == CANCEL_ORDER).select("order_id")


def distinct_orders(shop_orders: DataFrame) -> DataFrame:
    """One row per order_id; repeated rows of an order are exact copies.

    Hash-partitioning on order_id first lets the whole-row ``distinct`` run
    inside each partition (its grouping keys include order_id), so this is a
    single shuffle whose order_id partitioning later per-order steps reuse.
    The number of partitions follows that of the rows, so a task's memory doesn't grow.
    """
    return repartition_by_rows(shop_orders.where(F.col("order_id").isNotNull()), "order_id").distinct()


def valid_orders(shop_orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """One row per order never cancelled: order_id, creation_time, product_ids.

    The basket is passed through untouched (NULL kept, order and repeats kept).
    A cancellation of an order missing from ``shop_orders`` removes nothing.
    """
    return distinct_orders(shop_orders).join(
        cancelled_order_ids(user_actions), "order_id", "left_anti"
    )


def catalog(products: DataFrame, reduced_vat_names: DataFrame | None = None) -> DataFrame:
    """Products with their VAT rate and the VAT included in one unit's price.

    A name is taxed at the reduced rate when it equals a listed name exactly
    (case and spaces matter). Without a list every product is standard rated.
    """
    cat = products.select("product_id", "name", "price")
    if reduced_vat_names is None:
        rate = F.lit(STANDARD_VAT).cast("decimal(3,2)")
        cat = cat.withColumn("vat_rate", rate)
    else:
        reduced = reduced_vat_names.select("name").distinct().withColumn("_reduced", F.lit(True))
        cat = cat.join(broadcast_if_small(reduced), "name", "left").withColumn(
            "vat_rate",
            F.when(F.col("_reduced"), F.lit(REDUCED_VAT))
            .otherwise(F.lit(STANDARD_VAT))
            .cast("decimal(3,2)"),
        )
    return cat.withColumn("unit_tax", included_tax(F.col("price"), F.col("vat_rate"))).select(
        "product_id", "name", "price", "vat_rate", "unit_tax"
    )


def basket_units(orders: DataFrame) -> DataFrame:
    """One row per basket element: order_id, date, product_id.

    NULL and empty baskets give no rows; repeats give one row each.
    """
    return orders.select(
        "order_id",
        F.col("creation_time").cast("date").alias("date"),
        F.explode("product_ids").alias("product_id"),
    )


def order_items(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units of ``orders`` priced from the catalog.

    Columns: order_id, date, product_id, name, price, plus vat_rate and
    unit_tax when ``products`` came from :func:`catalog`. Ids absent from the
    catalog drop out. The catalog is broadcast only after a bounded size
    check, so the exploded fact rows never shuffle here.
    """
    return basket_units(orders).join(broadcast_if_small(products), "product_id", "inner")


def item_columns(items: DataFrame) -> DataFrame:
    return items.select("order_id", "date", "product_id", "name", "price")


def order_value(items: DataFrame) -> DataFrame:
    """Revenue and unit count of each order with at least one priced unit."""
    return items.groupBy("order_id", "date").agg(
        money(F.sum("price")).alias("revenue"),
        F.count(F.lit(1)).alias("units"),
    )


def product_revenue(items: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per product name.

    Reduced per (order, name) first, which needs no shuffle because items are
    already clustered by order_id; the per-name totals then shuffle only
    partial sums.
    """
    per_order = items.groupBy("order_id", "name").agg(
        F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("units")
    )
    return per_order.groupBy(F.col("name").alias("product_name")).agg(
        money(F.sum("revenue")).alias("revenue"),
        F.sum("units").cast("long").alias("units"),
        F.count(F.lit(1)).alias("orders"),
    )


def daily_revenue(order_values: DataFrame) -> DataFrame:
    """Revenue, units and orders per creation date, from :func:`order_value`."""
    return order_values.groupBy("date").agg(
        money(F.sum("revenue")).alias("revenue"),
        F.sum("units").cast("long").alias("units"),
        F.count(F.lit(1)).alias("orders"),
    )


def daily_order_count(orders: DataFrame) -> DataFrame:
    """Distinct orders per creation date (any basket, even NULL or empty)."""
    return orders.groupBy(F.col("creation_time").cast("date").alias("date")).agg(
        F.count_distinct("order_id").alias("orders")
    )


def share_of_total(df: DataFrame, value: str, share: str) -> DataFrame:
    """Add ``share`` = 100 * value / (sum of value over all rows), rounded.

    The grand total is a scalar subquery computed once; no join is needed.
    """
    total = df.agg(F.sum(value)).scalar()
    return df.withColumn(share, pct(F.col(value), total))


def bucket_long_tail(
    df: DataFrame,
    label: str,
    value: str,
    share: str,
    min_share: float,
    other_label: str,
) -> DataFrame:
    """Merge rows whose rounded ``share`` is below ``min_share`` into one row.

    The merged row's value and share are sums of its members' values and
    rounded shares (the share is not recomputed). A real label equal to
    ``other_label`` joins that row too.
    """
    bucket: Column = F.when(
        F.col(share) < F.lit(min_share).cast("decimal(38,2)"), F.lit(other_label)
    ).otherwise(F.col(label))
    return df.groupBy(bucket.alias(label)).agg(
        money(F.sum(value)).alias(value), money(F.sum(share)).alias(share)
    )
