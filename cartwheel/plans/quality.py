"""Input health: a count of every known defect of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.joins import broadcast_if_small
from cartwheel.operators.sales import distinct_orders
from cartwheel.sources.schemas import CANCEL_ORDER, CREATE_ORDER, DELIVER_ORDER
from cartwheel.sources.tables import TableSet


def _repeats(log: DataFrame) -> DataFrame:
    """Rows beyond the first of each group of identical rows."""
    return log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("c")).agg(
        F.sum(F.col("c") - 1).alias("v")
    )


def _rows(table: str, one_row: DataFrame) -> DataFrame:
    """Turn a one-row frame of named counts into (table_name, check_name, value) rows."""
    checks = one_row.columns
    return one_row.unpivot([], checks, "check_name", "value").select(
        F.lit(table).alias("table_name"),
        "check_name",
        F.coalesce(F.col("value"), F.lit(0)).cast("long").alias("value"),
    )


def input_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per (table_name, check_name) with the number of defects found.

    shop_orders: repeated_rows (rows minus distinct order ids), null_baskets,
    empty_baskets (distinct orders), unknown_units (basket elements missing
    from the catalog, repeated order rows once). user_actions: repeated_rows
    (rows minus distinct rows), orders_missing (created orders absent from
    shop_orders), cancel_without_create. courier_actions: repeated_rows,
    cancelled_but_delivered, valid_not_delivered (orders neither cancelled nor
    delivered). products: shared_names (names of two or more ids).
    reduced_vat_names: unmatched_names.

    The order-level checks come from one table of per-order flags: each log
    is reduced to one row per order_id and the three are joined on order_id
    once, instead of a scan and a join per check.
    """
    t = TableSet(spark, root)
    so, ua, ca, pr, vat = t.shop_orders, t.user_actions, t.courier_actions, t.products, t.reduced_vat_names
    orders = distinct_orders(so)
    known = pr.select("product_id").distinct().withColumn("k", F.lit(True))

    raw_orders = so.agg(
        (F.count(F.lit(1)) - F.count_distinct("order_id")).alias("repeated_rows")
    )
    order_rows = orders.agg(
        F.count(F.when(F.col("product_ids").isNull(), 1)).alias("null_baskets"),
        F.count(F.when(F.size("product_ids") == 0, 1)).alias("empty_baskets"),
    )
    unknown = (
        orders.select(F.explode("product_ids").alias("product_id"))
        .join(broadcast_if_small(known), "product_id", "left")
        .agg(F.count(F.when(F.col("k").isNull(), 1)).alias("unknown_units"))
    )

    in_shop = orders.select("order_id", F.lit(True).alias("in_shop"))
    user_flags = ua.groupBy("order_id").agg(
        F.max((F.col("action") == CREATE_ORDER).cast("int")).alias("created"),
        F.max((F.col("action") == CANCEL_ORDER).cast("int")).alias("cancelled"),
    )
    courier_flags = ca.groupBy("order_id").agg(
        F.max((F.col("action") == DELIVER_ORDER).cast("int")).alias("delivered")
    )
    flags = in_shop.join(user_flags, "order_id", "full").join(courier_flags, "order_id", "full")
    shop = F.coalesce(F.col("in_shop"), F.lit(False))
    created = F.coalesce(F.col("created"), F.lit(0)) == 1
    cancelled = F.coalesce(F.col("cancelled"), F.lit(0)) == 1
    delivered = F.coalesce(F.col("delivered"), F.lit(0)) == 1
    per_order = flags.agg(
        F.count(F.when(created & ~shop, 1)).alias("orders_missing"),
        F.count(F.when(cancelled & ~created, 1)).alias("cancel_without_create"),
        F.count(F.when(delivered & cancelled, 1)).alias("cancelled_but_delivered"),
        F.count(F.when(shop & ~cancelled & ~delivered, 1)).alias("valid_not_delivered"),
    )

    shared = pr.groupBy("name").agg(F.count_distinct("product_id").alias("n")).agg(
        F.count(F.when(F.col("n") >= 2, 1)).alias("shared_names")
    )
    unmatched = (
        vat.select("name").distinct().join(pr.select("name"), "name", "left_anti")
        .agg(F.count(F.lit(1)).alias("unmatched_names"))
    )
    parts = [
        _rows("shop_orders", raw_orders),
        _rows("shop_orders", order_rows),
        _rows("shop_orders", unknown),
        _rows("user_actions", _repeats(ua).withColumnRenamed("v", "repeated_rows")),
        _rows("user_actions", per_order.select("orders_missing", "cancel_without_create")),
        _rows("courier_actions", _repeats(ca).withColumnRenamed("v", "repeated_rows")),
        _rows("courier_actions", per_order.select("cancelled_but_delivered", "valid_not_delivered")),
        _rows("products", shared),
        _rows("reduced_vat_names", unmatched),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
