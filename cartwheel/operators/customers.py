"""Purchases and per-user history.

A purchase is a valid order present in shop_orders whose ``create_order``
row names its user. Its value is the price of its basket elements found in
the catalog (0 when none).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.numeric import money
from cartwheel.operators.audience import valid_creations


def purchases(valid_orders: DataFrame, user_actions: DataFrame, order_values: DataFrame) -> DataFrame:
    """user_id, order_id, creation_time, date, value for every purchase."""
    creators = valid_creations(user_actions).select("order_id", "user_id").dropDuplicates(["order_id"])
    return (
        valid_orders.select("order_id", "creation_time")
        .join(creators, "order_id")
        .join(order_values.select("order_id", "revenue"), "order_id", "left")
        .select(
            "user_id",
            "order_id",
            "creation_time",
            F.col("creation_time").cast("date").alias("date"),
            money(F.coalesce("revenue", F.lit(0))).alias("value"),
        )
    )


def first_purchases(purchases_df: DataFrame) -> DataFrame:
    """Each buyer's first purchase (earliest creation_time, then smallest
    order_id): user_id, first_order_id, first_date."""
    first = F.min(F.struct("creation_time", "order_id"))
    return purchases_df.groupBy("user_id").agg(first.alias("f")).select(
        "user_id",
        F.col("f.order_id").alias("first_order_id"),
        F.col("f.creation_time").cast("date").alias("first_date"),
    )
