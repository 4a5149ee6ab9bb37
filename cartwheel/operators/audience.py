"""Users and couriers: first activity, new entities and daily audience.

An entity exists from its first logged action of any kind, cancellations
included. All per-entity work is plain aggregation, so a hot user or courier
is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.sales import cancelled_order_ids
from cartwheel.sources.schemas import CREATE_ORDER


def first_seen(log: DataFrame, entity: str) -> DataFrame:
    """First active date per entity: (entity, first_date)."""
    return log.groupBy(entity).agg(F.min("time").cast("date").alias("first_date"))


def daily_new_entities(first: DataFrame, entity: str, name: str) -> DataFrame:
    """Entities first seen per date: (date, name)."""
    return first.groupBy(F.col("first_date").alias("date")).agg(
        F.count(entity).alias(name)
    )


def valid_creations(user_actions: DataFrame, cancellations: DataFrame | None = None) -> DataFrame:
    """``create_order`` rows of orders never cancelled: user_id, order_id, time.

    ``cancellations`` (rows with an order_id) defaults to the cancel rows of
    ``user_actions`` itself.
    """
    creates = user_actions.where(F.col("action") == CREATE_ORDER).select(
        "user_id", "order_id", "time"
    )
    cancelled = cancelled_order_ids(user_actions) if cancellations is None else cancellations
    return creates.join(cancelled.select("order_id"), "order_id", "left_anti")


def first_day_orders(user_actions: DataFrame) -> DataFrame:
    """Orders created on their user's first active day: order_id, user_id, first_date.

    The first day may come from a cancellation; cancelled orders are kept.
    """
    first = first_seen(user_actions, "user_id")
    creates = user_actions.where(F.col("action") == CREATE_ORDER).select(
        "order_id", "user_id", F.col("time").cast("date").alias("first_date")
    )
    return creates.join(first, ["user_id", "first_date"], "left_semi").dropDuplicates(
        ["order_id"]
    ).select("order_id", "user_id", "first_date")


def daily_audience(user_actions: DataFrame, cancellations: DataFrame | None = None) -> DataFrame:
    """Active users, paying users and valid orders per action date.

    all_users counts any row (a lone cancellation too); paying_users and
    all_orders count ``create_order`` rows of valid orders. Counts are 0, not
    NULL, on days where nothing qualifies.
    """
    actions = user_actions.select(
        "user_id", "order_id", F.col("time").cast("date").alias("date")
    )
    active = actions.groupBy("date").agg(F.count_distinct("user_id").alias("all_users"))
    paid = valid_creations(user_actions, cancellations).select(
        "user_id", "order_id", F.col("time").cast("date").alias("date")
    )
    paying = paid.groupBy("date").agg(
        F.count_distinct("user_id").alias("paying_users"),
        F.count_distinct("order_id").alias("all_orders"),
    )
    return active.join(paying, "date", "left").select(
        "date",
        "all_users",
        F.coalesce("paying_users", F.lit(0)).cast("long").alias("paying_users"),
        F.coalesce("all_orders", F.lit(0)).cast("long").alias("all_orders"),
    )
