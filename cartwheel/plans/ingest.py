"""Loading raw files into clean tables, with quarantine of unusable rows.

Each loader reads the raw table with its declared schema (failing on
mismatch), writes the rows it cannot use to ``<table>_quarantine`` and the
clean rows to the cleaned table, and returns the clean rows. Reruns over the
same files write the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.joins import broadcast_if_small
from cartwheel.operators.sales import catalog
from cartwheel.sources.schemas import ACCEPT_ORDER, CANCEL_ORDER, CREATE_ORDER, DELIVER_ORDER
from cartwheel.sources.sinks import TableStore
from cartwheel.sources.tables import TableSet


def _split(df: DataFrame, usable):
    flagged = df.withColumn("_ok", F.coalesce(usable, F.lit(False)))
    return flagged.where("_ok").drop("_ok"), flagged.where(~F.col("_ok")).drop("_ok")


def _write_by_date(store: TableStore, name: str, dated: DataFrame, date: str) -> DataFrame:
    """Write a table in folders by ``date``.

    Each task holds a range of dates, and a busy date is split by order over
    several tasks, so there are about as many files as tasks and dates together.
    """
    return store.write(name, dated.repartitionByRange(date, "order_id"), partition_by=[date]).drop(date)


def clean_shop_orders(shop_orders: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one row per order with units and unknown units."""
    good, bad = _split(
        shop_orders, F.col("order_id").isNotNull() & F.col("creation_time").isNotNull()
    )
    orders = good.repartition("order_id").distinct()
    known = products.select("product_id").distinct().withColumn("known", F.lit(True))
    unknown = (
        orders.select("order_id", F.explode("product_ids").alias("product_id"))
        .join(broadcast_if_small(known), "product_id", "left")
        .groupBy("order_id")
        .agg(F.count(F.when(F.col("known").isNull(), 1)).alias("unknown_units"))
    )
    clean = orders.join(unknown, "order_id", "left").select(
        "order_id",
        "creation_time",
        "product_ids",
        F.coalesce(F.array_size("product_ids"), F.lit(0)).cast("long").alias("units"),
        F.coalesce("unknown_units", F.lit(0)).cast("long").alias("unknown_units"),
    )
    return clean, bad


def clean_action_log(log: DataFrame, actor: str, actions: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of an action log: no NULLs, known actions only,
    exact repeats removed."""
    usable = (
        F.col(actor).isNotNull()
        & F.col("order_id").isNotNull()
        & F.col("time").isNotNull()
        & F.col("action").isin(*actions)
    )
    good, bad = _split(log, usable)
    return good.distinct(), bad


def clean_products(products: DataFrame, reduced_vat_names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of the catalog: products with NULLs, a negative
    price or an id on several rows are quarantined; the rest get a VAT rate."""
    counts = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    with_n = products.join(counts, "product_id", "left")
    usable = (
        F.col("product_id").isNotNull()
        & F.col("name").isNotNull()
        & F.col("price").isNotNull()
        & (F.col("price") >= 0)
        & (F.col("_n") == 1)
    )
    good, bad = _split(with_n, usable)
    clean = catalog(good.drop("_n"), reduced_vat_names).select("product_id", "name", "price", "vat_rate")
    return clean, bad.drop("_n")


def ingest_shop_orders(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders table partitioned by creation date, plus quarantine."""
    t = TableSet(spark, root)
    clean, bad = clean_shop_orders(t.shop_orders, t.products)
    store = TableStore(spark)
    store.write("shop_orders_quarantine", bad)
    dated = clean.withColumn("creation_date", F.col("creation_time").cast("date"))
    return _write_by_date(store, "shop_orders_clean", dated, "creation_date")


def _ingest_log(spark, root, table, actor, actions) -> DataFrame:
    t = TableSet(spark, root)
    clean, bad = clean_action_log(t.table(table), actor, actions)
    store = TableStore(spark)
    store.write(f"{table}_quarantine", bad)
    dated = clean.withColumn("event_date", F.col("time").cast("date"))
    return _write_by_date(store, f"{table}_clean", dated, "event_date")


def ingest_user_actions(spark: SparkSession, root: str) -> DataFrame:
    """Clean, deduplicated user action log partitioned by event date."""
    return _ingest_log(spark, root, "user_actions", "user_id", (CREATE_ORDER, CANCEL_ORDER))


def ingest_courier_actions(spark: SparkSession, root: str) -> DataFrame:
    """Clean, deduplicated courier action log partitioned by event date."""
    return _ingest_log(spark, root, "courier_actions", "courier_id", (ACCEPT_ORDER, DELIVER_ORDER))


def ingest_products(spark: SparkSession, root: str) -> DataFrame:
    """Catalog with VAT rate; unusable product rows quarantined."""
    t = TableSet(spark, root)
    clean, bad = clean_products(t.products, t.reduced_vat_names)
    store = TableStore(spark)
    store.write("products_quarantine", bad)
    return store.write("products_clean", clean)


def ingest_campaign_members(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (campaign, user) pairs; rows with NULLs quarantined."""
    t = TableSet(spark, root)
    good, bad = _split(
        t.campaign_members, F.col("ads_campaign").isNotNull() & F.col("user_id").isNotNull()
    )
    store = TableStore(spark)
    store.write("campaign_members_quarantine", bad)
    return store.write("campaign_members_clean", good.distinct())
