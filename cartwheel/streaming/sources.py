"""Raw tables as streams, and their bronze copies as tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators.joins import keep_matching, range_by_rows
from cartwheel.sources.schemas import CANCEL_ORDER, SCHEMAS
from cartwheel.sources.sinks import is_directory, output_root
from cartwheel.sources.tables import TableSet, table_path

STATE_DIR_CONF = "spark.cartwheel.state.dir"
BATCH_BYTES_CONF = "spark.cartwheel.stream.batch.bytes"
BATCH_BYTES = 8 * 2**30

# Common row shape of the streamed tables, so one query can read them all.
ENVELOPE = T.StructType(
    [
        T.StructField("src", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("actor_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("product_ids", T.ArrayType(T.LongType())),
    ]
)

_ACTOR = {"user_actions": "user_id", "courier_actions": "courier_id"}


def state_root(spark: SparkSession, job: str, root: str) -> str:
    """Folder for a streaming job's checkpoint and tables over input ``root``.

    ``spark.cartwheel.state.dir`` if set, else the cluster's shared
    ``spark.checkpoint.dir``, else the report output folder.
    """
    base = spark.conf.get(STATE_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    base = (base.rstrip("/") + "/cartwheel") if base else output_root(spark) + "/_state"
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/{job}/{tag}"


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Stream the files of raw table ``name`` in arrival order.

    A micro-batch takes files up to a size of ``spark.cartwheel.stream.batch.bytes`` (default 8 GB), at least one.
    """
    path = table_path(root, name)
    if not is_directory(spark, path):
        # A single file: a glob that matches exactly that file.
        path = f"{path[:-1]}[{path[-1]}]"
    # Files count however old they are: restored or copied ones keep their timestamps.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_CONF, str(BATCH_BYTES))).parquet(path)


def to_envelope(df: DataFrame, name: str) -> DataFrame:
    if name == "shop_orders":
        return df.select(
            F.lit(name).alias("src"),
            "order_id",
            F.lit(None).cast("long").alias("actor_id"),
            F.lit(None).cast("string").alias("action"),
            F.col("creation_time").alias("time"),
            "product_ids",
        )
    return df.select(
        F.lit(name).alias("src"),
        "order_id",
        F.col(_ACTOR[name]).alias("actor_id"),
        "action",
        "time",
        F.lit(None).cast("array<bigint>").alias("product_ids"),
    )


def from_envelope(df: DataFrame, name: str) -> DataFrame:
    rows = df.where(F.col("src") == name)
    if name == "shop_orders":
        return rows.select("order_id", F.col("time").alias("creation_time"), "product_ids")
    return rows.select(F.col("actor_id").alias(_ACTOR[name]), "order_id", "action", "time")


def stream_tables(spark: SparkSession, root: str, names) -> DataFrame:
    """One stream of envelope rows from several raw tables."""
    out = None
    for n in names:
        s = to_envelope(stream_table(spark, root, n), n)
        out = s if out is None else out.unionByName(s)
    return out


# Orders whose ids share a block are stored together. Ids rise over time, so the
# orders that a batch names, new ones and late cancellations, fall into few blocks.
ORDERS_PER_BLOCK = 1_000_000


def order_block() -> Column:
    return F.floor(F.col("order_id") / ORDERS_PER_BLOCK).alias("_block")


def values(df: DataFrame, column: Column | str) -> list:
    """The distinct values of a partition column (dates or blocks of orders, so few) in ``df``."""
    return [r[0] for r in df.select(column).distinct().collect() if r[0] is not None]


def order_days(batch: DataFrame) -> DataFrame:
    """Which log names which order on which date, from envelope rows, with the order's block."""
    named = batch.select("src", "order_id", "actor_id", "action", F.col("time").cast("date").alias("date"), order_block())
    return range_by_rows(named, "order_id").distinct()


def event_date(df: DataFrame, name: str) -> DataFrame:
    """Add the ``_date`` partition column of bronze tables."""
    c = "creation_time" if name == "shop_orders" else "time"
    return df.withColumn("_date", F.col(c).cast("date"))


class FrameSet:
    """Raw tables from given DataFrames, static lookups from ``root``.

    Bronze frames carry their ``_date`` partition column; :meth:`dated`
    exposes it so recomputations can filter on it and let Spark prune
    partitions, while the table properties hide it.
    """

    def __init__(self, spark: SparkSession, root: str, frames: dict[str, DataFrame]):
        self._spark = spark
        self._static = TableSet(spark, root)
        self._frames = frames

    def dated(self, name: str) -> DataFrame:
        if name in self._frames:
            df = self._frames[name]
        else:
            df = self._spark.createDataFrame([], SCHEMAS[name])
        return df if "_date" in df.columns else event_date(df, name)

    def table(self, name: str) -> DataFrame:
        if name in ("shop_orders", "user_actions", "courier_actions"):
            return self.dated(name).drop("_date")
        return self._static.table(name)

    def on_dates(self, name: str, dates: DataFrame) -> DataFrame:
        """Rows of a log on the dates of column ``date``, read from those dates' partitions alone."""
        rows = self.dated(name)
        return rows.where(F.col("_date").isin(values(dates, "date"))).drop("_date")

    def cancellations_of(self, orders: DataFrame) -> DataFrame:
        """``cancel_order`` rows of the blocks that ``orders`` fall into."""
        rows = self._frames.get("cancellations")
        if rows is None:
            return self.user_actions.where(F.col("action") == CANCEL_ORDER)
        return rows.where(F.col("_block").isin(values(orders, order_block()))).drop("_block")

    def days_of(self, orders: DataFrame, *logs: str) -> DataFrame:
        """Where the logs name the given orders: src, order_id, actor_id, action and date."""
        rows = self._frames.get("order_days")
        if rows is None:
            return order_days(self._spark.createDataFrame([], ENVELOPE)).drop("_block")
        rows = rows.where(F.col("src").isin(*logs) & F.col("_block").isin(values(orders, order_block())))
        return keep_matching(rows.drop("_block"), orders.select("order_id").distinct(), "order_id")

    shop_orders = property(lambda self: self.table("shop_orders"))
    user_actions = property(lambda self: self.table("user_actions"))
    courier_actions = property(lambda self: self.table("courier_actions"))
    products = property(lambda self: self.table("products"))
    reduced_vat_names = property(lambda self: self.table("reduced_vat_names"))
    campaign_members = property(lambda self: self.table("campaign_members"))
