"""Market-basket analysis over valid orders. Each job is
``job(spark, root) -> DataFrame``.

A basket is the set of distinct product names of a valid order's priced
elements; N is the number of non-empty baskets.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.audience import valid_creations
from cartwheel.operators.joins import broadcast_if_small, repartition_by_rows
from cartwheel.operators.materialize import cut_lineage
from cartwheel.plans.datasets import Datasets
from cartwheel.sources.tables import TableSet


def baskets(items: DataFrame) -> DataFrame:
    """order_id, items: sorted distinct names per order with a priced unit.

    Items are clustered by order_id already, so this needs no shuffle.
    """
    return items.groupBy("order_id").agg(F.array_sort(F.collect_set("name")).alias("items"))


def product_pair_support(spark: SparkSession, root: str, min_orders: int = 100) -> DataFrame:
    """Name pairs bought together in at least ``min_orders`` baskets, with
    support and both confidences.

    Candidate pairs are formed only from names that are themselves in at
    least ``min_orders`` baskets (a pair can never be more frequent than
    either name), inside each basket; pair counts are combined map-side
    before the shuffle. Work grows with the number of baskets times the
    square of a basket's frequent names, which the basket size bounds.
    """
    b = cut_lineage(baskets(Datasets(TableSet(spark, root)).items))
    n = b.count()
    singles = b.select(F.explode("items").alias("name")).groupBy("name").agg(
        F.count(F.lit(1)).alias("n_name")
    )
    frequent = singles.where(F.col("n_name") >= min_orders)
    kept = (
        b.select("order_id", F.explode("items").alias("name"))
        .join(broadcast_if_small(frequent.select("name")), "name")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list("name")).alias("items"))
    )
    a = kept.select("items", F.posexplode("items").alias("i", "name_a"))
    pairs = a.select(
        "name_a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("name_b")
    )
    counted = pairs.groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= min_orders
    )
    fa = frequent.select(F.col("name").alias("name_a"), F.col("n_name").alias("n_a"))
    fb = frequent.select(F.col("name").alias("name_b"), F.col("n_name").alias("n_b"))
    return (
        counted.join(broadcast_if_small(fa), "name_a")
        .join(broadcast_if_small(fb), "name_b")
        .select(
            "name_a",
            "name_b",
            "orders",
            (F.col("orders") / F.lit(n)).alias("support"),
            (F.col("orders") / F.col("n_a")).alias("confidence_ab"),
            (F.col("orders") / F.col("n_b")).alias("confidence_ba"),
        )
        .orderBy(F.desc("orders"), "name_a", "name_b")
    )


def frequent_itemsets(spark: SparkSession, root: str, min_support: float = 0.01) -> DataFrame:
    """Every set of names contained in at least ``min_support * N`` baskets,
    mined with Spark's parallel FP-growth.

    The basket threshold is computed exactly (ceil of min_support * N in
    decimal arithmetic) and handed to FP-growth as a support just below it,
    so floating-point rounding cannot move the cut-off.
    """
    b = cut_lineage(baskets(Datasets(TableSet(spark, root)).items))
    n = b.count()
    if n == 0:
        return spark.createDataFrame([], "items array<string>, size int, orders bigint, support double")
    min_count = max(1, math.ceil(Decimal(str(min_support)) * n))
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n, minConfidence=1.0).fit(b)
    sets = model.freqItemsets.where(F.col("freq") >= min_count)
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("orders"),
        (F.col("freq") / F.lit(n)).alias("support"),
    ).orderBy("size", "items")


def purchase_sequences(spark: SparkSession, root: str, min_support: float = 0.05) -> DataFrame:
    """Names that a share of at least ``min_support`` of all buyers order one after another.

    Each name of a sequence is bought in a later order than the one before,
    with other orders and names in between or not. Returns names, length,
    buyers, support and confidence: how many of the buyers who went all but the
    last step took that step too. Orders that a user places at the same instant
    count as one basket. Mined with Spark's parallel PrefixSpan.
    """
    d = Datasets(TableSet(spark, root))
    t = d.tables
    created = valid_creations(t.user_actions).select("user_id", "order_id", "time")
    created = repartition_by_rows(created, "order_id", counted=t.user_actions).distinct()
    bought = d.items.select("order_id", "name").distinct().join(created, "order_id").select("user_id", "time", "name")
    bought = cut_lineage(repartition_by_rows(bought, "user_id", "time", counted=t.shop_orders).distinct())
    n = bought.select("user_id").distinct().count()
    least = max(1, math.ceil(Decimal(str(min_support)) * n))
    popular = bought.groupBy("name").agg(F.count_distinct("user_id").alias("buyers")).where(F.col("buyers") >= least)
    popular = cut_lineage(popular.select("name"))
    # A user's steps are put in order where all their purchases are.
    steps = repartition_by_rows(bought.join(broadcast_if_small(popular), "name"), "user_id", counted=bought)
    steps = steps.groupBy("user_id", "time").agg(F.collect_list("name").alias("names"))
    orders = steps.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("time", "names"))).alias("steps"))
    orders = cut_lineage(orders.select(F.col("steps.names").alias("sequence")))
    users = orders.count()
    if users == 0:
        return spark.createDataFrame([], "names array<string>, length int, buyers bigint, support double, confidence double")
    # A support just below the exact count, so that rounding can't move the limit.
    miner = PrefixSpan(minSupport=(least - 0.5) / users, maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(orders)
    # Patterns with several names in one step say what is bought together, not in turn.
    found = found.where(F.forall("sequence", lambda step: F.size(step) == 1))
    found = cut_lineage(found.select(F.flatten("sequence").alias("names"), F.col("freq").alias("buyers")))
    before = found.select(F.col("names").alias("first"), F.col("buyers").alias("went_before"))
    found = found.withColumn("first", F.slice("names", 1, F.size("names") - 1))
    return (
        found.join(before, "first", "left")
        .select(
            "names",
            F.size("names").alias("length"),
            "buyers",
            (F.col("buyers") / F.lit(n)).alias("support"),
            (F.col("buyers") / F.col("went_before")).alias("confidence"),
        )
        .orderBy("length", "names")
    )
