"""How far figures of campaigns could be off by chance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import campaigns
from cartwheel.plans.datasets import Datasets
from cartwheel.sources.tables import TableSet

#: Repeated draws of each campaign's payers.
DRAWS = 2000


def mean_intervals(rows: DataFrame, key: str, unit: str, value: str, draws: int = DRAWS) -> DataFrame:
    """The mean of ``value`` per ``key`` with the interval that holds it in 95 of 100 draws: key, n, mean, low, high.

    Drawing as many units at random as there are, with repetition, takes each
    one about Poisson(1) times. So all draws are made in a single pass: every row
    adds itself to each draw as often as its random numbers say. These depend on
    the row's ``unit`` alone, which makes repeated runs and tasks agree.
    """

    def drawn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for f in frames:
            for name, unit_id, amount in f.itertuples(index=False):
                times = np.random.default_rng(unit_id % 2**64).poisson(1.0, draws)
                total = sums.setdefault(name, np.zeros((2, draws)))
                total[0] += times
                total[1] += times * amount
        for name, (n, total) in sums.items():
            yield pd.DataFrame({"key": name, "draw": np.arange(draws), "n": n, "total": total})

    kind = rows.schema[key].dataType.simpleString()
    parts = rows.select(key, F.xxhash64(unit).alias("unit"), F.col(value).cast("double")).mapInPandas(
        drawn, f"key {kind}, draw int, n double, total double"
    )
    means = parts.groupBy("key", "draw").agg((F.sum("total") / F.nullif(F.sum("n"), F.lit(0.0))).alias("mean"))
    limits = means.groupBy("key").agg(F.percentile("mean", [0.025, 0.975]).alias("limits"))
    exact = rows.groupBy(key).agg(F.count("*").alias("n"), (F.sum(value).cast("double") / F.count("*")).alias("mean"))
    return exact.join(limits.withColumnRenamed("key", key), key).select(
        key, "n", "mean", F.col("limits")[0].alias("low"), F.col("limits")[1].alias("high")
    )


def campaign_revenue_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per payer of each campaign with its 95% interval.

    Campaigns whose intervals overlap widely should not be ranked by their means.
    """
    d = Datasets(TableSet(spark, root))
    payers = campaigns.campaign_payers(d.tables.campaign_members, d.member_orders).select("ads_campaign", "user_id")
    bought = d.member_orders.where("bought").select("user_id", "order_id").distinct()
    spent = bought.join(d.member_order_values.select("order_id", "revenue"), "order_id").groupBy("user_id").agg(F.sum("revenue").alias("revenue"))
    paid = payers.join(spent, "user_id", "left").fillna(0, ["revenue"])
    return mean_intervals(paid, "ads_campaign", "user_id", "revenue").select(
        "ads_campaign", F.col("n").alias("payers"), F.col("mean").alias("revenue_per_payer"), "low", "high"
    ).orderBy("ads_campaign")
