"""Exact ranks and order statistics without a single-task window.

A global ``rank() OVER (ORDER BY v)`` moves every row into one task. Here the
values are first reduced to a histogram (value, count), range-partitioned so
that each task holds one contiguous slice of the order, and ranked in two
steps: a running count inside each slice, plus the total of all earlier
slices. The per-slice totals are a table of at most (partitions + groups)
rows. A hot group spreads over several slices, so no group has to fit in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.materialize import cut_lineage


def value_histogram(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """keys + value + cnt: how many rows hold each value within each group."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def cumulative_counts(
    hist: DataFrame, keys: Sequence[str], value: str, partitions: int | None = None
) -> DataFrame:
    """Add ``below`` (rows with a smaller value in the group) and ``total``
    (rows in the group) to a histogram from :func:`value_histogram`."""
    spark = hist.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Slice borders come from a sample, so both uses below must read one and the same slicing.
    sliced = cut_lineage(hist.repartitionByRange(n, *keys, value).withColumn("_slice", F.spark_partition_id()))
    keys = list(keys)
    slice_totals = sliced.groupBy("_slice", *keys).agg(F.sum("cnt").alias("_slice_total"))
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    offsets = slice_totals.select(
        "_slice",
        *keys,
        F.coalesce(
            F.sum("_slice_total").over(
                by_group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_slice_total").over(by_group).alias("total"),
    )
    inside = Window.partitionBy("_slice", *keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = sliced.withColumn("_local", F.coalesce(F.sum("cnt").over(inside), F.lit(0)))
    return (
        local.join(offsets, ["_slice", *keys])
        .withColumn("below", (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_slice", "_offset", "_local")
    )


def group_quantile_disc(
    df: DataFrame, keys: Sequence[str], value: str, q: float, out: str
) -> DataFrame:
    """Per group, the value at position ceil(q * n) of the ascending order
    (the lowest value for q = 0): keys + out."""
    ranked = cumulative_counts(value_histogram(df, keys, value), keys, value)
    target = F.greatest(F.ceil(F.col("total") * F.lit(q)), F.lit(1))
    return ranked.where((F.col("below") < target) & (target <= F.col("below") + F.col("cnt"))).select(
        *keys, F.col(value).alias(out)
    )


def group_median(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Lower median per group: the value at position ceil(n / 2)."""
    return group_quantile_disc(df, keys, value, 0.5, out)
