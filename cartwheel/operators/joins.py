"""Helpers for joins and shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension we ship to every task. The product catalog has about a
# thousand rows; anything past this bound is joined with a shuffle instead.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows``.

    The check is a bounded ``limit(max_rows + 1).count()``, which stops reading
    as soon as the bound is exceeded. Larger inputs are returned unchanged and
    Spark joins them with a shuffle (or AQE picks a strategy at run time).
    """
    return F.broadcast(df) if _is_small(df, max_rows) else df


def _is_small(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


# Rows of a log that one task holds, sorts and groups at a time. Spark merges shuffle
# partitions by their compressed size, and a few compressed megabytes of orders can
# take gigabytes once they are sorted and their baskets unfolded.
ROWS_PER_TASK = 250_000


def repartition_by_rows(df: DataFrame, *keys: str, rows: int = ROWS_PER_TASK, counted: DataFrame | None = None) -> DataFrame:
    """Partition ``df`` by ``keys`` into parts of about ``rows`` rows at most.

    As long as Spark's usual parallelism keeps the parts that small, it may
    choose their number. Where ``df`` would be costly to count, ``counted`` is a
    table with about as many rows that is counted for it.
    """
    spark = df.sparkSession
    parts = -(-(df if counted is None else counted).count() // rows)
    if parts <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    # With fewer parts than the session's default, a join would shuffle them again.
    return df.repartition(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def range_by_rows(df: DataFrame, *keys: str, rows: int = ROWS_PER_TASK) -> DataFrame:
    """Partition ``df`` into ranges of ``keys`` of about ``rows`` rows each.

    Written by its first key, such a table has few files per folder. One that
    Spark's usual parallelism keeps small enough is returned as it is.
    """
    parts = -(-df.count() // rows)
    return df if parts <= df.sparkSession.sparkContext.defaultParallelism else df.repartitionByRange(parts, *keys)


def keep_matching(df: DataFrame, wanted: DataFrame, *keys: str, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``df`` whose ``keys`` are in ``wanted``: joined in parts of a bounded size unless ``wanted`` is small."""
    if _is_small(wanted, max_rows):
        return df.join(F.broadcast(wanted), [*keys], "left_semi")
    return repartition_by_rows(df, *keys).join(wanted, [*keys], "left_semi")
