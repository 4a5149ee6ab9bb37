"""Materializing an intermediate that several branches of a job read."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once and let every later branch read the written copy.

    Uses a reliable checkpoint in the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``), which also survives the loss of the executors
    that computed it. A session without a checkpoint folder falls back to
    caching (memory, spilling to disk), which Spark recomputes from lineage
    if an executor is lost.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
    if sc.getCheckpointDir() is not None:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
