"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class Workspace:
    """A fresh folder below ``spark.checkpoint.dir`` for one run's tables.

    A table written here ends the lineage above it, so the loss of an
    executor never repeats finished work, and several readers share it.
    Only a local session may leave the setting out; it then gets a temporary
    folder of its own.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not spark.sparkContext.master.startswith(("local[", "local")) or "cluster" in spark.sparkContext.master:
                raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
            root = tempfile.mkdtemp(prefix="cartwheel-")
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"

    def write(self, df: DataFrame, name: str, *partition_by: str) -> DataFrame:
        """Write ``df`` as table ``name`` of this folder and return its rows."""
        writer = df.write.option("compression", "zstd")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, name: str) -> None:
        """Remove table ``name``, which this object wrote and nobody reads any more."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
