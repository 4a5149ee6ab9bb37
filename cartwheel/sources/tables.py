"""Snapshot reads of the raw tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
``read_table`` checks the stored schema of every file against the declared one. Spark fixes
the list of files when a read is made, so every report built from one
``TableSet`` sees the same snapshot even if new files land while the job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.sources.footers import file_schemas
from cartwheel.sources.schemas import PLANNING_SCHEMAS, SCHEMAS, check_schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema, failing if any of its files has another one."""
    declared = (SCHEMAS | PLANNING_SCHEMAS)[name]
    path = table_path(root, name)
    check_schema(name, spark.read.parquet(path).schema, declared)
    table = spark.read.schema(declared).parquet(path)
    # The schema found above is that of one file.
    if len(table.inputFiles()) > 1:
        for file, schema in file_schemas(spark, table):
            check_schema(f"{name} ({file})", schema, declared)
    return table


class TableSet:
    """The raw tables under one root, each read once on first use.

    Reports that receive the same ``TableSet`` share one consistent read of
    their inputs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def reduced_vat_names(self) -> DataFrame:
        return self.table("reduced_vat_names")

    @property
    def shop_orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def user_actions(self) -> DataFrame:
        return self.table("user_actions")

    @property
    def courier_actions(self) -> DataFrame:
        return self.table("courier_actions")

    @property
    def campaign_members(self) -> DataFrame:
        return self.table("campaign_members")
