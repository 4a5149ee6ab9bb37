"""Inputs are read with their declared schema and mismatches fail."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwheel.sources import SchemaMismatch, TableSet, footers, read_table
from tests.conftest import sf_dir


def test_declared_schema_is_read(spark):
    df = read_table(spark, sf_dir("sf0.001"), "shop_orders")
    assert [f.name for f in df.schema.fields] == ["order_id", "creation_time", "product_ids"]
    assert df.schema["creation_time"].dataType.simpleString() == "timestamp_ntz"


def test_type_mismatch_fails(spark, scratch_dir):
    bad = spark.read.parquet(f"{sf_dir('sf0.001')}/products.parquet").withColumn(
        "price", F.col("price").cast("double")
    )
    bad.write.parquet(f"{scratch_dir}/products.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch_dir, "products")


def test_missing_column_fails(spark, scratch_dir):
    spark.read.parquet(f"{sf_dir('sf0.001')}/user_actions.parquet").drop("time").write.parquet(
        f"{scratch_dir}/user_actions.parquet"
    )
    with pytest.raises(SchemaMismatch):
        TableSet(spark, scratch_dir).user_actions


def test_snapshot_ignores_files_added_later(spark, scratch_dir):
    src = spark.read.parquet(f"{sf_dir('sf0.001')}/campaign_members.parquet")
    src.write.parquet(f"{scratch_dir}/campaign_members.parquet")
    snap = read_table(spark, scratch_dir, "campaign_members")
    before = snap.count()
    src.write.mode("append").parquet(f"{scratch_dir}/campaign_members.parquet")
    assert snap.count() == before
    assert read_table(spark, scratch_dir, "campaign_members").count() == 2 * before


def test_folder_names_may_hold_spaces(spark, scratch_dir):
    src = spark.read.parquet(f"{sf_dir('sf0.001')}/campaign_members.parquet")
    src.write.parquet(f"{scratch_dir}/raw data/campaign_members.parquet")
    assert read_table(spark, f"{scratch_dir}/raw data", "campaign_members").count() == src.count()


@pytest.mark.parametrize(
    "change", [lambda df: df.drop("time"), lambda df: df.withColumn("time", F.col("time").cast("string")), lambda df: df.withColumn("more", F.lit(1))]
)
def test_a_later_file_with_another_schema_fails(spark, scratch_dir, change):
    src = spark.read.parquet(f"{sf_dir('sf0.001')}/user_actions.parquet").coalesce(1)
    path = f"{scratch_dir}/raw data/user_actions.parquet"
    src.write.parquet(path)
    src.write.mode("append").parquet(path)
    root = f"{scratch_dir}/raw data"
    assert read_table(spark, root, "user_actions").count() == 2 * src.count()
    change(src).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "user_actions")


def test_files_that_only_spark_can_open_are_read_by_spark(spark, scratch_dir, monkeypatch):
    spark.range(1).coalesce(1).write.parquet(f"{scratch_dir}/t")
    spark.range(1).coalesce(1).selectExpr("string(id) as id").write.mode("append").parquet(f"{scratch_dir}/t")
    monkeypatch.setattr(footers, "_schemas", lambda batches: (b.append_column("schema", pa.nulls(len(b), pa.string())) for b in batches))
    found = footers.file_schemas(spark, spark.read.schema("id bigint").parquet(f"{scratch_dir}/t"))
    assert sorted(s["id"].dataType.simpleString() for _, s in found) == ["bigint", "string"]
