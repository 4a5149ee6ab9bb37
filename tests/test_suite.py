"""The report suite writes the seven reports from one snapshot."""

import tempfile

import pytest
from pyspark.errors import AnalysisException

from cartwheel.plans import ingest, suite
from cartwheel.sources.sinks import TableStore
from tests import golden
from tests.helpers import rows


def test_suite_tables_hold_the_reports(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    golden.write(spark, root)
    first = rows(suite.report_suite(spark, root))
    assert first == sorted((name, len(expected)) for name, expected in golden.EXPECTED.items())
    store = TableStore(spark)
    for name, expected in golden.EXPECTED.items():
        assert sorted(rows(store.current(name))) == sorted(expected), name
    assert rows(suite.report_suite(spark, root)) == first
    for name, expected in golden.EXPECTED.items():
        assert sorted(rows(store.current(name))) == sorted(expected), name


def test_two_runs_never_mix(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write("numbers", spark.range(3))
    first = store.current_path("numbers")
    store.write("numbers", spark.range(5))
    assert spark.read.parquet(store.current_path("numbers")).count() == 5
    assert store.superseded("numbers") == [first]
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{scratch_dir}/numbers")


def test_tables_of_one_run_become_current_together(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    for rows_then in (1, 2):
        run = store.new_run()
        store.stage("left", spark.range(rows_then), run)
        store.stage("right", spark.range(rows_then), run)
        before = [store.current(n) and store.current(n).count() for n in ("left", "right")]
        assert before == ([None, None] if rows_then == 1 else [1, 1])
        store.commit(run)
        assert [store.current(n).count() for n in ("left", "right")] == [rows_then, rows_then]


def test_dated_tables_have_few_files(spark, scratch_dir):
    golden.write(spark, scratch_dir)
    ingest.ingest_user_actions(spark, scratch_dir)
    files = spark.read.parquet(TableStore(spark).current_path("user_actions_clean")).inputFiles()
    dates = spark.read.parquet(f"{scratch_dir}/user_actions.parquet").selectExpr("date(time)").distinct().count()
    assert len(files) <= dates + int(spark.conf.get("spark.sql.shuffle.partitions"))
