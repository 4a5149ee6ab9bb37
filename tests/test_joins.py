"""Shuffles whose parts don't grow with the table."""

from cartwheel.operators import finance, sales
from cartwheel.operators.joins import ROWS_PER_TASK, keep_matching, range_by_rows, repartition_by_rows
from cartwheel.plans import fleet
from cartwheel.streaming.sources import order_days


def test_more_rows_make_more_parts(spark):
    rows = spark.range(1000)
    parts = repartition_by_rows(rows, "id", rows=10)
    assert parts.rdd.getNumPartitions() == 100
    assert parts.count() == 1000


def test_large_order_tables_are_dealt_by_rows(spark):
    parts = spark.sparkContext.defaultParallelism + 1
    orders = spark.range(parts * ROWS_PER_TASK).selectExpr("id as order_id", "timestamp_ntz'2022-08-01' as creation_time", "array(1L) as product_ids")
    assert sales.distinct_orders(orders).rdd.getNumPartitions() == parts


def test_another_table_can_be_counted_instead(spark):
    parts = repartition_by_rows(spark.range(1000), "id", rows=10, counted=spark.range(500))
    assert parts.rdd.getNumPartitions() == 50


def test_large_delivery_logs_are_dealt_by_rows(spark):
    rows = (spark.sparkContext.defaultParallelism + 1) * ROWS_PER_TASK
    log = spark.range(rows).selectExpr("id % 9 as courier_id", "id as order_id", "'deliver_order' as action", "timestamp_ntz'2022-08-01' as time")
    cancelled = spark.range(9).selectExpr("id as order_id", "'cancel_order' as action")
    days = finance.courier_daily_deliveries(log, cancelled)
    assert "REPARTITION_BY_NUM" in days._jdf.queryExecution().executedPlan().toString()
    assert sum(d.deliveries for d in days.collect()) == rows - 9


def test_spans_of_large_courier_logs_are_found_in_parts_of_bounded_size(spark):
    rows = (spark.sparkContext.defaultParallelism + 1) * ROWS_PER_TASK
    log = spark.range(rows).selectExpr(
        "id % 9 as courier_id",
        "id div 18 * 9 + id % 9 as order_id",
        "if(id % 18 < 9, 'accept_order', 'deliver_order') as action",
        "timestamp_ntz'2022-08-01' + make_dt_interval(0, 0, int(id % 18)) as time",
    )
    shifts = spark.createDataFrame([], "courier_id long, shift_start timestamp_ntz, shift_end timestamp_ntz")
    found = fleet.courier_spans(log, shifts)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == rows // 18 * 9 + max(0, rows % 18 - 9)


def test_ranges_of_rows_keep_a_key_together(spark):
    rows = spark.range(1000).selectExpr("id % 50 as day", "id")
    parts = range_by_rows(rows, "day", "id", rows=20)
    assert parts.rdd.getNumPartitions() == 50
    days = parts.rdd.mapPartitions(lambda part: [{r.day for r in part}]).collect()
    assert sum(map(len, days)) <= 100
    assert parts.count() == 1000


def test_rows_are_matched_alike_with_few_and_many_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "id long, v string")
    wanted = spark.createDataFrame([(1,), (3,), (None,)], "id long")
    for most in (0, 10):
        assert sorted(r.v for r in keep_matching(rows, wanted, "id", max_rows=most).collect()) == ["a", "b"]


def test_the_order_index_of_a_large_batch_is_dealt_by_rows(spark):
    parts = spark.sparkContext.defaultParallelism + 1
    batch = spark.range(parts * ROWS_PER_TASK).selectExpr(
        "'user_actions' as src", "id div 2 as order_id", "7L as actor_id", "'create_order' as action", "timestamp_ntz'2022-08-01' as time"
    )
    days = order_days(batch)
    assert days.rdd.getNumPartitions() == parts
    assert days.count() == parts * ROWS_PER_TASK // 2
