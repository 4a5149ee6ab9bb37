"""All seven reports over one consistent read of the inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans import reports
from cartwheel.plans.datasets import Datasets
from cartwheel.sources.sinks import TableStore
from cartwheel.sources.tables import TableSet


def build_reports(d: Datasets) -> dict[str, DataFrame]:
    """The seven reports with default parameters over shared intermediates."""
    t = d.tables
    return {
        "product_revenue_share": reports.product_revenue_share(d.items),
        "growth_metrics": reports.growth_metrics(t.user_actions, t.courier_actions),
        "new_vs_returning_revenue": reports.new_vs_returning_revenue(d.order_values, d.first_day_orders),
        "campaign_payback": reports.campaign_payback(t.campaign_members, d.member_orders, d.order_values),
        "daily_gross_profit": reports.daily_gross_profit(
            d.valid_orders, d.catalog, t.courier_actions, t.user_actions
        ),
        "daily_unit_revenue": reports.daily_unit_revenue(d.order_values, t.user_actions),
        "campaign_retention": reports.campaign_retention(t.campaign_members, t.user_actions),
    }


def report_suite(spark: SparkSession, root: str) -> DataFrame:
    """Write the seven report tables from one snapshot of the inputs.

    The inputs are listed once (a snapshot of their files); valid orders and
    order values, which several reports read, are cached for the run. The seven
    tables are written under one run id and become current with one marker, so
    readers never see new tables beside old ones, and a failed run leaves every
    previous table in place. Returns one row per report with the number of rows
    written.
    """
    d = Datasets(TableSet(spark, root), persist=True)
    store = TableStore(spark)
    run = store.new_run()
    try:
        reports_of_run = build_reports(d)
        for name, df in reports_of_run.items():
            store.stage(name, df, run)
    finally:
        d.release()
    store.commit(run)
    counts = [
        spark.read.parquet(store.run_path(name, run)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count"
        )
        for name in reports_of_run
    ]
    return reduce(DataFrame.unionByName, counts).orderBy("report")
