"""The seven reports on the hand-made fixture, rows and order exactly."""

import pytest

from cartwheel.plans import jobs
from tests import golden
from tests.helpers import rows


@pytest.fixture(scope="module")
def golden_root(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    golden.write(spark, root)
    return root


@pytest.mark.parametrize("name", sorted(golden.EXPECTED))
def test_report_rows_in_order(spark, golden_root, name):
    assert rows(getattr(jobs, name)(spark, golden_root)) == golden.EXPECTED[name]


def test_rerun_gives_same_table(spark, golden_root):
    first = rows(jobs.daily_gross_profit(spark, golden_root))
    second = rows(jobs.daily_gross_profit(spark, golden_root))
    assert first == second


def test_revenue_agrees_across_reports(spark, golden_root):
    share = sum(r[1] for r in rows(jobs.product_revenue_share(spark, golden_root)))
    daily = sum(r[1] for r in rows(jobs.daily_revenue(spark, golden_root)))
    split = sum(r[1] for r in rows(jobs.new_vs_returning_revenue(spark, golden_root)))
    assert share == daily == split
