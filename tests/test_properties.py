"""Cross-report properties on the sample data, and plan checks."""

from decimal import Decimal

import pytest

from cartwheel.plans import jobs
from cartwheel.plans.datasets import Datasets
from cartwheel.plans import reports
from cartwheel.sources.tables import TableSet
from tests.conftest import sf_dir
from tests.helpers import rows

ROOT = sf_dir("sf0.01")


def test_revenue_totals_agree(spark):
    share = sum(r[1] for r in rows(jobs.product_revenue_share(spark, ROOT)))
    daily = sum(r[1] for r in rows(jobs.daily_revenue(spark, ROOT)))
    split = sum(r[1] for r in rows(jobs.new_vs_returning_revenue(spark, ROOT)))
    assert share == daily == split


def test_new_and_old_shares_sum_to_100(spark):
    for r in rows(jobs.new_vs_returning_revenue(spark, ROOT)):
        if r[3] is not None:
            assert abs(r[3] + r[4] - Decimal(100)) <= Decimal("0.01")


def test_unit_revenue_ordering(spark):
    for _, arpu, arppu, aov in rows(jobs.daily_unit_revenue(spark, ROOT)):
        assert arpu <= arppu and aov <= arppu + Decimal("0.01")


def test_day_zero_retention_is_one(spark):
    for r in rows(jobs.campaign_retention(spark, ROOT)):
        if r[2] == 0:
            assert r[3] == Decimal("1.00")


def test_repartitioned_input_changes_nothing(spark):
    t = TableSet(spark, ROOT)
    before = rows(reports.daily_unit_revenue(Datasets(t).order_values, t.user_actions))

    class Shuffled:
        def __init__(self, base):
            self.base = base

        def __getattr__(self, name):
            return self.base.table(name).repartition(13)

    s = Shuffled(t)
    after = rows(reports.daily_unit_revenue(Datasets(s).order_values, s.user_actions))
    assert sorted(before) == sorted(after)


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "product_revenue_share",
        "growth_metrics",
        "new_vs_returning_revenue",
        "campaign_payback",
        "daily_gross_profit",
        "daily_unit_revenue",
        "campaign_retention",
    ],
)
def test_report_plans_stay_in_the_jvm_and_avoid_nested_loops(spark, name):
    d = Datasets(TableSet(spark, ROOT))
    t = d.tables
    build = {
        "product_revenue_share": lambda: reports.product_revenue_share(d.items),
        "growth_metrics": lambda: reports.growth_metrics(t.user_actions, t.courier_actions),
        "new_vs_returning_revenue": lambda: reports.new_vs_returning_revenue(d.order_values, d.first_day_orders),
        "campaign_payback": lambda: reports.campaign_payback(t.campaign_members, d.member_orders, d.order_values),
        "daily_gross_profit": lambda: reports.daily_gross_profit(
            d.valid_orders, d.catalog, t.courier_actions, t.user_actions
        ),
        "daily_unit_revenue": lambda: reports.daily_unit_revenue(d.order_values, t.user_actions),
        "campaign_retention": lambda: reports.campaign_retention(t.campaign_members, t.user_actions),
    }[name]
    df = build()
    plan = _plan(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert banned not in plan
    if name not in ("growth_metrics", "campaign_retention"):
        # The cancellation lookup reads only matching rows of the action log.
        assert "EqualTo(action,cancel_order)" in df._jdf.queryExecution().toString()
