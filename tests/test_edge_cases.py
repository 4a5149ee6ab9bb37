"""Edge cases of the business rules, each on a few rows made up here."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from cartwheel.plans import jobs, operations
from cartwheel.sources.schemas import SCHEMAS
from tests.conftest import sf_dir
from tests.helpers import rows

T0 = dt.datetime(2022, 8, 10, 10, 0)


def at(days=0, minutes=0):
    return T0 + dt.timedelta(days=days, minutes=minutes)


def write(spark, **tables):
    """Write the given tables (missing ones empty) under a new root."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(
            f"{root}/{name}.parquet"
        )
    return root


def simple_orders(baskets, user=1, cancelled=()):
    """One order per basket on consecutive minutes, created by ``user``."""
    orders, actions = [], []
    for i, b in enumerate(baskets):
        oid = 100 + i
        orders.append((oid, at(minutes=i), b))
        actions.append((user, oid, "create_order", at(minutes=i)))
        if oid in cancelled:
            actions.append((user, oid, "cancel_order", at(minutes=i + 5)))
    return orders, actions


def test_share_threshold_is_on_the_rounded_share(spark):
    # 0.495% rounds to 0.50 and keeps its name; 0.494% rounds to 0.49 and merges.
    products = [(1, "big", D("99011.00")), (2, "edge", D("495.00")), (3, "small", D("494.00"))]
    orders, actions = simple_orders([[1], [2], [3]])
    root = write(spark, products=products, shop_orders=orders, user_actions=actions)
    got = rows(jobs.product_revenue_share(spark, root))
    assert got == [
        ("big", D("99011.00"), D("99.01")),
        ("edge", D("495.00"), D("0.50")),
        ("OTHER", D("494.00"), D("0.49")),
    ]


def test_real_name_equal_to_label_joins_the_tail_and_unicode_is_kept(spark):
    products = [(1, "хлеб", D("1000.00")), (2, "OTHER", D("600.00")), (3, "tiny", D("1.00"))]
    orders, actions = simple_orders([[1], [2], [3]])
    root = write(spark, products=products, shop_orders=orders, user_actions=actions)
    got = rows(jobs.product_revenue_share(spark, root, min_share=40.0))
    assert got == [("хлеб", D("1000.00"), D("62.46")), ("OTHER", D("601.00"), D("37.54"))]


def test_null_and_empty_baskets_add_nothing_but_count_as_orders(spark):
    products = [(1, "tea", D("10.00"))]
    orders, actions = simple_orders([[1, 1], None, []])
    root = write(spark, products=products, shop_orders=orders, user_actions=actions)
    assert rows(jobs.daily_revenue(spark, root)) == [(T0.date(), D("20.00"), 2, 1)]
    assert rows(jobs.daily_order_count(spark, root)) == [(T0.date(), 3)]


def test_cancelled_first_order_makes_next_day_order_returning(spark):
    products = [(1, "tea", D("10.00"))]
    orders = [(1, at(), [1]), (2, at(days=1), [1])]
    actions = [
        (7, 1, "create_order", at()),
        (7, 1, "cancel_order", at(minutes=3)),
        (7, 2, "create_order", at(days=1)),
    ]
    root = write(spark, products=products, shop_orders=orders, user_actions=actions)
    assert rows(jobs.new_vs_returning_revenue(spark, root)) == [
        ((T0 + dt.timedelta(days=1)).date(), D("10.00"), None, None, None)
    ]


def test_five_delivery_rows_of_four_orders_earn_no_bonus(spark):
    orders, actions = simple_orders([[1]] * 4)
    deliveries = [(9, 100 + i, "deliver_order", at(minutes=30 + i)) for i in range(4)]
    deliveries.append((9, 100, "deliver_order", at(minutes=40)))
    root = write(spark, shop_orders=orders, user_actions=actions, courier_actions=deliveries)
    assert rows(jobs.courier_daily_earnings(spark, root)) == [
        (9, T0.date(), 4, D("600.00"), D("0.00"), D("600.00"))
    ]


def test_member_of_two_campaigns_and_cancelling_members(spark):
    products = [(1, "tea", D("10.00"))]
    orders = [(1, at(), [1]), (2, at(), [1])]
    actions = [
        (1, 1, "create_order", at()),
        (2, 2, "create_order", at()),
        (2, 2, "cancel_order", at(minutes=1)),
    ]
    members = [("A", 1), ("B", 1), ("C", 2), ("C", 2)]
    root = write(
        spark, products=products, shop_orders=orders, user_actions=actions, campaign_members=members
    )
    payback = rows(jobs.campaign_payback(spark, root))
    assert payback == [
        ("A", "Day 0", D("10.00"), D("250000.00")),
        ("B", "Day 0", D("10.00"), D("250000.00")),
    ]
    retention = rows(jobs.campaign_retention(spark, root))
    assert retention == [
        ("A", T0.date(), 0, D("1.00")),
        ("B", T0.date(), 0, D("1.00")),
        ("C", T0.date(), 0, D("1.00")),
    ]


def test_zero_priced_day_has_null_shares_and_margin(spark):
    products = [(1, "free", D("0.00"))]
    orders, actions = simple_orders([[1]])
    deliveries = [(9, 100, "deliver_order", at(minutes=30))]
    root = write(
        spark, products=products, shop_orders=orders, user_actions=actions, courier_actions=deliveries
    )
    assert rows(jobs.new_vs_returning_revenue(spark, root)) == [
        (T0.date(), D("0.00"), D("0.00"), None, None)
    ]
    (row,) = rows(jobs.daily_gross_profit(spark, root))
    assert row[1] == D("0.00") and row[-2] is None and row[-1] is None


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
def test_empty_inputs_give_no_rows_and_full_schema(spark, name):
    root = write(spark)
    df = getattr(jobs, name)(spark, root)
    assert df.collect() == []
    assert len(df.columns) >= 3


def test_null_baskets_are_empty_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        sizes = operations.basket_size_distribution(spark, sf_dir("sf0.01")).select("basket_size").collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert min(r.basket_size for r in sizes) == 0


def test_medians_do_not_depend_on_reused_exchanges(spark):
    root = sf_dir("sf0.01")
    usual = operations.delivery_time_daily(spark, root).collect()
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert operations.delivery_time_daily(spark, root).collect() == usual
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_product_revenue_is_sorted_by_revenue(spark):
    got = [r.revenue for r in jobs.product_revenue(spark, sf_dir("sf0.01")).collect()]
    assert len(set(got)) > 100 and got == sorted(got, reverse=True)
