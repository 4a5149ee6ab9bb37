"""Approximate queries against exact counts, and itemset mining against a
brute-force count over small baskets built here."""

import itertools
import math
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import approx, baskets
from cartwheel.sources.schemas import SCHEMAS
from tests.conftest import sf_dir
from tests.helpers import duck_rows

ROOT = sf_dir("sf0.01")


def test_daily_active_users_within_five_percent(spark):
    got = {r.date: r.active_users for r in approx.approx_daily_active_users(spark, ROOT).collect()}
    exact = dict(
        duck_rows(ROOT, "SELECT CAST(time AS DATE), count(DISTINCT user_id) FROM user_actions GROUP BY 1")
    )
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_product_buyers_within_bound(spark):
    got = {r.product_name: r.buyers for r in approx.approx_product_buyers(spark, ROOT).collect()}
    exact = {r.product_name: r.buyers for r in _exact_buyers(spark)}
    assert got.keys() == exact.keys()
    for name, n in exact.items():
        assert abs(got[name] - n) <= (2 if n < 40 else 0.05 * n), name


def _exact_buyers(spark):
    from cartwheel.plans import customers

    return customers.product_repeat_buyers(spark, ROOT).select("product_name", "buyers").collect()


def test_order_value_quantiles_rank_error(spark):
    from cartwheel.plans import jobs

    values = {}
    for r in jobs.order_value(spark, ROOT).collect():
        values.setdefault(r.date, []).append(float(r.revenue))
    for r in approx.approx_order_value_quantiles(spark, ROOT).collect():
        vs = sorted(values[r.date])
        n = len(vs)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            at_most = sum(1 for x in vs if x <= v)
            below = sum(1 for x in vs if x < v)
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n


def open_sql(name, wrapper):
    from cartwheel.plans import oracles

    return wrapper.format(oracles.sql(name))


# Baskets made up for the test: names a..e with known co-occurrence.
BASKETS = [
    ["a", "b", "c"],
    ["a", "b"],
    ["a", "c"],
    ["b", "c", "d"],
    ["a", "b", "c", "d"],
    ["e"],
    ["a"],
    ["b", "d"],
]


@pytest.fixture(scope="module")
def basket_root(spark):
    import datetime as dt
    from decimal import Decimal

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = sorted({n for b in BASKETS for n in b})
    products = [(i + 1, n, Decimal("1.00")) for i, n in enumerate(names)]
    # one extra id sharing a name, so ids collapse into names
    products.append((100, "a", Decimal("2.00")))
    ids = {n: i + 1 for i, n in enumerate(names)}
    orders, actions = [], []
    for k, b in enumerate(BASKETS):
        ids_in = [ids[n] for n in b] + ([100] if "a" in b else [])
        orders.append((k, dt.datetime(2022, 8, 1, 10, k), ids_in))
        actions.append((1, k, "create_order", dt.datetime(2022, 8, 1, 10, k)))
    orders.append((99, dt.datetime(2022, 8, 1, 12), [1, 2]))
    actions.append((1, 99, "cancel_order", dt.datetime(2022, 8, 2)))
    data = {"products": products, "shop_orders": orders, "user_actions": actions}
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def brute_force(min_count):
    counts = Counter()
    for b in BASKETS:
        s = sorted(set(b))
        for k in range(1, len(s) + 1):
            for combo in itertools.combinations(s, k):
                counts[combo] += 1
    return {c: n for c, n in counts.items() if n >= min_count}


@pytest.mark.parametrize("min_support", [0.25, 0.375, 0.5])
def test_frequent_itemsets_match_brute_force(spark, basket_root, min_support):
    got = {
        tuple(r["items"]): r["orders"]
        for r in baskets.frequent_itemsets(spark, basket_root, min_support).collect()
    }
    assert got == brute_force(math.ceil(min_support * len(BASKETS)))


def test_pair_support_matches_brute_force(spark, basket_root):
    got = {
        (r.name_a, r.name_b): (r.orders, r.confidence_ab)
        for r in baskets.product_pair_support(spark, basket_root, min_orders=3).collect()
    }
    exact = {k: n for k, n in brute_force(3).items() if len(k) == 2}
    singles = brute_force(1)
    assert got == {k: (n, n / singles[(k[0],)]) for k, n in exact.items()}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_audience_of_every_span_within_five_percent(spark, data):
    exact = duck_rows(
        sf_dir(data),
        """WITH a AS (SELECT DISTINCT user_id, CAST(time AS DATE) d FROM user_actions WHERE time IS NOT NULL), d AS (SELECT DISTINCT d FROM a)
           SELECT f.d, t.d, count(DISTINCT user_id) FROM d f JOIN d t ON f.d <= t.d JOIN a ON a.d BETWEEN f.d AND t.d GROUP BY 1, 2""",
    )
    got = {(r.date_from, r.date_to): r.active_users for r in approx.audience_date_ranges(spark, sf_dir(data)).collect()}
    assert got.keys() == {(a, b) for a, b, _ in exact}
    assert all(abs(got[a, b] - n) <= 0.05 * n for a, b, n in exact)
