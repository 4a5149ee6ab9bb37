"""Cancellation habits, recommendations and purchase sequences against plain computations."""

import collections
import datetime as dt
import itertools
import random
import tempfile
from decimal import Decimal
from math import comb

import pytest

from cartwheel.operators.joins import repartition_by_rows
from cartwheel.plans import baskets, uncertainty
from cartwheel.sources.schemas import SCHEMAS

START = dt.datetime(2022, 8, 1)


def write(spark, **tables):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_sequences_equal_a_search_through_all(spark):
    rnd = random.Random(4)
    names = ["tea", "Tea", "milk", "eggs"]
    products = [(i, n, Decimal("1.00")) for i, n in enumerate([*names, "tea"])]
    orders, actions, steps = [], [], collections.defaultdict(lambda: collections.defaultdict(set))
    for k in range(90):
        user, when, basket = k % 12, START + dt.timedelta(days=rnd.randint(0, 9)), [rnd.randint(0, 5) for _ in range(rnd.randint(0, 3))]
        orders += [(k, when, basket)] * rnd.choice([1, 1, 2])
        actions.append((user, k, "create_order", when))
        if k % 9 == 0:
            actions.append((user, k, "cancel_order", when))
        else:
            steps[user][when] |= {products[p][1] for p in basket if p < 5}
    steps = {u: [s for _, s in sorted(d.items()) if s] for u, d in steps.items() if any(d.values())}

    def follows(baskets_, sequence):
        rest = iter(baskets_)
        return all(any(name in basket for basket in rest) for name in sequence)

    want = {(): len(steps)}
    for length in itertools.count(1):
        found = {s: sum(follows(b, s) for b in steps.values()) for s in itertools.product(names, repeat=length) if s[:-1] in want}
        found = {s: c for s, c in found.items() if c >= 0.3 * len(steps)}
        if not found:
            break
        want |= found
    root = write(spark, products=products, shop_orders=orders, user_actions=actions)
    got = baskets.purchase_sequences(spark, root, min_support=0.3).collect()
    assert {tuple(r.names): r.buyers for r in got} == {s: c for s, c in want.items() if s}
    for r in got:
        assert r.length == len(r.names) and r.support == pytest.approx(r.buyers / len(steps))
        assert r.confidence == (None if r.length == 1 else pytest.approx(r.buyers / want[tuple(r.names[:-1])]))


def test_sequences_are_found_in_parts_of_few_rows(spark, monkeypatch):
    """Purchases are dealt by rows at every step, however few rows a part may hold."""
    dealt = []

    def few(df, *keys, counted):
        dealt.append(keys)
        return repartition_by_rows(df, *keys, rows=2, counted=counted)

    monkeypatch.setattr(baskets, "repartition_by_rows", few)
    products = [(1, "tea", Decimal("1.00")), (2, "milk", Decimal("2.00"))]
    orders = [(k, START + dt.timedelta(days=k % 2), [1 + k % 2]) for k in range(40)]
    actions = [(k // 2, k, "create_order", when) for k, when, _ in orders]
    got = baskets.purchase_sequences(spark, write(spark, products=products, shop_orders=orders, user_actions=actions)).collect()
    assert {tuple(r.names): r.buyers for r in got} == {("tea",): 20, ("milk",): 20, ("tea", "milk"): 20}
    assert dealt == [("order_id",), ("user_id", "time"), ("user_id",)]


def test_intervals_hold_the_true_mean_as_often_as_they_say(spark):
    """Groups drawn from one known distribution: about 95 of 100 intervals hold its mean."""
    rnd = random.Random(8)
    rows = [(g, u, rnd.expovariate(0.01)) for g in range(120) for u in range(1000 * g, 1000 * g + 150)]
    found = uncertainty.mean_intervals(spark.createDataFrame(rows, "g int, u bigint, x double"), "g", "u", "x", draws=500).collect()
    assert len(found) == 120 and all(r.low <= r.mean <= r.high and r.n == 150 for r in found)
    assert 0.88 <= sum(r.low <= 100 <= r.high for r in found) / 120 <= 0.99
