"""Exact rounding helpers against Python's decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.numeric import pct, ratio
from cartwheel.functions.tariffs import included_tax


def py_round(x: Decimal, places=2) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


money = st.decimals(min_value=-10**9, max_value=10**9, places=2, allow_nan=False, allow_infinity=False)
counts = st.integers(min_value=-10**7, max_value=10**7)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=1, max_size=40))
def test_pct_matches_decimal(spark, pairs):
    schema = T.StructType([T.StructField("n", T.DecimalType(12, 2)), T.StructField("d", T.DecimalType(12, 2))])
    pairs = [(n, d) for n, d in pairs if abs(n) < 10**10 and abs(d) < 10**10]
    df = spark.createDataFrame(pairs, schema)
    got = [r[0] for r in df.select(pct("n", "d")).collect()]
    want = [None if d == 0 else py_round(Decimal(100) * n / d) for n, d in pairs]
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(money, counts), min_size=1, max_size=40))
def test_ratio_of_money_and_count(spark, pairs):
    pairs = [(n, d) for n, d in pairs if abs(n) < 10**10]
    schema = T.StructType([T.StructField("n", T.DecimalType(12, 2)), T.StructField("d", T.LongType())])
    df = spark.createDataFrame(pairs, schema)
    got = [r[0] for r in df.select(ratio("n", "d")).collect()]
    want = [None if d == 0 else py_round(n / Decimal(d)) for n, d in pairs]
    assert got == want


def test_rounding_ties_go_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (3, 8), (1, 3), (2, 3), (0, 5), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(ratio("n", "d")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.38"), Decimal("0.33"), Decimal("0.67"), Decimal("0.00"), None]


def test_included_tax_every_price_up_to_1000(spark):
    df = spark.range(0, 100001).select((F.col("id") / 100).cast("decimal(12,2)").alias("price"))
    for rate in (Decimal("0.20"), Decimal("0.10")):
        got = df.select("price", included_tax(F.col("price"), F.lit(rate).cast("decimal(3,2)")).alias("t"))
        bad = [
            (r.price, r.t)
            for r in got.collect()
            if r.t != py_round(r.price * rate / (1 + rate))
        ]
        assert bad == []
