import os
from collections import Counter

import duckdb

TABLES = [
    "products",
    "reduced_vat_names",
    "shop_orders",
    "user_actions",
    "courier_actions",
    "campaign_members",
    "product_prices",
    "courier_shifts",
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        if not os.path.exists(f"{root}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want):
    g, w = Counter(got), Counter(want)
    assert g == w, f"only in result: {list((g - w).items())[:5]}; only expected: {list((w - g).items())[:5]}"
