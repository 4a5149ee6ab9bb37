"""A hand-made 15-order fixture whose report rows were worked out by hand.

All rows are made up for the tests. They cover a repeated basket item, an
unknown product, two ids sharing a name, a cancelled yet delivered order, a
delivery after midnight across the tariff change, VAT rounding ties, an empty
basket, a day with sales but no delivery, a courier first seen on a day
without new users, and two campaign cohorts.
"""

import datetime as dt
from decimal import Decimal

from cartwheel.sources.schemas import SCHEMAS

PRODUCTS = [
    (1, "bread", Decimal("110.00")),
    (2, "tea", Decimal("120.03")),
    (3, "caviar", Decimal("6000.00")),
    (4, "gum", Decimal("3.20")),
    (5, "matches", Decimal("1.90")),
    (6, "tea", Decimal("60.00")),
    (7, "unsold", Decimal("10.00")),
]
REDUCED = [("bread",)]


def t(month, day, hh, mm):
    return dt.datetime(2022, month, day, hh, mm)


# order_id, created, user_id, basket, cancelled, courier_id, delivered
ORDERS = [
    (101, t(8, 31, 9, 0), 1, [1, 1, 2], None, 10, t(8, 31, 9, 30)),
    (102, t(8, 31, 10, 0), 2, [3], None, 10, t(8, 31, 10, 30)),
    (103, t(8, 31, 11, 0), 1, [4], None, 10, t(8, 31, 11, 30)),
    (104, t(8, 31, 12, 0), 2, [5], None, 10, t(8, 31, 12, 30)),
    (105, t(8, 31, 13, 0), 1, [6, 99], None, 10, t(8, 31, 13, 30)),
    (106, t(8, 31, 23, 50), 3, [3], t(9, 1, 0, 10), 11, t(9, 1, 0, 30)),
    (107, t(8, 31, 23, 40), 2, [1], None, 10, t(9, 1, 0, 20)),
    (108, t(9, 1, 9, 0), 1, [2, 2], None, 10, t(9, 1, 9, 30)),
    (109, t(9, 1, 10, 0), 4, [3], None, 10, t(9, 1, 10, 30)),
    (110, t(9, 1, 11, 0), 4, [1], None, 10, t(9, 1, 11, 30)),
    (111, t(9, 1, 12, 0), 5, [], None, 10, t(9, 1, 12, 30)),
    (112, t(9, 7, 9, 0), 1, [1], None, 12, t(9, 7, 9, 30)),
    (113, t(9, 8, 9, 0), 4, [6], None, 10, None),
    (114, t(9, 10, 9, 0), 2, [2], None, 10, t(9, 10, 9, 30)),
    (115, t(9, 10, 10, 0), 6, [1], None, 10, t(9, 10, 10, 30)),
]

MEMBERS = [("A", 1), ("A", 2), ("A", 3), ("B", 4), ("B", 5), ("B", 6)]


def write(spark, root):
    shop, users, couriers = [], [], []
    for oid, created, uid, basket, cancelled, cid, delivered in ORDERS:
        shop.append((oid, created, basket))
        users.append((uid, oid, "create_order", created))
        accepted = t(9, 1, 0, 5) if oid == 106 else created
        couriers.append((cid, oid, "accept_order", accepted))
        if cancelled:
            users.append((uid, oid, "cancel_order", cancelled))
        if delivered:
            couriers.append((cid, oid, "deliver_order", delivered))
    data = {
        "products": PRODUCTS,
        "reduced_vat_names": REDUCED,
        "shop_orders": shop,
        "user_actions": users,
        "courier_actions": couriers,
        "campaign_members": MEMBERS,
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")


D = Decimal
date = dt.date

EXPECTED = {
    "product_revenue_share": [
        ("caviar", D("12000.00"), D("90.46")),
        ("bread", D("660.00"), D("4.98")),
        ("tea", D("600.12"), D("4.52")),
        ("OTHER", D("5.10"), D("0.03")),
    ],
    "growth_metrics": [
        (date(2022, 8, 31), 3, 1, 3, 1, None, None, None, None),
        (date(2022, 9, 1), 2, 1, 5, 2, D("-33.33"), D("0.00"), D("66.67"), D("100.00")),
        (date(2022, 9, 10), 1, None, 6, 2, D("-50.00"), None, D("20.00"), D("0.00")),
    ],
    "new_vs_returning_revenue": [
        (date(2022, 8, 31), D("6515.13"), D("6515.13"), D("100.00"), D("0.00")),
        (date(2022, 9, 1), D("6350.06"), D("6110.00"), D("96.22"), D("3.78")),
        (date(2022, 9, 7), D("110.00"), None, None, None),
        (date(2022, 9, 8), D("60.00"), None, None, None),
        (date(2022, 9, 10), D("230.03"), D("110.00"), D("47.82"), D("52.18")),
    ],
    "campaign_payback": [
        ("A", "Day 0", D("3257.57"), D("125000.00")),
        ("A", "Day 1", D("3377.60"), D("125000.00")),
        ("A", "Day 7", D("3432.60"), D("125000.00")),
        ("A", "Day 10", D("3492.61"), D("125000.00")),
        ("B", "Day 0", D("2036.67"), D("83333.33")),
        ("B", "Day 7", D("2056.67"), D("83333.33")),
        ("B", "Day 9", D("2093.33"), D("83333.33")),
    ],
    "daily_gross_profit": [
        (date(2022, 8, 31), D("6515.13"), D("121990.00"), D("1060.86"), D("-116535.73"), D("6515.13"),
         D("121990.00"), D("1060.86"), D("-116535.73"), D("-1788.69"), D("-1788.69")),
        (date(2022, 9, 1), D("6350.06"), D("151710.00"), D("1050.02"), D("-146409.96"), D("12865.19"),
         D("273700.00"), D("2110.88"), D("-262945.69"), D("-2305.65"), D("-2043.85")),
        (date(2022, 9, 7), D("110.00"), D("150265.00"), D("10.00"), D("-150165.00"), D("12975.19"),
         D("423965.00"), D("2120.88"), D("-413110.69"), D("-136513.64"), D("-3183.85")),
        (date(2022, 9, 10), D("230.03"), D("150530.00"), D("30.01"), D("-150329.98"), D("13205.22"),
         D("574495.00"), D("2150.89"), D("-563440.67"), D("-65352.34"), D("-4266.80")),
    ],
    "daily_unit_revenue": [
        (date(2022, 8, 31), D("2171.71"), D("3257.57"), D("1085.86")),
        (date(2022, 9, 1), D("1587.52"), D("2116.69"), D("1587.52")),
        (date(2022, 9, 7), D("110.00"), D("110.00"), D("110.00")),
        (date(2022, 9, 8), D("60.00"), D("60.00"), D("60.00")),
        (date(2022, 9, 10), D("115.02"), D("115.02"), D("115.02")),
    ],
    "campaign_retention": [
        ("A", date(2022, 8, 31), 0, D("1.00")),
        ("A", date(2022, 8, 31), 1, D("0.67")),
        ("A", date(2022, 8, 31), 7, D("0.33")),
        ("B", date(2022, 9, 1), 0, D("1.00")),
        ("B", date(2022, 9, 1), 7, D("0.50")),
        ("B", date(2022, 9, 10), 0, D("1.00")),
    ],
}
