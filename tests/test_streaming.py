"""Streaming jobs over inputs that arrive in several files across restarts
equal the batch jobs over the whole input."""

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cartwheel.plans import jobs, operations
from cartwheel.streaming import jobs as streaming
from tests.conftest import sf_dir

STREAMED = ["shop_orders", "user_actions", "courier_actions"]
STATIC = ["products", "reduced_vat_names", "campaign_members"]
CHUNKS = 3


def _split(src: str, dst: str, upto: int) -> None:
    """Write chunks [0, upto) of each streamed table as separate files, in
    arrival (row) order, with increasing modification times; the last file
    is a restored one with a timestamp from a month before."""
    for t in STREAMED:
        table = pq.read_table(f"{src}/{t}.parquet")
        os.makedirs(f"{dst}/{t}.parquet", exist_ok=True)
        step = -(-table.num_rows // CHUNKS)
        for k in range(upto):
            path = f"{dst}/{t}.parquet/part-{k:03d}.parquet"
            if not os.path.exists(path):
                pq.write_table(table.slice(k * step, step), path)
                changed = 1_700_000_000 + k - (30 * 86_400 if k == CHUNKS - 1 else 0)
                os.utime(path, (changed, changed))
    for t in STATIC:
        if not os.path.exists(f"{dst}/{t}.parquet"):
            pq.write_table(pq.read_table(f"{src}/{t}.parquet"), f"{dst}/{t}.parquet")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def new_users_batch(spark, root):
    return jobs.daily_new_entities(spark, root).where("entity = 'user'").select(
        "date", "new_entities"
    )


PAIRS = [
    (streaming.stream_daily_revenue, jobs.daily_revenue),
    (streaming.stream_cancellation_rate, operations.cancellation_rate_daily),
    (streaming.stream_courier_daily_earnings, jobs.courier_daily_earnings),
    (streaming.stream_daily_audience, jobs.daily_audience),
    (streaming.stream_daily_new_users, new_users_batch),
    (streaming.order_lifecycle_stream, operations.order_lifecycle),
    (streaming.daily_gross_profit_incremental, jobs.daily_gross_profit),
]


@pytest.mark.parametrize("stream_job,batch_job", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_stream_with_restart_equals_batch(spark, stream_job, batch_job):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = sf_dir("sf0.001")
    _split(src, root, 1)
    first = rows(stream_job(spark, root))
    assert first == rows(batch_job(spark, root))
    # More files arrive; the next run resumes after the processed ones.
    _split(src, root, CHUNKS)
    final = rows(stream_job(spark, root))
    assert final == rows(batch_job(spark, root))
    assert final == rows(batch_job(spark, src))
    # Nothing new: a rerun leaves the table as it is.
    assert rows(stream_job(spark, root)) == final


def test_repeat_and_late_cancel_in_later_file(spark):
    """Rows made up for the test: a copy of order 1 and the cancellation of
    order 2 arrive in a second file, after both orders were counted."""
    import datetime as dt
    from decimal import Decimal

    import pyarrow as pa

    from cartwheel.sources.schemas import SCHEMAS

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = dt.datetime(2022, 8, 5, 10, 0)
    spark.createDataFrame([(1, "tea", Decimal("10.00"))], SCHEMAS["products"]).write.parquet(
        f"{root}/products.parquet"
    )
    files = {
        "shop_orders": [[(1, t, [1]), (2, t, [1, 1])], [(1, t, [1])]],
        "user_actions": [
            [(7, 1, "create_order", t), (8, 2, "create_order", t)],
            [(8, 2, "cancel_order", t + dt.timedelta(days=2))],
        ],
        "courier_actions": [[(5, 1, "deliver_order", t)], [(5, 2, "deliver_order", t)]],
    }
    for name, chunks in files.items():
        os.makedirs(f"{root}/{name}.parquet")
        arrow = pa.schema(
            [
                (f.name, {"bigint": pa.int64(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us"),
                          "array<bigint>": pa.list_(pa.int64())}[f.dataType.simpleString()])
                for f in SCHEMAS[name].fields
            ]
        )
        for k, chunk in enumerate(chunks):
            path = f"{root}/{name}.parquet/part-{k:03d}.parquet"
            records = [dict(zip(arrow.names, r)) for r in chunk]
            pq.write_table(pa.Table.from_pylist(records, schema=arrow), path)
            os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
    for name in ("reduced_vat_names", "campaign_members"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    assert rows(streaming.stream_daily_revenue(spark, root)) == Counter(
        {(t.date(), Decimal("10.00"), 1, 1): 1}
    )
    assert rows(streaming.stream_courier_daily_earnings(spark, root)) == rows(
        jobs.courier_daily_earnings(spark, root)
    )
    assert rows(streaming.order_lifecycle_stream(spark, root)) == rows(
        operations.order_lifecycle(spark, root)
    )


def test_default_settings_take_many_files_at_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split(sf_dir("sf0.001"), root, CHUNKS)
    small = spark.conf.get("spark.cartwheel.stream.batch.bytes")
    spark.conf.unset("spark.cartwheel.stream.batch.bytes")
    try:
        assert rows(streaming.stream_cancellation_rate(spark, root)) == rows(operations.cancellation_rate_daily(spark, root))
    finally:
        spark.conf.set("spark.cartwheel.stream.batch.bytes", small)


def test_first_dates_are_kept_for_many_users_at_a_time():
    import numpy as np
    import pandas as pd

    from cartwheel.streaming.first_seen import _moves

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def moves(users, days):
        frames = [pd.DataFrame({"user_id": np.array(users), "day": np.array(days)})]
        return sorted(x for f in _moves((0,), iter(frames), state) for x in f.itertuples(index=False, name=None) if x[1])

    state = State()
    assert moves([7, 8, 7, 9], [5, 5, 4, 6]) == [(4, 1), (5, 1), (6, 1)]
    assert moves([7, 8, 10], [9, 3, 9]) == [(3, 1), (5, -1), (9, 1)]
    assert moves([8, 9], [3, 8]) == []
