"""New users per day, with each user's first date kept as streaming state.

A user's first date can only be known from all their rows, however old. Spark's
state store keeps it, for a group of users at a time: one call then finds the first dates
of thousands of users, and a batch never reads the history of earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cartwheel.sources.sinks import TableStore
from cartwheel.streaming.sources import state_root, stream_table
from cartwheel.streaming.upserts import PartitionedTable

SCHEMA = "date date, new_users bigint"


#: Groups of users with a common state. It takes 12 bytes per user.
GROUPS = 1024


def _moves(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One more new user on each earlier first date, one less on the date that it replaces."""
    known, dates = state.get if state.exists else (b"", b"")
    users, days = [np.frombuffer(known, np.int64)], [np.frombuffer(dates, np.int32)]
    for f in frames:
        users.append(f["user_id"].to_numpy(np.int64))
        days.append(f["day"].to_numpy(np.int32))
    old = np.arange(sum(map(len, users))) < len(users[0])
    users, days = np.concatenate(users), np.concatenate(days)
    order = np.lexsort((days, users))
    first = order[np.flatnonzero(np.diff(users[order], prepend=~users[order[:1]]))]
    state.update((users[first].tobytes(), days[first].tobytes()))
    # Known users come with one old row each, which is first unless they move.
    earlier = first[~old[first]]
    replaced = days[old & np.isin(users, users[earlier])]
    moves = pd.DataFrame({"day": np.concatenate([days[earlier], replaced]), "new_users": np.repeat([1, -1], [len(earlier), len(replaced)])})
    yield moves.groupby("day", as_index=False).sum()


def daily_new_users(spark: SparkSession, root: str) -> DataFrame:
    """Process the files of the action log not seen before; return new users per first date."""
    base = state_root(spark, "stream_new_users_by_group", root)
    table = PartitionedTable(TableStore(spark, base), "target", "date_format(date, 'yyyy-MM')")

    def apply(moves: DataFrame, batch: int) -> None:
        if table.applied(batch):
            return
        moved = moves.groupBy(F.date_from_unix_date("day").alias("date")).agg(F.sum("new_users").alias("new_users")).persist()
        keys = moved.select("date")
        old = table.rows_near(keys, SCHEMA, batch).join(keys, "date", "left_semi")
        fresh = old.unionByName(moved).groupBy("date").agg(F.sum("new_users").alias("new_users"))
        table.replace(keys, fresh.where("new_users != 0"), batch)
        moved.unpersist()

    # Rows without a user count as one more user, in a group of its own.
    group = F.when(F.col("user_id").isNotNull(), F.pmod(F.xxhash64("user_id"), F.lit(GROUPS))).alias("group")
    day = F.unix_date(F.col("time").cast("date")).alias("day")
    users = stream_table(spark, root, "user_actions").select(group, F.coalesce("user_id", F.lit(0)).alias("user_id"), day)
    query = (
        users.where("day is not null")
        .groupBy("group")
        .applyInPandasWithState(_moves, "day int, new_users bigint", "users binary, days binary", "append", GroupStateTimeout.NoTimeout)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.rows(SCHEMA).orderBy("date")
