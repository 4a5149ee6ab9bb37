"""Rendering logged conversations as training texts.

A chat service logs a conversation again after each turn, so most logged
conversations are beginnings of longer ones. Rolling hashes of the turns find
them: a conversation goes if its hash equals a prefix hash of a longer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm import text as T
from cartwheel.llm.workspace import Workspace

START, END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """The 128-bit hash (``a``, ``b``) of the first ``n`` turns of each ``chat`` of ``length`` turns.

    A turn is hashed together with its place, and the hash of a prefix is the
    exclusive or over its turns, so each row needs only a running aggregate.
    """
    chat = Window.partitionBy("chat")
    ordered = chat.orderBy("turn", "role", "body")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("n", F.row_number().over(ordered))
    return placed.select(
        "chat",
        "n",
        F.count("*").over(chat).alias("length"),
        F.bit_xor(F.xxhash64(F.lit(1), "n", "role", "body")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64(F.lit(2), "n", "role", "body")).over(so_far).alias("b"),
    )


def maximal(prefixes: DataFrame) -> DataFrame:
    """``chat`` and ``n_copies`` of the chats that no longer chat begins with.

    Of equal chats the one with the lowest key stays; ``n_copies`` counts them.
    """
    start = ["n", "a", "b"]
    whole = prefixes.where("n = length").groupBy(start).agg(F.min("chat").alias("chat"), F.count("*").alias("n_copies"))
    inner = prefixes.where("n < length").select(start).distinct()
    return whole.join(inner, start, "left_anti").select("chat", "n_copies")


def _plain(text: Column) -> Column:
    """Text in which the markers of the format can't occur."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def render(conversations: DataFrame) -> DataFrame:
    """One training text for each maximal conversation.

    ``conversations`` has conv_id, turn, role and text; other columns are
    ignored. Returns conv_id, n_turns, n_copies (conversations with the same
    turns, of which the lowest conv_id is returned) and text.

    Rows that are equal in all four columns count once. Turns are ordered by
    number, then role and text; a null number comes first. A null role reads
    "unknown" and a null text is empty. Rows without a conv_id can't be put
    together and give a conversation of one turn each.
    """
    space = Workspace(conversations.sparkSession, "chats")
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    body = F.coalesce(F.col("text").cast("string"), F.lit(""))
    alone = F.when(F.col("conv_id").isNull(), T.row_key(F.col("turn"), role, body))
    rows = conversations.select(
        F.struct("conv_id", alone.alias("alone")).alias("chat"), "turn", role.alias("role"), body.alias("text")
    )
    turns = rows.select("chat", "turn", "role", F.unhex(F.md5("text")).alias("body")).distinct()
    prefixes = space.write(prefix_hashes(turns), "prefixes")
    kept = space.write(maximal(prefixes), "maximal")
    turn = F.struct("turn", "role", "text")
    line = lambda x: F.concat(F.lit(START), _plain(x["role"]), F.lit("\n"), _plain(x["text"]), F.lit(END))
    return (
        rows.join(kept, "chat")
        .groupBy("chat")
        .agg(F.sort_array(F.collect_set(turn)).alias("turns"), F.max("n_copies").alias("n_copies"))
        .select(
            "chat.conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            "n_copies",
            F.array_join(F.transform("turns", line), "\n").alias("text"),
        )
    )
