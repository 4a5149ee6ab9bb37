"""Near-duplicate detection by MinHash signatures, banding and connected components.

Documents with equal shingle sets are put together first. The others meet in
the buckets of their signature's bands. Each set is compared with the lowest one
it meets, which joins a group of near copies in as many comparisons as it has
members. Only buckets that still hold sets of different groups are then compared
further, and there only across groups. A pair is dropped early if its signatures
disagree too much; a link always rests on the full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import text as T
from cartwheel.llm.components import components
from cartwheel.llm.near_duplicates import shingles
from cartwheel.llm.wordhash import Words, slices
from cartwheel.llm.workspace import Workspace

BANDS, ROWS = 32, 7
HASHES = BANDS * ROWS
#: Sets of one side in a comparison task.
BLOCK = 512

_random = np.random.default_rng(20250117)
_A = _random.integers(0, 2**64, HASHES, dtype=np.uint64) | np.uint64(1)
_B = _random.integers(0, 2**64, HASHES, dtype=np.uint64)
_BAND = _random.integers(0, 2**64, ROWS + BANDS, dtype=np.uint64) | np.uint64(1)


def signature(found: np.ndarray) -> np.ndarray:
    """The minima of :data:`HASHES` universal hash functions over a shingle set, of 32 bits each."""
    low = found >> np.uint64(32)
    out = np.full(HASHES, 2**64 - 1, np.uint64)
    for at in range(0, len(low), 256):
        np.minimum(out, (_A[:, None] * low[None, at : at + 256] + _B[:, None]).min(axis=1), out=out)
    return (out >> np.uint64(32)).astype(np.uint32)


def bands(minima: np.ndarray) -> np.ndarray:
    """A key for each band of a signature."""
    keys = (minima.reshape(BANDS, ROWS) * _BAND[:ROWS]).sum(axis=1, dtype=np.uint64)
    return ((keys ^ (keys >> np.uint64(31))) * _BAND[ROWS:]).view(np.int64)


def least_agreement(percent: int, risk: float = 1e-9) -> int:
    """The fewest equal minima with which a pair stays; one at the threshold has fewer with a chance below ``risk``."""
    s, total = percent / 100, 0.0
    for m in range(HASHES + 1):
        total += math.comb(HASHES, m) * s**m * (1 - s) ** (HASHES - m)
        if total >= risk:
            return m
    return HASHES


def _prints(size: int):
    """Per text: the size of its shingle set, a hash of the set (null if empty) and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(words, size) for words in Words(batch.column("text"))]
            columns = [
                batch.column("id"),
                batch.column("key"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([bands(signature(s)) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "key", "n_shingles", "node", "bands"])

    return run


def _compare(size: int, percent: int):
    """Links between the left and right sets of each team, as many as it takes to join what belongs together."""
    least = least_agreement(percent)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["team", "left", "node"], ignore_index=True)
        once = rows.drop_duplicates("node")
        sets = dict(zip(once["node"], (shingles(w, size) for w in Words(pa.array(once["text"], pa.large_string()))), strict=True))
        marks = {node: signature(s) for node, s in sets.items()}
        links = []
        for _, team in rows.groupby("team", sort=False):
            right = team[~team["left"]]
            if not len(right) or len(right) == len(team):
                continue
            groups = Groups()
            others = list(zip(right["node"], right["root"], strict=True))
            minima = np.stack([marks[node] for node, _ in others])
            for node, root in zip(*(team.loc[team["left"], c] for c in ("node", "root")), strict=True):
                near = (minima == marks[node]).sum(axis=1)
                for k in np.flatnonzero(near >= least):
                    other, its_root = others[k]
                    if other != node and groups.find(root) != groups.find(its_root) and _similar(sets[node], sets[other], percent):
                        groups.join(root, its_root)
                        links.append((node, other))
        return pd.DataFrame(links, columns=["node", "other"])

    return run


class Groups:
    """Disjoint groups of labels."""

    def __init__(self):
        self.parent: dict[bytes, bytes] = {}

    def find(self, x: bytes) -> bytes:
        while (up := self.parent.get(x, x)) != x:
            self.parent[x] = x = self.parent.get(up, up)
        return x

    def join(self, x: bytes, y: bytes) -> None:
        self.parent[self.find(x)] = self.find(y)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _links(teams: DataFrame, texts: DataFrame, compare) -> DataFrame:
    """Compare the teams (part, team, left, node, root), each in one task; a part holds one large team or many small ones."""
    return (
        teams.join(texts, "node")
        .select("part", "team", "left", "node", "root", "text")
        .groupBy("part")
        .applyInPandas(compare, "node binary, other binary")
    )


def _part(team, blocks, parts: int):
    """Teams that fit in one block share one of ``parts`` tasks; others have one for each pair of blocks."""
    shared = F.struct(F.lit("").alias("team"), F.pmod(F.xxhash64(team), F.lit(parts)).alias("a"), F.lit(0).cast("bigint").alias("b"))
    return lambda a, b: F.when(blocks <= 1, shared).otherwise(F.struct(team.alias("team"), a.cast("bigint").alias("a"), b.cast("bigint").alias("b")))


def _with_lowest(members: DataFrame) -> DataFrame:
    """Teams that compare each set with the lowest one in any of its buckets."""
    low = members.groupBy("node").agg(F.min("hub").alias("hub")).where("hub < node")
    sizes = low.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    parts = max(1, low.count() // BLOCK)
    team, none = F.hex("hub"), F.lit(0)
    block = F.pmod(F.xxhash64("node"), "blocks")
    part = _part(team, F.col("blocks"), parts)
    right = low.join(sizes, "hub").select(part(block, none).alias("part"), team.alias("team"), F.lit(False).alias("left"), "node")
    left = sizes.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    left = left.select(part(F.col("block"), none).alias("part"), team.alias("team"), F.lit(True).alias("left"), F.col("hub").alias("node"))
    return right.union(left).withColumn("root", F.col("node"))


def _across_groups(members: DataFrame, roots: DataFrame, space: Workspace) -> DataFrame:
    """Teams for the buckets with sets of several groups: those outside the lowest set's group against all."""
    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = F.min(F.struct("node", "root")).alias("first")
    mixed = placed.groupBy("band").agg(
        F.count("*").alias("n"), first, F.min("root").alias("a"), F.max("root").alias("b"), F.bit_xor(F.xxhash64("node")).alias("all")
    )
    # Buckets with the same sets count once.
    mixed = mixed.where("a != b").groupBy("n", "all", "first").agg(F.min("band").alias("band"))
    mixed = placed.join(mixed, "band").select("band", "node", "root", "n", (F.col("root") != F.col("first.root")).alias("apart"))
    mixed = space.write(mixed, "mixed")
    sizes = mixed.groupBy("band").agg(
        F.ceil(F.count_if("apart") / BLOCK).alias("lefts"), F.ceil(F.count("*") / BLOCK).alias("rights")
    )
    parts = max(1, mixed.count() // BLOCK)
    team = F.col("band").cast("string")
    part = _part(team, F.col("rights"), parts)
    rows = mixed.join(sizes, "band")
    start = F.lit(0).cast("bigint")
    place = lambda count: F.pmod(F.xxhash64("node"), count)
    right = rows.withColumn("other", F.explode(F.sequence(start, F.col("lefts") - 1)))
    right = right.select(part(F.col("other"), place("rights")).alias("part"), team.alias("team"), F.lit(False).alias("left"), "node", "root")
    left = rows.where("apart").withColumn("other", F.explode(F.sequence(start, F.col("rights") - 1)))
    left = left.select(part(place("lefts"), F.col("other")).alias("part"), team.alias("team"), F.lit(True).alias("left"), "node", "root")
    return right.union(left)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 85) -> DataFrame:
    """Group documents that a chain of similar texts joins.

    A text's set holds its distinct runs of ``size`` words (by white space, A-Z
    lower-cased); fewer words are one run. Two texts are linked if the sets
    share at least ``percent`` percent of their union. Returns a row for each
    row of ``docs``: ``id``, ``n_shingles`` (size of the set), ``component_id``
    (the lowest id that links lead to, its own included) and ``kept`` (whether
    that is its own id).

    Null texts and those without a word have no shingles, are linked with
    nothing and kept. Repeated rows are copies; under one id all have the same
    result. Rows without an id are linked like others; a group without any id
    has a null ``component_id``.

    A pair at the threshold meets in a bucket with a probability of 0.99999.
    """
    space = Workspace(docs.sparkSession, "minhash")
    text = docs[f"`{text_col}`"].cast("string")
    rows = docs.select(
        docs[f"`{id_col}`"].alias("id"), T.row_key(docs[f"`{id_col}`"], text).alias("key"), text.alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()
    prints = space.write(
        rows.mapInArrow(_prints(size), f"id {kind}, key binary, n_shingles bigint, node binary, bands array<bigint>"), "prints"
    )
    nodes = prints.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.min("key").alias("key"), F.any_value("bands").alias("bands")
    )
    nodes = space.write(nodes, "nodes")

    banded = nodes.select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = space.write(banded.join(hubs, "band"), "members")
    wanted = nodes.join(members.select("node").distinct(), "node").select("node", "key")
    texts = space.write(rows.select("key", "text").join(wanted, "key").dropDuplicates(["node"]).select("node", "text"), "texts")

    compare = _compare(size, percent)
    near = space.write(_links(_with_lowest(members), texts, compare), "near")
    edges = near.select(F.col("node").alias("a"), F.col("other").alias("b"))
    roots = components(edges)
    far = space.write(_links(_across_groups(members, roots, space), texts, compare), "far")
    for name in ("members", "texts", "mixed"):
        space.drop(name)
    if not far.isEmpty():
        roots = components(edges.union(far))

    grouped = nodes.select("node", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    named = grouped.join(lowest, "root").select("node", "component_id")
    linked = prints.where("node is not null").join(named, "node").select("id", "n_shingles", "component_id")
    alone = prints.where("node is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
