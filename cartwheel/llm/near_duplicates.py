"""Joining documents whose word shingles are similar.

Documents with equal shingle sets are put together first. MinHash bands then
link sets that may be similar, and the linked sets are compared in blocks:
sketches a few hashes at a time, dropping a pair as soon as its chance of
reaching the threshold is negligible, and the surviving pairs exactly. Pairs
are counted and chained inside a block's task; they are never emitted.

Bands also join loosely similar texts by chance, such as pages of one template.
Where that makes a large group, sketches alone are compared first, within each
band's buckets, and only texts that they still join are compared with each other.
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
from cartwheel.llm.wordhash import Words, slices
from cartwheel.llm.workspace import Workspace

BANDS, ROWS = 25, 5
HASHES = BANDS * ROWS
#: Hashes compared before the next chance to drop a pair.
STEP = 25
#: Documents in a block; two blocks are compared in one task.
BLOCK = 512
#: Sketches of a bucket that one task takes; a larger bucket is dealt over several.
BUCKET = 4096

_random = np.random.default_rng(20240607)
_FACTORS = _random.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, HASHES, dtype=np.uint32)
_PLACES = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    words = words.view(np.uint64)
    if len(words) == 0:
        return words[:0]
    size = min(size, len(words))
    count = len(words) - size + 1
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out += words[k : k + count] * _PLACES[k % 64]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return np.unique(out)


def sketch(found: np.ndarray) -> np.ndarray:
    """:data:`HASHES` MinHash values of a shingle set."""
    low = (found >> np.uint64(32)).astype(np.uint32)
    out = np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(low), 1024):
        values = _FACTORS[:, None] * low[None, at : at + 1024] + _OFFSETS[:, None]
        np.minimum(out, values.min(axis=1), out=out)
    return out


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """After n compared hashes, the fewest matches with which a pair stays.

    With a uniform prior on the similarity s, the chance that s reaches the
    threshold after m matches in n is that of a Beta(m + 1, n - m + 1)
    variable, which equals a binomial tail.
    """
    out = {}
    for n in range(STEP, HASHES + 1, STEP):
        terms = [math.comb(n + 1, j) * threshold**j * (1 - threshold) ** (n + 1 - j) for j in range(n + 2)]
        out[n] = next(m for m in range(n + 1) if sum(terms[: m + 1]) >= tolerance)
    return out


def similar_pairs(
    sketches: np.ndarray, sets: list[np.ndarray], others: int, threshold: float, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) with a Jaccard similarity of ``threshold`` or more.

    With ``others`` = 0 all pairs i < j are compared, else only those of the
    first ``others`` documents with the rest.
    """
    n = len(sets)
    i, j = np.triu_indices(n, 1) if not others else (x.ravel() for x in np.meshgrid(np.arange(others), np.arange(others, n), indexing="ij"))
    sizes = np.array([len(s) for s in sets], np.int64)
    near = np.minimum(sizes[i], sizes[j]) >= threshold * np.maximum(sizes[i], sizes[j]) - 1e-9
    i, j = i[near], j[near]
    matches = np.zeros(len(i), np.int32)
    for seen, least in least_matches(threshold, tolerance).items():
        part = sketches[:, seen - STEP : seen]
        for at in range(0, len(i), 65536):
            s = slice(at, at + 65536)
            matches[s] += (part[i[s]] == part[j[s]]).sum(axis=1, dtype=np.int32)
        stay = matches >= least
        i, j, matches = i[stay], j[stay], matches[stay]
    if not len(i):
        return i, j
    common = _common(sets, np.union1d(i, j), i, j)
    # Whole numbers: common / union >= threshold without rounding.
    exact = common * (1 + threshold) >= threshold * (sizes[i] + sizes[j]) - 1e-6
    return i[exact], j[exact]


def sketch_tree(sketches: np.ndarray, least: dict[int, int]) -> np.ndarray:
    """For each sketch, one that it was reached from by a pair that stays, or itself.

    Following these leads all sketches that such pairs join to the same one. A
    reached sketch is never compared again as a target, so a group of near
    copies takes about as many comparisons as it has members.
    """
    source = np.arange(len(sketches))
    rest = source.copy()
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            places = np.arange(len(rest))
            matches = np.zeros(len(rest), np.int32)
            for seen, fewest in least.items():
                part = slice(seen - STEP, seen)
                matches += (sketches[rest[places], part] == sketches[at, part]).sum(axis=1, dtype=np.int32)
                stay = matches >= fewest
                places, matches = places[stay], matches[stay]
            source[rest[places]] = at
            reached.extend(rest[places])
            rest = np.delete(rest, places)
    return source


def _common(sets: list[np.ndarray], used: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The number of shingles that the sets of each pair share, all counted exactly."""
    owner = np.repeat(np.arange(len(used)), [len(sets[k]) for k in used])
    _, column, count = np.unique(np.concatenate([sets[k] for k in used]), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(used), len(used)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, (start, start + width))
        held = np.zeros((len(used), width), np.float32)
        held[owner[lo:hi], column[lo:hi] - start] = 1
        total += held @ held.T
    return total[np.searchsorted(used, i), np.searchsorted(used, j)].astype(np.int64)


def _fingerprints(size: int):
    """Per text: a hash of its shingle set and a key for each MinHash band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            nodes, bands = [], []
            for words in Words(batch.column("text")):
                found = shingles(words, size)
                nodes.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                keys = (sketch(found).reshape(BANDS, ROWS) * _PLACES[:ROWS]).sum(axis=1, dtype=np.uint64)
                keys = (keys ^ (keys >> np.uint64(31))) * _PLACES[ROWS : ROWS + BANDS]
                bands.append(keys.view(np.int64) if len(found) else np.zeros(0, np.int64))
            columns = [batch.column("id"), batch.column("key"), pa.array(nodes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "key", "node", "bands"])

    return run


def _short_sketches(size: int):
    """Per text: the lowest byte of each MinHash value.

    Equal values have equal bytes, so these keep every pair that whole sketches keep.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            short = [sketch(shingles(w, size)).astype(np.uint8).tobytes() for w in Words(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(short, pa.binary())], names=["node", "sketch"])

    return run


def _join_buckets(threshold: float, tolerance: float):
    """Edges that join what the sketches of each bucket join."""
    least = least_matches(threshold, tolerance)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("band", ignore_index=True)
        node, band = rows["node"].to_numpy(), rows["band"].to_numpy()
        sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(-1, HASHES)
        source = np.arange(len(rows))
        edges = [0, *(np.flatnonzero(np.diff(band)) + 1), len(band)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            source[a:b] = a + sketch_tree(sketches[a:b], least)
        moved = source != np.arange(len(rows))
        return pd.DataFrame({"a": node[moved], "b": node[source[moved]]}).drop_duplicates()

    return run


def _compare(size: int, threshold: float, tolerance: float):
    """Links within one block or between two: a count per set, and a chain that joins linked sets."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("block", ignore_index=True)
        within = rows["one"].iloc[0] == rows["two"].iloc[0]
        others = 0 if within else int((rows["block"] == rows["one"].iloc[0]).sum())
        if not within and others in (0, len(rows)):
            return pd.DataFrame({"node": [], "other": [], "links": []})
        sets = [shingles(w, size) for w in Words(pa.array(rows["text"], pa.large_string()))]
        i, j = similar_pairs(np.stack([sketch(s) for s in sets]), sets, others, threshold, tolerance)
        copies = rows["copies"].to_numpy(np.int64)
        links = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
        group = _lowest_reachable(len(rows), i, j)
        has = links > 0
        node = rows["node"].to_numpy()
        return pd.DataFrame({"node": node[has], "other": node[group[has]], "links": links[has].astype(np.int64)})

    return run


def _lowest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    group = np.arange(n)
    while True:
        lowest = group.copy()
        np.minimum.at(lowest, i, group[j])
        np.minimum.at(lowest, j, group[i])
        lowest = lowest[lowest]
        if (lowest == group).all():
            return group
        group = lowest


def classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Put documents into classes joined by similar texts.

    Two documents are linked if the Jaccard similarity of their sets of
    ``size``-word shingles (words by white space, A-Z lower-cased; a shorter
    text is one shingle) is ``threshold`` or more. Returns one row for each
    row of ``docs``: ``id``, ``class_id`` (the lowest id of the class),
    ``n_links`` (rows linked to this one, copies included), ``key`` (of the
    row's id and text) and ``first`` (whether this is the class's first key).

    Repeated rows are copies of each other. Texts without a word, null ones
    included, are copies of each other too. Null ids come last; a class
    without any other has a null ``class_id``.

    A pair at the threshold shares a band with a probability of 0.99995, and
    ``tolerance`` bounds the chance that its sketches then drop it.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "near-duplicates")
    text = docs[f"`{text_col}`"].cast("string")
    rows = docs.select(
        docs[f"`{id_col}`"].alias("id"), T.row_key(docs[f"`{id_col}`"], text).alias("key"), text.alias("text")
    )
    schema = f"id {rows.schema['id'].dataType.simpleString()}, key binary, node binary, bands array<bigint>"
    prints = space.write(rows.mapInArrow(_fingerprints(size), schema), "prints")
    rank = F.struct(F.col("id").isNull().alias("without"), "id", "key")
    nodes = prints.groupBy("node").agg(F.count("*").alias("copies"), F.min(rank).alias("first"))
    nodes = space.write(nodes, "nodes")

    banded = prints.select("node", F.explode("bands").alias("band")).distinct()
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    maybe = components(banded.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    maybe = _with_large_split(rows, prints, nodes, maybe, space, size, threshold, tolerance)
    linked = space.write(_links(rows, nodes, maybe, space, size, threshold, tolerance), "links")

    roots = components(linked.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    members = nodes.join(roots, "node", "left").join(counts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    members = space.write(members, "members")
    lowest = members.groupBy("root").agg(F.min("first").alias("lowest"))
    named = members.join(lowest, "root").select("node", "copies", "links", "lowest")
    return prints.select("id", "key", "node").join(named, "node").select(
        "id",
        F.col("lowest.id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "key",
        (F.col("key") == F.col("lowest.key")).alias("first"),
    )


def _with_large_split(rows, prints, nodes, maybe, space, size, threshold, tolerance) -> DataFrame:
    """``maybe`` with each component of more than :data:`BLOCK` sets split into what sketches still join."""
    sizes = maybe.groupBy("root").agg(F.count("*").alias("members"))
    large = sizes.where(F.col("members") > BLOCK).select("root")
    if large.isEmpty():
        return maybe
    wide = space.write(maybe.join(large, "root").join(nodes, "node").select("node", F.col("first.key").alias("key")), "wide")
    texts = rows.select("key", "text").join(wide, "key").select("node", "text")
    sketches = space.write(texts.mapInArrow(_short_sketches(size), "node binary, sketch binary").dropDuplicates(["node"]), "sketches")

    members = prints.join(wide.select("node"), "node").select("node", F.explode("bands").alias("band")).distinct()
    buckets = members.groupBy("band").agg(
        F.count("*").alias("n"), F.min("node").alias("hub"), F.bit_xor(F.xxhash64("node")).alias("all")
    )
    # Buckets with the same sets count once.
    buckets = buckets.where("n > 1").groupBy("n", "hub", "all").agg(F.min("band").alias("band")).select("band", "n")
    met = space.write(members.join(buckets, "band"), "buckets")
    shared = F.lit(max(1, met.count() // BUCKET))
    met = met.withColumn("blocks", F.ceil(F.col("n") / BUCKET).cast("int"))
    met = met.withColumn("block", F.pmod(F.hash("node"), "blocks"))
    met = met.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("band"), shared)).otherwise(F.col("band"))
    edges = (
        met.select("node", "band", part.alias("part"), "blocks", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"))
        .join(sketches, "node")
        .groupBy("part", "blocks", "one", "two")
        .applyInPandas(_join_buckets(threshold, tolerance), "a binary, b binary")
    )
    split = components(edges)
    return maybe.join(large, "root", "left_anti").select("node", "root").union(split.select("node", "root"))


def _links(rows, nodes, maybe, space, size, threshold, tolerance) -> DataFrame:
    """Exact links between the sets of each candidate component.

    Small components share a block; a large one is dealt over several, and
    each two of its blocks meet in one task.
    """
    sizes = maybe.groupBy("root").agg(F.count("*").alias("members"))
    placed = space.write(maybe.join(sizes, "root"), "candidates")
    shared = max(1, placed.where(F.col("members") <= BLOCK).count() // BLOCK)
    small = F.col("members") <= BLOCK
    dealt = placed.join(nodes, "node").select(
        F.col("first.key").alias("key"),
        "node",
        "copies",
        F.when(small, F.pmod(F.xxhash64("root"), F.lit(shared)).cast("string")).otherwise(F.hex("root")).alias("part"),
        F.when(small, 1).otherwise(F.ceil(F.col("members") / BLOCK)).cast("int").alias("blocks"),
    )
    texts = rows.select("key", "text").join(dealt, "key").withColumn("block", F.pmod(F.hash("node"), "blocks"))
    met = texts.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumns({"one": F.least("block", "with"), "two": F.greatest("block", "with")})
    return (
        met.select("part", "one", "two", "block", "node", "copies", "text")
        .groupBy("part", "one", "two")
        .applyInPandas(_compare(size, threshold, tolerance), "node binary, other binary, links bigint")
    )


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each class of similar texts, with all its columns."""
    first = classes(docs, id_col, text_col).where("first").select("key").distinct()
    key = T.row_key(docs[f"`{id_col}`"], docs[f"`{text_col}`"].cast("string"))
    rows = docs.select(key.alias("key"), T.whole_row(docs).alias("doc")).join(first, "key")
    return rows.dropDuplicates(["key"]).select("doc.*")
