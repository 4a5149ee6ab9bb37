"""Finding passages of evaluation sets in training documents.

Spaced seeds are fixed masks over neighbouring words that skip some places. A
seed's hash matches although a skipped word differs, so passages with replaced
words are found too. A Bloom filter of the evaluation set's seed hashes, of
a fixed size, picks the few document positions worth a join; around each hit the
texts are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import text as T
from cartwheel.llm.wordhash import Words, signs, slices
from cartwheel.llm.workspace import Workspace

#: Each mask compares six words. In a passage of ten words or more of which up to a fifth are replaced, at
#: least one mask fits somewhere between the replaced ones, wherever these are.
MASKS = ("111111", "11011011", "1101010011", "11100111", "111010101")
SPAN = max(map(len, MASKS))
#: Shorter items match nothing; those with fewer than SPAN words only match whole and without a difference.
LEAST_WORDS = min(map(len, MASKS))
#: Bits of the Bloom filter (2 MB), each hash setting three.
FILTER_BITS = 24
#: Places in the filter are read from these bits of a hash.
SHIFTS = (40, 20, 0)

_MIX = np.random.default_rng(7).integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash and first position of every seed in a sequence of word hashes."""
    words = words.view(np.uint64)
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for m, mask in enumerate(MASKS):
        n = len(words) - len(mask) + 1
        if n > 0:
            h = np.full(n, m, np.uint64)
            for k, used in enumerate(mask):
                if used == "1":
                    h += words[k : k + n] * _MIX[k]
            h = (h ^ (h >> np.uint64(31))) * _MIX[15]
            hashes.append(h ^ (h >> np.uint64(29)))
            places.append(np.arange(n))
    return np.concatenate(hashes), np.concatenate(places)


def _slots(hashes: np.ndarray, shift: int) -> np.ndarray:
    return (hashes >> np.uint64(shift)) & np.uint64(2**FILTER_BITS - 1)


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Words(batch.column(1), signs)
        listed = pa.ListArray.from_arrays(pa.array(words.ends, pa.int32()), pa.array(words.hashes))
        yield pa.RecordBatch.from_arrays([batch.column(0), listed], names=["item_id", "item_words"])


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, words in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            h, at = seeds(words.values.to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(h), pa.binary()), pa.array(h.view(np.int64)), pa.array(at, pa.int32())],
                names=["item", "seed", "item_at"],
            )


def _filter_of(items: DataFrame) -> bytes:
    """The Bloom filter of all seeds; its size doesn't depend on their number."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(2**FILTER_BITS, bool)
        for batch in batches:
            for shift in SHIFTS:
                bits[_slots(batch.column(0).to_numpy().view(np.uint64), shift)] = True
        # 256 strips, merged by the next step one at a time.
        for k, strip in enumerate(np.split(np.packbits(bits), 256)):
            if strip.any():
                yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([strip.tobytes()])], names=["strip", "bits"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out[k] = out.get(k, 0) | np.frombuffer(raw, np.uint8)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(out), pa.int64()), pa.array([b.tobytes() for b in out.values()], pa.binary())], names=["strip", "bits"]
        )

    schema = "strip bigint, bits binary"
    strips = items.select("seed").mapInArrow(partial, schema).repartition("strip").mapInArrow(merged, schema).collect()
    bits = np.zeros((256, 2**FILTER_BITS // 8 // 256), np.uint8)
    for k, raw in strips:
        bits[k] |= np.frombuffer(raw, np.uint8)
    return bits.tobytes()


def _regions(bits: bytes, reach: int):
    """The parts of documents that hold a seed of the filter, with ``reach`` words around it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
        for batch in slices(batches):
            out = []
            for row, words in enumerate(Words(batch.column("text"), signs)):
                h, at = seeds(words)
                for shift in SHIFTS:
                    hit = held[_slots(h, shift)]
                    h, at = h[hit], at[hit]
                order = np.argsort(at, kind="stable")
                h, at = h[order], at[order]
                for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > 2 * reach) + 1) if len(at) else ():
                    start = max(0, at[part[0]] - reach)
                    end = at[part[-1]] + SPAN + reach
                    out.append((row, start, words[start:end], h[part].view(np.int64), at[part] - start))
            if out:
                row, start, words, found, places = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(row)),
                        batch.column("key").take(pa.array(row)),
                        pa.array(start, pa.int64()),
                        pa.array(words, pa.list_(pa.int64())),
                        pa.array(found, pa.list_(pa.int64())),
                        pa.array(places, pa.list_(pa.int32())),
                    ],
                    names=["id", "key", "start", "words", "seeds", "places"],
                )

    return run


def longest_overlap(equal: np.ndarray, similarity: float) -> tuple[int, int]:
    """Start and end of the longest stretch whose share of equal words is ``similarity`` or more.

    With a similarity of p / q an equal word counts q - p and another one -p, so
    the stretches with a sum of 0 or more qualify. The farthest start for an end
    is the first place where the running sum is no higher than at the end. Of
    equally long stretches the one with more equal words is taken.
    """
    p, q = Fraction(str(similarity)).as_integer_ratio()
    total = np.concatenate([[0], np.cumsum(np.where(equal, q - p, -p))])
    starts = np.searchsorted(-np.minimum.accumulate(total), -total)
    ends = np.arange(len(total))
    end = np.lexsort((-ends, total - total[starts], ends - starts))[-1]
    return int(starts[end]), int(end)


def _verify(min_words: int, similarity: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = []
            for row, (words, item, shift) in enumerate(zip(f["words"], f["item_words"], f["shift"], strict=True)):
                lo, hi = max(0, -shift), min(len(item), len(words) - shift)
                equal = item[lo:hi] == words[lo + shift : hi + shift]
                start, end = longest_overlap(equal, similarity if len(item) >= SPAN else 1)
                if end - start >= min(min_words, len(item)):
                    found.append((row, lo + start + shift, end - start, int(equal[start:end].sum())))
            rows, at, length, same = (list(x) for x in zip(*found, strict=True)) if found else ([], [], [], [])
            out = f.iloc[rows][["id", "key", "item"]]
            yield out.assign(at=f["start"].to_numpy()[rows] + np.array(at, np.int64), length=length, same=same)

    return run


def overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 13,
    similarity: float = 0.8,
) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) found in ``docs``.

    A passage is a stretch of at least ``min_words`` words of an item (all of
    a shorter item) of which a share of ``similarity`` stands in the document
    in the same order and distance. Words are runs of letters and digits
    (any character beyond ASCII counts as a letter), compared without the case
    of A-Z. Items of six to nine words are found where they stand whole and
    unchanged. Still shorter ones can't be told from chance and match nothing,
    like null and empty texts.

    Returns a row for each document and distinct item text with such a
    passage, for the longest one: ``id``, ``item_id`` (the lowest one with
    that text), ``start`` and ``length`` in words, ``matching`` words and
    ``key`` (of the row's id and text). Repeated rows give one result.
    """
    space = Workspace(docs.sparkSession, "decontamination")
    kind = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select("item_id", F.col("text").cast("string")).mapInArrow(
        _item_words, f"item_id {kind}, item_words array<bigint>"
    )
    items = items.where(F.size("item_words") >= LEAST_WORDS).groupBy("item_words").agg(F.min("item_id").alias("item_id"))
    items = items.withColumn("item", F.unhex(F.md5(F.array_join(F.col("item_words").cast("array<string>"), " "))))
    items = space.write(items, "items")
    tests = items.select("item", "item_words").mapInArrow(_item_seeds, "item binary, seed bigint, item_at int")
    tests = space.write(tests, "seeds")
    reach = items.agg(F.max(F.size("item_words"))).first()[0] or 0

    text = docs[f"`{text_col}`"].cast("string")
    rows = docs.select(
        docs[f"`{id_col}`"].alias("id"), T.row_key(docs[f"`{id_col}`"], text).alias("key"), text.alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, key binary, start bigint, words array<bigint>, seeds array<bigint>, places array<int>"
    regions = space.write(rows.mapInArrow(_regions(_filter_of(tests), reach), schema), "regions")

    hits = regions.select("key", "start", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
    hits = hits.select("key", "start", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place"))
    lined_up = hits.join(tests, "seed").select("key", "start", "item", (F.col("place") - F.col("item_at")).alias("shift")).distinct()
    compared = (
        regions.select("id", "key", "start", "words")
        .dropDuplicates(["key", "start"])
        .join(lined_up, ["key", "start"])
        .join(items.select("item", "item_words"), "item")
        .select("id", "key", "item", "start", "words", "item_words", "shift")
        .mapInPandas(_verify(min_words, similarity), f"id {kind}, key binary, item binary, at bigint, length bigint, same bigint")
    )
    best = F.max(F.struct("length", "same", (-F.col("at")).alias("at"))).alias("best")
    return (
        compared.groupBy("key", "item")
        .agg(F.first("id").alias("id"), best)
        .join(items.select("item", "item_id"), "item")
        .select("id", "item_id", (-F.col("best.at")).alias("start"), "best.length", F.col("best.same").alias("matching"), "key")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without a passage of ``benchmark``, with all their columns."""
    found = overlaps(docs, benchmark, id_col, text_col).select("key").distinct()
    key = T.row_key(docs[f"`{id_col}`"], docs[f"`{text_col}`"].cast("string"))
    return docs.select(key.alias("key"), T.whole_row(docs).alias("doc")).join(found, "key", "left_anti").select("doc.*")
