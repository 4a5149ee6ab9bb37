"""Finding phrases: words that stand together more often than each part does elsewhere.

Every word is counted once, as the first of a window with the words that
follow it, padded where its piece of text ends. A phrase occurs where a window
begins with it, so a rollup over the window's columns sums the counts of all
shorter phrases, and texts are never expanded once per phrase length.

Most windows are unique and of no use. Counts of hashed phrases, taken first,
show how far each window can go on as a phrase that is frequent enough; windows
are padded from there on, and few distinct ones are left to shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.wordhash import Words, blanks, slices
from cartwheel.llm.workspace import Workspace

#: The language of documents without one.
UNKNOWN = "und"
#: Characters that no phrase spans, besides line ends.
MARKS = b".,;:!?"
#: Parts in which a language's phrases are ranked before these meet.
PARTS = 64
#: Bits of the filter per frequent phrase, and the most bits it may have (32 MB).
BITS_PER_PHRASE, MOST_BITS = 32, 2**28
#: Bytes of text that a task works on at once.
SLICE = 2**21
#: Hashes are counted by their first 44 bits: 12 tell the group that counts them, 32 are sent.
GROUP_BITS, KEPT_BITS = 12, 44

_MIX = np.random.default_rng(11).integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _ends_piece(data: np.ndarray) -> np.ndarray:
    return np.isin(data, np.frombuffer(MARKS, np.uint8)) | (data - np.uint8(10) < 4)


class Pieces:
    """The words of a batch of texts, with the places where a piece of text goes on.

    ``joined[k]`` tells whether words k and k + 1 stand in the same piece, and
    ``coded[k]`` is a hash of the first and of the text's language.
    """

    def __init__(self, batch: pa.RecordBatch):
        self.words = words = Words(batch.column("text"), lambda data: blanks(data) | _ends_piece(data))
        langs = batch.column("lang").dictionary_encode()
        codes = np.array([_hash(x) for x in langs.dictionary.to_pylist()], np.uint64)
        self.lang = np.repeat(langs.indices.to_numpy(), np.diff(words.ends))
        self.langs = langs.dictionary
        self.hashes = words.hashes.view(np.uint64)
        marks = np.cumsum(_ends_piece(words.data), dtype=np.int32)
        self.joined = np.zeros(len(self.hashes), bool)
        self.joined[:-1] = marks[words.starts[1:]] == marks[words.stops[:-1] - 1]
        last = words.ends[1:][np.diff(words.ends) > 0] - 1
        self.joined[last] = False
        self.coded = self.hashes * _MIX[0] + (codes[self.lang] if len(codes) else np.uint64(0))

    def phrases(self, longest: int, held: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from one word on: where phrases of it begin, and their hashes.

        With ``held``, only phrases whose hashes it accepts, and which go on from accepted ones.
        """
        at, sums = np.arange(len(self.hashes)), self.coded
        for k in range(longest):
            if k:
                on = self.joined[at + k - 1]
                at, sums = at[on], sums[on]
                sums = sums + self.hashes[at + k] * _MIX[k]
            keys = _mixed(sums)
            if held:
                on = held(keys)
                at, sums, keys = at[on], sums[on], keys[on]
            yield at, keys


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little")


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX[15]
    return h ^ (h >> np.uint64(29))


def _hash_counts(longest: int, enough: int):
    """Hashes of all phrases of up to ``longest`` words, packed by group, with their counts up to ``enough``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            keys = np.concatenate([keys for _, keys in Pieces(batch).phrases(longest)]) >> np.uint64(64 - KEPT_BITS)
            keys.sort()
            first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            counts = np.minimum(np.diff(first, append=len(keys)), enough).astype(np.uint32 if enough > 255 else np.uint8)
            keys = keys[first]
            groups = keys >> np.uint64(KEPT_BITS - GROUP_BITS)
            ends = np.searchsorted(groups, np.arange(2**GROUP_BITS + 1, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(2**GROUP_BITS, dtype=np.int32)), _packed(keys.astype(np.uint32), ends), _packed(counts, ends)],
                names=["part", "hashes", "counts"],
            )

    return run


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ``values``, cut at ``ends``."""
    bounds = (ends * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(values)])


def _frequent_hashes(enough: int):
    """From rows sorted by group: hashes counted ``enough`` times or more, the bits that weren't kept being 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        for part, group in groupby(rows, itemgetter(0)):
            _, hashes, counts = zip(*group, strict=True)
            hashes = np.frombuffer(b"".join(hashes), np.uint32)
            counts = np.frombuffer(b"".join(counts), np.uint32 if enough > 255 else np.uint8)
            order = np.argsort(hashes)
            hashes = hashes[order]
            first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
            found = hashes[first[np.add.reduceat(counts[order], first, dtype=np.int64) >= enough]]
            found = (found.astype(np.uint64) | np.uint64(part << 32)) << np.uint64(64 - KEPT_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["hash"])

    return run


def _windows(size: int, frequent: np.ndarray):
    """Distinct windows of ``size`` words with their counts, padded where no phrase in the filter goes on."""
    shift = np.uint64(64 - (64 * len(frequent)).bit_length() + 1)

    def held(hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> shift
        return (frequent[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)) == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            pieces = Pieces(batch)
            n = len(pieces.hashes)
            # A window without any phrase counts as a word of its language alone.
            keys, lengths = _mixed(pieces.coded - pieces.hashes * _MIX[0]), np.zeros(n, np.int8)
            for at, hashes in pieces.phrases(size, held):
                keys[at] = hashes
                lengths[at] += 1
            _, first, counts = np.unique(keys, return_index=True, return_counts=True)
            words = _strings(pieces.words)
            lead = [words.take(pa.array(np.where(lengths[first] > k, first + k, n))) for k in range(size)]
            lang = pieces.langs.take(pa.array(pieces.lang[first]))
            yield pa.RecordBatch.from_arrays(
                [lang, *lead, pa.array(counts)], names=["lang", *[f"w{k}" for k in range(size)], "n"]
            )

    return run


def _strings(words: Words) -> pa.Array:
    """All words as an array of strings, and after them an empty one."""
    count = len(words.starts)
    bounds = np.empty(2 * count + 2, np.int64)
    bounds[0 : 2 * count : 2], bounds[1 : 2 * count : 2], bounds[2 * count :] = words.starts, words.stops, len(words.data)
    data = pa.py_buffer(np.ascontiguousarray(words.data))
    both = pa.Array.from_buffers(pa.large_binary(), 2 * count + 1, [None, pa.py_buffer(bounds), data])
    return both.take(pa.array(np.arange(0, 2 * count + 1, 2))).cast(pa.binary()).cast(pa.string())


def _frequent(texts: DataFrame, longest: int, min_count: int) -> np.ndarray:
    """A bit for each hash of a frequent phrase, as 64-bit integers.

    Its size follows the number of such hashes up to :data:`MOST_BITS`. Past
    that it lets more rare ones through, which costs time but changes no count.
    """
    enough = max(1, min(int(min_count), 2**31))
    counted = texts.mapInArrow(_hash_counts(longest, enough), "part int, hashes binary, counts binary")
    counted = counted.where("length(hashes) > 0").repartition("part").sortWithinPartitions("part")
    frequent = counted.mapInArrow(_frequent_hashes(enough), "hash bigint")
    frequent = Workspace(texts.sparkSession, "phrase-hashes").write(frequent, "frequent")
    bits = min(MOST_BITS, 1 << max(16, (BITS_PER_PHRASE * frequent.count()).bit_length()))
    slot = F.shiftrightunsigned("hash", 64 - bits.bit_length() + 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (slot % 64).cast("int"))
    rows = frequent.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(bits // 64, np.int64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint64)


def phrase_counts(docs: DataFrame, lang_col: str, text_col: str, longest: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Words per language (lang, n), and phrases of up to ``longest`` words found ``min_count`` times or more.

    The phrases have lang, phrase (an array of words) and f.
    """
    texts = docs.select(
        F.coalesce(docs[f"`{lang_col}`"].cast("string"), F.lit(UNKNOWN)).alias("lang"),
        docs[f"`{text_col}`"].cast("string").alias("text"),
    )
    frequent = _frequent(texts, longest, min_count)
    columns = [f"w{k}" for k in range(longest)]
    schema = f"lang string, {', '.join(f'{c} string' for c in columns)}, n bigint"
    windows = texts.mapInArrow(_windows(longest, frequent), schema)
    windows = windows.groupBy("lang", *columns).agg(F.sum("n").alias("n"))
    summed = windows.rollup("lang", *columns).agg(F.sum("n").alias("f"), F.grouping_id().alias("rolled"))
    # A prefix of k words has the last (longest - k) columns rolled up, each a bit of grouping_id.
    length = F.lit(longest) - F.bit_count("rolled")
    phrase = F.slice(F.array(*columns), 1, length)
    rows = summed.where(F.col("rolled") < 2**longest).select("lang", phrase.alias("phrase"), "f")
    # The empty phrase has the language's total. A phrase that ends in padding is no phrase.
    rows = rows.where("size(phrase) = 0" + f" or (f >= {int(min_count)} and phrase[size(phrase) - 1] != '')")
    rows = Workspace(docs.sparkSession, "phrases").write(rows, "counts")
    return rows.where(F.size("phrase") == 0).select("lang", F.col("f").alias("n")), rows.where(F.size("phrase") > 0)


def _parts(longest: int) -> Column:
    """All shorter phrases of two words or more inside ``phrase``."""
    size = F.size("phrase")
    return F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda at: F.slice("phrase", at, k)),
        )
    )


def collocations(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    longest: int = 4,
    min_count: int = 30,
    best: int = 2000,
) -> DataFrame:
    """The ``best`` phrases of each language.

    Texts, with A-Z lower-cased, fall into pieces at ``.,;:!?`` and line ends,
    and these into words at blanks and tabs. A phrase of two to ``longest``
    words in one piece counts if it occurs ``min_count`` times or more. Where
    it is cut in two, its score is two million times its count ``a`` through
    the sum of its parts' counts ``l`` and ``r``, rounded down; the cut with
    the lowest score holds, of several the first. Phrases that in four of five
    cases are part of one same longer phrase are left out for that.

    Returns lang, rank (from 1), phrase (words joined by blanks), a, l, r, n
    (words of the language) and score, by descending score, then count, then
    by the phrase. Documents without a language share ``und``; null and empty
    texts have no words; repeated rows count each time.
    """
    totals, counted = phrase_counts(docs, lang_col, text_col, longest, min_count)
    found = counted.where(F.size("phrase") > 1)

    cut = found.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cut = cut.withColumns({"first": F.slice("phrase", 1, F.col("k")), "rest": F.slice("phrase", F.col("k") + 1, F.lit(longest))})
    part = lambda name, count: counted.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    cut = cut.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    wide = "decimal(20,0)"
    score = F.expr(f"(2000000BD * cast(a as {wide})) div (cast(l as {wide}) + cast(r as {wide}))")
    lowest = cut.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut"))

    longer = found.where(F.size("phrase") > 2).select("lang", F.col("f").alias("whole"), F.explode(_parts(longest)).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("whole").alias("whole"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(
        F.expr(f"whole is null or 100BD * cast(whole as {wide}) < 80BD * cast(cut.a as {wide})")
    )
    rows = kept.select("lang", F.array_join("phrase", " ").alias("phrase"), "cut.*")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part_of = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    for groups in (["lang", part_of], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= best)
    return rows.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
