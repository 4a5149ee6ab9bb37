"""A class-based bigram language model, trained on and applied to documents.

The chance of a word is that of its class after the previous word's class,
times that of the word within its class. Exchange clustering finds the
classes: words move to the class that makes the corpus likeliest, given the
classes around them, until that gains little.

The most frequent words move one by one, and the others in groups with equal
endings. Each of these others then gets the class that fits its own
neighbours best, from a table of their counts that grows with the corpus. The
groups' classes stay for words never seen in training. What is held in one
place is bounded by the constants below.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.wordhash import Words, slices
from cartwheel.llm.workspace import Workspace

#: Words that are clustered one by one, groups of rarer words, and classes.
WORDS, GROUPS, CLASSES = 65_536, 4096, 32
#: Words among which the most frequent are looked for.
LEXICON = 2**20
ROUNDS = 8
#: Strength of the class frequencies in the estimate of class transitions.
PRIOR = 20.0

END = WORDS + GROUPS  # the unit of a document's end
UNITS = END + 1
STATES = CLASSES + 1  # the end is a class of its own


def _hashes(words: Words) -> np.ndarray:
    """The words' hashes, each with its group in place of the lowest bits.

    Words with the same last three bytes share a group.
    """
    return words.hashes & ~(GROUPS - 1) | (words.tails * 0x9E3779B1 >> 16) % GROUPS


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [_hashes(Words(part.column(0))) for part in slices([batch])]
        found, n = np.unique(np.concatenate(hashes) if hashes else np.zeros(0, np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["word", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` of each distinct word of ``texts.text``."""
    parts = texts.select("text").mapInArrow(_count_words, "word bigint, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words, sorted by hash, with their counts and units."""

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Lexicon:
        # Words are taken by size class, so nothing is sorted and at most LEXICON of them leave the executors.
        level = F.floor(8 * F.log2("n"))
        held, least = 0, None
        for size, n_words in sorted(counts.groupBy(level).count().collect(), reverse=True):
            held += n_words
            if held > LEXICON:
                break
            least = size
        top = counts.where(level >= least if least is not None else F.lit(False)).select("word", "n").toArrow()
        words, n = top["word"].to_numpy(), top["n"].to_numpy()
        rank = np.empty(len(words), np.int64)
        rank[np.lexsort((words, -n))] = np.arange(len(words))
        order = np.argsort(words)
        order = order[rank[order] < WORDS]
        return cls(words[order], n[order], rank[order].astype(np.int32))


def _encode(lexicon, end_count: int):
    """Documents as units, with the sums that need only the lexicon, and the words outside it (``which`` of them each time)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lex: Lexicon = lexicon.value
        for batch in slices(batches):
            found = Words(batch.column("text"))
            words, ends = _hashes(found), found.ends
            at = np.minimum(np.searchsorted(lex.words, words), max(len(lex.words) - 1, 0))
            known = lex.words[at] == words if len(lex.words) else np.zeros(len(words), bool)
            unit = np.where(known, lex.units[at], -1) if len(lex.words) else np.full(len(words), -1)
            units = np.where(unit < 0, WORDS + words % GROUPS, unit).astype(np.int32)
            log = np.where(known, np.log10(lex.counts[at] + 1.0), 0.0) if len(lex.words) else np.zeros(len(words))
            all_log, seen = (_sums(x, ends) for x in (log, known))
            lengths = np.diff(ends)
            outside, times, cuts, which = [], [], [0], [np.zeros(0, np.int64)]
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                rest, back, n = np.unique(words[a:b][~known[a:b]], return_inverse=True, return_counts=True)
                which.append(back)
                outside.append(rest)
                times.append(n)
                cuts.append(cuts[-1] + len(rest))
            with_ends = np.insert(units, ends[1:], END)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("training"),
                    pa.array(lengths + 1, pa.int64()),
                    pa.array(seen.astype(np.int64) + (end_count > 0)),
                    pa.array(all_log + np.log10(end_count + 1.0)),
                    pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends)), pa.int32()), pa.array(with_ends)),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.concatenate(outside), pa.int64())),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.concatenate(times), pa.int64())),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(_sums(~known, ends))]), pa.int32()), pa.array(np.concatenate(which), pa.int32())
                    ),
                ],
                names=["id", "training", "n_tokens", "n_known", "log_counts", "units", "outside", "times", "which"],
            )

    return run


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[ends[1:]] - total[ends[:-1]]


def _contexts(classes):
    """How often each unit stands behind and before each class, in strips of units."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = classes.value
        counts = np.zeros((2, UNITS * STATES), np.int64)
        for batch in batches:
            # Documents follow each other: the class before a first word is that of an end.
            units = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            if len(units):
                state = of[units]
                before, after = np.roll(state, 1), np.roll(state, -1)
                for k, near in enumerate((before, after)):
                    counts[k] += np.bincount(units * STATES + near, minlength=UNITS * STATES)
        yield from _strips(counts)

    return run


STRIPS = 61


def _strips(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for k, part in enumerate(np.array_split(counts, STRIPS, axis=1)):
        if part.any():
            places = np.flatnonzero(part)
            values = part.ravel()[places]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k]), pa.array([places.astype(np.int32)]), pa.array([values])], names=["strip", "places", "counts"]
            )


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all strips with the same number, one at a time."""
    total: dict[int, np.ndarray] = {}
    sizes = [len(x) for x in np.array_split(np.zeros(UNITS * STATES, bool), STRIPS)]
    for batch in batches:
        for k, places, values in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
            sums = total.setdefault(k, np.zeros(2 * sizes[k], np.int64))
            sums[places.values.to_numpy()] += values.values.to_numpy()
    for k, sums in total.items():
        places = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k]), pa.array([places.astype(np.int32)]), pa.array([sums[places]])], names=["strip", "places", "counts"]
        )


def count_contexts(encoded: DataFrame, classes: np.ndarray) -> np.ndarray:
    """An array (2, units, classes): counts of the class before and behind each unit in the training documents."""
    shared = encoded.sparkSession.sparkContext.broadcast(classes)
    schema = "strip bigint, places array<int>, counts array<bigint>"
    parts = encoded.where("training").select("units").mapInArrow(_contexts(shared), schema)
    strips = parts.repartition(F.col("strip")).mapInArrow(_added, schema).toArrow()
    out = np.array_split(np.zeros((2, UNITS * STATES), np.int64), STRIPS, axis=1)
    for batch in strips.to_batches():
        for k, places, counts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
            part = np.zeros(out[k].size, np.int64)
            part[places.values.to_numpy()] = counts.values.to_numpy()
            out[k] = part.reshape(out[k].shape)
    return np.concatenate(out, axis=1).reshape(2, UNITS, STATES)


def _log_chances(contexts: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of how often each class follows each other one, and of the classes' sizes."""
    joint = np.zeros((STATES, STATES))
    np.add.at(joint, classes, contexts[1])
    joint += 0.1
    return np.log(joint), np.log(joint.sum(axis=1))


def exchange(contexts: np.ndarray, classes: np.ndarray, moving: np.ndarray) -> np.ndarray:
    """Move each of the ``moving`` units to the class in which the corpus is likeliest, the others' fixed."""
    before, after = contexts
    log_joint, log_size = _log_chances(contexts, classes)
    gain = before @ log_joint + after @ log_joint.T - 2 * before.sum(axis=1, keepdims=True) * log_size
    best = np.argmax(gain[:, :CLASSES], axis=1)
    out = classes.copy()
    used = moving & (before.sum(axis=1) > 0)
    used[END] = False
    out[used] = best[used]
    return out


def cluster(encoded: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The class of each unit, and the contexts counted with these classes.

    Starts from classes made by the neighbouring frequent words. In each
    round half of the units move, so that neighbours don't all change at once.
    """
    units = np.arange(UNITS)
    first = np.where(units < CLASSES - 1, units, CLASSES - 1)
    first[END] = CLASSES
    contexts = count_contexts(encoded, first)
    # A unit joins the frequent word that it stands next to most often, compared with the average.
    near = contexts.sum(axis=0)[:, : CLASSES - 1] + 0.0
    expected = (near.sum(axis=1, keepdims=True) + 1) * (near.sum(axis=0) + 1) / (near.sum() + 1)
    classes = np.argmax((near + 0.5) / (expected + 0.5), axis=1)
    classes[END] = CLASSES
    for turn in range(ROUNDS):
        contexts = count_contexts(encoded, classes)
        if turn < ROUNDS - 1:
            classes = exchange(contexts, classes, (units * 0x9E3779B1 >> 7) % 2 == turn % 2)
    return classes, contexts


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists, and where each list begins and ends among them."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _outside_tokens(batch: pa.RecordBatch) -> np.ndarray:
    """For each token outside the lexicon, the place of its word among the ``outside`` words of the batch."""
    which, ends = _flat(batch.column("which"))
    return which + np.repeat(_flat(batch.column("outside"))[1][:-1], np.diff(ends))


def _neighbours(classes):
    """The classes before and behind each token outside the lexicon, as one number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = classes.value
        for batch in batches:
            units = _flat(batch.column("units"))[0]
            state = of[units]
            near = (np.roll(state, 1) * STATES + np.roll(state, -1))[(units >= WORDS) & (units < END)]
            words = _flat(batch.column("outside"))[0][_outside_tokens(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.int64()), pa.array(near, pa.int32())], names=["word", "near"])

    return run


def _best_class(log_joint: np.ndarray, log_size: np.ndarray):
    """The class of each word (word, near, times) in which its neighbours are likeliest."""
    gain = log_joint[:, None, :CLASSES] + log_joint.T[None, :, :CLASSES] - 2 * log_size[:CLASSES]
    gain = gain.reshape(STATES * STATES, CLASSES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near, ends = _flat(batch.column("near"))
                total = np.add.reduceat(gain[near] * _flat(batch.column("times"))[0][:, None], ends[:-1])
                best = np.argmax(total, axis=1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(best)], names=["word", "class"])

    return run


def word_classes(encoded: DataFrame, classes: np.ndarray, contexts: np.ndarray) -> DataFrame:
    """``word`` and ``class`` of each training word outside the lexicon, chosen by the word's own neighbours."""
    shared = encoded.sparkSession.sparkContext.broadcast(classes)
    near = encoded.where("training").select("units", "outside", "which").mapInArrow(_neighbours(shared), "word bigint, near int")
    near = near.groupBy("word", "near").agg(F.count("*").alias("times"))
    near = near.groupBy("word").agg(F.collect_list(F.struct("near", "times")).alias("x"))
    near = near.select("word", F.col("x.near").alias("near"), F.col("x.times").alias("times"))
    return near.mapInArrow(_best_class(*_log_chances(contexts, classes)), "word bigint, class int")


def _known_states(classes):
    """Documents as classes, one byte per token. Tokens outside the lexicon hold -1 minus the class of their group.

    This is what has to move to meet the classes of words outside the lexicon;
    the words themselves stay behind, and ``n_outside`` counts them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = classes.value
        for batch in batches:
            units, ends = _flat(batch.column("units"))
            state = of[units].astype(np.int8)
            state = np.where((units >= WORDS) & (units < END), -1 - state, state).astype(np.int8)
            names = [n for n in batch.schema.names if n not in ("units", "outside", "times")]
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(state))
            count = pa.array(np.diff(_flat(batch.column("outside"))[1]), pa.int32())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), count, listed], names=[*names, "n_outside", "states"])

    return run


def _states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the classes ``found`` for words outside the lexicon in their places, and those of groups in the others."""
    for batch in batches:
        state, ends = _flat(batch.column("states"))
        count = batch.column("n_outside").to_numpy()
        starts = np.cumsum(count) - count
        own = np.full(count.sum(), -1, np.int8)
        places, cuts = _flat(batch.column("places"))
        own[places + np.repeat(starts, np.diff(cuts))] = _flat(batch.column("found"))[0]
        which, of_row = _flat(batch.column("which"))
        own = own[which + np.repeat(starts, np.diff(of_row))]
        rare = np.flatnonzero(state < 0)
        state = state.copy()
        state[rare] = np.where(own < 0, -1 - state[rare], own)
        names = [n for n in batch.schema.names if n not in ("states", "n_outside", "which", "places", "found")]
        listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(state))
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), listed], names=[*names, "states"])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(STATES * STATES, np.int64)
    for batch in batches:
        state = _flat(batch.column(0))[0].astype(np.int64)
        counts += np.bincount(np.roll(state, 1) * STATES + state, minlength=STATES * STATES)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], names=["pair", "n"])


def transitions(stated: DataFrame, sizes: np.ndarray) -> np.ndarray:
    """Log10 chances of a class after another, each divided by the size of the second."""
    joint = np.zeros(STATES * STATES)
    pairs = stated.where("training").select("states").mapInArrow(_pairs, "pair bigint, n bigint")
    for pair, n in pairs.groupBy("pair").agg(F.sum("n")).collect():
        joint[pair] = n
    joint = joint.reshape(STATES, STATES)
    prior = (joint.sum(axis=0) + 1) / (joint.sum() + STATES)
    return np.log10((joint + PRIOR * prior) / (joint.sum(axis=1, keepdims=True) + PRIOR)) - np.log10(sizes)


def _apply(chances: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state, ends = _flat(batch.column("states"))
            names = [n for n in batch.schema.names if n != "states"]
            log = _sums(chances[np.roll(state, 1), state], ends)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(log)], names=[*names, "model_log"])

    return run


def scores(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under a model of the training documents.

    ``training`` is a boolean column over ``docs``; null counts as false.
    Words are separated by white space, A-Z lower-cased, and each text ends
    in one end token. Returns ``id``, ``training``, ``n_tokens``, ``n_known``
    (tokens that occur in training), ``train_tokens``, ``base_score`` (word
    frequencies with one added to each count, one more word for all unknown
    ones) and ``score`` (the class model).

    Each row of ``docs`` is scored; a null text is empty and consists of its
    end. Without training documents all words are unknown.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "class-lm")
    rows = docs.select(
        docs[f"`{id_col}`"].alias("id"), F.coalesce(training, F.lit(False)).alias("training"), docs[f"`{text_col}`"].cast("string").alias("text")
    )
    counts = space.write(word_counts(rows.where("training")), "counts")
    n_docs = rows.where("training").count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, v = words + n_docs, distinct + (n_docs > 0)

    lexicon = Lexicon.of(counts)
    schema = (
        f"id {rows.schema['id'].dataType.simpleString()}, training boolean, n_tokens bigint, n_known bigint, "
        "log_counts double, units array<int>, outside array<bigint>, times array<bigint>, which array<int>"
    )
    encoded = rows.mapInArrow(_encode(spark.sparkContext.broadcast(lexicon), n_docs), schema)
    encoded = space.write(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded")

    classes, contexts = cluster(encoded)
    rare = space.write(word_classes(encoded, classes, contexts).join(counts, "word"), "classes")
    # A word that occurred c times has the share c + 1 of its class, all unseen words of a group together 1.
    sizes = np.bincount(classes[lexicon.units], lexicon.counts + 1.0, STATES) + np.bincount(classes[WORDS:END], minlength=STATES)
    sizes[CLASSES] = n_docs + 1
    for k, size in rare.groupBy("class").agg(F.sum(F.col("n") + 1)).collect():
        sizes[k] += size

    outside = encoded.select("row", F.posexplode(F.arrays_zip("outside", "times")).alias("place", "x"))
    outside = outside.select("row", "place", F.col("x.outside").alias("word"), F.col("x.times").alias("times")).join(rare, "word")
    outside = outside.groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_log"),
        F.sum("times").alias("more_known"),
        F.collect_list(F.struct("place", "class")).alias("found"),
    )
    none = F.array().cast("array<int>")
    moved = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in encoded.schema if f.name not in ("units", "outside", "times"))
    known = encoded.mapInArrow(_known_states(spark.sparkContext.broadcast(classes)), f"{moved}, n_outside int, states array<tinyint>")
    joined = known.join(outside, "row", "left").select(
        "id",
        "training",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("log_counts") + F.coalesce("more_log", F.lit(0.0))).alias("log_counts"),
        "states",
        "n_outside",
        "which",
        F.coalesce("found.place", none).alias("places"),
        F.coalesce("found.class", none).alias("found"),
    )
    schema = f"id {rows.schema['id'].dataType.simpleString()}, training boolean, n_tokens bigint, n_known bigint, log_counts double"
    stated = joined.mapInArrow(_states, f"{schema}, states array<tinyint>")
    stated = space.write(stated, "states")
    for name in ("counts", "encoded", "classes"):
        space.drop(name)
    applied = stated.mapInArrow(_apply(transitions(stated, np.maximum(sizes, 1))), f"{schema}, model_log double")
    return applied.select(
        "id",
        "training",
        "n_tokens",
        "n_known",
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
        (F.col("model_log") + F.col("log_counts")).alias("score"),
    )
