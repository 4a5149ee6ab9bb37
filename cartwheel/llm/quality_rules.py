"""Rule-based quality filtering as a short-circuit cascade.

Rules differ in what they cost and in how many documents they reject. The
cascade measures both on a sample, orders the rules by rejections per second
and stops at a document's first failed rule; what only later rules need is then
never computed. The order changes the running time only: a document is rejected
if any rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import text as T

#: Documents on which costs and selectivities are estimated, and the most bytes that one of them may have.
SAMPLE_ROWS, SAMPLE_BYTES = 1000, 2**15

#: Gives a measure by its name: a column that holds it, or an expression that computes it.
Measure = Callable[[str], Column]


@dataclass(frozen=True)
class Rule:
    """``rejects`` makes a boolean column of ``text`` and measures named as in :func:`measured`."""

    name: str
    rejects: Callable[[Measure], Column]


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``doc`` (the whole row), ``text`` (null as empty) and its measures.

    n_words, word_chars (code points in words), n_symbols (``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words inside a three-word window that the text has twice
    or more). A null or empty text has 0 for each.
    """
    base = docs.select(
        T.whole_row(docs).alias("doc"), F.coalesce(docs[f"`{text_col}`"].cast("string"), F.lit("")).alias("text")
    )
    listed = base.withColumns({"words": T.words(F.col("text")), "lines": lines_of(F.col("text"))})
    return (
        listed.withColumn("windows", windows_of(F.col("words")))
        .select(
            "doc",
            "text",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
            count_characters(F.col("text"), "#*$%&|<>").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        )
    )


def lines_of(text: Column) -> Column:
    """The lines that have a word."""
    return F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(T.BLANKS)) != "")


def windows_of(words: Column) -> Column:
    """A hash of each three neighbouring words."""
    places = F.sequence(F.lit(1), F.size(words) - 2)
    hashes = F.transform(places, lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(3)]))
    return F.when(F.size(words) >= 3, hashes).otherwise(F.array().cast("array<bigint>"))


def repeated_words(windows: Column) -> Column:
    """How many words stand in a window that the text has twice or more."""
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(_covered(windows))


def count_characters(text: Column, characters: str) -> Column:
    """How many characters of a text are in the given character class."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _covered(windows: Column) -> Column:
    """Words covered by the windows whose hash occurs more than once.

    Sorting by hash puts equal windows side by side, so one pass over the
    neighbours finds the repeated ones however many there are.
    """
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(pairs: Column) -> Column:
        def repeated(x: Column, k: Column) -> Column:
            before = F.get(pairs, k - 1)["h"]
            after = F.get(pairs, k + 1)["h"]
            return F.when(x["h"].eqNullSafe(before) | x["h"].eqNullSafe(after), x["i"])

        return F.filter(F.transform(pairs, repeated), lambda i: i.isNotNull())

    spans = F.transform(F.array(ordered), starts)
    return F.size(
        F.array_distinct(F.flatten(F.transform(F.flatten(spans), lambda i: F.array(i, i + 1, i + 2))))
    )


def default_rules() -> list[Rule]:
    """Too short, repetitive, full of symbols or exclamation marks, all capitals, repeated lines."""
    return [
        Rule("too_short", lambda m: m("n_words") < 50),
        Rule("repeated_windows", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
        Rule("symbols", lambda m: 10 * m("n_symbols") > m("n_words")),
        Rule("exclamation_marks", lambda m: 5 * count_characters(F.col("text"), "!") > m("n_words")),
        Rule("capitals", lambda m: 2 * count_characters(F.col("text"), r"\p{Lu}") > m("word_chars")),
        Rule("repeated_lines", lambda m: 2 * m("n_dup_lines") > F.size(F.split("text", "\n"))),
    ]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time however often it is mentioned."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def on_demand(name: str) -> Column:
    """A measure as an expression over ``text`` and ``n_words``, computed only where a rule gets to ask for it."""
    text = F.col("text")
    if name == "word_chars":
        return F.length(F.regexp_replace(text, T.BLANK_RUN, ""))
    if name == "n_symbols":
        return count_characters(text, "#*$%&|<>")
    if name == "n_dup_lines":
        return _once(lines_of(text), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    if name == "n_repeat_words":
        return _once(_once(T.words(text), windows_of), repeated_words)
    return F.col(name)


def order_rules(sample: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """``rules`` by rejections per second on ``sample`` (text, n_words), best first.

    Each rule is timed with all it takes to compute its measures. Without rows
    the given order stays.
    """
    sample = sample.select("text", "n_words").persist()
    try:
        n = sample.count()
        worth = {}
        for rule in rules if n else ():
            began = time.perf_counter()
            rejected = sample.select(F.count_if(rule.rejects(on_demand))).first()[0]
            worth[rule.name] = rejected / n / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda r: -worth.get(r.name, 0))


def cascade(rules: Sequence[Rule], measure: Measure = F.col) -> Column:
    """The name of the first rule in this order that rejects the row, else null."""
    out = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        out = out.when(rule.rejects(measure), F.lit(rule.name))
    return out


def ordered_for(docs: DataFrame, text_col: str, rules: Sequence[Rule] | None) -> list[Rule]:
    """``rules`` (by default all) in the order that suits ``docs``.

    Costs and selectivities are estimated on a few texts of moderate length,
    which bounds what the driver gets.
    """
    text = docs[f"`{text_col}`"].cast("string")
    # take() reads as few partitions as it needs; a limit() would visit all of them.
    texts = docs.where(F.octet_length(text) <= SAMPLE_BYTES).select(text.alias("text")).take(SAMPLE_ROWS)
    sample = docs.sparkSession.createDataFrame(texts, "text string")
    return order_rules(sample.withColumn("n_words", F.size(T.words(F.col("text")))), default_rules() if rules is None else rules)


def judge(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] | None = None) -> DataFrame:
    """The columns of :func:`measured` and ``kept``, false if a rule rejects the document.

    One row for each row of ``docs``, repeated rows included. A rule that has
    no answer (null) doesn't reject.
    """
    return measured(docs, text_col).withColumn("kept", cascade(ordered_for(docs, text_col, rules)).isNull())


def keep_good(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] | None = None) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their own columns.

    Only the number of words is known of every document; each rule computes
    what else it needs for those that passed the rules before it. Null and empty
    texts have no words and go, as do short ones; repeated rows share their fate.

    The filter also asks for a row number. Spark would otherwise move it below
    the count of words and repeat this for each mention in a rule.
    """
    text = F.coalesce(docs[f"`{text_col}`"].cast("string"), F.lit(""))
    rows = docs.select(
        T.whole_row(docs).alias("doc"), text.alias("text"), F.size(T.words(text)).alias("n_words"), F.monotonically_increasing_id().alias("row")
    )
    failed = cascade(ordered_for(docs, text_col, rules), on_demand)
    return rows.where(failed.isNull() & (F.col("row") >= 0)).select("doc.*")
