"""Dropping lines that many documents share.

How many documents hold a line is kept in levelled runs: tables of
(line hash, documents), bucketed and sorted by the hash. A new batch of
documents is merge-joined against the runs, which leaves out lines already
known to be frequent, and its remaining counts become a run of their own.
When a level holds :data:`FANOUT` runs they are merged into one run of the
next level, so a corpus of any number of batches is spread over few runs.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import text as T
from cartwheel.llm.workspace import Workspace

FANOUT = 4


def line_hashes(text: Column) -> Column:
    """A 128-bit hash per ``\\n``-separated line, null for blank lines.

    Lines are equal if they agree after stripping blanks at both ends and
    lower-casing A-Z.
    """
    lines = F.transform(F.split(T.ascii_folded(text), "\n"), lambda x: F.btrim(x, F.lit(T.BLANKS)))
    return F.transform(lines, lambda x: F.when(x != "", F.unhex(F.md5(x))))


class LineRuns:
    """Document counts of lines over all batches added so far."""

    def __init__(self, spark: SparkSession, min_docs: int, buckets: int | None = None):
        self.spark = spark
        self.min_docs = min_docs
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.space = Workspace(spark, "line-runs")
        self.levels: list[list[str]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Add a batch: a ``line`` row for each document and distinct line of it."""
        counts = lines.groupBy("line").agg(F.count("*").alias("docs"))
        for run in self._tables():
            known = run.where(F.col("docs") >= self.min_docs).select("line")
            counts = counts.join(known.hint("merge"), "line", "left_anti")
        self._store(counts, 0)

    def frequent(self) -> DataFrame:
        """The lines found in at least ``min_docs`` documents."""
        return self._merged(self._tables()).where(F.col("docs") >= self.min_docs).select("line")

    def close(self) -> None:
        """Forget the runs; results read from them must have been written before."""
        for level, tables in enumerate(self.levels):
            self._forget(tables)
            self.levels[level] = []

    def _tables(self) -> list[DataFrame]:
        return [self.spark.table(t) for tables in self.levels for t in tables]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("line").agg(F.sum("docs").alias("docs"))

    def _store(self, counts: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (
            counts.repartition(self.buckets, "line")
            .write.option("path", f"{self.space.path}/{name}")
            .bucketBy(self.buckets, "line")
            .sortBy("line")
            .saveAsTable(name)
        )
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) >= FANOUT:
            full = self.levels[level]
            self._store(self._merged([self.spark.table(t) for t in full]), level + 1)
            self.levels[level] = []
            self._forget(full)

    def _forget(self, tables: list[str]) -> None:
        for name in tables:
            self.spark.sql(f"DROP TABLE {name}")
            self.space.drop(name)


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, batches: int = 4
) -> DataFrame:
    """Drop the lines found in at least ``min_docs`` documents from all of them.

    Returns ``doc`` (the whole row), ``kept`` (the other lines, joined by
    ``\\n``), ``n_lines`` (before) and ``n_dropped``. Every row of ``docs``
    counts as a document, repeated rows too, and gives one row. A null text
    is one empty line; blank lines always stay. ``batches`` only bounds how
    much is counted at a time.
    """
    space = Workspace(docs.sparkSession, "line-dedup")
    text = F.coalesce(docs[f"`{text_col}`"].cast("string"), F.lit(""))
    key = T.row_key(docs[f"`{id_col}`"], text)
    hashed = docs.select(key.alias("key"), line_hashes(text).alias("lines"))
    hashed = hashed.withColumn("batch", F.pmod(F.xxhash64("key"), F.lit(batches)))
    hashed = space.write(hashed, "hashes", "batch")

    runs = LineRuns(docs.sparkSession, min_docs)
    for batch in range(batches):
        lines = hashed.where(F.col("batch") == batch).select(F.explode(F.array_distinct("lines")).alias("line"))
        runs.add(lines.where("line IS NOT NULL"))
    frequent = space.write(runs.frequent(), "frequent")
    runs.close()

    # An inner join against one row for each frequent line: a line that a third
    # of the documents share is split like any skewed join key.
    places = (
        hashed.select("key", F.posexplode("lines").alias("at", "line"))
        .where("line IS NOT NULL")
        .join(frequent, "line")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("at")).alias("dropped"))
    )
    rows = docs.select(key.alias("key"), T.whole_row(docs).alias("doc"), text.alias("text"))
    split = rows.join(places, "key", "left").select(
        "doc",
        F.split("text", "\n").alias("lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
    )
    return split.select(
        "doc",
        F.array_join(_without(F.col("lines"), F.col("dropped")), "\n").alias("kept"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )


def _without(items: Column, places: Column) -> Column:
    """``items`` without those at the ascending zero-based ``places``.

    Joins the slices between neighbouring places, so the work grows with the
    number of lines even where most of them go.
    """
    ends = F.concat(places, F.array(F.size(items)))

    def between(end: Column, k: Column) -> Column:
        start = F.when(k == 0, F.lit(0)).otherwise(F.get(places, k - 1) + 1)
        return F.slice(items, start + 1, end - start)

    return F.flatten(F.transform(ends, between))


def clean_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``docs`` (doc_id, text, n_chars and any others) with shared lines dropped from ``text``.

    ``n_chars`` follows the new text.
    """
    kept = drop_repeated_lines(docs, min_docs=min_docs)
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return kept.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
