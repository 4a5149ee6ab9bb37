"""Preparing the ``documents`` table of a folder for language-model training.

:data:`STAGES` run in order, each on the rows that the one before kept. Each
stage takes ``(spark, docs, root)`` and returns a DataFrame; ``root`` is the
folder with the corpus tables. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import byte_bpe, decontamination, line_dedup, near_duplicates, quality_rules
from cartwheel.llm.workspace import Workspace


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    return line_dedup.clean_lines(docs, min_docs=10)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of similar ones."""
    return near_duplicates.keep_first(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as token ids: doc_id, lang, source, n_tokens, ids and whether they decode to the text.

    ``ids`` holds little-endian unsigned 32-bit integers. The vocabulary is
    taken from the folder that the environment variable TOKENIZER_DIR names.
    """
    round_trip = byte_bpe.round_trip(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = docs.select("doc_id", "lang", "source", "text", round_trip("text").alias("coded"))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        "coded.ids",
        (F.col("coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("quality rules", quality),
    ("line dedup", shared_lines),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next reads it."""
    space = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = space.write(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
