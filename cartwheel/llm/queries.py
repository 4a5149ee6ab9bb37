"""The corpus operators applied to the tables of one folder.

Each query takes a session and the folder holding ``documents.parquet``,
``pages.parquet`` and the other corpus tables, and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (
    byte_bpe,
    chat,
    class_lm,
    decontamination,
    html_wrappers,
    line_dedup,
    minhash,
    near_duplicates,
    phrases,
    quality_classifier,
    quality_rules,
    token_counts,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _remainder(modulus: int) -> Column:
    """Splits documents by id, the same way in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, those dropped as shared by ten documents or more, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(_table(spark, root, "documents"), min_docs=10)
    return kept.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the measures of the quality rules and whether it passes them."""
    judged = quality_rules.judge(_table(spark, root, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        "kept",
    )


def training_chats(spark: SparkSession, root: str) -> DataFrame:
    """The conversations that no longer one continues, as training texts."""
    return chat.render(_table(spark, root, "conversations"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its class of near duplicates and the number of documents it is linked to."""
    found = near_duplicates.classes(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "n_links")


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Per document and benchmark item of which it holds a passage: where it is and how much of it matches."""
    found = decontamination.overlaps(
        _table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark")
    )
    return found.select(F.col("id").alias("doc_id"), "item_id", "start", "length", "matching")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of tokens and digests of the token ids and of the text decoded from them."""
    round_trip = byte_bpe.round_trip(spark, _tokenizer("byte_bpe_multi_50k.tiktoken"))
    encoded = _table(spark, root, "documents").select("doc_id", round_trip("text").alias("text"))
    return encoded.select(
        "doc_id",
        (F.octet_length("text.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("text.ids", 256).alias("ids_sha256"),
        F.sha2("text.decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, its tokens and whether these exceed a context of 2048."""
    count = token_counts.token_counter(spark, _tokenizer("word_bpe_49k.json"))
    text = F.coalesce("text", F.lit(""))
    counted = _table(spark, root, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count("text").alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the chance of good quality, learned from the labels of three quarters of the ids."""
    labels = _table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality_classifier.scores(
        _table(spark, root, "documents").select("doc_id", "text"), labels, training=_remainder(4) != 2
    )
    scored = scored.select("doc.doc_id", "score")
    return scored.select(
        "doc_id",
        (_remainder(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per web page: its main text and the length of that."""
    texts = html_wrappers.extract(_table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.select("doc.page_id", "doc.url", "text", F.length("text").cast("long").alias("n_chars"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its log10 probability by word frequencies and by a class model, both learned from six sevenths."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    scored = class_lm.scores(docs, training=_remainder(7) != 2)
    return scored.select(
        F.col("id").alias("doc_id"),
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of shingles and the lowest document that a chain of near copies leads to."""
    return minhash.near_copies(_table(spark, root, "documents").select("doc_id", "text")).withColumnRenamed("id", "doc_id")


def phrase_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Per language: the 2000 phrases that stand together more often than their parts do elsewhere."""
    return phrases.collocations(_table(spark, root, "documents").select("lang", "text"))
