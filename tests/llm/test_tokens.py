"""Tokenizers against the libraries that define them."""

import os
import random

import numpy as np
import pytest
import tiktoken
import tokenizers

from cartwheel.llm import byte_bpe, queries, token_counts
from tests.conftest import sf_dir
from tests.llm.rows import documents, texts

FOLDER = os.environ["TOKENIZER_DIR"]
LETTERS = "aàbéß ñ  \n\t.,!?'s'll12३９Σς中文字\x1c\x85\xa0İI🙂👩‍👧AB"


def odd_texts():
    rnd = random.Random(1)
    made = ["".join(rnd.choice(LETTERS) for _ in range(rnd.randint(0, 60))) for _ in range(500)]
    return [*(t or "" for t in texts()), *made, "a" * 3000, " " * 200 + "x", "<|endoftext|>x<|startoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(f"{FOLDER}/byte_bpe_multi_50k.tiktoken", "rb") as f:
        return byte_bpe.Vocabulary(f.read())


def test_encoding_equals_the_library_and_decodes(vocabulary):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    values = odd_texts()
    for text, ids in zip(values, vocabulary.encode_all(values), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert vocabulary.decode(ids) == text.encode()


def test_edits_give_the_encoding_of_the_new_text(vocabulary):
    rnd, text = random.Random(2), ""
    edited = byte_bpe.EditableText(vocabulary)
    for _ in range(200):
        start = rnd.randint(0, len(text))
        end = min(len(text), start + rnd.choice([0, 0, 1, 5]))
        new = "".join(rnd.choice(LETTERS) for _ in range(rnd.randint(0, 9)))
        edited.replace(start, end, new)
        text = text[:start] + new + text[end:]
        assert edited.ids() == vocabulary.encode(text)


def test_a_prefix_table_follows_appends_and_edits(vocabulary):
    table = byte_bpe.PrefixTable(vocabulary, b"unbeliev")
    table.append(b"ablexyz")
    table.replace(3, 5, b"QQ")
    assert table.last == byte_bpe.PrefixTable(vocabulary, b"unbQQievablexyz").last


def test_counts_equal_the_library():
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as f:
        mine = token_counts.WordBpe(f.read())
    library = tokenizers.Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    values = odd_texts()
    assert mine.count(values) == [len(e.ids) for e in library.encode_batch(values, add_special_tokens=False)]


def test_column_functions_take_nulls(spark):
    encode, decode = byte_bpe.codec(spark, f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    count = token_counts.token_counter(spark, f"{FOLDER}/word_bpe_49k.json")
    rows = documents(spark).select("text", encode("text").alias("ids"), count("text").alias("n"))
    for text, n, decoded in rows.select("text", "n", decode("ids")).collect():
        assert bytes(decoded) == (text or "").encode() and (n > 0) == bool((text or "").strip())


def test_a_round_trip_equals_encoding_and_decoding(spark):
    encode, decode = byte_bpe.codec(spark, f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    both = byte_bpe.round_trip(spark, f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    made = [(t,) for t in [None, *odd_texts()]]
    rows = spark.createDataFrame(made, "text string").select("text", encode("text").alias("ids"), both("text").alias("both"))
    for text, ids, decoded, (ids_too, decoded_too) in rows.select("text", "ids", decode("ids"), "both").collect():
        assert ids == ids_too and decoded == decoded_too == (text or "").encode()


def test_one_worker_per_task_encodes_and_decodes(spark):
    plan = queries.encoded_documents(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
