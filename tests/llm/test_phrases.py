"""Phrase counts and scores against a plain count of all phrases."""

import collections
import random
import re

import pytest

from cartwheel.llm import phrases
from tests.llm.rows import folded


def plain(docs, min_count, best):
    f, n = collections.Counter(), collections.Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = collections.defaultdict(list)
    for (lang, *p), a in f.items():
        if len(p) < 2 or a < min_count:
            continue
        inside = (c for (other, *q), c in f.items() if other == lang and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
        if any(100 * c >= 80 * a for c in inside):
            continue
        cuts = [(2000000 * a // (f[lang, *p[:k]] + f[lang, *p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        out[lang].append((-score, -a, " ".join(p).encode(), f[lang, *p[:k]], f[lang, *p[k:]]))
    return sorted(
        (lang, rank, p.decode(), -a, l, r, n[lang], -score)
        for lang, rows in out.items()
        for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:best], 1)
    )


def corpus():
    rnd = random.Random(5)
    fixed = ["New York City", "new york", "a\tb", "Élan vital", "élan Vital", "is it not"]
    out = [(None, None), ("en", ""), ("en", " \n.;"), ("", "x y"), (None, "one two " * 500)]
    for k in range(150):
        words = [rnd.choice(fixed + list("abcdef")) + rnd.choice(["", "", "", ",", ".", "\r\n", "  "]) for _ in range(rnd.randint(1, 60))]
        out.append((["en", "fr", None][k % 3], " ".join(words)))
    return out + out[-5:]


@pytest.mark.parametrize("min_count, best", [(5, 2000), (12, 20)])
def test_phrases_equal_a_plain_count(spark, min_count, best):
    rows = corpus()
    docs = spark.createDataFrame([(t, g, "x", "y", 1) for g, t in rows], "text string, lang string, phrase string, w0 string, n int")
    got = phrases.collocations(docs, min_count=min_count, best=best)
    assert sorted(map(tuple, got.collect())) == plain(rows, min_count, best)


def test_a_full_pair_filter_changes_no_count(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame([(t, g) for g, t in rows], "text string, lang string")
    monkeypatch.setattr(phrases, "MOST_BITS", 64)
    assert sorted(map(tuple, phrases.collocations(docs, min_count=5).collect())) == plain(rows, 5, 2000)


def test_only_frequent_phrases_are_shuffled(spark):
    rnd = random.Random(3)
    # Any two of the ten words follow each other often, any three rarely.
    docs = spark.createDataFrame([("en", " ".join(rnd.choices("abcdefghij", k=6000)))], "lang string, text string")
    frequent = phrases._frequent(docs, 4, 30)
    windows = docs.mapInArrow(phrases._windows(4, frequent), "lang string, w0 string, w1 string, w2 string, w3 string, n bigint")
    assert windows.count() <= 100 + 10 + 1


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
