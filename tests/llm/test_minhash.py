"""Groups of near copies against comparisons of all texts."""

import random

import pytest

from cartwheel.llm import minhash
from tests.llm.rows import SCHEMA, WORDS, documents, folded, sentence


def shingle_set(text):
    words = WORDS.findall(folded(text or ""))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def plain(rows, percent=85):
    """doc_id, set size and lowest linked id of each row."""
    sets = [shingle_set(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= percent * (len(a) + len(sets[j]) - common) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    out = []
    for (doc_id, _), s, g in zip(rows, sets, group, strict=True):
        ids = [i for (i, _), other in zip(rows, group, strict=True) if other == g and i is not None]
        lowest = min(ids, default=None)
        out.append((doc_id, len(s), lowest, doc_id == lowest))
    return sorted(out, key=str)


def found(docs):
    return sorted(map(tuple, minhash.near_copies(docs).collect()), key=str)


def test_groups_equal_all_comparisons(spark):
    docs = documents(spark)
    assert found(docs) == plain([(r.doc_id, r.text) for r in docs.collect()])


@pytest.mark.parametrize("block", [8, 512])
def test_chains_and_pages_from_one_template(spark, monkeypatch, block):
    """Texts drift a little from one to the next; others share a long common part but are no copies."""
    monkeypatch.setattr(minhash, "BLOCK", block)
    rnd = random.Random(9)
    words = sentence(rnd, 200).split()
    texts = []
    for k in range(60):
        words[(7 * k) % len(words)] = f"edit{k}"
        texts.append(" ".join(words))
    common = sentence(rnd, 150)
    texts += [f"{common} {sentence(rnd, rnd.randint(20, 60))}" for _ in range(60)]
    rnd.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "k", "d", 1, ["w"]) for i, t in rows], SCHEMA)
    assert found(docs) == plain(rows)


def test_an_empty_table_has_no_groups(spark):
    assert minhash.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
