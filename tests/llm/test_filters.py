"""Quality rules, line dedup, near duplicates and decontamination against plain versions of themselves."""

import collections
import itertools
import random

import numpy as np
import pytest

from cartwheel.llm import decontamination, line_dedup, near_duplicates, quality_rules
from tests.llm.rows import SCHEMA, WORDS, documents, folded, sentence

BLANKS = " \t\n\x0b\x0c\r"


def test_measures_equal_a_plain_count(spark):
    docs = documents(spark)
    got = quality_rules.judge(docs).select("doc.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept").collect()
    assert len(got) == docs.count()
    for text, n, chars, symbols, dup, repeat, kept in got:
        text = text or ""
        words = WORDS.findall(text)
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (n, chars, dup, repeat) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert not kept or (n >= 50 and 2 * repeat <= n)


def test_verdict_does_not_depend_on_the_order_of_rules(spark):
    rows = quality_rules.measured(documents(spark))
    rules = quality_rules.default_rules()
    a, b = quality_rules.cascade(rules).isNull(), quality_rules.cascade(rules[::-1]).isNull()
    assert rows.where(a != b).count() == 0
    assert {r.name for r in quality_rules.order_rules(rows, rules)} == {r.name for r in rules}


def test_kept_rows_have_all_their_columns(spark):
    docs = documents(spark)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert kept.count() == quality_rules.judge(docs).where("kept").count() > 0


@pytest.mark.parametrize("batches", [1, 6])
def test_shared_lines_go_from_all_documents(spark, batches):
    docs = documents(spark)
    key = lambda line: folded(line.strip(BLANKS))
    texts = [r.text or "" for r in docs.select("text").collect()]
    held = collections.Counter(k for t in texts for k in {key(x) for x in t.split("\n")} if k)
    want = collections.Counter()
    for t in texts:
        kept = [x for x in t.split("\n") if held[key(x)] < 10]
        want["\n".join(kept), len(t.split("\n")), len(t.split("\n")) - len(kept)] += 1
    got = line_dedup.drop_repeated_lines(docs, batches=batches).select("kept", "n_lines", "n_dropped")
    assert collections.Counter(map(tuple, got.collect())) == want
    assert any(dropped for _, _, dropped in want)


def shingle_set(text):
    words = WORDS.findall(folded(text or ""))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_equal_all_comparisons(spark):
    docs = documents(spark)
    sets = [shingle_set(r.text) for r in docs.collect()]
    links = [sum(a == b or len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    got = near_duplicates.classes(docs)
    assert sorted(r.n_links for r in got.collect()) == sorted(links)
    first = near_duplicates.keep_first(docs)
    assert first.columns == docs.columns
    assert first.count() == got.where("first").select("key").distinct().count()
    left = [shingle_set(r.text) for r in first.collect()]
    assert all(a is b or len(a & b) < 0.8 * len(a | b) for a in left for b in left)


def test_large_groups_of_similar_texts_are_compared_in_blocks(spark):
    rnd = random.Random(3)
    base = sentence(rnd, 200).split()
    texts = [" ".join([*base[:k % 200], f"new{k}", *base[k % 200 + 1 :]]) for k in range(1300)]
    got = near_duplicates.classes(documents(spark, texts).where("doc_id IS NOT NULL").dropDuplicates(["text"]))
    assert {r.class_id for r in got.select("class_id").distinct().collect()} == {0}
    assert got.agg({"n_links": "min"}).first()[0] == got.count() - 1


def test_pages_of_one_template_are_told_apart_by_their_sketches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "BUCKET", 24)
    compared = []
    links = near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", lambda rows, nodes, maybe, *rest: compared.append(maybe) or links(rows, nodes, maybe, *rest))
    template = " ".join(f"menu{k}" for k in range(90))
    texts = [f"{template} " + " ".join(f"page{k}word{j}" for j in range(50)) for k in range(150)]
    texts += [f"{x} edited{k} twice" for k, x in enumerate(texts[:40] + texts[:5])]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")
    sets = [shingle_set(x) for x in texts]
    want = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    assert [r.n_links for r in near_duplicates.classes(docs).orderBy("id").collect()] == want
    assert {want[0], want[10], want[149]} == {2, 1, 0}
    groups = compared[0].groupBy("root").count().collect()
    assert max(r["count"] for r in groups) <= 3


def test_sketch_tree_joins_what_pairs_join():
    rnd = np.random.default_rng(4)
    least = near_duplicates.least_matches(0.8, 1e-6)
    seeds = rnd.integers(0, 256, (6, near_duplicates.HASHES), dtype=np.uint8)
    sketches = seeds[rnd.integers(0, 6, 80)]
    changed = rnd.random(sketches.shape) < 0.25 * rnd.random((80, 1))
    sketches = np.where(changed, rnd.integers(0, 256, sketches.shape, dtype=np.uint8), sketches)
    stay = [(a, b) for a, b in itertools.combinations(range(80), 2) if all((sketches[a, :n] == sketches[b, :n]).sum() >= m for n, m in least.items())]
    label = list(range(80))
    for a, b in stay * 8:
        label[a] = label[b] = min(label[a], label[b])
    source = near_duplicates.sketch_tree(sketches, least)
    for _ in range(80):
        source = source[source]
    assert source.tolist() == label


def test_passages_are_found_although_words_differ(spark):
    rnd = random.Random(5)
    items = [sentence(random.Random(100 + k), 40) for k in range(5)]
    changed = items[0].split()
    changed[7], changed[21] = "other", "words"
    noise = lambda: " ".join(f"noise{rnd.randint(0, 10**6)}" for _ in range(30))
    values = [f"{noise()} {' '.join(changed)} {noise()}", items[1].upper().replace("É", "é").replace("Ü", "ü").replace("Ï", "ï"), noise(), items[2][:60], None, ""]
    docs = documents(spark, values)
    benchmark = spark.createDataFrame([*enumerate(items), (9, items[0]), (10, None), (11, "too short")], "item_id int, text string")
    found = {(r.id, r.item_id): r for r in decontamination.overlaps(docs, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1)}
    assert found[0, 0].length - found[0, 0].matching == 2
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {2, 3, 4, 5}


def test_each_passage_with_a_fifth_of_its_words_replaced_is_found(spark):
    items, texts, want = [], [], {}
    for n in range(10, 21):
        items.append([f"item{n}word{k}" for k in range(n)])
        for gone in itertools.combinations(range(n), min(n // 5, 3)):
            if n in (10, 13, 15) or gone[0] < 2 or gone[-1] > n - 3:
                want[len(texts)] = (n - 10, 3, n, n - len(gone))
                texts.append(" ".join(["a", "b", "c", *("other" if k in gone else w for k, w in enumerate(items[-1])), "d"]))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")
    benchmark = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id int, text string")
    found = decontamination.overlaps(docs, benchmark).collect()
    assert {r.id: (r.item_id, r.start, r.length, r.matching) for r in found} == want


def test_short_items_are_found_whole_and_unchanged(spark):
    items = [" ".join(f"item{n}word{k}" for k in range(n)) for n in range(5, 10)]
    texts = [f"before {x} after" for x in items] + [x.replace("word2", "other") for x in items] + [x.rsplit(" ", 1)[0] for x in items]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id int, text string")
    found = decontamination.overlaps(docs, benchmark).collect()
    assert {(r.id, r.item_id, r.start, r.length, r.matching) for r in found} == {(k, k, 1, k + 5, k + 5) for k in range(1, 5)}


def test_longest_overlap_equals_all_comparisons():
    rnd = np.random.default_rng(8)
    for _ in range(500):
        equal = rnd.random(rnd.integers(0, 30)) < 0.75
        stretches = [(b - a, equal[a:b].sum()) for a in range(len(equal)) for b in range(a + 1, len(equal) + 1)]
        start, end = decontamination.longest_overlap(equal, 0.8)
        assert (end - start, equal[start:end].sum()) == max((x for x in stretches if 5 * x[1] >= 4 * x[0]), default=(0, 0))


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id int, text string")
    assert quality_rules.keep_good(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert near_duplicates.keep_first(none).count() == 0
    assert decontamination.overlaps(none, benchmark).count() == 0
    docs = documents(spark)
    assert decontamination.drop_contaminated(docs, benchmark).count() == docs.count()
