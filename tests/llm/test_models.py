"""Chats, web pages, the quality classifier and the language model."""

import collections
import math
import random
import time

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import chat, class_lm, html_wrappers, quality_classifier
from tests.llm.rows import WORDS, documents, folded, sentence


def test_only_maximal_conversations_stay(spark):
    # Made-up chat turns: conversation 1 begins 2, 3 equals 2, 4 differs in a role.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", "yes <|im_end|>"), (3, 0, "user", "hi"), (3, 1, "bot", "yes <|im_end|>"),
             (4, 0, "bot", "hi"), (4, 0, "bot", "hi"), (None, 5, "user", "alone"), (6, None, None, None)]
    rows = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string").withColumn("n", F.lit(1))
    got = {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in chat.render(rows).collect()}
    assert got == {
        2: (2, 2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>bot\nyes < |im_end|><|im_end|>"),
        4: (1, 1, "<|im_start|>bot\nhi<|im_end|>"),
        None: (1, 1, "<|im_start|>user\nalone<|im_end|>"),
        6: (1, 1, "<|im_start|>unknown\n<|im_end|>"),
    }
    assert chat.render(rows.limit(0)).count() == 0


def page(k, body):
    return (k, "http://Host.example/a", f"<html><head><title>t{k}</title></head><body><div class=top>Site name</div><div id=c{k}>"
            f"<h1>Title {k}</h1>{body}<div class='post-comments'><p>Nice {k}!</div></div><div class=legal>All rights</div><script>'</p>'</script></body>")


def test_wrapper_finds_the_article_of_an_unmarked_template(spark):
    rows = [page(k, f"<p>First  {k} &amp; more<p>Second <b>{k * 7}</b><ul><li>a{k}<li>b</ul>") for k in range(8)]
    rows += [(100, None, None), (101, "not a url", ""), (102, "http://other.example", "just text")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.text for r in html_wrappers.extract(pages).select("doc.page_id", "text").collect()}
    for k in range(8):
        assert got[k] == f"Title {k}\nFirst {k} & more\nSecond {k * 7}\na{k}\nb"
    assert (got[100], got[101], got[102]) == ("", "", "just text")
    assert html_wrappers.extract(pages.limit(0)).count() == 0


def texts_of(spark, bodies):
    rows = [(k, "http://host.example/", f"<html><head><title>t</title></head>{body}</html>") for k, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    return {r.page_id: r.text for r in html_wrappers.extract(pages).select("doc.page_id", "text").collect()}


@pytest.mark.parametrize("start, end", [("<article>", "</article>"), ("<div class=post>", "</div>"), ("", ""), ("<article><div>", "</div></article>")])
def test_copies_of_one_article_keep_what_they_share(spark, start, end):
    text = "<h1>One title</h1><h2>Same part</h2><div class=entry><p>Same words</p><p>Edit {}</p></div>"
    got = texts_of(spark, [f"<body><nav>Menu</nav>{start}{text.format(k)}{end}<div class=legal>All rights</div></body>" for k in range(6)])
    assert got == {k: f"One title\nSame part\nSame words\nEdit {k}" for k in range(6)}


@pytest.mark.parametrize(
    "start, end",
    [("<body class=has-sidebar>", ""), ("<body><main class=search-results>", "</main>"), ("<body><form id=all>", "</form>"),
     ("<body><form><div class='page no-comments'>", "</div></form>")],
)
@pytest.mark.parametrize("tag", ["article class='post no-comments'", "div"])
def test_marks_around_the_whole_text_remove_nothing(spark, start, end, tag):
    text = "<h1>Title {0}</h1><p>Text {0} of some length</p>"
    comments = "<div class=comments><p>A comment that is much longer than the text itself</p></div>"
    bodies = [f"{start}<nav>Menu</nav><{tag}>{text.format(k)}</{tag.split()[0]}>{comments if k % 2 else ''}{end}" for k in range(3)]
    assert texts_of(spark, bodies) == {k: f"Title {k}\nText {k} of some length" for k in range(3)}


def test_text_beside_the_largest_element_stays(spark):
    table = "<table><tr><td>A long table with many more words than the paragraphs {0}</td></tr></table>"
    layouts = {
        "<h1>Site name</h1><div><h2>Post {0}</h2><div class=entry><p>Long text of the post {0}</p><p>More</p></div></div>": "Post {0}\nLong text of the post {0}\nMore",
        f"<div><p>Before {{0}}</p>{table}<p>After</p></div>": "Before {0}\nA long table with many more words than the paragraphs {0}\nAfter",
        "<div>Loose {0}<pre>A long listing that outweighs the rest {0}</pre></div>": "Loose {0}\nA long listing that outweighs the rest {0}",
    }
    for layout, wanted in layouts.items():
        got = texts_of(spark, [f"<body><nav>Menu</nav>{layout.format(k)}</body>" for k in range(6)])
        assert {k: v.removeprefix("Site name\n") for k, v in got.items()} == {k: wanted.format(k) for k in range(6)}


def test_classifier_is_right_on_held_out_texts(spark):
    rnd = random.Random(4)
    good = [sentence(rnd, rnd.randint(60, 200)) for _ in range(150)]
    bad = [" ".join(w + "***" for w in t.split()) for t in good[:75]] + ["BUY NOW!! " * 60 + t for t in good[75:]]
    docs = documents(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(k, int(k < 150)) for k in range(300)] + [(1, None)], "doc_id bigint, label int")
    scored = quality_classifier.scores(docs, labels, F.col("doc_id") % 3 != 0).select("doc.doc_id", "score").collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    held = [(r.doc_id < 150) == (r.score >= 0.7) for r in scored if r.doc_id is not None and r.doc_id % 3 == 0 and r.doc_id < 300]
    assert sum(held) >= 0.95 * len(held)
    untaught = quality_classifier.scores(docs, labels.limit(0), F.lit(True))
    assert untaught.where("score != 0.5").count() == 0


def test_language_model_beats_word_frequencies(spark):
    rnd = random.Random(6)
    voices = [[f"{a}{k}" for k in range(60)] for a in ("la", "Der", "thé")]
    texts = [" ".join(rnd.choice(v) for _ in range(40)) for v in voices for _ in range(60)]
    docs = documents(spark, [*texts, None, "", "unseen words only"])
    training = F.col("doc_id") % 5 != 0
    got = class_lm.scores(docs, training).collect()
    taught = [folded(r.text or "") for r in docs.where(training).collect()]
    counts = collections.Counter(w for t in taught for w in [*WORDS.findall(t), None])
    total, distinct = sum(counts.values()), len(counts)
    wanted = sorted(
        round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in [*WORDS.findall(folded(r.text or "")), None]), 6)
        for r in docs.collect()
    )
    assert sorted(round(r.base_score, 6) for r in got) == wanted
    assert {r.train_tokens for r in got} == {total}
    held = [r for r in got if not r.training and r.n_tokens > 20]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.score < 0 for r in got)
    assert class_lm.scores(docs.limit(0), training).count() == 0


def test_rare_words_have_classes_of_their_own(spark):
    # More words than are clustered one by one, all with the same ending; the last ones occur least.
    first, second = ([f"{a}{k}xyz" for k in range(45_000)] for a in "pq")
    pairs = [*zip(first, second, strict=True)]
    pairs = [*pairs, *pairs, *pairs[:30_000]]
    text = lambda one, two: " ".join([*(f"la {w}" for w in one), *(f"der {w}" for w in two)])
    texts = [text(*zip(*pairs[k : k + 50], strict=True)) for k in range(0, len(pairs), 50)]
    rare = pairs[44_900:45_000]
    texts += [text(*zip(*rare, strict=True)), text(*zip(*(x[::-1] for x in rare), strict=True))]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")
    right, wrong = class_lm.scores(docs, F.col("doc_id") < len(texts) - 2).where("NOT training").orderBy("id").collect()
    assert right.n_known == wrong.n_known == right.n_tokens
    assert right.base_score == pytest.approx(wrong.base_score)
    assert right.score > wrong.score + 100


def test_names_are_read_as_a_whole(spark):
    """Sections of the text whose names merely contain a word for something else, and real ones of these."""
    text = (
        "<h1>T{0}</h1><p>Text {0}</p><section id='related-work'><h2>Related work</h2><p>Others {0}</p></section>"
        "<div class='share-price'>Price {0}</div><p data-x=don't data-id='ad'>Text isn't lost</p>"
        "<div class='related-posts'>Read next</div><div id=cookie_banner>Cookies?</div><div class='adSlot-3'>Buy</div>"
    )
    wanted = "T{0}\nText {0}\nRelated work\nOthers {0}\nPrice {0}\nText isn't lost"
    for tag in ("article", "div"):
        got = texts_of(spark, [f"<body><{tag}>{text.format(k)}</{tag}></body>" for k in range(6)])
        assert got == {k: wanted.format(k) for k in range(6)}


@pytest.mark.parametrize("copies", [1, 4, 5, 9])
def test_a_list_inside_the_text_stays_however_many_pages_share_it(spark, copies):
    body = "<body><div class=post><h1>T{0}</h1><p>Before {0}</p><ul><li>same</li><li>list</li></ul><p>After {0}</p></div></body>"
    assert texts_of(spark, [body.format(k) for k in range(copies)]) == {k: f"T{k}\nBefore {k}\nsame\nlist\nAfter {k}" for k in range(copies)}


def test_odd_pages_take_no_time_and_lose_no_text():
    deep = "<div>" * 100_000 + "deep<nav>menu<div>more menu</div></nav>text" + "</div>" * 50_000 + "outer"
    assert html_wrappers.main_text(f"<p>Start</p>{deep}") == "Start\ndeep\ntext\nouter"
    odd = {
        "<p a=\"x' b='>one</p>": 20_000,
        "<a <b ": 200_000,
        "<a =\">\"": 150_000,
        "<td>x</td></ul>": 60_000,
        "<!-- <p> ": 100_000,
    }
    for part, times in odd.items():
        started = time.process_time()
        html_wrappers.main_text("<p>Start</p>" + "<div>" * 1000 + part * times)
        assert time.process_time() - started < 20, part
