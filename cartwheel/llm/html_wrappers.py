"""Extracting the main text of web pages with wrappers learned per host.

The pages of a host come from few templates. A wrapper is a union-free
regular expression over their block elements: a sequence of elements, each of
them possibly optional or repeated, whose texts are constant or slots. It is
inferred by aligning one page after the other with the wrapper so far and
generalising where they differ. Wrappers can be aligned with each other too,
so each task learns from its own pages and the results are merged. The
wrapper tells which element holds the article and which texts are template.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartwheel.llm.html_pages import MARK, OTHER_TAGS, Block, clean, is_other, parse
from cartwheel.llm.workspace import Workspace

#: Headings and paragraphs.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Pages on which a text must be the same to count as part of the template.
TEMPLATE_PAGES = 5
#: Hosts whose wrappers a task holds before it hands them on.
HOSTS_HELD = 1000
SALTS = 32


def read(html: str) -> Block:
    """The page as a tree in which no element around the main text is marked as something else.

    A form or an element of class "has-sidebar" can enclose all of a page. It
    does if an article inside has more text than all that is left without
    it, or, where nothing left is a paragraph, if paragraphs inside have.
    """
    page = parse(html)
    articles: list[tuple[int, tuple[Block, ...]]] = []
    passages: list[tuple[int, tuple[Block, ...]]] = []
    paragraphs_left = False

    def weigh(block: Block, marked: tuple[Block, ...]) -> int:
        nonlocal paragraphs_left
        if is_other(block.tag, block.words):
            marked = (*marked, block)
        size = prose = 0
        for part in block.parts:
            if isinstance(part, str):
                size += len(part.strip())
            else:
                inner = weigh(part, marked)
                if not is_other(part.tag, part.words):
                    size += inner
                    prose += inner if part.tag == "p" else 0
        if marked and block.tag in ("article", "main"):
            articles.append((size, marked))
        elif marked and prose:
            passages.append((prose, marked))
        paragraphs_left = paragraphs_left or (not marked and prose > 0)
        return size

    left = weigh(page, ())
    # Of passages the least marked count first: reader comments inside a form have marks of their own.
    found = [max(articles, key=lambda x: x[0])] if articles else []
    if passages and not paragraphs_left:
        found.append(min(passages, key=lambda x: (len(x[1]), -x[0])))
    for size, marked in found:
        if size > left:
            for block in marked:
                block.tag = "div" if block.tag in OTHER_TAGS else block.tag
                block.words -= {MARK}
            break
    return page


# A wrapper element: s signature, n pages with it, r whether it repeats, o whether it is optional,
# t its constant text (None for a slot), l characters of text seen in it, c its elements in order,
# i whether it stands between elements of one repeated group.


def wrapper(block: Block) -> dict:
    """The wrapper of a single page; elements with one signature are taken as a repeated group."""
    out: dict = {"s": block.signature, "n": 1, "r": False, "o": False, "t": block.own_text(), "c": [], "i": False}
    out["l"] = len(out["t"])
    places: dict[str, int] = {}
    for part in block.parts:
        if not isinstance(part, str):
            one = wrapper(part)
            at = places.setdefault(one["s"], len(out["c"]))
            if at == len(out["c"]):
                out["c"].append(one)
            else:
                for between in out["c"][at + 1 :]:
                    between["i"] = True
                out["c"][at] = align(out["c"][at], one) | {"n": 1, "r": True}
    return out


def align(a: dict, b: dict) -> dict:
    """The wrapper that matches all that ``a`` or ``b`` match."""
    left, right = {x["s"]: x for x in a["c"]}, {x["s"]: x for x in b["c"]}
    order: list[str] = []
    if left.keys() == right.keys():
        order = list(left)
    else:
        for _, i, j, k, m in SequenceMatcher(None, list(left), list(right), autojunk=False).get_opcodes():
            order += [s for s in [*list(left)[i:j], *list(right)[k:m]] if s not in order]
    inner = []
    for s in order:
        one, two = left.get(s), right.get(s)
        inner.append(align(one, two) if one and two else (one or two) | {"o": True})
    return {
        "s": a["s"],
        "n": a["n"] + b["n"],
        "r": a["r"] or b["r"],
        "o": a["o"] or b["o"],
        "t": a["t"] if a["t"] == b["t"] else None,
        "l": a["l"] + b["l"],
        "i": a["i"] or b["i"],
        "c": inner,
    }


def _tag(w: dict) -> str:
    return w["s"].split(" ")[0]


def _template(w: dict) -> bool:
    """Whether the element has the same text, and nothing else, on all of many pages.

    An article never counts as template: pages can be copies of each other.
    """
    return _tag(w) != "article" and w["n"] >= TEMPLATE_PAGES and w["t"] is not None and not w["r"] and all(map(_template, w["c"]))


def _mass(w: dict, in_article: bool = False) -> int:
    tag, *words = w["s"].split(" ")
    in_article = in_article or tag == "article"
    if is_other(tag, set(words)) or (not in_article and _template(w)):
        return 0
    return w["l"] + sum(_mass(x, in_article) for x in w["c"])


def _has(w: dict, *tags: str) -> bool:
    return _tag(w) in tags or any(_has(x, *tags) for x in w["c"])


def _has_title(w: dict) -> bool:
    return not _template(w) and (_tag(w) == "h1" or any(map(_has_title, w["c"])))


def rule(w: dict) -> dict:
    """Where the main text is: ``path`` (signatures down to its element) and ``fixed`` (template parts of it).

    Copies of one text share their title and paragraphs, so neither these nor
    parts of an article are template. Nor is what stands inside the text that
    differs from page to page, only what comes before or after it.
    """
    path: list[str] = []
    while _tag(w) != "article" and w["c"]:
        best = max(w["c"], key=_mass)
        others = [x for x in w["c"] if x is not best and _mass(x)]
        if 2 * _mass(best) <= _mass(w) or _tag(best) in ("p", "h1") or any(map(_has_title, others)):
            break
        # Only an article is known to be all of the text; elsewhere what stands beside the largest part belongs to it.
        if not _has(best, "article") and (others or (w["l"] and (w["t"] is None or w["n"] < TEMPLATE_PAGES))):
            break
        # A title that all pages share stands beside the text, unless that has its own.
        own = ("h1", "h2") if _has(best, "article") else ("h1",)
        if any(_tag(x) == "h1" for x in w["c"]) and not _has(best, *own):
            break
        path.append(best["s"])
        w = best
    differing = [k for k, x in enumerate(w["c"]) if _mass(x)]
    around = [x for k, x in enumerate(w["c"]) if differing and not differing[0] < k < differing[-1] and not x["i"]]
    fixed = [x["s"] for x in around if _tag(w) != "article" and _template(x) and _tag(x) not in PROSE]
    return {"path": path, "fixed": fixed}


def main_text(html: str, found: dict | None = None) -> str:
    """The main text of a page by a host's :func:`rule`, or by its own if that finds nothing."""
    page = read(html)
    for use in (found, None):
        use = use or rule(wrapper(page))
        blocks = [page]
        for signature in use["path"]:
            blocks = [p for b in blocks for p in b.parts if not isinstance(p, str) and p.signature == signature]
        lines: list[str] = []
        for block in blocks:
            _collect(block, lines, frozenset(use["fixed"]))
        if lines:
            return "\n".join(lines)
    return ""


def _collect(block: Block, lines: list[str], fixed: frozenset[str] = frozenset()) -> None:
    run: list[str] = []
    for part in [*block.parts, None]:
        if isinstance(part, str):
            run.append(part)
            continue
        text = clean("".join(run))
        run = []
        if text:
            lines.append(text)
        if part is not None and not is_other(part.tag, part.words) and part.signature not in fixed:
            _collect(part, lines)


def _learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known: dict[str, dict] = {}
    for frame in frames:
        for host, html in zip(frame["host"], frame["html"], strict=True):
            one = wrapper(read(html))
            known[host] = align(known[host], one) if host in known else one
        if len(known) > HOSTS_HELD:
            yield _rows(known)
            known = {}
    yield _rows(known)


def _rows(known: dict[str, dict]) -> pd.DataFrame:
    return pd.DataFrame({"host": list(known), "wrapper": [json.dumps(w) for w in known.values()]}, dtype=object)


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    return _rows({rows["host"].iloc[0]: reduce(align, map(json.loads, rows["wrapper"]))})


def host(url: Column) -> Column:
    """The host of a URL in lower case, empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def wrappers(pages: DataFrame) -> DataFrame:
    """One ``wrapper`` (as JSON) for each ``host`` of ``pages`` (host, html).

    The parts of a host with very many pages are merged in two steps.
    """
    schema = "host string, wrapper string"
    parts = pages.mapInPandas(_learn, schema).withColumn("salt", F.pmod(F.xxhash64("wrapper"), F.lit(SALTS)))
    halfway = parts.groupBy("host", "salt").applyInPandas(_merge, schema)
    return halfway.groupBy("host").applyInPandas(_merge, schema)


@F.pandas_udf(StringType())
def _extract(pages: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    rules: dict[str, dict] = {}
    for html, wrapped in pages:
        out = []
        for page, w in zip(html, wrapped, strict=True):
            if w not in rules:
                if len(rules) > HOSTS_HELD:
                    rules = {}
                rules[w] = rule(json.loads(w))
            out.append(main_text(page, rules[w]))
        yield pd.Series(out, dtype=object)


def extract(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """``doc`` (the whole row) and ``text``, the main text of each page.

    That is the article without menus, page headers and footers, sidebars,
    notices, adverts, forms, scripts, styles, markup and reader comments: its
    blocks in page order, one per line. A null or empty page, or one without
    text, gives an empty string. Pages without a URL share one wrapper.
    """
    html = F.coalesce(pages[f"`{html_col}`"].cast("string"), F.lit(""))
    whole = F.struct(*[pages[f"`{c}`"] for c in pages.columns if c != html_col])
    rows = pages.select(whole.alias("doc"), host(pages[f"`{url_col}`"]).alias("host"), html.alias("html"))
    known = Workspace(pages.sparkSession, "wrappers").write(wrappers(rows.select("host", "html")), "hosts")
    return rows.join(known, "host").select("doc", _extract("html", "wrapper").alias("text"))
