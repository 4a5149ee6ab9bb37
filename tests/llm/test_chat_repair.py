"""Repaired conversations against a search through all edits. All chat turns here are made up for the tests."""

import collections
import hashlib
import random
import re
from functools import lru_cache

import pytest

from cartwheel.llm import chat_repair

FINE = re.compile(r"(s?(ua)+)?")
STARTS = re.compile(r"(s?(ua)*u?)?")


def cheapest(turns):
    """Cost, audit and lines of the best way to edit (role, text, must_go, cut_off) turns."""

    @lru_cache(maxsize=None)
    def best(i, so_far):
        options = []
        if i == len(turns) and FINE.fullmatch(so_far):
            options.append((0, "", ()))
        moves = [("I", 2, "user", "", i), ("I", 2, "assistant", "", i)]
        if i < len(turns):
            role, text, must_go, cut_off = turns[i]
            cost, audit, lines = best(i + 1, so_far)
            options.append((3 + cost, "D" + audit, lines))
            if not must_go:
                moves.append(("K", cut_off, role, text, i + 1))
                moves += [("R", 2 + cut_off, r, text, i + 1) for r in ("user", "assistant")]
        for name, price, role, text, after in moves:
            then = so_far + (role[:1] or "?")
            if STARTS.fullmatch(then) and then.count("u") <= len(turns) + 1:
                # Two pairs back, only the last role matters.
                cost, audit, lines = best(after, then)
                options.append((price + cost, name + audit, (f"{role}:{text}", *lines)))
        return min(options, default=(10**9, "", ()))

    return best(0, "")


def plain(rows):
    out = {}
    convs = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        convs[conv].append((turn is not None, turn or 0, role or "", hashlib.md5(f"{role or ''}\0{text or ''}".encode()).digest(), text or ""))
    for conv, turns in convs.items():
        faults, seen, judged = collections.Counter(), set(), []
        turns.sort()
        for _, _, role, _, text in turns:
            inked = text.rstrip(" \t\n\v\f\r")
            fault = "blank" if not inked else "duplicate" if (role, text) in seen else "truncated" if inked[-1] not in ".!?" else ""
            seen.add((role, text))
            faults[fault] += 1
            judged.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
        numbers = [n for known, n, *_ in turns if known]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        cost, audit, lines = cheapest(tuple(judged))
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        out[conv] = (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest)
    return out


def conversations(seed, count, longest):
    rnd = random.Random(seed)
    roles = ["user", "assistant"] * 3 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "why?  ", "cut", "", " \n", None, "Zürich.", "one\ntwo."]
    for conv in range(count):
        for turn in range(rnd.randint(1, longest)):
            text = rnd.choice(texts) if rnd.random() < 0.6 else f"line {turn}{rnd.choice('.?x')}"
            role = rnd.choice(roles) if rnd.random() < 0.4 else roles[turn % 2]
            yield (conv if conv else None, rnd.choice([turn, turn, turn, turn + 1, None]), role, text)


@pytest.mark.parametrize("chunk", [4096, 2])
def test_repairs_equal_a_search_through_all_edits(spark, chunk):
    rows = list(conversations(chunk, 60, 7))
    rows += rows[:10]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, at int, audit string")
    got = {conv: tuple(rest) for conv, *rest in chat_repair.audits(table, chunk).collect()}
    assert got == plain(rows)


def test_repaired_turns_are_those_of_the_audit(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Still there?"), (2, 5, "tool", ""), (3, 1, "system", "Be brief."), (3, 2, "assistant", "Ok.")]
    turns = chat_repair.repaired_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    got = [(r.conv_id, r.role, r.text) for r in turns.orderBy("conv_id", "at", "place").collect()]
    assert got == [
        (1, "user", "Hi."),
        (1, "assistant", "Still there?"),
        (3, "system", "Be brief."),
        (3, "user", ""),
        (3, "assistant", "Ok."),
    ]


def test_an_empty_table_has_no_conversations(spark):
    assert chat_repair.audits(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0
