"""Conversation repair against exhaustive search.  All chat turns are made up for the test."""

import hashlib
import random
import re
from functools import cache

import pytest

from feedlens.llm import conversation_repair as R

FORM = re.compile(r"(s?(ua)+)?")


def plain_cheapest(messages):
    """Cheapest edits by dynamic programming over what was put out so far."""

    @cache
    def best(at, tail, inserts):
        found = [(0, "")] if at == len(messages) and tail in ("", "a") else []

        def add(cost, edit, at, letter, inserts=3):
            following = {"": "su", "s": "u", "u": "a", "a": "u"}[tail] if letter else ""
            if not letter or letter in following:
                rest = best(at, letter or tail, inserts)
                if rest:
                    found.append((cost + rest[0], edit + rest[1]))

        if inserts:
            for letter in "ua":
                add(2, "I", at, letter, inserts - 1)
        if at < len(messages):
            letter, fault = messages[at]
            add(3, "D", at + 1, "")
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if letter:
                    add(extra, "K", at + 1, letter)
                for other in "ua":
                    add(2 + extra, "R", at + 1, other)
        return min(found, default=None)

    return best(0, "", 3)


def test_edits_are_the_cheapest_and_smallest():
    rng = random.Random(2)
    for _ in range(1500):
        faults = rng.choice([["", "", "truncated"], ["", "blank", "duplicate", "truncated"]])
        messages = [(rng.choice("suuaaat"), rng.choice(faults)) for _ in range(rng.randint(0, 9))]
        plain = tuple((letter if letter in "sua" else "", fault) for letter, fault in messages)
        assert R.cheapest_edits(messages)[0][:2] == plain_cheapest(plain), messages


def random_talk(rng, size):
    texts = ["", " ", "Yes.", "No!", "Well", "Why?", *[f"Number {i}." for i in range(40)]]
    return [(rng.choice([None, i // 2, i]), rng.choice(["system", "user", "assistant", "tool", None]), rng.choice(texts)) for i in range(size)]


def test_blocks_do_not_change_the_result(monkeypatch):
    rng = random.Random(5)
    for _ in range(150):
        talk, reports = random_talk(rng, rng.randint(0, 25)), []
        for size in (64, 3):
            monkeypatch.setattr(R, "BLOCK", size)
            one = R._Conversation()
            for turn, role, text in talk:
                one.add(turn, role or "", text)
            reports.append(one.report())
        assert reports[0] == reports[1], talk


def test_long_conversations_end(monkeypatch):
    one, rng = R._Conversation(), random.Random(1)
    for i in range(5000):
        one.add(i, rng.choice(["user", "assistant", "assistant"]), f"Turn {i}" + rng.choice(".,"))
    report = one.report()
    assert len(report[6]) >= 5000 and report[0] == 0


@pytest.fixture(scope="module")
def talks(spark):
    rng = random.Random(7)
    rows = [(n, *m, "own", i) for n in range(60) for i, m in enumerate(random_talk(rng, rng.randint(1, 12)))]
    rows += [(None, 1, "user", "Hello?", "own", 0), (None, 2, "assistant", "Hello.", "own", 1)]
    return spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, audit string, id int")


def test_repaired_messages_have_the_form_and_the_digest(spark, talks):
    ids = spark.createDataFrame([(None,), *[(i,) for i in range(62)]], "conv_id bigint")
    report = R.repair_report(talks, conversations=ids)
    reports = {r["conv_id"]: r for r in report.collect()}
    assert len(reports) == 63 and reports[None]["audit"] == "KK" and reports[None]["cost"] == 0
    assert reports[61][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    repaired = {n: [] for n in reports}
    for row in R.repaired_messages(talks, report).orderBy("conv_id", "place").collect():
        repaired[row["conv_id"]].append(row)
    for number, rows in repaired.items():
        assert FORM.fullmatch("".join(r["role"][0] for r in rows)) and [r["place"] for r in rows] == list(range(len(rows)))
        lines = "\n".join(f"{r['role']}:{r['text']}" for r in rows)
        assert hashlib.sha256(lines.encode()).hexdigest() == reports[number]["repaired_sha256"]
    assert R.repair_report(talks.limit(0)).count() == 0
