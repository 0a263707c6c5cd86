"""Influence scores against a direct solution of their equations."""

import random

import numpy as np
import pytest

from feedlens.operators.influence import mention_influence
from tests.rows import posts


def test_three_handles(spark):
    df = posts(
        spark,
        {"username": "x", "mentions": ["@y", "y", None, "@", "@x"]},
        {"username": "x", "mentions": ["@y"]},
        {"username": "z", "mentions": ["@y"]},
        {"username": None, "mentions": ["@z"]},
        {"username": "", "mentions": None},
    )
    got = {r["handle"]: tuple(r)[1:] for r in mention_influence(df).collect()}
    assert set(got) == {"x", "y", "z"} and got["y"][:2] == (2, 0) and got["x"][:2] == (0, 1)
    assert [round(got[h][2], 3) for h in "yxz"] == [0.574, 0.213, 0.213]


def test_equals_direct_solution(spark):
    rng = random.Random(3)
    names = [f"n{i}" for i in range(80)]
    rows = [{"username": rng.choice(names[:60]), "mentions": [f"@{rng.choice(names)}" for _ in range(rng.randint(0, 3))]} for _ in range(200)]
    rows += [{"username": n, "mentions": ["@n0"]} for n in names[:40]]
    rows += [{"username": "ring1", "mentions": ["@ring2"]}, {"username": "ring2", "mentions": ["@ring1"]}]
    links = {(r["username"], m[1:]) for r in rows for m in r["mentions"] if m[1:] != r["username"]}
    handles = sorted({r["username"] for r in rows} | {m[1:] for r in rows for m in r["mentions"]})
    size, at = len(handles), {h: i for i, h in enumerate(handles)}
    moves = np.zeros((size, size))
    for a, b in links:
        moves[at[b], at[a]] = 1
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / size)
    expected = np.linalg.solve(np.eye(size) - 0.85 * moves, np.full(size, 0.15 / size))
    got = {r["handle"]: r for r in mention_influence(posts(spark, *rows)).collect()}
    assert sorted(got) == handles and sum(r["score"] for r in got.values()) == pytest.approx(1)
    assert [got[h]["score"] for h in handles] == pytest.approx(expected, rel=2e-4)
    assert all(got[h]["links"] == out[at[h]] for h in handles)


def test_no_posts(spark):
    assert mention_influence(posts(spark, {}).limit(0)).collect() == []
