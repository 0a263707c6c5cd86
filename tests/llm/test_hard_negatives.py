"""Hard negatives against brute force.  All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import hard_negatives as H

SCHEMA = "vec_id bigint, embedding array<double>, label string, q string, block int, id string"


def clustered(count, dims, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (6, dims))
    return centres[rng.integers(0, 6, count)] + rng.normal(0, 0.3, (count, dims)), rng.choice(list("abc"), count)


def brute_force(rows, anchors):
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[2] for r in rows], object)
    width = max(len(r[1]) for r in rows)
    whole = np.array([[int(np.floor(x * 256)) for x in r[1]] + [0] * (width - len(r[1])) for r in rows], object)
    result = []
    for a in anchors:
        at = int(np.flatnonzero(ids == a)[0])
        score = np.array([int(s) for s in whole @ whole[at]], object)
        order = sorted(range(len(ids)), key=lambda i: (-score[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[at] and ids[i] != a][:5]:
            fits = [i for i in order if labels[i] != labels[at] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            result += [(a, ids[p], n, ids[i], score[p], score[i]) for n, i in enumerate(fits[:10], 1)]
    return sorted(result)


@pytest.fixture
def small_parts(monkeypatch):
    for name, value in {"SAMPLE": 300, "LEAF": 15, "POINTS": 4, "BLOCK": 40}.items():
        monkeypatch.setattr(H, name, value)


@pytest.mark.parametrize("factor", [1, 10**6])
def test_equals_brute_force(spark, small_parts, factor):
    vectors, labels = clustered(900, 6)
    vectors[100:400] = vectors[100]  # a third of all rows share one vector
    rows = [(i, [float(x) * factor for x in v], str(k), "own", 1, "own") for i, (v, k) in enumerate(zip(vectors, labels))]
    rows[7] = (7, rows[7][1][:3], "a", "own", 1, "own")
    odd = [
        (None, [1.0] * 6, "a"), (2000, None, "a"), (2100, [1.0] * 6, None), (2200, [1.0, None], "a"),
        (2300, [float("nan")], "b"), (2400, [float("inf")] * 6, "b"),
    ]
    table = spark.createDataFrame(rows + [(*r, "own", 1, "own") for r in odd], SCHEMA)
    got = H.mine_hard_negatives(table, F.col("vec_id") % 100 == 0).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows, range(0, 900, 100))


def test_whole_subtrees_are_dropped(small_parts):
    vectors, labels = clustered(3000, 4)
    vectors = np.floor(vectors * 256)
    radius = np.sqrt((vectors**2).sum(axis=1).max())
    tree = H.fit_tree(np.arange(3000), labels, vectors, radius)
    for number, _, away, chosen in tree.paths(vectors):
        node, size = tree.nodes[number], len(tree.nodes[number].points)
        node.low = np.array([[away[chosen == k, i].min(initial=np.inf) for k in range(size)] for i in range(size)])
        node.high = np.array([[away[chosen == k, i].max(initial=-np.inf) for k in range(size)] for i in range(size)])
    leaf, visited = tree.leaf_of(vectors), 0
    for at in range(0, 3000, 300):
        score = vectors @ vectors[at]
        low, high = np.sort(score)[-50], score.max()
        reached = {k for k, _ in tree.reached(vectors[at : at + 1], np.array([low]), np.array([high]))}
        assert set(leaf[score >= low]) <= reached
        visited += len(reached)
    assert visited < 0.5 * 10 * tree.leaves


def test_tables_without_anchors_or_rows(spark):
    table = spark.createDataFrame([(1, [0.5], "a", None, None, None), (1, [0.5], "a", None, None, None)], SCHEMA)
    for rows in (table, table.limit(0)):
        assert H.mine_hard_negatives(rows, F.col("vec_id") == 1).count() == 0
        assert H.mine_hard_negatives(rows, F.lit(False)).count() == 0
