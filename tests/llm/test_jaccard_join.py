"""The near-duplicate join against brute force.  All texts are made up."""

import random

import pytest

from feedlens.llm import jaccard_join as J


def shingled(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def edited(rng, words, count):
    words = list(words)
    for _ in range(count):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    base = [[f"w{rng.randrange(3000)}" for _ in range(rng.randint(60, 200))] for _ in range(60)]
    found = [" ".join(b) for b in base]
    found += [" ".join(edited(rng, rng.choice(base), rng.randint(1, 8))) for _ in range(240)]
    crowd = [f"c{i}" for i in range(400)]
    found += [" ".join(edited(rng, crowd, rng.randint(1, 3))) for _ in range(200)]  # one large group
    return found + found[:20]


@pytest.mark.parametrize("bucket", [400, 25])
def test_classes_and_links_equal_brute_force(spark, monkeypatch, texts, bucket):
    monkeypatch.setattr(J, "BUCKET", bucket)
    sets = [shingled(t) for t in texts]
    different = {frozenset(s): i for i, s in reversed(list(enumerate(sets)))}
    links = {i: 0 for i in different.values()}
    root = {i: i for i in links}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    pairs = 0
    for i in links:
        for j in links:
            if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i], links[j], pairs = links[i] + 1, links[j] + 1, pairs + 1
                low, high = sorted((top(i), top(j)))
                root[high] = low
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["id"]: r for r in J.similar_classes(docs).collect()}
    assert pairs > 5000
    first = {i: different[frozenset(s)] for i, s in enumerate(sets)}
    found = sum(got[i]["n_links"] for i in links) / 2
    assert 0.999 * pairs <= found <= pairs
    assert sum(got[i]["class_id"] != top(first[i]) for i in got) <= 2


def test_members_that_no_token_splits_still_meet(spark, monkeypatch):
    monkeypatch.setattr(J, "BUCKET", 25)
    rng, names = random.Random(8), [f"k{i}".encode() for i in range(90)]
    rows = [(k, rng.randbytes(J.BINS), [7], [(7, 8)], [(8, 9)]) for k in names]  # one path, unlike sketches
    step = "array<struct<up: bigint, path: bigint>>"
    sets = spark.createDataFrame(rows, f"key binary, sketch binary, level1 array<bigint>, level2 {step}, level3 {step}")
    buckets = {}
    for row in J._buckets(sets)[0].collect():
        buckets.setdefault(row["path"], set()).add(bytes(row["key"]))
    assert max(map(len, buckets.values())) < 60
    met = {(a, b) for members in buckets.values() for a in members for b in members if a < b}
    assert len(met) == 90 * 89 // 2


def test_a_group_in_many_crowded_buckets_meets_once(spark, monkeypatch):
    monkeypatch.setattr(J, "BUCKET", 25)
    rng, names = random.Random(9), [f"k{i}".encode() for i in range(60)]
    marks = [rng.randbytes(J.BINS) for _ in names]
    step = "array<struct<up: bigint, path: bigint>>"

    def members(last_paths):
        rows = [(k, m, [7], [(7, 8)], [(8, p) for p in last_paths]) for k, m in zip(names, marks)]
        sets = spark.createDataFrame(rows, f"key binary, sketch binary, level1 array<bigint>, level2 {step}, level3 {step}")
        return J._buckets(sets)[0].count()

    assert members([9, 10, 11, 12]) == members([9])
