"""Pairing of themes across clustering runs."""

import itertools
import random

from feedlens.plans.stability import best_pairing, theme_stability
from feedlens.sources.tables import read_posts


def test_no_other_pairing_is_better():
    rng = random.Random(1)
    for _ in range(400):
        size = rng.randint(1, 6)
        table = [[rng.choice([0, 0, rng.randint(0, 9), 50]) for _ in range(size)] for _ in range(size)]
        pairing = best_pairing(table)
        assert sorted(pairing) == list(range(size))
        best = max(sum(row[j] for row, j in zip(table, order)) for order in itertools.permutations(range(size)))
        assert sum(row[j] for row, j in zip(table, pairing)) == best, table


def test_themes_of_two_runs(spark, small_dir):
    df = read_posts(spark, small_dir)
    rows = theme_stability(df, k=4).collect()
    assert sum(r["posts"] for r in rows) == df.count()
    paired = [r for r in rows if r["paired"]]
    assert len({r["theme"] for r in paired}) == len({r["other_theme"] for r in paired}) == len(paired)
    assert {r["unchanged_share"] for r in rows} == {sum(r["posts"] for r in paired) / df.count()}
    assert {r["unchanged_share"] for r in theme_stability(df, k=4, seeds=(5, 5)).collect()} == {1.0}
    assert theme_stability(df.limit(3), k=4).count() == 0
