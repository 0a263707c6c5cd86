"""Order statistics by counting equal those of a sort."""

import random

import pytest
from pyspark.sql import functions as F

from feedlens.operators import selection
from feedlens.operators.engagement import viral_posts
from tests.rows import posts


@pytest.mark.parametrize("few", [selection.FEW, 3])
def test_nth_value_and_quantile(spark, monkeypatch, few):
    monkeypatch.setattr(selection, "FEW", few)
    monkeypatch.setattr(selection, "RANGES", 16)
    rng = random.Random(few)
    for values in ([7] * 50, [rng.randint(-(2**63), 2**63 - 1) for _ in range(60)], [int(rng.paretovariate(0.7)) for _ in range(80)]):
        df = spark.createDataFrame([(v,) for v in [None, *values]], "v bigint")
        for n in (1, 17, len(values)):
            assert selection.nth_value(df, "v", n) == sorted(values)[n - 1]
        small = df.where(F.abs(F.col("v").cast("double")) < 2**50)
        for q in (0.0, 0.5, 0.95, 1.0):
            assert selection.quantile(small, "v", q) == small.agg(F.percentile("v", F.lit(q))).first()[0]
    with pytest.raises(ValueError):
        selection.nth_value(df, "v", 0)


def test_viral_posts_without_totals(spark):
    df = posts(spark, {"likes": None})
    assert viral_posts(df).collect() == [] and viral_posts(df.limit(0)).count() == 0
    plan = viral_posts(posts(spark, *[{"likes": i} for i in range(40)]))
    assert [r["total_engagement"] for r in plan.collect()] == [38, 39]
    assert "percentile" not in plan._jdf.queryExecution().toString()
