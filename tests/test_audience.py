"""Audience at publication and hashtag suggestions, on small rows."""

import datetime as dt

from feedlens.operators.audience import audience_engagement
from feedlens.operators.recommend import recommend_hashtags
from tests.rows import posts

COUNTS = "snapshot_id bigint, user_id string, observed_at timestamp, followers bigint"


def utc(day, hour, minute=0):
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=dt.timezone.utc)


def test_audience_is_the_last_reading_before_the_post(spark):
    counts = spark.createDataFrame(
        [
            (1, "u1", utc(8, 8), 100), (3, "u1", utc(8, 10), 200), (2, "u1", utc(8, 10), 999), (4, "u1", utc(8, 10, 30), None),
            (5, "u2", utc(1, 0), 0), (6, None, utc(1, 0), 7),
        ],
        COUNTS,
    )
    times = {"a": "2024-01-08T07:59:00", "b": "2024-01-08T09:59:00", "c": "2024-01-08T10:00:00+05:30", "d": "2024-01-20 00:00:00"}
    df = posts(
        spark,
        *[{"post_id": i, "timestamp": t, "likes": 50} for i, t in times.items()],
        {"post_id": "e", "user_id": "u2", "likes": 3}, {"post_id": "f", "user_id": None}, {"post_id": "g", "timestamp": "never"},
        {"post_id": "h", "likes": None}, {"post_id": "b", "timestamp": times["b"], "likes": 50},
    )
    got = [tuple(r) for r in audience_engagement(df, counts).orderBy("post_id").collect()]
    assert got == [
        ("a", None, 50, None), ("b", 100, 50, 0.5), ("b", 100, 50, 0.5), ("c", 200, 50, 0.25), ("d", 200, 50, 0.25),
        ("e", 0, 3, 3.0), ("f", None, 1, None), ("g", None, 1, None), ("h", 200, None, None),
    ]
    assert audience_engagement(df, counts.limit(0)).where("followers is null").count() == 9
    assert audience_engagement(df.limit(0), counts).isEmpty()


def test_suggestions(spark):
    rows = [["#a", "#b"]] * 6 + [["#a", "#c", "#c"]] * 4 + [["#a"], [], None, ["#x", None]]
    df = posts(spark, *[{"post_id": f"{i:02}", "hashtags": tags} for i, tags in enumerate(rows)])
    got = {r["post_id"]: r["suggestions"] for r in recommend_hashtags(df).collect()}
    assert got["10"] == ["#b"] and got["00"] == [] and got["06"] == ["#b"]
    assert got["11"] == got["12"] == ["#a", "#b"] and got["13"] == []
    best = {r["post_id"]: r["suggestions"] for r in recommend_hashtags(df, k=1, min_posts=1).collect()}
    assert best["10"] == ["#b"] and best["00"] == ["#c"] and best["06"] == ["#b"]
    assert recommend_hashtags(df.limit(0)).isEmpty()
