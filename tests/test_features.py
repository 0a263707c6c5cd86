"""Engagement, time and tag features on hand-made posts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.functions.time import parse_event_time, utc_wall_clock
from feedlens.operators import features
from tests.rows import TERMS, posts


def test_parse_event_time_layouts(spark):
    texts = {
        "2024-01-07T23:30:00+02:00": dt.datetime(2024, 1, 7, 23, 30),
        "2025-06-01T10:00:00.123456": dt.datetime(2025, 6, 1, 10, 0, 0, 123456),
        "2025-06-01 10:00:00": dt.datetime(2025, 6, 1, 10, 0),
        "2025-06-01T10:00:00Z": dt.datetime(2025, 6, 1, 10, 0),
        "2025-06-01T10:00:00-05:00": dt.datetime(2025, 6, 1, 10, 0),
        "2025-06-31T25:61:00": None,
        "06/12/2025 10:00": None,
        "not-a-date": None,
        "2025-06-01": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "timestamp string")
    got = dict(df.select("timestamp", parse_event_time("timestamp").alias("e")).collect())
    assert got == texts


def test_calendar_parts_of_a_sunday(spark):
    df = posts(spark, {"timestamp": "2024-01-07T23:30:00+02:00"})
    cal = features.calendar_columns(parse_event_time("timestamp"))
    row = df.select(*[c.alias(n) for n, c in cal.items()]).first()
    assert tuple(row) == (23, 1, 6, 7)


@pytest.mark.parametrize(
    "clock,flags",
    [((9, 59), (1, 0, 1)), ((17, 59), (0, 0, 1)), ((18, 0), (0, 0, 0)), ((6, 0), (1, 0, 0))],
)
def test_temporal_flags_on_a_monday(spark, clock, flags):
    landed = dt.datetime(2024, 1, 8, clock[0], clock[1], tzinfo=dt.timezone.utc)
    df = posts(spark, {"processed_timestamp": landed})
    cols = features.temporal_flag_columns(utc_wall_clock("processed_timestamp"))
    assert tuple(df.select(*cols.values()).first()) == flags


def test_temporal_flags_ignore_session_time_zone(spark):
    landed = dt.datetime(2024, 1, 6, 23, 30, tzinfo=dt.timezone.utc)  # a Saturday in UTC
    df = posts(spark, {"processed_timestamp": landed})
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        cols = features.temporal_flag_columns(utc_wall_clock("processed_timestamp"))
        assert tuple(df.select(*cols.values()).first()) == (0, 1, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_engagement_examples(spark):
    df = posts(
        spark,
        {"post_id": "a", "likes": 0, "comments": 0, "shares": 0, "saves": 0},
        {"post_id": "b", "likes": 5, "comments": 5, "shares": 5, "saves": 5},
        {"post_id": "c", "likes": 0, "comments": 3, "shares": 0, "saves": 0},
        {"post_id": "d", "likes": None, "comments": 3, "shares": 0, "saves": 0},
        {"post_id": "e", "likes": 2_000_000_000, "comments": 2_000_000_000, "shares": 0, "saves": 0},
    )
    cols = features.engagement_columns(F.lit(1))
    got = {r["post_id"]: r for r in df.select("post_id", *[c.alias(n) for n, c in cols.items()]).collect()}
    assert (got["a"]["engagement_rate"], got["a"]["engagement_diversity"]) == (0.0, 4.0)
    assert (got["b"]["engagement_rate"], got["b"]["engagement_diversity"]) == (4.0, 3.0)
    assert (got["c"]["engagement_rate"], got["c"]["engagement_diversity"]) == (3.0, 0.0)
    assert got["d"]["total_engagement"] is None and got["d"]["engagement_rate"] is None
    assert got["d"]["engagement_diversity"] is None
    assert got["e"]["total_engagement"] == 4_000_000_000


def test_engagement_velocity_examples(spark):
    from feedlens.functions.engagement import engagement_velocity, total_engagement

    landed = dt.datetime(2024, 1, 8, 12, 0, tzinfo=dt.timezone.utc)
    df = posts(
        spark,
        {"post_id": "a", "timestamp": "2024-01-08T14:00:00", "likes": 100},
        {"post_id": "b", "timestamp": "2024-01-08T11:30:00", "likes": 100},
        {"post_id": "c", "timestamp": "2024-01-08T08:00:00", "likes": 100},
        {"post_id": "d", "timestamp": "bad", "likes": 100},
    )
    age = features.hours_since_post(parse_event_time("timestamp"))
    rows = {r[0]: (r[1], r[2]) for r in df.select("post_id", age, engagement_velocity(total_engagement(), age)).collect()}
    assert rows == {"a": (-2.0, 100.0), "b": (0.5, 100.0), "c": (4.0, 25.0), "d": (None, 100.0)}
    assert landed.hour == 12


def test_quality_scores(spark):
    wcs = [1, 2, 4, 5, 9, 10]
    hcs = [0, 2, 3, 11, 12, 20, 21]
    df = spark.createDataFrame([(w, h) for w in wcs for h in hcs], "w int, h int")
    q = features.quality_columns(F.col("w"), F.col("h"))
    rows = df.select("w", "h", *q.values()).collect()
    cap = dict(zip(wcs, [0.1, 0.4, 0.4, 0.7, 0.7, 1.0]))
    tag = dict(zip(hcs, [0.1, 0.7, 1.0, 1.0, 0.7, 0.7, 0.3]))
    for r in rows:
        assert r[2] == cap[r["w"]] and r[3] == tag[r["h"]]
        assert r[4] == r["w"] / max(r["h"], 1)


def test_tag_features_and_flags(spark):
    df = posts(
        spark,
        {"post_id": "a", "hashtags": ["#love", "#Love", "#love", "#happy"], "mentions": ["@x"]},
        {"post_id": "b", "hashtags": None, "mentions": None},
    )
    cols = features.tag_columns(TERMS)
    got = {r["post_id"]: r for r in df.select("post_id", *[c.alias(n) for n, c in cols.items()]).collect()}
    assert got["a"]["hashtag_count"] == 4 and got["a"]["mention_count"] == 1
    assert got["a"]["hashtag_text"] == "#love #Love #love #happy"
    assert got["a"]["has_love"] == 1 and got["a"]["has_happy"] == 1 and got["a"]["has_cute"] == 0
    assert got["b"]["hashtag_count"] == 0 and got["b"]["hashtag_text"] == "" and got["b"]["has_love"] == 0


def test_fill_defaults_keeps_values(spark):
    df = posts(
        spark,
        {"post_id": "a", "likes": None, "content": None, "hashtags": None, "sentiment_hint": None, "has_image": None},
        {"post_id": "b", "sentiment_hint": "Positive ", "content": ""},
    )
    got = {r["post_id"]: r for r in features.fill_defaults(df).collect()}
    assert got["a"]["likes"] == 0 and got["a"]["content"] == "" and got["a"]["hashtags"] == []
    assert got["a"]["sentiment_hint"] == "neutral" and got["a"]["has_image"] is False
    assert got["b"]["sentiment_hint"] == "Positive " and got["b"]["content"] == ""


def test_enrich_flat_advanced_vector_shapes(spark, small_dir):
    from feedlens.sources.tables import read_posts, read_term_lists

    terms = read_term_lists(spark, small_dir)
    raw = read_posts(spark, small_dir)
    enriched = features.enrich_posts_strict(raw, terms)
    assert len(enriched.columns) == 38
    flat = features.flat_post_features(raw, terms)
    assert len(flat.columns) == 23
    advanced = features.advanced_post_features(enriched, terms)
    assert len(advanced.columns) == 52
    vectors = features.feature_vector(advanced, terms)
    lengths = {r[0] for r in vectors.select(F.size("features")).collect() if r[0] != -1}
    assert lengths <= {29}
    assert vectors.count() == raw.count()


def test_feature_vector_null_when_any_value_null(spark):
    enriched = features.enrich_posts_strict(posts(spark, {"likes": None}, {"post_id": "p2"}), TERMS)
    vectors = features.feature_vector(features.advanced_post_features(enriched, TERMS), TERMS)
    got = {r["post_id"]: r["features"] for r in vectors.collect()}
    assert got["p1"] is None and len(got["p2"]) == 29
