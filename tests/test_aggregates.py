"""Trend, engagement-pattern, metric and audit aggregations on hand-made posts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.operators import audits, engagement, metrics, trends
from feedlens.sources import files
from tests.rows import posts


def test_trend_example(spark):
    df = posts(
        spark,
        {"post_id": "a", "timestamp": "2024-01-01T10:00:00", "hashtags": ["#a", "#a"], "likes": 10},
        {"post_id": "b", "timestamp": "2024-01-01T12:00:00", "hashtags": ["#a"], "likes": 30},
    )
    row = trends.hashtag_trends(df, hours=24, min_mentions=3, k=20).first()
    assert (row["rank"], row["hashtag"], row["count"], row["posts"]) == (1, "#a", 3, 2)
    assert row["avg_engagement"] == 20.0
    assert row["frequency_per_hour"] == 1.5
    assert row["trend_score"] == pytest.approx(4.566784, abs=1e-6)


def test_trend_span_counts_untagged_posts_and_ties(spark):
    df = posts(
        spark,
        {"post_id": "a", "timestamp": "2024-01-01T00:00:00", "hashtags": ["#b", "#a"], "likes": 5},
        {"post_id": "b", "timestamp": "2024-01-01T04:00:00", "hashtags": [], "likes": 5},
        {"post_id": "c", "timestamp": "2024-01-01T04:00:00", "hashtags": None, "likes": None},
        {"post_id": "d", "timestamp": "junk", "hashtags": ["#z"], "likes": 5},
    )
    rows = trends.hashtag_trends(df, hours=24, min_mentions=1, k=20).collect()
    assert [r["hashtag"] for r in rows] == ["#a", "#b"]
    assert rows[0]["frequency_per_hour"] == 0.25
    assert all(r["count"] >= r["posts"] for r in rows)


def test_recent_window_boundary(spark):
    df = posts(
        spark,
        {"post_id": "latest", "timestamp": "2024-01-02T00:00:00"},
        {"post_id": "kept", "timestamp": "2024-01-01T00:00:00"},
        {"post_id": "dropped", "timestamp": "2023-12-31T23:59:59.999999"},
        {"post_id": "untimed", "timestamp": None},
    )
    got = sorted(r["post_id"] for r in trends.recent_posts(df, 24).collect())
    assert got == ["kept", "latest"]


def test_recent_window_without_times_is_empty(spark):
    df = posts(spark, {"timestamp": "nope"})
    assert trends.recent_posts(df, 24).count() == 0
    assert trends.hashtag_trends(df).count() == 0


def test_peak_hours_use_unweighted_mean(spark):
    df = posts(
        spark,
        *[{"post_id": f"h1{i}", "timestamp": "2024-01-01T01:00:00", "likes": 10} for i in range(3)],
        {"post_id": "h2", "timestamp": "2024-01-01T02:00:00", "likes": 14},
    )
    hourly = engagement.hourly_engagement(df)
    got = {r["hour"]: r for r in hourly.collect()}
    assert got[2]["std"] is None and got[1]["std"] == 0.0
    assert engagement.peak_hours(hourly, 1.2).count() == 0
    assert engagement.best_hour(hourly).first()["hour"] == 2


def test_best_hour_earliest_on_ties(spark):
    df = posts(
        spark,
        {"post_id": "a", "timestamp": "2024-01-01T05:00:00", "likes": 7},
        {"post_id": "b", "timestamp": "2024-01-01T03:00:00", "likes": 7},
    )
    assert engagement.best_hour(engagement.hourly_engagement(df)).first()["hour"] == 3


def test_viral_threshold_interpolates(spark):
    df = posts(spark, *[{"post_id": str(v), "likes": v} for v in (1, 2, 4, 100)])
    rows = engagement.viral_posts(df, 0.95).collect()
    assert [(r["post_id"], r["threshold"]) for r in rows] == [("100", pytest.approx(85.6))]
    same = posts(spark, *[{"post_id": str(i), "likes": 5} for i in range(4)])
    assert engagement.viral_posts(same).count() == 0


def test_viral_approx_within_rank_error(spark):
    df = posts(spark, *[{"post_id": str(v), "likes": v} for v in range(1, 1001)])
    row = engagement.viral_posts_approx(df, 0.95, 0.01).first()
    assert 940 <= row["threshold"] <= 960
    n = engagement.viral_posts_approx(df, 0.95, 0.01).count()
    assert n == 1000 - int(row["threshold"])


def test_overview_rounding_and_empty(spark):
    landed = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    df = posts(
        spark,
        {"post_id": "a", "likes": 0, "comments": 0, "shares": 0, "saves": 0, "processed_timestamp": landed},
        {"post_id": "b", "likes": None, "comments": 0, "shares": 0, "saves": 0, "processed_timestamp": landed},
        {"post_id": "c", "likes": 0, "comments": 1, "shares": 0, "saves": 0, "processed_timestamp": landed},
        {"post_id": "d", "likes": 0, "comments": 0, "shares": 0, "saves": 0,
         "processed_timestamp": landed + dt.timedelta(minutes=2)},
    )
    row = metrics.overview_metrics(df).first()
    assert (row["total_posts"], row["avg_engagement"], row["processing_rate"]) == (4, 0.2, 2.0)
    empty = metrics.overview_metrics(df.limit(0)).first()
    assert tuple(empty) == (0, 0.0, 0.0)


def test_live_dashboard_metrics(spark):
    df = posts(
        spark,
        {"post_id": "a", "content": "#x #Y! #x", "sentiment_hint": "positive"},
        {"post_id": "b", "content": "plain #Y!", "sentiment_hint": "Positive"},
        {"post_id": "c", "content": None, "sentiment_hint": None},
    )
    row = metrics.live_dashboard_metrics(df, 10).first()
    assert (row["total_posts"], row["positive"], row["negative"], row["neutral"]) == (3, 1, 0, 0)
    assert [(t["hashtag"], t["count"]) for t in row["top_hashtags"]] == [("#Y!", 2), ("#x", 2)]
    empty = metrics.live_dashboard_metrics(df.limit(0), 10).first()
    assert (empty["total_posts"], empty["avg_engagement"], empty["top_hashtags"]) == (0, 0.0, [])


def test_top_caption_hashtags_falls_back_to_report(spark):
    from feedlens.sources.files import empty_report

    report = empty_report(spark).withColumn(
        "hashtag_trends",
        F.array(*[
            F.struct(F.lit(t).alias("hashtag"), F.lit(c).cast("bigint").alias("count"), F.lit(1.0).alias("frequency_per_hour"),
                     F.lit(1.0).alias("avg_engagement"), F.lit(1.0).alias("trend_score"), F.lit(1).cast("bigint").alias("posts"))
            for t, c in (("#r1", 9), ("#r2", 4))
        ]),
    )
    no_tags = posts(spark, {"content": "no tags here"})
    rows = metrics.top_caption_hashtags(no_tags, 10, report).collect()
    assert [(r["rank"], r["hashtag"], r["count"]) for r in rows] == [(1, "#r1", 9), (2, "#r2", 4)]
    assert metrics.top_caption_hashtags(no_tags.limit(0), 10, report).count() == 0
    tagged = posts(spark, {"content": "#own"})
    assert [r["hashtag"] for r in metrics.top_caption_hashtags(tagged, 10, report).collect()] == ["#own"]


def test_duplicate_audit(spark):
    later = dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc)
    df = posts(
        spark,
        {"post_id": "a", "likes": 5},
        {"post_id": "a", "likes": 5},
        {"post_id": "a", "likes": 9, "processed_timestamp": later},
        {"post_id": "b"},
        {"post_id": "c", "likes": None, "hashtags": None},
        {"post_id": "c", "likes": None, "hashtags": None},
    )
    got = {r["post_id"]: r for r in audits.duplicate_post_audit(df).collect()}
    assert set(got) == {"a", "c"}
    assert (got["a"]["rows"], got["a"]["versions"], got["a"]["likes_gain"]) == (3, 2, 4)
    assert (got["c"]["rows"], got["c"]["versions"], got["c"]["likes_gain"]) == (2, 1, None)


def test_account_activity(spark):
    df = posts(
        spark,
        {"post_id": "a", "user_id": "u", "username": "n2", "hashtags": ["#x", "#x", "#y"], "likes": 3},
        {"post_id": "a", "user_id": "u", "username": "n1", "hashtags": ["#x"], "likes": None},
        {"post_id": "b", "user_id": "u", "username": None, "timestamp": "bad", "hashtags": None, "likes": 1},
        {"post_id": "c", "user_id": None},
    )
    rows = audits.account_activity(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["rows"], r["distinct_posts"], r["total_engagement"], r["avg_engagement"]) == (3, 2, 4, 2.0)
    assert r["distinct_hashtags"] == 2 and r["handles"] == ["n1", "n2"]


def test_sentiment_by_hour_shares_sum_to_one(spark, mid_dir):
    from feedlens.sources.tables import read_posts

    res = metrics.sentiment_by_hour(read_posts(spark, mid_dir))
    sums = res.groupBy("hour").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_lexicon_label_agreement(spark):
    from tests.rows import TERMS

    df = posts(
        spark,
        {"post_id": "a", "content": "love it", "sentiment_hint": "positive"},
        {"post_id": "b", "content": "bad love", "sentiment_hint": "positive"},
        {"post_id": "c", "content": "nothing", "sentiment_hint": None},
        {"post_id": "d", "content": "hate", "sentiment_hint": None},
    )
    got = {(r["label"], r["polarity"]): (r["count"], r["share"]) for r in metrics.lexicon_label_agreement(df, TERMS).collect()}
    assert got == {("positive", "positive"): (1, 0.5), ("positive", "mixed"): (1, 0.5),
                   (None, "none"): (1, 0.5), (None, "negative"): (1, 0.5)}


def test_daily_trends_and_hour_profile(spark):
    df = posts(
        spark,
        {"post_id": "a", "timestamp": "2024-01-01T01:00:00", "hashtags": ["#a"]},
        {"post_id": "b", "timestamp": "2024-01-01T03:00:00", "hashtags": ["#a", "#a"]},
        {"post_id": "c", "timestamp": "2024-01-02T01:00:00", "hashtags": ["#b"]},
        {"post_id": "d", "timestamp": "2024-01-02T01:30:00", "hashtags": []},
    )
    daily = {(str(r["day"]), r["hashtag"]): r for r in trends.daily_hashtag_trends(df, 1, 20).collect()}
    assert daily[("2024-01-01", "#a")]["count"] == 3 and daily[("2024-01-01", "#a")]["frequency_per_hour"] == 1.5
    assert daily[("2024-01-02", "#b")]["rank"] == 1
    prof = {(r["hashtag"], r["hour"]): r for r in trends.hashtag_hour_profile(df).collect()}
    assert prof[("#a", 1)]["share"] == pytest.approx(1 / 3) and prof[("#b", 1)]["share"] == pytest.approx(1 / 3)
    assert prof[("#a", 3)]["count"] == 2 and prof[("#a", 3)]["posts"] == 1 and prof[("#a", 3)]["share"] == 1.0


def test_dashboard_profile_missing_folder_and_report(spark, small_dir):
    import os

    from feedlens.sources.files import empty_report

    missing = metrics.dashboard_profile(spark, os.path.join(small_dir, "no_such_table.parquet"), None).first()
    assert (missing["total_rows"], missing["data_available"], missing["columns"]) == (0, False, [])
    assert (missing["report_available"], missing["report_sections"]) == (False, [])
    present = metrics.dashboard_profile(spark, os.path.join(small_dir, "social_posts.parquet"), empty_report(spark)).first()
    assert present["data_available"] and present["columns"][0] == "post_id" and len(present["columns"]) == 18
    assert present["report_sections"][:2] == ["analysis_timestamp", "period_start"]


def test_hashtag_growth(spark):
    def at(day, hour, tags, n=1):
        return [{"timestamp": f"2025-06-{day:02d}T{hour:02d}:00:00", "hashtags": tags}] * n

    df = posts(
        spark, *at(10, 12, ["#up"], 6), *at(8, 13, ["#up"], 4), *at(8, 12, ["#gone"], 5), *at(9, 12, ["#new", "#new", None], 3),
        *at(8, 11, ["#old"], 9), *at(10, 0, ["#rare"], 4), {"timestamp": "unknown", "hashtags": ["#rare"]},
    )
    want = {"#up": (6, 4, 0.5), "#gone": (0, 5, -1.0), "#new": (6, 0, None)}

    def growth(**given):
        return {r["hashtag"]: tuple(r)[1:] for r in trends.hashtag_growth(df, 24, 5, **given).collect()}

    assert growth() == want
    assert growth(anchor=dt.datetime(2025, 6, 10, 12)) == want
    assert growth(anchor=dt.datetime(2025, 6, 9, 11)) == {"#gone": (5, 0, None), "#old": (9, 0, None)}
    assert trends.hashtag_growth(df.where("timestamp = 'unknown'")).count() == 0


def test_a_given_anchor_reads_only_the_dates_of_its_window(spark, tmp_path):
    times = [f"2025-06-{day:02d}T12:00:00" for day in range(1, 11)]
    files.write_posts_parquet(posts(spark, *[{"timestamp": t, "hashtags": ["#a"]} for t in times]), str(tmp_path / "landed"))
    landed = files.read_posts_parquet(spark, str(tmp_path / "landed"))
    recent = trends.recent_posts(landed, 24, dt.datetime(2025, 6, 5, 12))
    assert sorted(r["timestamp"] for r in recent.collect()) == times[3:5]
    assert len(recent.select("post_id", F.input_file_name().alias("file")).select("file").distinct().collect()) == 2
    scan = recent._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1]
    assert "event_date" in scan.split("PushedFilters")[0]


def test_hashtag_sentiment_by_day(spark):
    scored = posts(
        spark, {"timestamp": "2025-06-01T01:00:00", "hashtags": ["#a", "#a", None], "sentiment_hint": "positive"},
        {"timestamp": "2025-06-01T23:00:00", "hashtags": ["#a"], "sentiment_hint": "negative"},
        {"timestamp": "2025-06-01T23:00:00", "hashtags": ["#a", "#b"], "sentiment_hint": "positive"},
        {"timestamp": "unknown", "hashtags": ["#a"], "sentiment_hint": "positive"},
    ).withColumnRenamed("sentiment_hint", "predicted_label")
    got = {tuple(r)[1:] for r in trends.hashtag_sentiment_by_day(scored).collect()}
    assert got == {("#a", 3, 2, 0, 1, 1 / 3), ("#b", 1, 1, 0, 0, 1.0)}
