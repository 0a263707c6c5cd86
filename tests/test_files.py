"""Round trips through the landing table, daily CSV folders and the saved report."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from feedlens.operators.features import flat_post_features
from feedlens.schema import POST_COLUMNS
from feedlens.sources import files
from tests.rows import TERMS, posts

AS_OF = dt.datetime(2025, 6, 2, 23, 30, tzinfo=dt.timezone.utc)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="feedlens-files-")


def tricky(spark):
    # Captions made up for the test: quotes, commas, blank lines, edge spaces, empty and NULL.
    return posts(
        spark,
        {"post_id": "a", "content": ' lead "quoted", comma\n\nblank line\ttab ', "timestamp": "2024-01-01T10:00:00"},
        {"post_id": "b", "content": "", "location": "", "timestamp": "bad"},
        {"post_id": "c", "content": None, "username": None, "timestamp": None, "likes": None},
        {"post_id": "d", "content": "emoji ✨ and \\N and \\", "timestamp": "2024-01-02 10:00:00"},
    )


def test_landing_round_trip(spark, scratch):
    df = tricky(spark)
    path = os.path.join(scratch, "landed")
    files.write_posts_parquet(df, path)
    back = files.read_posts_parquet(spark, path)
    assert sorted(map(tuple, back.select(*POST_COLUMNS).collect())) == sorted(map(tuple, df.collect()))
    dates = {r["post_id"]: r["event_date"] for r in back.collect()}
    assert str(dates["a"]) == "2024-01-01" and dates["b"] is None and dates["c"] is None
    assert back.where(F.col("event_date") == "2024-01-02").count() == 1
    files.write_posts_parquet(df, path)
    assert files.read_posts_parquet(spark, path).count() == 8
    with pytest.raises(AnalysisException):
        files.read_posts_parquet(spark, os.path.join(scratch, "missing")).count()


def test_daily_csv_round_trip(spark, scratch):
    flat = flat_post_features(tricky(spark), TERMS)
    path = os.path.join(scratch, "daily")
    assert files.read_features_csv(spark, path).count() == 0
    files.write_daily_csv(flat, path, AS_OF)
    back = files.read_features_csv(spark, path)
    assert back.columns == flat.columns + ["batch_date"]
    assert {str(r[0]) for r in back.select("batch_date").distinct().collect()} == {"2025-06-02"}
    got = sorted(map(tuple, back.drop("batch_date").collect()), key=repr)
    want = sorted(map(tuple, flat.collect()), key=repr)
    assert got == want


def test_report_round_trip(spark, scratch):
    from feedlens.plans.report import trend_report

    df = tricky(spark)
    path = os.path.join(scratch, "report")
    empty = files.read_report(spark, path).first()
    assert (empty["total_posts"], empty["viral_posts"], empty["trending_themes"], empty["hashtag_trends"]) == (0, 0, 0, [])
    assert empty["period_start"] is None and empty["peak_engagement_hour"] is None
    report = trend_report(df, as_of=AS_OF).checkpoint()
    files.write_report(report, path)
    files.write_report(report, path)
    back = files.read_report(spark, path).collect()
    assert len(back) == 1 and back[0] == report.first()


def test_trend_report_sections_agree(spark, mid_dir):
    from feedlens import jobs
    from feedlens.operators import engagement
    from feedlens.sources.tables import read_posts

    report = jobs.trend_report_job(spark, mid_dir).first()
    posts = read_posts(spark, mid_dir)
    assert report["total_posts"] == posts.count()
    assert report["top_hashtags"] == [t["hashtag"] for t in report["hashtag_trends"][:5]]
    assert [t["hashtag"] for t in report["hashtag_trends"]] == [
        r["hashtag"] for r in jobs.trending_hashtags_24h_job(spark, mid_dir).orderBy("rank").collect()
    ]
    assert [h["hour"] for h in report["hourly"]] == sorted(h["hour"] for h in report["hourly"])
    peaks = sorted(r["hour"] for r in engagement.peak_hours(engagement.hourly_engagement(posts)).collect())
    assert report["peak_hours"] == peaks
    assert report["viral_posts"] == jobs.viral_posts_job(spark, mid_dir).count()
    assert report["trending_themes"] == len(report["content_trends"]) <= 10
    assert sum(t["post_count"] for t in report["content_trends"]) == report["total_posts"]
    assert report["peak_engagement_hour"] == jobs.best_posting_hour_job(spark, mid_dir).first()["hour"]


def test_output_audit(spark, scratch):
    from feedlens.operators.outputs import audit_outputs

    df = tricky(spark)
    missing = {r["check"]: r["status"] for r in audit_outputs(spark, df.limit(0), None, None).collect()}
    assert missing == {"processed_data": "warning", "trend_report": "critical", "hashtag_trends": "warning",
                       "sentiment_model": "critical"}
    report = files.empty_report(spark)
    got = {r["check"]: r["status"] for r in audit_outputs(spark, df, report, os.path.join(scratch, "none")).collect()}
    assert got == {"processed_data": "ok", "trend_report": "ok", "hashtag_trends": "warning", "sentiment_model": "critical"}
