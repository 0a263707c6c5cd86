"""The one-record trend report: data period, hashtag trends, engagement patterns, caption
themes and a summary.

Each section is an aggregate that Spark evaluates as a scalar subquery of a one-row frame,
so no section is joined to another and nothing but the sections' own bounded results (top
tags, 24 hours, at most k themes) is ever gathered into one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.operators.engagement import best_hour, hourly_engagement, peak_hours, viral_posts
from feedlens.operators.metrics import data_period
from feedlens.operators.trends import hashtag_trends, prepare_posts
from feedlens.plans.themes import caption_themes, collect_theme_summary
from feedlens.schema import HOUR_STRUCT, THEME_STRUCT, TREND_STRUCT
from feedlens.session import checkpoint_root


def _array_of(df: DataFrame, order_col: str, struct_type: T.StructType) -> Column:
    """A scalar subquery: the rows of ``df`` as an array of ``struct_type`` ordered by
    ``order_col``; an empty ``df`` gives an empty array."""
    fields = [F.col(f.name).cast(f.dataType).alias(f.name) for f in struct_type.fields]
    entries = F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("_o"), F.struct(*fields).alias("v"))))
    empty = F.array().cast(T.ArrayType(struct_type))
    return df.select(F.coalesce(F.transform(entries, lambda e: e["v"]), empty).alias("a")).scalar()


def _literal_themes(rows: list) -> Column:
    """The collected theme rows as an array literal of ``THEME_STRUCT``."""
    entries = [
        F.struct(
            F.lit(r["theme"]).alias("theme"),
            F.array(*[F.lit(t) for t in r["top_terms"]]).cast("array<string>").alias("top_terms"),
            F.lit(r["post_count"]).cast("bigint").alias("post_count"),
            F.lit(r["avg_engagement"]).cast("double").alias("avg_engagement"),
            F.lit(r["posts_percentage"]).cast("double").alias("posts_percentage"),
        )
        for r in rows
    ]
    return F.array(*entries).cast(T.ArrayType(THEME_STRUCT))


def trend_report(
    posts: DataFrame,
    as_of: dt.datetime | None = None,
    hours: int = 24,
    min_mentions: int = 5,
    k: int = 20,
    factor: float = 1.2,
    q: float = 0.95,
    themes: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Build the report row.  ``analysis_timestamp`` is ``as_of`` or the time the query runs.

    The sections read the same few columns many times, so the parsed narrow projection
    (no captions) is checkpointed once to the session's checkpoint folder; every section
    then reads parsed times and totals instead of re-parsing the source."""
    checkpoint_root(posts.sparkSession)
    columns = ["post_id", "timestamp", "hashtags", "likes", "comments", "shares", "saves"]
    narrow = prepare_posts(posts.select(*columns)).checkpoint()
    trends = hashtag_trends(narrow, hours, min_mentions, k)
    hourly = hourly_engagement(narrow)
    peaks = peak_hours(hourly, factor)
    best = best_hour(hourly)
    viral = viral_posts(narrow, q)
    period = data_period(narrow)

    # At most `themes` summary rows come back; the clustering cache is released at once.
    run = caption_themes(posts, themes, seed)
    try:
        theme_rows = collect_theme_summary(run)
    finally:
        run.release()
    theme_array = _literal_themes(theme_rows)

    trend_array = _array_of(trends, "rank", TREND_STRUCT)
    stamp = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    report = period.select(
        stamp.alias("analysis_timestamp"),
        F.col("start").alias("period_start"),
        F.col("end").alias("period_end"),
        F.col("total_posts"),
        trend_array.alias("hashtag_trends"),
        _array_of(hourly, "hour", HOUR_STRUCT).alias("hourly"),
        F.coalesce(
            peaks.select(F.sort_array(F.collect_list("hour"))).scalar(), F.array().cast("array<int>")
        ).alias("peak_hours"),
        viral.select(F.count(F.lit(1))).scalar().alias("viral_posts"),
        theme_array.alias("content_trends"),
        best.select(F.first("hour")).scalar().alias("peak_engagement_hour"),
    )
    return report.select(
        "analysis_timestamp",
        "period_start",
        "period_end",
        "total_posts",
        "hashtag_trends",
        "hourly",
        "peak_hours",
        "viral_posts",
        "content_trends",
        F.transform(F.slice("hashtag_trends", 1, 5), lambda t: t["hashtag"]).alias("top_hashtags"),
        F.size("content_trends").alias("trending_themes"),
        F.col("peak_engagement_hour").cast("int").alias("peak_engagement_hour"),
    )
