"""Engagement patterns: hourly profile, peak and best hours, viral posts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.selection import quantile
from feedlens.operators.trends import prepare_posts


def hourly_engagement(df: DataFrame) -> DataFrame:
    """Per event hour of day: mean, count and sample deviation of non-NULL totals."""
    posts = prepare_posts(df).where(F.col("event_time").isNotNull())
    return posts.groupBy(F.hour("event_time").alias("hour")).agg(
        F.avg("total_engagement").alias("mean"),
        F.count("total_engagement").alias("count"),
        F.stddev_samp("total_engagement").alias("std"),
    )


def peak_hours(hourly: DataFrame, factor: float = 1.2) -> DataFrame:
    """Hours whose mean is strictly above ``factor`` times the plain mean of hourly means."""
    with_mean = hourly.where(F.col("mean").isNotNull())
    baseline = with_mean.select(F.avg("mean")).scalar()
    return with_mean.where(F.col("mean") > F.lit(factor) * baseline)


def best_hour(hourly: DataFrame) -> DataFrame:
    """The hour with the highest mean; the earliest hour wins ties."""
    return (
        hourly.where(F.col("mean").isNotNull())
        .orderBy(F.col("mean").desc(), F.col("hour").asc())
        .limit(1)
        .select("hour", "mean")
    )


def viral_posts(df: DataFrame, q: float = 0.95) -> DataFrame:
    """Posts whose total is strictly above the exact, linearly interpolated ``q`` quantile.

    The quantile is found by counting totals in ranges, a few passes over the posts; use
    :func:`viral_posts_approx` for a single pass."""
    posts = prepare_posts(df)
    threshold = F.lit(quantile(posts, "total_engagement", q)).cast("double")
    return posts.where(F.col("total_engagement") > threshold).select(
        "post_id", "total_engagement", threshold.alias("threshold")
    )


def viral_posts_approx(df: DataFrame, q: float = 0.95, rank_error: float = 0.01) -> DataFrame:
    """Posts above an approximate ``q`` quantile whose rank is within ``rank_error * n`` of
    the exact one (Greenwald-Khanna sketch with accuracy ``1 / rank_error``)."""
    posts = prepare_posts(df)
    accuracy = max(int(math.ceil(1.0 / rank_error)), 1)
    threshold = posts.select(
        F.percentile_approx("total_engagement", F.lit(q), F.lit(accuracy)).cast("double")
    ).scalar()
    return posts.where(F.col("total_engagement") > threshold).select(
        "post_id", "total_engagement", threshold.alias("threshold")
    )
