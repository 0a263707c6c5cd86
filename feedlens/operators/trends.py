"""Hashtag trend aggregations.

Tags are counted with one ``posexplode`` and one aggregation: the first position of a tag
inside its row marks the row for the per-post measures, so occurrence counts, post counts
and engagement means come out of a single shuffle keyed by tag.  Spark's partial
aggregation combines each hot tag on the map side before the shuffle, so a tag carried by a
third of all posts still sends one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.engagement import total_engagement
from feedlens.functions.time import full_hour, parse_event_time, seconds_between


def prepare_posts(df: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``total_engagement`` when the input lacks them."""
    if "event_time" not in df.columns:
        df = df.withColumn("event_time", parse_event_time("timestamp"))
    if "total_engagement" not in df.columns:
        df = df.withColumn("total_engagement", total_engagement())
    return df


def _with_event_time(df: DataFrame) -> DataFrame:
    return df if "event_time" in df.columns else df.withColumn("event_time", parse_event_time("timestamp"))


def last_hours(df: DataFrame, hours: int, anchor: dt.datetime | None = None) -> tuple[DataFrame, Column | None]:
    """Rows whose event time lies in the ``hours`` up to ``anchor``, both ends included, and the
    anchor as a literal.

    ``anchor``, a time without zone, defaults to the latest event time of the data, which costs
    one pass for a global maximum.  Given an anchor, a table with an ``event_date`` column reads
    only the dates of the window.  Rows without a parsable time are dropped; without an anchor
    and any parsable time there are no rows and the literal is None."""
    df = _with_event_time(df)
    if anchor is None:
        anchor = df.agg(F.max("event_time")).first()[0]
        if anchor is None:
            return df.where(F.lit(False)), None
    # ISO text keeps the wall clock exact whatever the session or process time zone.
    end = F.lit(anchor.isoformat(sep=" ")).cast("timestamp_ntz")
    start = end - F.make_dt_interval(hours=F.lit(hours))
    rows = df.where((F.col("event_time") >= start) & (F.col("event_time") <= end))
    if "event_date" in df.columns:
        rows = rows.where(F.col("event_date").between(start.cast("date"), end.cast("date")))
    return rows, end


def recent_posts(df: DataFrame, hours: int = 24, anchor: dt.datetime | None = None) -> DataFrame:
    """Rows of the ``hours`` up to ``anchor``, as :func:`last_hours` defines them."""
    return last_hours(df, hours, anchor)[0]


def _tag_rows(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per tag occurrence with ``first`` marking the tag's first position in its row."""
    extra = extra or []
    exploded = df.select(*extra, "total_engagement", "hashtags", F.posexplode("hashtags").alias("pos", "hashtag"))
    return exploded.where(F.col("hashtag").isNotNull()).select(
        *extra,
        "hashtag",
        "total_engagement",
        (F.col("pos") + 1 == F.array_position("hashtags", F.col("hashtag"))).alias("first"),
    )


def _tag_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("count"),
        F.count(F.when(F.col("first"), 1)).alias("posts"),
        F.avg(F.when(F.col("first"), F.col("total_engagement"))).alias("avg_engagement"),
    ]


def hashtag_occurrence_counts(df: DataFrame, min_mentions: int = 5) -> DataFrame:
    """Occurrences of each exact tag string, repeats inside a row included."""
    tags = df.select(F.explode("hashtags").alias("hashtag")).where(F.col("hashtag").isNotNull())
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_mentions)


def hashtag_engagement(df: DataFrame) -> DataFrame:
    """Per exact tag: rows holding it (once per row) and their mean engagement."""
    df = prepare_posts(df)
    return _tag_rows(df).groupBy("hashtag").agg(*_tag_measures()[1:])


def _scored(measures: DataFrame, span_hours: Column) -> DataFrame:
    frequency = F.col("count") / F.greatest(span_hours, F.lit(1.0))
    return measures.withColumn("frequency_per_hour", frequency).withColumn(
        "trend_score", F.col("frequency_per_hour") * F.log(F.col("avg_engagement") + 1)
    )


def _trend_order() -> list[Column]:
    """Highest score first, NULL scores last, ties by tag in code-point order."""
    return [F.col("trend_score").desc_nulls_last(), F.col("hashtag").asc()]


TREND_COLUMNS = ["rank", "hashtag", "count", "posts", "avg_engagement", "frequency_per_hour", "trend_score"]


def hourly_tag_sums(df: DataFrame) -> DataFrame:
    """Sums per full event hour and exact tag, from which :func:`scored_hours` makes the trend rows:
    occurrences, posts, posts with a known total, and the sum of those totals.  Rows without an event
    time are left out."""
    rows = _tag_rows(prepare_posts(df).where("event_time is not null").withColumn("hour", full_hour("event_time")), ["hour"])
    return rows.groupBy("hour", "hashtag").agg(
        F.count(F.lit(1)).alias("count"),
        F.count(F.when(F.col("first"), 1)).alias("posts"),
        F.count(F.when(F.col("first"), F.col("total_engagement"))).alias("known"),
        F.sum(F.when(F.col("first"), F.col("total_engagement"))).alias("engagement"),
    )


def scored_hours(sums: DataFrame) -> DataFrame:
    """``hour, hashtag, count, posts, avg_engagement, trend_score`` from :func:`hourly_tag_sums`."""
    mean = F.try_divide(F.col("engagement"), F.col("known"))
    rows = sums.select("hour", "hashtag", "count", "posts", mean.alias("avg_engagement"))
    score = F.when(F.col("avg_engagement") > -1, F.col("count") * F.log(F.col("avg_engagement") + 1))
    return rows.withColumn("trend_score", score)


def hashtag_trends(
    df: DataFrame, hours: int = 24, min_mentions: int = 5, k: int = 20, anchor: dt.datetime | None = None
) -> DataFrame:
    """Top ``k`` tags of the last ``hours`` of data by
    ``count / max(span, 1) * ln(avg_engagement + 1)``, where ``span`` is the hours between
    the first and last post of the whole window, tagged or not.  The window ends at
    ``anchor``, by default the latest event time."""
    window = recent_posts(prepare_posts(df), hours, anchor)
    span = window.select(
        seconds_between(F.min("event_time"), F.max("event_time")) / F.lit(3600.0)
    ).scalar()
    measures = _tag_rows(window).groupBy("hashtag").agg(*_tag_measures()).where(F.col("count") >= min_mentions)
    top = _scored(measures, span).orderBy(*_trend_order()).limit(k)
    # row_number over at most k rows: the single-partition window is bounded by k.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_trend_order())))
    return ranked.select(*TREND_COLUMNS)


def hashtag_growth(df: DataFrame, hours: int = 24, min_mentions: int = 5, anchor: dt.datetime | None = None) -> DataFrame:
    """Which tags rise, fall or are new: occurrences in the last ``hours`` up to ``anchor``
    (``count``) against the ``hours`` before them (``previous_count``).

    ``growth`` is the change as a share of the previous count, NULL for a tag that is new.  Tags
    with fewer than ``min_mentions`` occurrences in both windows are left out."""
    rows, end = last_hours(df, 2 * hours, anchor)
    if end is None:
        end = F.lit(None).cast("timestamp_ntz")
    recent = F.col("event_time") >= end - F.make_dt_interval(hours=F.lit(hours))
    tags = rows.select(recent.alias("recent"), F.explode("hashtags").alias("hashtag")).where("hashtag is not null")
    counts = tags.groupBy("hashtag").agg(
        F.count_if("recent").alias("count"), F.count_if(~F.col("recent")).alias("previous_count")
    )
    change = F.try_divide(F.col("count") - F.col("previous_count"), F.col("previous_count"))
    return counts.where(F.greatest("count", "previous_count") >= min_mentions).withColumn("growth", change)


def daily_hashtag_trends(df: DataFrame, min_mentions: int = 5, k: int = 20) -> DataFrame:
    """The trend ranking computed separately for every calendar day of event time."""
    posts = prepare_posts(df).where(F.col("event_time").isNotNull()).withColumn("day", F.to_date("event_time"))
    spans = posts.groupBy("day").agg(
        (seconds_between(F.min("event_time"), F.max("event_time")) / F.lit(3600.0)).alias("span_hours")
    )
    measures = (
        _tag_rows(posts, ["day"])
        .groupBy("day", "hashtag")
        .agg(*_tag_measures())
        .where(F.col("count") >= min_mentions)
    )
    # One row per day; adaptive execution broadcasts it once its measured size is small.
    scored = _scored(measures.join(spans, "day"), F.col("span_hours"))
    by_day = Window.partitionBy("day").orderBy(*_trend_order())
    ranked = scored.withColumn("rank", F.row_number().over(by_day)).where(F.col("rank") <= k)
    return ranked.select("day", *TREND_COLUMNS)


def hashtag_hour_profile(df: DataFrame) -> DataFrame:
    """Per exact tag and hour of day: occurrences, posts, mean engagement and the share of
    that hour's posts that carry the tag."""
    posts = prepare_posts(df).where(F.col("event_time").isNotNull()).withColumn("hour", F.hour("event_time"))
    per_hour = posts.groupBy("hour").agg(F.count(F.lit(1)).alias("hour_rows"))
    measures = _tag_rows(posts, ["hour"]).groupBy("hashtag", "hour").agg(*_tag_measures())
    # At most 24 rows, one per hour of the day.
    joined = measures.join(F.broadcast(per_hour), "hour")
    return joined.select(
        "hashtag", "hour", "count", "posts", "avg_engagement", (F.col("posts") / F.col("hour_rows")).alias("share")
    )


def hashtag_sentiment_by_day(scored: DataFrame) -> DataFrame:
    """Per day and exact tag: posts that carry it, those with each ``predicted_label``, and
    ``net_sentiment``, their positive less negative share.  A tag repeated inside a post counts
    once; posts without a parsable time are left out."""
    posts = _with_event_time(scored).where("event_time is not null")
    tags = posts.select(
        F.to_date("event_time").alias("day"), "predicted_label", F.explode(F.array_distinct("hashtags")).alias("hashtag")
    ).where("hashtag is not null")
    labels = ["positive", "neutral", "negative"]
    counts = tags.groupBy("day", "hashtag").agg(
        F.count("*").alias("posts"), *[F.count_if(F.col("predicted_label") == label).alias(label) for label in labels]
    )
    return counts.withColumn("net_sentiment", (F.col("positive") - F.col("negative")) / F.col("posts"))
