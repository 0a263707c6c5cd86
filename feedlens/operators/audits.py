"""Data-quality audits and per-account summaries over the landed posts.

Per-key statistics that need distinct values (posts per account, tags per account, handles)
are computed in two steps: first grouped by (key, value), which spreads even an account
that writes a third of all rows across many tasks, then grouped by key, where map-side
partial aggregation leaves one row per task for a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.engagement import total_engagement
from feedlens.functions.time import parse_event_time, seconds_between, utc_wall_clock
from feedlens.schema import POST_COLUMNS


def duplicate_post_audit(df: DataFrame) -> DataFrame:
    """Post ids landed more than once: rows, distinct versions (all 18 columns, NULL equal
    to NULL), first and last landing stamps and the spread of ``likes``.

    Identical replays collapse in the first, map-side stage of the distinct count, so only
    distinct versions cross the network."""
    version = F.struct(*[F.col(c) for c in POST_COLUMNS])
    audit = df.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(version).alias("versions"),
        F.min("processed_timestamp").alias("first_processed"),
        F.max("processed_timestamp").alias("last_processed"),
        (F.max("likes") - F.min("likes")).alias("likes_gain"),
    )
    return audit.where(F.col("rows") >= 2)


def ingest_lag_profile(df: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Per event date: rows, rows landed more than ``late_seconds`` late, rows landed before
    their stated time, and mean and greatest lag in seconds.  Unparsable times form the
    NULL-date group."""
    event_time = parse_event_time("timestamp")
    lag = seconds_between(event_time, utc_wall_clock("processed_timestamp"))
    rows = df.select(F.to_date(event_time).alias("event_date"), lag.alias("lag"))
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag") > late_seconds, 1)).alias("late_rows"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("early_rows"),
        F.avg("lag").alias("avg_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )


def account_activity(df: DataFrame) -> DataFrame:
    """Per non-NULL account: rows, distinct posts, engagement sum and mean, distinct tags,
    first and last event time and the sorted handles used."""
    posts = df.where(F.col("user_id").isNotNull()).select(
        "user_id", "post_id", "username", "hashtags",
        total_engagement().alias("total"), parse_event_time("timestamp").alias("event_time"),
    )
    per_post = posts.groupBy("user_id", "post_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total").alias("total"),
        F.count("total").alias("totals"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    per_user = per_post.groupBy("user_id").agg(
        F.sum("rows").alias("rows"),
        F.count("post_id").alias("distinct_posts"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total_engagement"),
        (F.sum("total") / F.sum("totals")).alias("avg_engagement"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )
    tags = (
        posts.select("user_id", F.explode("hashtags").alias("tag"))
        .where(F.col("tag").isNotNull())
        .groupBy("user_id", "tag")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("distinct_hashtags"))
    )
    handles = (
        posts.where(F.col("username").isNotNull())
        .groupBy("user_id", "username")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("username")).alias("handles"))
    )
    joined = per_user.join(tags, "user_id", "left").join(handles, "user_id", "left")
    return joined.select(
        "user_id",
        "rows",
        "distinct_posts",
        "total_engagement",
        "avg_engagement",
        F.coalesce(F.col("distinct_hashtags"), F.lit(0)).cast("bigint").alias("distinct_hashtags"),
        "first_event",
        "last_event",
        F.coalesce(F.col("handles"), F.array().cast("array<string>")).alias("handles"),
    )
