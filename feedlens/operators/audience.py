"""Engagement relative to the audience a post had when it was published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.engagement import total_engagement
from feedlens.functions.time import full_hour, parse_event_time, utc_wall_clock


def audience_engagement(posts: DataFrame, follower_counts: DataFrame) -> DataFrame:
    """Every post with its author's ``followers`` at publication and its engagement per follower.

    The audience is the latest known count read at or before the post's event time, among readings
    of the same moment the one with the greatest ``snapshot_id``; later readings never matter.  It is
    NULL without such a reading, author or event time.  An audience of 0 counts as 1 in the rate.

    Posts and readings are sorted together by author and hour, so that a busy account is spread over
    as many tasks as it has active hours.  Each of those hours starts with the count carried over
    from the hours before, which takes one row per author and hour."""
    post_rows = posts.select(
        "user_id", parse_event_time("timestamp").alias("at"), F.lit(True).alias("is_post"), "post_id",
        total_engagement().cast("bigint").alias("total_engagement"),
    )
    readings = follower_counts.where("user_id is not null and followers is not null").select(
        "user_id", utc_wall_clock("observed_at").alias("at"), F.lit(False).alias("is_post"), "snapshot_id", "followers"
    )
    events = post_rows.unionByName(readings, allowMissingColumns=True).withColumn("hour", full_hour("at"))

    reading = F.struct("at", "snapshot_id", "followers")
    hours = events.where("user_id is not null and hour is not null").groupBy("user_id", "hour").agg(
        F.max(F.when(~F.col("is_post"), reading)).alias("latest")
    )
    before = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(
        "user_id", "hour", F.col("hour").alias("at"), F.lit(False).alias("is_post"),
        F.last("latest", ignorenulls=True).over(before)["followers"].alias("followers"),
    ).where("followers is not null")

    # Rows that can have no audience are spread by post, as they would otherwise form one group.
    alone = F.when(F.col("user_id").isNull() | F.col("at").isNull(), F.col("post_id"))
    so_far = (
        Window.partitionBy("user_id", "hour", "alone")
        .orderBy("at", "is_post", F.col("snapshot_id").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    timeline = events.unionByName(carried, allowMissingColumns=True).withColumn("alone", alone)
    known = timeline.withColumn("followers", F.last("followers", ignorenulls=True).over(so_far)).where("is_post")
    rate = F.col("total_engagement") / F.greatest("followers", F.lit(1))
    return known.select(
        "post_id", "followers", "total_engagement",
        F.when(F.col("followers").isNotNull(), rate).alias("audience_engagement_rate"),
    )
