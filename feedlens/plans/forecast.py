"""Hourly forecast of hashtag use, with a test on the last day known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.time import full_hour, parse_event_time
from feedlens.session import checkpoint_root

# A day counts half as much as the day this many days later.
HALF_LIFE_DAYS = 7.0
# The general daily curve weighs as much as this many days of a tag's own history.
PRIOR_DAYS = 2.0


def forecast_hashtags(posts: DataFrame, min_mentions: int = 5, end: dt.datetime | None = None) -> DataFrame:
    """Expected occurrences of each tag in each of 24 hours: ``part``, ``hashtag``, ``hour``,
    ``forecast`` and ``actual``.

    Part ``future`` starts at ``end``, a full hour and by default that of the latest post; part
    ``test`` starts 24 hours earlier and comes with the occurrences counted (``actual``).  Each part
    learns only from posts before its start and covers the tags with ``min_mentions`` occurrences in
    them.  Posts without a parsable time, or not before ``end``, are left out.

    A tag's forecast for an hour of the day is its mean over the days since its first use, recent days
    weighing more, drawn towards its daily level times the daily curve of all tags.  So a tag with a
    long history keeps its own bursts, and a new one follows the general curve."""
    checkpoint_root(posts.sparkSession)
    hours = posts.select(full_hour(parse_event_time("timestamp")).alias("at"), "hashtags").where("at is not null")
    if end is None:
        end = hours.agg(F.max("at")).first()[0]
    last = F.lit(end.isoformat(sep=" ") if end else None).cast("timestamp_ntz")
    day = F.make_dt_interval(days=F.lit(1))
    starts = F.array(
        F.struct(F.lit("test").alias("part"), (last - day).alias("start")),
        F.struct(F.lit("future").alias("part"), last.alias("start")),
    )
    uses = hours.where(F.col("at") < last).select("at", F.explode("hashtags").alias("hashtag")).where("hashtag is not null")
    counts = uses.groupBy("hashtag", "at").agg(F.count("*").alias("uses"))

    # Each hour before a start belongs to one of the 24 hours forecast and to a day, 0 being the last.
    ahead = F.timestamp_diff("HOUR", F.col("start"), F.col("at"))
    aged = (
        counts.select("*", F.inline(starts))
        .withColumns({"slot": F.pmod(ahead, F.lit(24)).cast("int"), "age": -F.floor(ahead / 24) - 1})
    )
    known = F.col("age") >= 0
    weight = F.pow(F.lit(0.5), F.col("age") / HALF_LIFE_DAYS)
    slots = aged.groupBy("part", "start", "hashtag", "slot").agg(
        F.coalesce(F.sum(F.when(known, F.col("uses") * weight)), F.lit(0.0)).alias("weighted"),
        F.coalesce(F.sum(F.when(known, F.col("uses"))), F.lit(0)).alias("learned"),
        F.coalesce(F.sum(F.when(~known, F.col("uses"))), F.lit(0)).alias("actual"),
        F.max("age").alias("oldest"),
    ).checkpoint()

    # At most 48 rows: the share of a day's occurrences that falls into each hour.
    curve = slots.groupBy("part", "slot").agg(F.sum("weighted").alias("in_slot"))
    totals = curve.groupBy("part").agg(F.sum("in_slot").alias("in_day"), F.collect_list(F.struct("slot", "in_slot")).alias("curve"))
    tags = slots.groupBy("part", "start", "hashtag").agg(
        F.sum("learned").alias("learned"),
        F.sum("weighted").alias("level"),
        F.max("oldest").alias("oldest"),
        F.map_from_entries(F.collect_list(F.struct("slot", F.struct("weighted", "actual")))).alias("slots"),
    ).where(F.col("learned") >= max(min_mentions, 1))
    shares = totals.select("part", "in_day", F.map_from_entries("curve").alias("curve"))
    rows = tags.join(F.broadcast(shares), "part").withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(23))))

    own = F.coalesce(F.col("slots")[F.col("slot")]["weighted"], F.lit(0.0))
    share = F.coalesce(F.col("curve")[F.col("slot")], F.lit(0.0)) / F.col("in_day")
    ratio = 0.5 ** (1 / HALF_LIFE_DAYS)
    days = (1 - F.pow(F.lit(ratio), F.col("oldest") + 1)) / (1 - ratio)
    forecast = (own + PRIOR_DAYS * F.col("level") / days * share) / (days + PRIOR_DAYS)
    actual = F.coalesce(F.col("slots")[F.col("slot")]["actual"], F.lit(0))
    return rows.select(
        "part",
        "hashtag",
        (F.col("start") + F.make_dt_interval(hours=F.col("slot"))).alias("hour"),
        forecast.alias("forecast"),
        F.when(F.col("part") == "test", actual).alias("actual"),
    )
