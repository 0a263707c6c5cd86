"""The hashtag forecast: its error on the last day known, what it may learn from, and odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from feedlens.functions.time import full_hour, parse_event_time
from feedlens.plans.forecast import forecast_hashtags
from feedlens.sources.tables import read_posts
from tests.rows import posts


def test_beats_repeating_the_day_before(spark, mid_dir):
    table = read_posts(spark, mid_dir)
    result = forecast_hashtags(table).checkpoint()
    assert result.where("forecast is null or forecast < 0 or (actual is null) <> (part = 'future')").isEmpty()
    hours = result.groupBy("part", "hashtag").agg(F.count_distinct("hour").alias("hours"), F.count("*").alias("rows"))
    assert hours.where("hours <> 24 or rows <> 24").isEmpty()
    uses = table.select(full_hour(parse_event_time("timestamp")).alias("hour"), F.explode("hashtags").alias("hashtag"))
    uses = uses.groupBy("hashtag", "hour").agg(F.count("*").alias("n"))
    test = result.where("part = 'test'").join(uses, ["hashtag", "hour"], "left").fillna(0, ["n"])
    assert test.where("n <> actual").isEmpty()
    day_before = uses.select("hashtag", (F.col("hour") + F.expr("interval 1 day")).alias("hour"), F.col("n").alias("before"))
    compared = test.join(day_before, ["hashtag", "hour"], "left").fillna(0, ["before"])
    ours, plain = compared.agg(
        F.avg((F.col("forecast") - F.col("actual")) ** 2), F.avg((F.col("before") - F.col("actual")) ** 2)
    ).first()
    assert ours < 0.75 * plain, (ours, plain)


def test_learns_only_from_the_past(spark, small_dir):
    table = read_posts(spark, small_dir)
    end = dt.datetime(2025, 6, 20, 7)
    before = table.where(parse_event_time("timestamp") < F.lit("2025-06-19 07:00:00").cast("timestamp_ntz"))
    whole = forecast_hashtags(table, end=end).where("part = 'test'").select("hashtag", "hour", F.round("forecast", 9))
    past = forecast_hashtags(before, end=end).where("part = 'test'").select("hashtag", "hour", F.round("forecast", 9))
    assert whole.count() > 0 and whole.exceptAll(past).isEmpty() and past.exceptAll(whole).isEmpty()


def test_small_tables(spark):
    daily = [
        {"timestamp": f"2024-01-0{day}T10:{minute}:00", "hashtags": ["#a", "#a", None]} for day in range(1, 7) for minute in (10, 50)
    ]
    odd = [{"timestamp": "2024-01-07T09:30:00"}, {"timestamp": "not-a-date", "hashtags": ["#a"]}, {"hashtags": None, "timestamp": None}]
    rows = forecast_hashtags(posts(spark, *daily, *odd, {"timestamp": "2024-01-06T20:00:00", "hashtags": ["#rare"]})).collect()
    assert {r["hashtag"] for r in rows} == {"#a"} and len(rows) == 48
    at_ten = {r["part"]: r for r in rows if r["hour"].hour == 10}
    assert abs(at_ten["test"]["forecast"] - 4) < 1e-9 and at_ten["test"]["actual"] == 4
    assert at_ten["future"]["hour"] == dt.datetime(2024, 1, 7, 10) and at_ten["future"]["actual"] is None
    assert all(r["forecast"] < 0.1 for r in rows if r["hour"].hour != 10)
    assert forecast_hashtags(posts(spark, *odd[1:])).isEmpty()
    assert forecast_hashtags(posts(spark, *odd).limit(0)).isEmpty()
