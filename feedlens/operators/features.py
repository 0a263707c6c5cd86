"""Row-level feature projections over posts.

Every function here is a narrow projection: no shuffle, no Python, one whole-stage-codegen
span per scan.  They work unchanged on batch tables and on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import engagement as E
from feedlens.functions import tags as G
from feedlens.functions import text as X
from feedlens.functions import time as TM
from feedlens.schema import COUNTERS, TEXT_COLUMNS, VECTOR_LEADING_COLUMNS
from feedlens.sources.tables import TermLists


def with_event_time(df: DataFrame, source: str = "timestamp", name: str = "event_time") -> DataFrame:
    """Add the parsed, zone-less event time."""
    return df.withColumn(name, TM.parse_event_time(source))


def with_total_engagement(df: DataFrame, name: str = "total_engagement") -> DataFrame:
    return df.withColumn(name, E.total_engagement())


def fill_defaults(df: DataFrame, label_default: str | None = "neutral") -> DataFrame:
    """Neutral defaults for missing values: counters 0, text ``""``, arrays empty,
    ``has_image`` false and, for training, a NULL label ``neutral``.  Columns absent from
    the input are added with those defaults; non-NULL values never change."""
    present = set(df.columns)
    empty = F.array().cast("array<string>")

    def filled(name: str, default: Column, cast: str) -> Column:
        if name in present:
            return F.coalesce(F.col(name), default.cast(cast))
        return default.cast(cast)

    exprs = {}
    for c in COUNTERS:
        exprs[c] = filled(c, F.lit(0), "int")
    for c in TEXT_COLUMNS:
        exprs[c] = filled(c, F.lit(""), "string")
    for c in ("hashtags", "mentions"):
        exprs[c] = filled(c, empty, "array<string>")
    exprs["has_image"] = filled("has_image", F.lit(False), "boolean")
    if label_default is not None:
        exprs["sentiment_hint"] = filled("sentiment_hint", F.lit(label_default), "string")
    return df.withColumns(exprs)


def strict_text_columns(content: str = "content") -> dict[str, Column]:
    cleaned = X.clean_text_strict(content)
    return {
        "cleaned_content": cleaned,
        "content_length": F.length(cleaned),
        "word_count": X.split_word_count(cleaned),
    }


def light_text_columns(content: str = "content") -> dict[str, Column]:
    light = X.clean_text_light(content)
    return {"light_content": light, "content_length": F.length(light), "word_count": X.token_count(light)}


def punctuation_columns(content: str = "content") -> dict[str, Column]:
    return {"exclamation_count": X.char_count(content, "!"), "question_count": X.char_count(content, "?")}


def tag_columns(terms: TermLists) -> dict[str, Column]:
    cols = {
        "hashtag_count": G.array_count("hashtags"),
        "mention_count": G.array_count("mentions"),
        "hashtag_text": G.hashtag_text("hashtags"),
    }
    for tag in terms.flag_tags:
        cols[G.flag_column_name(tag)] = G.tag_flag(tag, "hashtags")
    return cols


def lexicon_count_columns(terms: TermLists, content: str = "content") -> dict[str, Column]:
    """Whole-word lexicon counts on the lowercased raw caption and their ratio."""
    pos = X.whole_word_count(content, terms.positive)
    neg = X.whole_word_count(content, terms.negative)
    return {
        "positive_word_count": pos,
        "negative_word_count": neg,
        "sentiment_ratio": E.sentiment_ratio(pos, neg),
    }


def lexicon_presence_columns(terms: TermLists, content: str = "content") -> dict[str, Column]:
    """Distinct short-lexicon words found as substrings of the lightly cleaned caption."""
    light = X.clean_text_light(content)
    return {
        "positive_word_count": X.distinct_substring_count(light, terms.positive_basic),
        "negative_word_count": X.distinct_substring_count(light, terms.negative_basic),
    }


def calendar_columns(ts: Column) -> dict[str, Column]:
    return {
        "hour_of_day": F.hour(ts),
        "day_sun1": TM.day_of_week(ts, "sun1"),
        "day_mon0": TM.day_of_week(ts, "mon0"),
        "day_mon1": TM.day_of_week(ts, "mon1"),
    }


def temporal_flag_columns(ts: Column) -> dict[str, Column]:
    """Peak hour, weekend and business-hours flags of a wall clock, inclusive hours."""
    hour = F.hour(ts)
    dow = F.dayofweek(ts)
    return {
        "is_peak_hour": F.when(hour.between(6, 9) | hour.between(19, 21), 1).otherwise(0),
        "is_weekend": F.when(dow.isin(1, 7), 1).otherwise(0),
        "is_business_hours": F.when(hour.between(9, 17) & dow.between(2, 6), 1).otherwise(0),
    }


def hours_since_post(event_time: Column) -> Column:
    """Age at landing in hours: landing stamp minus event time, each in whole seconds."""
    return (TM.epoch_seconds(F.col("processed_timestamp")) - TM.epoch_seconds(event_time)) / F.lit(3600.0)


def engagement_columns(word_count: Column) -> dict[str, Column]:
    total = E.total_engagement()
    return {
        "total_engagement": total,
        "engagement_rate": E.engagement_rate(total, F.col("likes")),
        "likes_per_word": E.per_word(F.col("likes"), word_count),
        "comments_per_word": E.per_word(F.col("comments"), word_count),
        "engagement_diversity": E.engagement_diversity(total),
    }


def quality_columns(word_count: Column, hashtag_count: Column) -> dict[str, Column]:
    return {
        "caption_quality_score": E.caption_quality_score(word_count),
        "hashtag_optimization_score": E.hashtag_optimization_score(hashtag_count),
        "text_hashtag_ratio": E.text_hashtag_ratio(word_count, hashtag_count),
    }


def enrich_posts_strict(df: DataFrame, terms: TermLists, processed: str = "processed_timestamp") -> DataFrame:
    """The strict enrichment: the input columns followed by cleaned text and its counts,
    tag and mention counts, engagement rate, the UTC calendar of the landing stamp, the
    location flag, punctuation counts, tag text and the tracked-tag flags."""
    text = strict_text_columns()
    tags = tag_columns(terms)
    punct = punctuation_columns()
    landed = TM.utc_wall_clock(processed)
    derived = [
        text["cleaned_content"].alias("cleaned_content"),
        text["content_length"].alias("content_length"),
        tags["hashtag_count"].alias("hashtag_count"),
        tags["mention_count"].alias("mention_count"),
        E.engagement_rate(E.total_engagement(), F.col("likes")).alias("engagement_rate"),
        F.hour(landed).alias("hour_of_day"),
        F.dayofweek(landed).alias("day_of_week"),
        F.col("location").isNotNull().alias("has_location"),
        text["word_count"].alias("word_count"),
        punct["exclamation_count"].alias("exclamation_count"),
        punct["question_count"].alias("question_count"),
        tags["hashtag_text"].alias("hashtag_text"),
    ] + [tags[G.flag_column_name(t)].alias(G.flag_column_name(t)) for t in terms.flag_tags]
    return df.select("*", *derived)


def flat_post_features(df: DataFrame, terms: TermLists) -> DataFrame:
    """The 23 flat features of the light path; arrays are dropped, counters default to 0."""
    light = light_text_columns()
    counters = {c: F.coalesce(F.col(c), F.lit(0)) for c in COUNTERS}
    total = E.total_engagement(*[counters[c] for c in COUNTERS])
    presence = lexicon_presence_columns(terms)
    event_time = TM.parse_event_time("timestamp")
    punct = punctuation_columns()
    return df.select(
        "post_id",
        "username",
        "content",
        light["light_content"].alias("cleaned_content"),
        light["content_length"].alias("content_length"),
        light["word_count"].alias("word_count"),
        G.array_count("hashtags").alias("hashtag_count"),
        G.array_count("mentions").alias("mention_count"),
        *[counters[c].alias(c) for c in COUNTERS],
        "location",
        "timestamp",
        "sentiment_hint",
        total.alias("total_engagement"),
        E.engagement_rate(total, counters["likes"]).alias("engagement_rate"),
        punct["exclamation_count"].alias("exclamation_count"),
        punct["question_count"].alias("question_count"),
        presence["positive_word_count"].alias("positive_word_count"),
        presence["negative_word_count"].alias("negative_word_count"),
        F.hour(event_time).alias("hour_of_day"),
        TM.day_of_week(event_time, "mon0").alias("day_of_week"),
    )


ADVANCED_COLUMNS = [
    "positive_word_count",
    "negative_word_count",
    "sentiment_ratio",
    "hours_since_post",
    "engagement_velocity",
    "likes_per_word",
    "comments_per_word",
    "engagement_diversity",
    "is_peak_hour",
    "is_weekend",
    "is_business_hours",
    "caption_quality_score",
    "hashtag_optimization_score",
    "text_hashtag_ratio",
]


def advanced_post_features(enriched: DataFrame, terms: TermLists) -> DataFrame:
    """Fourteen sentiment, engagement, timing and quality columns on top of
    :func:`enrich_posts_strict` output (its word and tag counts are reused)."""
    wc, hc = F.col("word_count"), F.col("hashtag_count")
    lex = lexicon_count_columns(terms)
    eng = engagement_columns(wc)
    age = hours_since_post(TM.parse_event_time("timestamp"))
    flags = temporal_flag_columns(TM.utc_wall_clock("processed_timestamp"))
    quality = quality_columns(wc, hc)
    cols = {
        **lex,
        "hours_since_post": age,
        "engagement_velocity": E.engagement_velocity(E.total_engagement(), age),
        "likes_per_word": eng["likes_per_word"],
        "comments_per_word": eng["comments_per_word"],
        "engagement_diversity": eng["engagement_diversity"],
        **flags,
        **quality,
    }
    return enriched.select("*", *[cols[name].alias(name) for name in ADVANCED_COLUMNS])


def feature_vector(advanced: DataFrame, terms: TermLists, cols: list[str] | None = None) -> DataFrame:
    """``post_id`` and ``features``: the leading columns (default 21) then the eight tag
    flags once, as doubles; NULL when any value is NULL."""
    leading = list(cols) if cols is not None else list(VECTOR_LEADING_COLUMNS)
    flags = [G.flag_column_name(t) for t in terms.flag_tags]
    names = leading + [f for f in flags if f not in leading]
    values = F.array(*[F.col(c).cast("double") for c in names])
    features = F.when(F.exists(values, lambda v: v.isNull()), F.lit(None)).otherwise(values)
    return advanced.select("post_id", features.alias("features"))


def parse_tag_lists(df: DataFrame, column: str) -> DataFrame:
    """``post_id`` and ``tags`` recovered from tag lists stored as text in ``column``."""
    return df.select("post_id", X.parse_tag_list(column).alias("tags"))
