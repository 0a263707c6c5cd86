"""Schemas and column lists shared by every job.

A post travels as a JSON object with seventeen "wire" fields; the landing table adds
``processed_timestamp``.  Raw topic records keep the broker's coordinates next to the
undecoded JSON text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seventeen wire fields of a post, in wire order.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("mentions", T.ArrayType(T.StringType())),
        T.StructField("likes", T.IntegerType()),
        T.StructField("comments", T.IntegerType()),
        T.StructField("shares", T.IntegerType()),
        T.StructField("saves", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("has_image", T.BooleanType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("sentiment_hint", T.StringType()),
    ]
)
WIRE_FIELDS = WIRE_SCHEMA.fieldNames()

# A landed post: the wire fields plus the landing stamp.
POST_SCHEMA = T.StructType(WIRE_SCHEMA.fields + [T.StructField("processed_timestamp", T.TimestampType())])
POST_COLUMNS = POST_SCHEMA.fieldNames()

# A raw record of the post topic.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

COUNTERS = ["likes", "comments", "shares", "saves"]
TEXT_COLUMNS = ["user_id", "username", "content", "platform", "timestamp", "location", "language", "image_url"]

# The three sentiment labels the dashboard and the classifier know.
SENTIMENT_LABELS = ["negative", "neutral", "positive"]

# Columns of the flat (light path) feature table, in file order.
FLAT_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("cleaned_content", T.StringType()),
        T.StructField("content_length", T.IntegerType()),
        T.StructField("word_count", T.IntegerType()),
        T.StructField("hashtag_count", T.IntegerType()),
        T.StructField("mention_count", T.IntegerType()),
        T.StructField("likes", T.IntegerType()),
        T.StructField("comments", T.IntegerType()),
        T.StructField("shares", T.IntegerType()),
        T.StructField("saves", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("sentiment_hint", T.StringType()),
        T.StructField("total_engagement", T.LongType()),
        T.StructField("engagement_rate", T.DoubleType()),
        T.StructField("exclamation_count", T.IntegerType()),
        T.StructField("question_count", T.IntegerType()),
        T.StructField("positive_word_count", T.IntegerType()),
        T.StructField("negative_word_count", T.IntegerType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
    ]
)
FLAT_COLUMNS = FLAT_SCHEMA.fieldNames()

# The eleven numeric inputs of the sentiment model.
MODEL_NUMERIC_COLUMNS = [
    "content_length",
    "hashtag_count",
    "mention_count",
    "word_count",
    "exclamation_count",
    "likes",
    "comments",
    "shares",
    "saves",
    "hour_of_day",
    "day_of_week",
]

# The leading 21 columns of the model feature vector; the eight tag flags always follow.
VECTOR_LEADING_COLUMNS = [
    "content_length",
    "hashtag_count",
    "mention_count",
    "word_count",
    "exclamation_count",
    "question_count",
    "engagement_rate",
    "positive_word_count",
    "negative_word_count",
    "sentiment_ratio",
    "engagement_velocity",
    "likes_per_word",
    "engagement_diversity",
    "is_peak_hour",
    "is_weekend",
    "is_business_hours",
    "caption_quality_score",
    "hashtag_optimization_score",
    "text_hashtag_ratio",
    "hour_of_day",
    "day_of_week",
]

TREND_STRUCT = T.StructType(
    [
        T.StructField("hashtag", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("frequency_per_hour", T.DoubleType()),
        T.StructField("avg_engagement", T.DoubleType()),
        T.StructField("trend_score", T.DoubleType()),
        T.StructField("posts", T.LongType()),
    ]
)
HOUR_STRUCT = T.StructType(
    [
        T.StructField("hour", T.IntegerType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("count", T.LongType()),
        T.StructField("std", T.DoubleType()),
    ]
)
THEME_STRUCT = T.StructType(
    [
        T.StructField("theme", T.StringType()),
        T.StructField("top_terms", T.ArrayType(T.StringType())),
        T.StructField("post_count", T.LongType()),
        T.StructField("avg_engagement", T.DoubleType()),
        T.StructField("posts_percentage", T.DoubleType()),
    ]
)

# The saved trend report: one record, its sections in report order.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("analysis_timestamp", T.TimestampType()),
        T.StructField("period_start", T.TimestampNTZType()),
        T.StructField("period_end", T.TimestampNTZType()),
        T.StructField("total_posts", T.LongType()),
        T.StructField("hashtag_trends", T.ArrayType(TREND_STRUCT)),
        T.StructField("hourly", T.ArrayType(HOUR_STRUCT)),
        T.StructField("peak_hours", T.ArrayType(T.IntegerType())),
        T.StructField("viral_posts", T.LongType()),
        T.StructField("content_trends", T.ArrayType(THEME_STRUCT)),
        T.StructField("top_hashtags", T.ArrayType(T.StringType())),
        T.StructField("trending_themes", T.IntegerType()),
        T.StructField("peak_engagement_hour", T.IntegerType()),
    ]
)
