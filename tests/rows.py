"""Small post rows built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from feedlens.schema import POST_COLUMNS, POST_SCHEMA
from feedlens.sources.tables import TermLists

# The word lists the tests use: the short and long sentiment lexicons and the tracked tags.
TERMS = TermLists(
    positive_basic=["amazing", "awesome", "love", "great", "beautiful", "perfect"],
    negative_basic=["terrible", "awful", "hate", "bad", "horrible", "worst"],
    positive_extra=["fantastic", "excellent", "wonderful", "brilliant"],
    negative_extra=["disappointing", "annoying", "stupid", "boring"],
    flag_tags=["love", "instagood", "photooftheday", "fashion", "beautiful", "happy", "cute", "followme"],
)

LANDED = dt.datetime(2024, 1, 8, 12, 0, 0, tzinfo=dt.timezone.utc)


def post(**fields) -> tuple:
    base = {
        "post_id": "p1",
        "user_id": "u1",
        "username": "user",
        "content": "hello",
        "platform": "social",
        "timestamp": "2024-01-08T10:00:00",
        "hashtags": [],
        "mentions": [],
        "likes": 1,
        "comments": 0,
        "shares": 0,
        "saves": 0,
        "location": None,
        "language": "en",
        "has_image": True,
        "image_url": None,
        "sentiment_hint": "positive",
        "processed_timestamp": LANDED,
    }
    base.update(fields)
    return tuple(base[c] for c in POST_COLUMNS)


def posts(spark, *rows: dict):
    return spark.createDataFrame([post(**r) for r in rows], POST_SCHEMA)
