"""Decoding and validating raw topic records, and publishing posts as records."""

import datetime as dt
import json

import pytest

from feedlens.operators import merge
from feedlens.schema import MESSAGE_SCHEMA, WIRE_FIELDS
from tests.rows import posts

T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def wire(**over):
    base = {f: None for f in WIRE_FIELDS}
    base.update({"post_id": "p", "content": "hi", "hashtags": ["#a"], "likes": 3, "has_image": True})
    base.update(over)
    return json.dumps(base)


def records(spark, values):
    rows = [(0, i, "social_media_posts", T0 + dt.timedelta(seconds=i), k, v) for i, (k, v) in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_merge_keeps_the_latest_version_of_each_post(spark):
    landed = posts(
        spark,
        {"post_id": "a", "likes": 1, "processed_timestamp": T0 - dt.timedelta(days=1)},
        {"post_id": "b", "likes": 5, "processed_timestamp": T0 + dt.timedelta(days=1)},
        {"post_id": "c", "likes": 7, "processed_timestamp": T0 - dt.timedelta(days=1)},
    )
    # Record texts made up for the test, one of them broken.
    topic_rows = records(spark, [("a", wire(post_id="a", likes=2)), ("b", wire(post_id="b")), ("x", "{bad"), ("d", wire(post_id="d"))])
    merged = merge.merge_posts(landed, topic_rows)
    assert {r["post_id"]: r["likes"] for r in merged.collect()} == {"a": 2, "b": 5, "c": 7, "d": 3}
    again = merge.merge_posts(merged.unionByName(merged), topic_rows.unionByName(topic_rows))
    assert again.exceptAll(merged).isEmpty() and merged.exceptAll(again).isEmpty()
    assert [r["value"] for r in merge.bad_records(topic_rows).collect()] == ["{bad"]
    with pytest.raises(merge.BadRecordError):
        merge.merge_posts(landed, topic_rows, on_bad="fail")
