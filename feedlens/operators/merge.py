"""Merging topic records into the landed posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.messages import decoded_fields, with_record
from feedlens.schema import POST_COLUMNS


class BadRecordError(ValueError):
    """A record has no post id and the merge was told to fail on such records."""


def bad_records(messages: DataFrame) -> DataFrame:
    """Records that name no post, with their value."""
    decoded = with_record(messages).select("partition", "offset", "key", "value", *decoded_fields())
    return decoded.where("post_id is null").select("partition", "offset", "key", "value")


def merge_posts(posts: DataFrame, messages: DataFrame, on_bad: str = "drop") -> DataFrame:
    """One current row per post out of the landed posts and the topic records.

    A record counts as landed at its ``msg_timestamp``.  Of each post the row landed last stays
    whole; among rows landed at the same time the greatest by the columns in order, NULL being
    least.  So replays, retries and the order of the input change nothing.  The maximum is taken
    on the map side first, so a post with very many versions is no burden.

    Records without a post id are left out with ``on_bad='drop'``; with ``'fail'`` they raise
    :class:`BadRecordError` before anything is merged."""
    if on_bad not in ("drop", "fail"):
        raise ValueError(f"on_bad is 'drop' or 'fail', not {on_bad!r}")
    if on_bad == "fail" and not bad_records(messages).isEmpty():
        raise BadRecordError("the topic holds records without a post id")
    decoded = with_record(messages).select(*decoded_fields(), F.col("msg_timestamp").alias("processed_timestamp"))
    candidates = posts.select(*POST_COLUMNS).unionByName(decoded.where("post_id is not null"))
    version = F.struct("processed_timestamp", *[c for c in POST_COLUMNS if c != "processed_timestamp"])
    latest = candidates.groupBy(F.col("post_id").alias("_id")).agg(F.max(version).alias("latest"))
    return latest.select(*[F.col("latest")[c].alias(c) for c in POST_COLUMNS])
