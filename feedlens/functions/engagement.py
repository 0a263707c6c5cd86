"""Engagement arithmetic and the step scores of caption quality.

Sums are 64-bit, so counters never wrap; a NULL counter makes every value built on it
NULL unless the caller fills defaults first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.schema import COUNTERS


def total_engagement(likes="likes", comments="comments", shares="shares", saves="saves") -> Column:
    """likes + comments + shares + saves as ``bigint``; NULL when any counter is NULL."""
    parts = [F.col(c).cast("bigint") if isinstance(c, str) else c.cast("bigint") for c in (likes, comments, shares, saves)]
    return parts[0] + parts[1] + parts[2] + parts[3]


def filled_total_engagement() -> Column:
    """Total engagement with NULL counters counted as 0."""
    return total_engagement(*[F.coalesce(F.col(c), F.lit(0)) for c in COUNTERS])


def engagement_rate(total: Column, likes: Column) -> Column:
    """Engagement per like: ``total / max(likes, 1)``."""
    return total / F.greatest(likes, F.lit(1))


def per_word(counter: Column, word_count: Column) -> Column:
    return counter / F.greatest(word_count, F.lit(1))


def engagement_diversity(total: Column) -> Column:
    """``4 - 4 * sum((counter / max(total, 1))^2)``: 0..3, and 4 when every counter is 0."""
    denom = F.greatest(total, F.lit(1))
    squares = [F.pow(F.col(c) / denom, 2) for c in COUNTERS]
    return F.lit(4.0) - F.lit(4.0) * (squares[0] + squares[1] + squares[2] + squares[3])


def engagement_velocity(total: Column, hours_since_post: Column) -> Column:
    """Engagement per hour of age, ``total / max(hours, 1)``; a NULL age counts as absent."""
    return total / F.greatest(hours_since_post, F.lit(1.0))


def sentiment_ratio(positive: Column, negative: Column) -> Column:
    """Positive count when the negative count is 0, else positive / negative."""
    return F.when(negative == 0, positive.cast("double")).otherwise(positive / negative)


def caption_quality_score(word_count: Column) -> Column:
    return (
        F.when(word_count >= 10, 1.0)
        .when(word_count >= 5, 0.7)
        .when(word_count >= 2, 0.4)
        .otherwise(0.1)
    )


def hashtag_optimization_score(hashtag_count: Column) -> Column:
    return (
        F.when(hashtag_count.between(3, 11), 1.0)
        .when(hashtag_count.between(1, 2) | hashtag_count.between(12, 20), 0.7)
        .when(hashtag_count > 20, 0.3)
        .otherwise(0.1)
    )


def text_hashtag_ratio(word_count: Column, hashtag_count: Column) -> Column:
    return word_count / F.greatest(hashtag_count, F.lit(1))
