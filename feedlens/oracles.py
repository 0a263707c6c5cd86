"""Reference SQL for queries whose result plain SQL can state, for checking the Spark jobs
with an independent engine (DuckDB) over views named after the input tables.

Each statement lives in a ``.sql`` file next to the module that implements the query.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Query name -> SQL file, relative to the package.
ORACLE_FILES = {
    "trending_hashtags_24h": "operators/trending_hashtags_24h.sql",
    "daily_hashtag_trends": "operators/daily_hashtag_trends.sql",
    "hashtag_occurrence_counts": "operators/hashtag_occurrence_counts.sql",
    "hashtag_engagement": "operators/hashtag_engagement.sql",
    "hashtag_hour_profile": "operators/hashtag_hour_profile.sql",
    "peak_engagement_hours": "operators/peak_engagement_hours.sql",
    "best_posting_hour": "operators/best_posting_hour.sql",
    "viral_posts": "operators/viral_posts.sql",
    "data_period": "operators/data_period.sql",
    "sentiment_distribution": "operators/sentiment_distribution.sql",
    "overview_metrics": "operators/overview_metrics.sql",
    "duplicate_post_audit": "operators/duplicate_post_audit.sql",
    "sentiment_by_hour": "operators/sentiment_by_hour.sql",
    "ingest_lag_profile": "operators/ingest_lag_profile.sql",
    "account_activity": "operators/account_activity.sql",
    "punctuation_counts": "operators/punctuation_counts.sql",
    "clean_captions_strict": "operators/clean_captions_strict.sql",
    "clean_captions_light": "operators/clean_captions_light.sql",
    "strip_caption_tags": "operators/strip_caption_tags.sql",
    "caption_hashtags": "operators/caption_hashtags.sql",
    "post_tag_features": "operators/post_tag_features.sql",
    "calendar_parts": "operators/calendar_parts.sql",
    "temporal_flags": "operators/temporal_flags.sql",
    "content_quality_scores": "operators/content_quality_scores.sql",
    "engagement_features": "operators/engagement_features.sql",
    "lexicon_word_counts": "operators/lexicon_word_counts.sql",
    "lexicon_word_presence": "operators/lexicon_word_presence.sql",
    "sentiment_vocabulary": "operators/sentiment_vocabulary.sql",
    "encode_sentiment_labels": "operators/encode_sentiment_labels.sql",
    "standardize_numeric_features": "operators/standardize_numeric_features.sql",
    "preview_posts": "operators/preview_posts.sql",
    "top_caption_hashtags": "operators/top_caption_hashtags.sql",
    "live_dashboard_metrics": "operators/live_dashboard_metrics.sql",
    "recent_posts_window": "operators/recent_posts_window.sql",
    "fill_post_defaults": "operators/fill_post_defaults.sql",
    "engagement_velocity": "operators/engagement_velocity.sql",
    "enrich_posts_strict": "operators/enrich_posts_strict.sql",
    "advanced_post_features": "operators/advanced_post_features.sql",
    "land_posts_parquet": "operators/land_posts_parquet.sql",
    "daily_csv_round_trip": "operators/daily_csv_round_trip.sql",
    "audience_engagement": "operators/audience_engagement.sql",
    "recommend_hashtags": "operators/recommend_hashtags.sql",
}


def oracle_sql(name: str) -> str:
    return (_HERE / ORACLE_FILES[name]).read_text()


def oracle_queries() -> dict[str, str]:
    return {name: oracle_sql(name) for name in ORACLE_FILES}
