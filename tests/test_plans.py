"""Physical-plan properties that keep the jobs cheap at scale."""

import pytest

from feedlens import jobs

ROW_LEVEL = [
    "enrich_posts_strict", "flat_post_features", "advanced_post_features", "post_feature_vectors",
    "clean_captions_strict", "clean_captions_light", "lexicon_word_counts", "lexicon_word_presence",
    "post_tag_features", "caption_hashtags", "parse_post_messages", "engagement_features",
]
BATCH = ROW_LEVEL + [
    "trending_hashtags_24h", "daily_hashtag_trends", "hashtag_engagement", "hashtag_hour_profile",
    "hashtag_occurrence_counts", "hourly_engagement", "peak_engagement_hours", "best_posting_hour", "viral_posts",
    "viral_posts_approx", "data_period", "overview_metrics", "live_dashboard_metrics", "top_caption_hashtags",
    "duplicate_post_audit", "ingest_lag_profile", "account_activity", "sentiment_by_hour",
    "lexicon_label_agreement", "validate_post_messages", "message_hashtag_trends", "stratified_split",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ROW_LEVEL)
def test_row_level_jobs_do_not_shuffle_by_key_or_run_python(spark, small_dir, name):
    plan = plan_text(getattr(jobs, f"{name}_job")(spark, small_dir))
    assert "hashpartitioning" not in plan
    assert "EvalPython" not in plan


@pytest.mark.parametrize("name", BATCH)
def test_no_cartesian_products(spark, small_dir, name):
    plan = plan_text(getattr(jobs, f"{name}_job")(spark, small_dir))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_tag_trends_combine_before_the_shuffle(spark, small_dir):
    plan = plan_text(jobs.trending_hashtags_24h_job(spark, small_dir))
    assert "partial_count" in plan and "partial_avg" in plan
