"""Ready-to-run jobs: each takes a session and the folder holding the input tables
(``social_posts``, ``post_messages``, ``term_lists`` as Parquet) and returns its result.

Jobs that must write (landing tables, daily files, the report, models, stream sinks) write
under the session's shared working folder (see :mod:`feedlens.session`).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import text as X
from feedlens.functions.engagement import engagement_velocity, total_engagement
from feedlens.functions.tags import array_count
from feedlens.functions.time import parse_event_time, utc_wall_clock
from feedlens.operators import audits, engagement, features, messages, metrics, trends
from feedlens.operators.audience import audience_engagement
from feedlens.operators.influence import mention_influence
from feedlens.operators.merge import bad_records, merge_posts
from feedlens.operators.outputs import audit_outputs
from feedlens.operators.recommend import recommend_hashtags
from feedlens.plans import sentiment as S
from feedlens.plans.daily_run import daily_run
from feedlens.plans.engagement_model import predict_engagement, split_by_post, train_engagement_model
from feedlens.plans.forecast import forecast_hashtags
from feedlens.plans.report import trend_report
from feedlens.plans.sentiment import (
    build_vocabulary,
    encode_labels,
    encode_sequences,
    load_model,
    predict_sentiment,
    save_model,
    standardize,
    stratified_split,
)
from feedlens.plans.stability import theme_stability
from feedlens.plans.themes import (
    caption_themes,
    collect_theme_summary,
    hashed_tfidf,
    ngram_tfidf,
    term_weight_rows,
    with_sparse_slots,
)
from feedlens.schema import POST_COLUMNS
from feedlens.session import checkpoint_root, new_work_path, work_root
from feedlens.sources import files, topic, versions
from feedlens.sources.tables import read_follower_counts, read_messages, read_posts, read_term_lists, table_path
from feedlens.streaming.jobs import (
    drain_to_daily_csv,
    live_counts,
    live_hashtag_trends,
    stream_enrich,
    stream_hashtag_trends,
    stream_live_counts,
    stream_score,
)

# The fixed processing time stamped by jobs whose output would otherwise depend on the
# wall clock (decoding, daily files): the end of the data's time range.
DEFAULT_AS_OF = dt.datetime(2025, 6, 29, 0, 0, 0, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- row-level features


def parse_event_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's textual timestamp as a zone-less event time (wall clock as written)."""
    posts = read_posts(spark, base_dir)
    return posts.select("post_id", "timestamp", parse_event_time("timestamp").alias("event_time"))


def calendar_parts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event hour of day and the weekday under the Sunday-1, Monday-0 and Monday-1 codings."""
    posts = read_posts(spark, base_dir)
    cal = features.calendar_columns(parse_event_time("timestamp"))
    return posts.select("post_id", *[c.alias(n) for n, c in cal.items()])


def temporal_flags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak-hour, weekend and business-hours flags of each post's UTC landing time."""
    posts = read_posts(spark, base_dir)
    flags = features.temporal_flag_columns(utc_wall_clock("processed_timestamp"))
    return posts.select("post_id", *[c.alias(n) for n, c in flags.items()])


def engagement_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-post engagement total, rate per like, per-word rates and spread over the counters."""
    posts = read_posts(spark, base_dir)
    wc = features.strict_text_columns()["word_count"]
    cols = features.engagement_columns(wc)
    return posts.select("post_id", *[cols[n].alias(n) for n in (
        "total_engagement", "engagement_rate", "likes_per_word", "comments_per_word", "engagement_diversity")])


def engagement_velocity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's age at landing in hours and its engagement per hour of age."""
    posts = read_posts(spark, base_dir)
    age = features.hours_since_post(parse_event_time("timestamp"))
    return posts.select(
        "post_id", age.alias("hours_since_post"), engagement_velocity(total_engagement(), age).alias("engagement_velocity")
    )


def content_quality_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step scores for caption length and hashtag use, and words per hashtag."""
    posts = read_posts(spark, base_dir)
    wc = features.strict_text_columns()["word_count"]
    q = features.quality_columns(wc, array_count("hashtags"))
    return posts.select("post_id", *[c.alias(n) for n, c in q.items()])


def fill_post_defaults_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts with missing values replaced by neutral defaults, as model training expects."""
    return features.fill_defaults(read_posts(spark, base_dir)).select(*POST_COLUMNS)


def clean_captions_strict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strictly cleaned captions with their length and word count."""
    cols = features.strict_text_columns()
    return read_posts(spark, base_dir).select("post_id", *[c.alias(n) for n, c in cols.items()])


def clean_captions_light_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lightly cleaned captions (punctuation and emoji kept) with length and token count."""
    cols = features.light_text_columns()
    return read_posts(spark, base_dir).select("post_id", *[c.alias(n) for n, c in cols.items()])


def strip_caption_tags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Caption prose without hashtags and mentions, the input of theme detection."""
    return read_posts(spark, base_dir).select("post_id", X.strip_tags("content").alias("prose"))


def punctuation_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exclamation and question marks in each raw caption."""
    cols = features.punctuation_columns()
    return read_posts(spark, base_dir).select("post_id", *[c.alias(n) for n, c in cols.items()])


def lexicon_word_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-word sentiment lexicon counts per caption and their ratio."""
    cols = features.lexicon_count_columns(read_term_lists(spark, base_dir))
    return read_posts(spark, base_dir).select("post_id", *[c.alias(n) for n, c in cols.items()])


def lexicon_word_presence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many distinct short-lexicon words occur anywhere in each lightly cleaned caption."""
    cols = features.lexicon_presence_columns(read_term_lists(spark, base_dir))
    return read_posts(spark, base_dir).select("post_id", *[c.alias(n) for n, c in cols.items()])


def post_tag_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag and mention counts, joined tag text and the tracked-tag flags of each post."""
    cols = features.tag_columns(read_term_lists(spark, base_dir))
    return read_posts(spark, base_dir).select("post_id", *[c.alias(n) for n, c in cols.items()])


def caption_hashtags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hashtags written in each caption, as the dashboard reads them."""
    return read_posts(spark, base_dir).select("post_id", X.caption_tags("content").alias("caption_tags"))


def enrich_posts_strict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed post with the strict enrichment columns."""
    return features.enrich_posts_strict(read_posts(spark, base_dir), read_term_lists(spark, base_dir))


def flat_post_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post as the 23 flat features of the dashboard and the daily files."""
    return features.flat_post_features(read_posts(spark, base_dir), read_term_lists(spark, base_dir))


def advanced_post_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strict enrichment extended by sentiment, engagement, timing and quality columns."""
    terms = read_term_lists(spark, base_dir)
    return features.advanced_post_features(features.enrich_posts_strict(read_posts(spark, base_dir), terms), terms)


def post_feature_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's fixed-order numeric feature vector, ending with the tracked-tag flags."""
    terms = read_term_lists(spark, base_dir)
    advanced = features.advanced_post_features(features.enrich_posts_strict(read_posts(spark, base_dir), terms), terms)
    return features.feature_vector(advanced, terms)


def recent_posts_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The posts of the last 24 hours of the data, anchored at its latest event time."""
    return trends.recent_posts(read_posts(spark, base_dir), 24)


# ---------------------------------------------------------------- aggregations


def hashtag_occurrence_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each exact hashtag occurs, for tags seen at least five times."""
    return trends.hashtag_occurrence_counts(read_posts(spark, base_dir), 5)


def hashtag_engagement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hashtag: the posts carrying it and their mean engagement."""
    return trends.hashtag_engagement(read_posts(spark, base_dir))


def trending_hashtags_24h_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 hashtags trending over the last 24 hours of data (the flagship ranking)."""
    return trends.hashtag_trends(read_posts(spark, base_dir), hours=24, min_mentions=5, k=20)


def hashtag_growth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rising, falling and new hashtags: the last 24 hours against the 24 before."""
    return trends.hashtag_growth(read_posts(spark, base_dir), hours=24, min_mentions=5)


def daily_hashtag_trends_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trend ranking computed for every calendar day of the history."""
    return trends.daily_hashtag_trends(read_posts(spark, base_dir), min_mentions=5, k=20)


def hashtag_hour_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each hashtag's use and engagement spread over the hours of the day."""
    return trends.hashtag_hour_profile(read_posts(spark, base_dir))


def hourly_engagement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engagement mean, count and sample deviation per event hour of day."""
    return engagement.hourly_engagement(read_posts(spark, base_dir))


def peak_engagement_hours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours whose mean engagement is well above the average of hourly means."""
    return engagement.peak_hours(engagement.hourly_engagement(read_posts(spark, base_dir)), 1.2)


def best_posting_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hour of day with the highest mean engagement."""
    return engagement.best_hour(engagement.hourly_engagement(read_posts(spark, base_dir)))


def viral_posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts above the exact 95th percentile of total engagement."""
    return engagement.viral_posts(read_posts(spark, base_dir), 0.95)


def viral_posts_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts above an approximate 95th percentile, computed in one bounded-memory pass."""
    return engagement.viral_posts_approx(read_posts(spark, base_dir), 0.95, 0.01)


def data_period_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event-time span of the posts and their number."""
    return metrics.data_period(read_posts(spark, base_dir))


def sentiment_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per sentiment label as written: the class balance training sees."""
    return metrics.sentiment_distribution(read_posts(spark, base_dir))


def overview_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline numbers: posts, mean engagement and posts landed per minute."""
    return metrics.overview_metrics(read_posts(spark, base_dir))


def preview_posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first few enriched posts by post id, for a quick look at a batch."""
    return metrics.preview_posts(read_posts(spark, base_dir), read_term_lists(spark, base_dir), 5)


def sentiment_by_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label counts and shares per event hour of day."""
    return metrics.sentiment_by_hour(read_posts(spark, base_dir))


def lexicon_label_agreement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels against the polarity the lexicon counts suggest, to judge label quality."""
    return metrics.lexicon_label_agreement(read_posts(spark, base_dir), read_term_lists(spark, base_dir))


def duplicate_post_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post ids landed more than once, separating exact replays from later snapshots."""
    return audits.duplicate_post_audit(read_posts(spark, base_dir))


def ingest_lag_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per posting day, how late posts were landed, with late and clock-skewed counts."""
    return audits.ingest_lag_profile(read_posts(spark, base_dir))


def account_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: posts, engagement, hashtag variety, active period and handles used."""
    return audits.account_activity(read_posts(spark, base_dir))


def mention_influence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts by influence: who is mentioned by accounts that are themselves influential."""
    return mention_influence(read_posts(spark, base_dir))


def predict_post_engagement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and save the engagement model, and score every post with the saved model."""
    checkpoint_root(spark)
    split = split_by_post(read_posts(spark, base_dir), 0.2, 42)
    model = train_engagement_model(split)
    if model is not None:
        path = versions.publish(spark, folder_path(spark, "engagement_model", base_dir), lambda p: model.write().save(p))
        model = load_model(path)
    return predict_engagement(split, model).select("post_id", "part", "total_engagement", "predicted_engagement")


def audience_engagement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's engagement relative to the followers its author had at publication."""
    return audience_engagement(read_posts(spark, base_dir), read_follower_counts(spark, base_dir))


def recommend_hashtags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every post the five tags it lacks that most often go with those it has."""
    return recommend_hashtags(read_posts(spark, base_dir), k=5, min_posts=5)


def forecast_hashtags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hashtag's expected use in the next 24 hours, and the same forecast for the last 24 known."""
    return forecast_hashtags(read_posts(spark, base_dir), min_mentions=5)


# ---------------------------------------------------------------- topic records


def parse_post_messages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw topic record decoded into the typed post fields and stamped."""
    return messages.parse_post_messages(read_messages(spark, base_dir), DEFAULT_AS_OF)


def validate_post_messages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify records and write the defective ones, with their value, to a quarantine table."""
    records = read_messages(spark, base_dir)
    messages.quarantined(records).write.mode("append").parquet(new_work_path(spark, "quarantine"))
    return messages.validate_post_messages(records)


def merge_posts_job(spark: SparkSession, base_dir: str, on_bad: str = "drop") -> DataFrame:
    """Merge the topic backlog into the landed posts, one current row per post.  The merged table
    replaces the one before in one step; records that name no post go to a quarantine table, or end
    the job with ``on_bad='fail'``."""
    records = read_messages(spark, base_dir)
    merged = merge_posts(read_posts(spark, base_dir), records, on_bad)
    path = versions.publish(spark, folder_path(spark, "merged_posts", base_dir), merged.write.parquet)
    bad_records(records).write.parquet(new_work_path(spark, "quarantine"))
    return spark.read.schema(merged.schema).parquet(path)


def message_hashtag_trends_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 24-hour trend ranking computed straight from the raw topic backlog."""
    posts = messages.parse_post_messages(read_messages(spark, base_dir), DEFAULT_AS_OF)
    # The ranking passes over the posts several times, so decode them once.
    checkpoint_root(spark)
    posts = trends.prepare_posts(posts).select("event_time", "total_engagement", "hashtags").checkpoint()
    return trends.hashtag_trends(posts, hours=24, min_mentions=5, k=20)


def publish_posts_to_topic_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every post to a record folder and return the records as published."""
    path = new_work_path(spark, "topic")
    topic.publish_posts(read_posts(spark, base_dir), path, format="parquet")
    return spark.read.parquet(path)


# ---------------------------------------------------------------- sinks and round trips


def land_posts_parquet_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the posts to a landing table partitioned by event date and read it back."""
    path = new_work_path(spark, "landed")
    files.write_posts_parquet(read_posts(spark, base_dir), path)
    return files.read_posts_parquet(spark, path)


def daily_csv_round_trip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the flat features as daily headed CSV folders and read them back losslessly."""
    path = new_work_path(spark, "daily")
    flat = features.flat_post_features(read_posts(spark, base_dir), read_term_lists(spark, base_dir))
    files.write_daily_csv(flat, path, DEFAULT_AS_OF)
    return files.read_features_csv(spark, path)


def folder_path(spark: SparkSession, name: str, base_dir: str) -> str:
    """Where the table ``name`` made from the tables of ``base_dir`` is kept between jobs."""
    return f"{work_root(spark)}/{name}-{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:12]}"


def report_path(spark: SparkSession, base_dir: str) -> str:
    """Where the trend report job saves the report the dashboard reads."""
    return folder_path(spark, "trend_report", base_dir)


def top_caption_hashtags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most frequent caption hashtags, falling back to the saved report's trends."""
    path = report_path(spark, base_dir)
    return metrics.top_caption_hashtags(read_posts(spark, base_dir), 10, lambda: files.read_report(spark, path))


def live_dashboard_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's one-row summary over all landed posts."""
    path = report_path(spark, base_dir)
    return metrics.live_dashboard_metrics(read_posts(spark, base_dir), 10, lambda: files.read_report(spark, path))


def dashboard_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The health view of the landed data set and the saved report."""
    path = report_path(spark, base_dir)
    report = files.read_report(spark, path) if files.report_exists(spark, path) else None
    return metrics.dashboard_profile(spark, table_path(base_dir, "social_posts"), report)


# ---------------------------------------------------------------- caption themes


def hashed_tfidf_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashed 1,000-slot TF-IDF vectors of the cleaned captions, as the non-zero slots and
    their weights."""
    posts = read_posts(spark, base_dir).select("post_id", X.clean_text_strict("content").alias("cleaned_content"))
    return with_sparse_slots(hashed_tfidf(posts, 1000), "tfidf", ["post_id"])


def caption_ngram_tfidf_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The TF-IDF weights of the words and word pairs of every caption's prose."""
    return term_weight_rows(ngram_tfidf(read_posts(spark, base_dir), max_features=1000, min_df=2))


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def cluster_caption_themes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post's caption theme from k-means over caption TF-IDF; written, then read back."""
    run = caption_themes(read_posts(spark, base_dir), k=10, seed=42)
    try:
        if run.assigned is None:
            return _empty(spark, "post_id string, theme int")
        path = new_work_path(spark, "caption_themes")
        run.assigned.select("post_id", F.col("theme").cast("int").alias("theme")).write.parquet(path)
    finally:
        run.release()
    return spark.read.parquet(path)


THEME_SUMMARY_DDL = "theme string, top_terms array<string>, post_count bigint, avg_engagement double, posts_percentage double"


def theme_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per caption theme: heaviest terms, size, mean engagement and share of posts."""
    run = caption_themes(read_posts(spark, base_dir), k=10, seed=42)
    try:
        rows = collect_theme_summary(run)
    finally:
        run.release()
    return spark.createDataFrame(
        [(r["theme"], r["top_terms"], r["post_count"], r["avg_engagement"], r["posts_percentage"]) for r in rows],
        THEME_SUMMARY_DDL,
    )


def theme_stability_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many posts keep their theme when the ten themes are found from another start."""
    return theme_stability(read_posts(spark, base_dir), k=10, seeds=(42, 43))


# ---------------------------------------------------------------- sentiment model


def sentiment_vocabulary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sentiment model's word vocabulary, ids by descending frequency."""
    return build_vocabulary(read_posts(spark, base_dir), 10_000)


def encode_caption_sequences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each caption as a fixed-length sequence of vocabulary ids."""
    posts = read_posts(spark, base_dir)
    return encode_sequences(posts, build_vocabulary(posts, 10_000), 100)


def standardize_numeric_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model's eleven numeric inputs standardised over all posts."""
    return standardize(read_posts(spark, base_dir))


def encode_sentiment_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment labels mapped to class indexes in code-point order."""
    return encode_labels(read_posts(spark, base_dir))


def stratified_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded train/validation/test split that keeps every label's share."""
    return stratified_split(read_posts(spark, base_dir), 0.2, 0.2, 42).select("post_id", "label", "part")


# Trained models of this process, by input folder and state of its posts, so that the jobs that
# need a model train it once per session and again when posts were added.
_TRAINED: dict[tuple, tuple[str, DataFrame, DataFrame]] = {}


def _training_key(spark: SparkSession, base_dir: str) -> tuple:
    """Session, folder, and the number of posts in it with the time its files last changed."""
    state = read_posts(spark, base_dir).agg(F.count("*"), F.max("_metadata.file_modification_time")).first()
    return (spark.sparkContext.applicationId, base_dir, *state)


def _trained_model(spark: SparkSession, base_dir: str):
    """Train (once per session and state of the posts), save, reload and check the sentiment model.

    Returns (saved path, test-part classification report, round history)."""
    key = _training_key(spark, base_dir)
    if key not in _TRAINED:
        checkpoint_root(spark)
        path = new_work_path(spark, "sentiment_model")
        trained = S.train_and_save(read_posts(spark, base_dir), path)
        report = S.evaluate(trained.model, trained.split).checkpoint()
        history = trained.history.checkpoint()
        _TRAINED[key] = (path, report, history)
    return _TRAINED[key]


def train_sentiment_classifier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, save, reload and evaluate the sentiment classifier; the test-part report."""
    return _trained_model(spark, base_dir)[1]


def train_with_early_stopping_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-round training and validation losses of the sentiment classifier."""
    return _trained_model(spark, base_dir)[2]


def retrain_sentiment_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on all posts and on those of a week ago, and publish the better model: both models'
    measures on the same test rows, and which one is kept."""
    checkpoint_root(spark)
    candidates, kept = S.retrain(read_posts(spark, base_dir), days=7, rounds=20, patience=5)
    versions.publish(spark, folder_path(spark, "published_sentiment_model", base_dir), lambda path: save_model(kept.model, path))
    rows = [(c.name, c.test_rows, c.test_loss, c.accuracy, c is kept) for c in candidates]
    return spark.createDataFrame(rows, "model string, test_rows bigint, test_loss double, accuracy double, kept boolean")


def sentiment_classification_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of the classifier on the test part."""
    return _trained_model(spark, base_dir)[1]


def score_post_sentiment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post scored by the saved sentiment model."""
    model = load_model(_trained_model(spark, base_dir)[0])
    scored = predict_sentiment(read_posts(spark, base_dir), model)
    return scored.select("post_id", "predicted_label", "prob_negative", "prob_neutral", "prob_positive")


def hashtag_sentiment_by_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How positive the posts behind each hashtag are, day by day, as the saved model judges."""
    model = load_model(_trained_model(spark, base_dir)[0])
    return trends.hashtag_sentiment_by_day(predict_sentiment(read_posts(spark, base_dir), model))


# ---------------------------------------------------------------- trend report


def trend_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the report, save it where the dashboard reads it, and return it as saved."""
    path = report_path(spark, base_dir)
    files.write_report(trend_report(read_posts(spark, base_dir)), path)
    return files.read_report(spark, path)


def trend_report_round_trip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the report to a fresh location twice (the second replaces the first) and load it."""
    path = new_work_path(spark, "report")
    report = trend_report(read_posts(spark, base_dir)).checkpoint()
    files.write_report(report, path)
    files.write_report(report, path)
    return files.read_report(spark, path)


# ---------------------------------------------------------------- streams


def _message_stream(spark: SparkSession, base_dir: str, **options) -> DataFrame:
    # A pattern, as a stream takes no single file by its plain name; the table may also be a folder.
    source = table_path(base_dir, "post_messages").removesuffix("t") + "[t]"
    return topic.read_post_stream(spark, source, format="parquet", **options)


def _run_to_end(queries) -> None:
    """Let running stream queries consume everything available, then stop them."""
    for q in queries:
        q.processAllAvailable()
    for q in queries:
        q.stop()


def stream_enrich_posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consume the topic as a stream into an enriched Parquet table; the table once caught up."""
    out = new_work_path(spark, "enriched_stream")
    query = stream_enrich(
        _message_stream(spark, base_dir), read_term_lists(spark, base_dir), out, f"{out}_checkpoint", trigger_seconds=10
    )
    _run_to_end([query])
    return spark.read.parquet(out)


def drain_posts_to_daily_csv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consume the topic backlog once into daily CSV folders, quarantining non-objects."""
    out = new_work_path(spark, "daily_stream")
    queries = drain_to_daily_csv(
        _message_stream(spark, base_dir, maxFilesPerTrigger=1),
        read_term_lists(spark, base_dir),
        out,
        f"{out}_quarantine",
        f"{out}_checkpoint",
        trigger_seconds=None,
    )
    for q in queries:
        q.awaitTermination()
    return files.read_features_csv(spark, out)


def stream_live_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the dashboard counters in streaming state; the metrics once caught up."""
    snapshot = new_work_path(spark, "live_counts")
    query = stream_live_counts(_message_stream(spark, base_dir), snapshot, f"{snapshot}_checkpoint", trigger_seconds=10)
    _run_to_end([query])
    return metrics.live_metrics_from_counts(live_counts(spark, snapshot), 10)


def stream_hashtag_trends_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follow hashtag trends per hour as records arrive; the trend table once caught up."""
    out = new_work_path(spark, "hashtag_trends")
    query = stream_hashtag_trends(_message_stream(spark, base_dir), out, f"{out}_checkpoint", trigger_seconds=10)
    _run_to_end([query])
    return live_hashtag_trends(spark, out)


def stream_score_sentiment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score topic records with the saved model as they arrive; the predictions table."""
    model = load_model(_trained_model(spark, base_dir)[0])
    out = new_work_path(spark, "scored_stream")
    query = stream_score(_message_stream(spark, base_dir), model, out, f"{out}_checkpoint", trigger_seconds=10)
    _run_to_end([query])
    return spark.read.parquet(out)


# ---------------------------------------------------------------- output audit


def output_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit what a daily run leaves behind: the flat features of every post, the saved
    trend report and the sentiment model trained in this session, if any."""
    flat = features.flat_post_features(read_posts(spark, base_dir), read_term_lists(spark, base_dir))
    path = report_path(spark, base_dir)
    report = files.read_report(spark, path) if files.report_exists(spark, path) else None
    trained = _TRAINED.get(_training_key(spark, base_dir))
    return audit_outputs(spark, flat, report, trained[0] if trained else None)


# ---------------------------------------------------------------- daily run


def daily_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole daily job on the topic backlog: land, train, report, check; the run's summary."""
    root = folder_path(spark, "daily_run", base_dir)
    return daily_run(read_messages(spark, base_dir), read_term_lists(spark, base_dir), root, DEFAULT_AS_OF)
