"""Dashboard and overview metrics.

Every metric here is either a global aggregate (one partial row per task, then one merge)
or a top-k over grouped counts; one-row results are combined with scalar subqueries rather
than joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.engagement import filled_total_engagement
from feedlens.functions.text import caption_tags
from feedlens.functions.time import parse_event_time
from feedlens.operators.features import enrich_posts_strict, lexicon_count_columns
from feedlens.schema import SENTIMENT_LABELS
from feedlens.sources.tables import TermLists


def data_period(df: DataFrame) -> DataFrame:
    """Earliest and latest parsable event time, and the number of rows."""
    event_time = F.col("event_time") if "event_time" in df.columns else parse_event_time("timestamp")
    return df.agg(
        F.min(event_time).alias("start"), F.max(event_time).alias("end"), F.count(F.lit(1)).alias("total_posts")
    )


def sentiment_distribution(df: DataFrame) -> DataFrame:
    """Rows per non-NULL label, compared exactly."""
    return (
        df.where(F.col("sentiment_hint").isNotNull())
        .groupBy(F.col("sentiment_hint").alias("label"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _minutes_between(start, end):
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)


def overview_metrics(df: DataFrame) -> DataFrame:
    """Post count, mean filled engagement (one decimal, half to even) and posts per minute
    of landing time."""
    agg = df.agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.avg(filled_total_engagement()).alias("mean"),
        F.min("processed_timestamp").alias("first"),
        F.max("processed_timestamp").alias("last"),
    )
    minutes = F.coalesce(_minutes_between(F.col("first"), F.col("last")), F.lit(0.0))
    return agg.select(
        "total_posts",
        F.bround(F.coalesce(F.col("mean"), F.lit(0.0)), 1).alias("avg_engagement"),
        F.bround(F.col("total_posts") / F.greatest(minutes, F.lit(1.0)), 1).alias("processing_rate"),
    )


def caption_tag_counts(df: DataFrame) -> DataFrame:
    """Occurrences of every hashtag token written in captions."""
    tags = df.select(F.explode(caption_tags("content")).alias("hashtag"))
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))


def _ranked_top(counts: DataFrame, k: int) -> DataFrame:
    order = [F.col("count").desc(), F.col("hashtag").asc()]
    top = counts.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "hashtag", "count")


def _report_top(report: DataFrame, k: int) -> DataFrame:
    trends = report.select(F.posexplode("hashtag_trends").alias("pos", "t"))
    return trends.where(F.col("pos") < k).select(
        (F.col("pos") + 1).cast("int").alias("rank"), F.col("t.hashtag").alias("hashtag"), F.col("t.count").alias("count")
    )


ReportSource = DataFrame | Callable[[], DataFrame] | None


def top_caption_hashtags(df: DataFrame, k: int = 10, report: ReportSource = None) -> DataFrame:
    """The ``k`` most frequent caption hashtags (ties by tag).  Only when rows exist but no
    caption holds a tag are the first ``k`` trends of the saved report used instead;
    ``report`` may be a loader, which is then called only in that case."""
    ranked = _ranked_top(caption_tag_counts(df), k)
    if report is None:
        return ranked
    # The ranking has at most k rows: computing it once tells whether any caption holds a
    # tag, and the report is read only when none does while rows exist.
    top = ranked.collect()
    if top or df.isEmpty():
        return df.sparkSession.createDataFrame(top, "rank int, hashtag string, count bigint")
    return _report_top(report() if callable(report) else report, k)


def _tag_array(ranked: DataFrame):
    entries = F.sort_array(F.collect_list(F.struct("rank", "hashtag", "count")))
    as_struct = F.transform(entries, lambda e: F.struct(e["hashtag"].alias("hashtag"), e["count"].alias("count")))
    return ranked.select(F.coalesce(as_struct, F.array().cast("array<struct<hashtag:string,count:bigint>>")))


def live_dashboard_metrics(df: DataFrame, k: int = 10, report: ReportSource = None) -> DataFrame:
    """The dashboard row: post count, mean filled engagement, counts of the three labels,
    the top caption hashtags with their counts, and posts per minute of landing time."""
    top = top_caption_hashtags(df, k, report)
    base = df.agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.avg(filled_total_engagement()).alias("mean"),
        *[F.count(F.when(F.col("sentiment_hint") == lbl, 1)).alias(lbl) for lbl in ("positive", "negative", "neutral")],
        F.min("processed_timestamp").alias("first"),
        F.max("processed_timestamp").alias("last"),
    )
    minutes = F.coalesce(_minutes_between(F.col("first"), F.col("last")), F.lit(0.0))
    return base.select(
        "total_posts",
        F.bround(F.coalesce(F.col("mean"), F.lit(0.0)), 1).alias("avg_engagement"),
        "positive",
        "negative",
        "neutral",
        _tag_array(top).scalar().alias("top_hashtags"),
        F.bround(F.col("total_posts") / F.greatest(minutes, F.lit(1.0)), 1).alias("processing_rate"),
    )


def dashboard_profile(spark: SparkSession, posts_path: str, report: DataFrame | None) -> DataFrame:
    """Health view: row count, availability and column names of the posts table at
    ``posts_path`` (a missing folder reads as empty) and whether a report is readable."""
    try:
        posts = spark.read.parquet(posts_path)
        columns = posts.columns
        total = posts.select(F.count(F.lit(1)).alias("n"))
    except Exception as err:  # a missing or unreadable folder means no data yet
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        columns = []
        total = spark.createDataFrame([(0,)], "n bigint")
    sections = report.columns if report is not None else []
    return total.select(
        F.col("n").alias("total_rows"),
        (F.col("n") > 0).alias("data_available"),
        F.array(*[F.lit(c) for c in columns]).cast("array<string>").alias("columns"),
        F.lit(report is not None).alias("report_available"),
        F.array(*[F.lit(c) for c in sections]).cast("array<string>").alias("report_sections"),
    )


def preview_posts(df: DataFrame, terms: TermLists, n: int = 5) -> DataFrame:
    """The first ``n`` enriched posts by post id, then landing time."""
    enriched = enrich_posts_strict(df, terms)
    return (
        enriched.orderBy("post_id", "processed_timestamp")
        .limit(n)
        .select("post_id", "cleaned_content", "hashtag_count", "engagement_rate")
    )


def sentiment_by_hour(df: DataFrame) -> DataFrame:
    """Rows per event hour and exact label, with the label's share of that hour."""
    hour = F.hour(parse_event_time("timestamp"))
    counts = (
        df.select(hour.alias("hour"), F.col("sentiment_hint").alias("label"))
        .where(F.col("hour").isNotNull() & F.col("label").isNotNull())
        .groupBy("hour", "label")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    # The window runs over the grouped counts: 24 hours times the distinct labels.
    share = F.col("count") / F.sum("count").over(Window.partitionBy("hour"))
    return counts.withColumn("share", share)


def lexicon_label_agreement(df: DataFrame, terms: TermLists) -> DataFrame:
    """Labels cross-tabulated with the polarity the whole-word lexicon counts suggest."""
    lex = lexicon_count_columns(terms)
    p, n = lex["positive_word_count"], lex["negative_word_count"]
    polarity = (
        F.when(p > n, "positive").when(n > p, "negative").when(p == 0, "none").otherwise("mixed")
    )
    counts = (
        df.select(F.col("sentiment_hint").alias("label"), polarity.alias("polarity"))
        .groupBy("label", "polarity")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy("label"))
    return counts.withColumn("share", share)


def live_count_rows(posts: DataFrame) -> DataFrame:
    """Posts as additive counter rows ``(kind, key, n, engagement)``: one ``posts`` row, one
    ``label`` row for the three dashboard labels and one ``tag`` row per caption tag.
    Summing them by ``(kind, key)`` gives every dashboard counter, which is what the
    streaming dashboard keeps in state."""
    label = F.col("sentiment_hint")
    post_row = F.struct(F.lit("posts").alias("kind"), F.lit("").alias("key"), filled_total_engagement().alias("engagement"))
    label_row = F.struct(F.lit("label").alias("kind"), label.alias("key"), F.lit(0).cast("bigint").alias("engagement"))
    tag_rows = F.transform(
        caption_tags("content"),
        lambda t: F.struct(F.lit("tag").alias("kind"), t.alias("key"), F.lit(0).cast("bigint").alias("engagement")),
    )
    no_rows = F.array().cast("array<struct<kind:string,key:string,engagement:bigint>>")
    labels = F.when(label.isin(*SENTIMENT_LABELS), F.array(label_row)).otherwise(no_rows)
    rows = F.concat(F.array(post_row), labels, tag_rows)
    return posts.select(F.inline(rows)).withColumn("n", F.lit(1).cast("bigint"))


def sum_live_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("engagement").alias("engagement"))


def live_metrics_from_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """The dashboard row (without processing rate) from summed counter rows."""
    def total(kind: str, key: str | None, col: str):
        cond = F.col("kind") == kind
        if key is not None:
            cond = cond & (F.col("key") == key)
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast("bigint")

    base = counts.agg(
        total("posts", None, "n").alias("total_posts"),
        total("posts", None, "engagement").alias("engagement"),
        *[total("label", lbl, "n").alias(lbl) for lbl in ("positive", "negative", "neutral")],
    )
    tags = counts.where(F.col("kind") == "tag").select(F.col("key").alias("hashtag"), F.col("n").alias("count"))
    mean = F.when(F.col("total_posts") > 0, F.col("engagement") / F.col("total_posts")).otherwise(F.lit(0.0))
    return base.select(
        "total_posts",
        F.bround(mean, 1).alias("avg_engagement"),
        "positive",
        "negative",
        "neutral",
        _tag_array(_ranked_top(tags, k)).scalar().alias("top_hashtags"),
    )
