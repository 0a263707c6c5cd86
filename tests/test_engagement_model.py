"""The engagement model: split, what it may see, and its error on unseen posts."""

import math

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from feedlens.plans import engagement_model as M
from feedlens.sources.tables import read_posts
from tests.rows import posts


def test_split_keeps_posts_together(spark, mid_dir):
    split = M.split_by_post(read_posts(spark, mid_dir)).select("post_id", "part", "total_engagement").checkpoint()
    ids = split.where("part is not null").groupBy("post_id").agg(F.min("part").alias("a"), F.max("part").alias("b"))
    parts = {r["a"]: r["count"] for r in ids.where("a = b").groupBy("a").count().collect()}
    assert sum(parts.values()) == ids.count() and parts["test"] == math.ceil(0.2 * ids.count())
    assert split.where("(part is null) <> (total_engagement is null)").count() == 0
    other = M.split_by_post(read_posts(spark, mid_dir), seed=1).where("part = 'test'").select("post_id").distinct()
    assert other.intersect(split.where("part = 'test'").select("post_id")).count() < parts["test"] / 2


def test_beats_the_training_median_after_a_reload(spark, mid_dir, tmp_path):
    split = M.split_by_post(read_posts(spark, mid_dir)).checkpoint()
    M.train_engagement_model(split).write().save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    median = split.where("part = 'train'").agg(F.percentile("total_engagement", F.lit(0.5))).first()[0]
    scored = M.predict_engagement(split, model)
    assert scored.count() == split.count() and scored.where("predicted_engagement is null").count() == 0
    error, plain = scored.where("part = 'test'").agg(
        F.avg(F.abs(F.col("predicted_engagement") - F.col("total_engagement"))), F.avg(F.abs(F.col("total_engagement") - median))
    ).first()
    assert error < 0.97 * plain, (error, plain)
    # Counters and landing time of the scored posts make no difference.
    blind = split.withColumns({c: F.lit(None).cast("int") for c in ("likes", "comments", "shares", "saves")})
    blind = M.predict_engagement(blind.withColumn("processed_timestamp", F.current_timestamp()), model)
    assert blind.agg(F.sum("predicted_engagement")).first() == scored.agg(F.sum("predicted_engagement")).first()


def test_rows_with_nothing_known(spark):
    empty = dict.fromkeys(("user_id", "username", "content", "timestamp", "hashtags", "mentions", "likes", "language", "has_image"))
    df = posts(spark, {"post_id": "a"}, {"post_id": "b"}, {"post_id": "c", **empty}, {"post_id": "d", "hashtags": [None, "#a"]})
    split = M.split_by_post(df)
    scored = M.predict_engagement(split, M.train_engagement_model(split)).collect()
    assert len(scored) == 4 and all(r["predicted_engagement"] >= 0 for r in scored)
    assert [r["part"] for r in scored if r["post_id"] == "c"] == [None]
    none = M.split_by_post(df.limit(0))
    assert M.predict_engagement(none, M.train_engagement_model(none)).count() == 0


def test_training_cuts_each_text_once(spark):
    """Made-up captions that count how often they are read."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def caption(post_id):
        read.add(1)
        return f"word{post_id}"

    rows = posts(spark, *[{"post_id": str(i), "likes": i} for i in range(400)]).repartition(8)
    split = rows.withColumns({"content": caption("post_id"), "total_engagement": F.col("likes"), "part": F.lit("train")})
    assert M.train_engagement_model(split) is not None
    assert read.value < 2 * 400
