"""How much engagement a post will draw, predicted from what is known when it is published.

A linear model of the logarithm of the total: a few posts draw many times the usual engagement, and
on this scale they do not outweigh all others.  Author, words, tags, place, language and time enter
as hashed categories, so nothing about them is collected or looked up, and unseen values are no
special case.  The whole model is one pipeline that is saved and reloaded as a unit.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import text as X
from feedlens.functions.engagement import total_engagement
from feedlens.functions.time import parse_event_time
from feedlens.operators.selection import nth_value

# Slots that the categories are hashed into; more slots mean fewer collisions and slower training.
SLOTS = {"traits": 1 << 15, "words": 1 << 13}
REGULARISATION = 0.05


def _named(kind: str, value: Column) -> Column:
    """The value as a category of its kind; NULL is one too."""
    return F.concat(F.lit(f"{kind}="), F.coalesce(value.cast("string"), F.lit("?")))


def publication_features(posts: DataFrame) -> DataFrame:
    """Add ``traits`` and ``words``, the categories known at publication.  The counters of a post and
    the time it was landed are not among them."""
    when = parse_event_time("timestamp")
    no_tags = F.array().cast("array<string>")
    tags = F.array_distinct(F.filter(F.coalesce("hashtags", no_tags), lambda t: t.isNotNull()))
    size = F.floor(F.log2(F.length(F.coalesce("content", F.lit(""))) + 1))
    single = [
        _named("author", F.col("user_id")), _named("hour", F.hour(when)), _named("weekday", F.weekday(when)),
        _named("place", F.lower(F.trim("location"))), _named("language", F.lower("language")),
        _named("image", F.col("has_image")), _named("length", size), _named("tags", F.least(F.size(tags), F.lit(10))),
        _named("mentions", F.least(F.size(F.coalesce("mentions", no_tags)), F.lit(10))),
    ]
    each = F.transform(tags, lambda t: F.concat(F.lit("tag="), t))
    # Some tags draw engagement at their own hours only.
    timed = F.transform(tags, lambda t: F.concat(F.lit("tag="), t, F.lit("@"), F.coalesce(F.hour(when).cast("string"), F.lit("?"))))
    words = F.array_distinct(X.vocabulary_words(X.clean_text_strict(X.strip_tags("content"))))
    return posts.withColumns({"traits": F.concat(F.array(*single), each, timed), "words": words})


def split_by_post(posts: DataFrame, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``total_engagement`` and ``part``: of the n distinct post ids with a total, ``ceil(test * n)``
    are 'test', the others 'train'; rows without a total have no part.

    The ids with the smallest seeded hashes are the test posts.  Their greatest hash is found by
    counting, so nothing is sorted and all rows of a post share a part."""
    draw = F.xxhash64(F.lit(seed), F.col("post_id"))
    posts = posts.withColumn("total_engagement", total_engagement())
    ids = posts.where("total_engagement is not null").select("post_id").distinct().select(draw.alias("draw")).checkpoint()
    count = math.ceil(round(test * ids.count(), 6))
    last = F.lit(nth_value(ids, "draw", count) if count else None).cast("bigint")
    part = F.when(F.coalesce(draw <= last, F.lit(False)), "test").otherwise("train")
    return posts.withColumn("part", F.when(F.col("total_engagement").isNotNull(), part))


def train_engagement_model(split: DataFrame) -> PipelineModel | None:
    """Fit on all 'train' rows of :func:`split_by_post`; None when there are none."""
    rows = publication_features(split.where("part = 'train'")).select(
        "traits", "words", F.log1p(F.greatest("total_engagement", F.lit(0))).alias("label")
    )
    if rows.isEmpty():
        return None
    hashed = [HashingTF(inputCol=c, outputCol=f"{c}_slots", numFeatures=n, binary=True) for c, n in SLOTS.items()]
    joined = VectorAssembler(inputCols=[f"{c}_slots" for c in SLOTS], outputCol="features")
    linear = LinearRegression(regParam=REGULARISATION, standardization=False, solver="l-bfgs", maxIter=50)
    prepare = PipelineModel(stages=[*hashed, joined])
    # Training reads its rows twice before it keeps them in its own form; texts are cut only once.
    features = prepare.transform(rows).select("features", "label").persist(StorageLevel.DISK_ONLY)
    try:
        return PipelineModel(stages=[*hashed, joined, linear.fit(features)])
    finally:
        features.unpersist()


def predict_engagement(posts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_engagement``, never NULL or negative; 0 for everything without a model."""
    if model is None:
        return posts.withColumn("predicted_engagement", F.lit(0.0))
    scored = model.transform(publication_features(posts))
    predicted = F.greatest(F.expm1(F.least("prediction", F.lit(40.0))), F.lit(0.0))
    return scored.select(*posts.columns, predicted.alias("predicted_engagement"))
