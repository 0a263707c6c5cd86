"""Hashtag suggestions from the tags that posts carry together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import checkpoint_root


def recommend_hashtags(posts: DataFrame, k: int = 5, min_posts: int = 5) -> DataFrame:
    """``post_id`` and ``suggestions``: up to ``k`` tags that the post lacks, best first.

    A tag is suggested when at least ``min_posts`` posts hold it together with one of the post's own
    tags.  Its score is the share of that tag's posts that hold it too, the greatest over the post's
    tags.  A post without tags gets the tags most posts hold.  Ties go by tag.

    Posts with the same set of tags get the same suggestions, so pairs are counted and suggestions
    made once per distinct set.  Of a tag's companions only the first ``k`` plus the largest set's
    size are kept: a post can hold no more than that many of them itself, so nothing further down can
    be suggested.  Work grows with the square of the number of tags inside one post."""
    checkpoint_root(posts.sparkSession)
    own = F.coalesce(F.array_sort(F.array_distinct(F.array_compact("hashtags"))), F.array().cast("array<string>"))
    tagged = posts.select("post_id", own.alias("tags"))
    sets = tagged.groupBy("tags").agg(F.count("*").alias("posts")).checkpoint()
    largest = sets.agg(F.max(F.size("tags"))).first()[0] or 0

    pairs = (
        sets.select("tags", "posts", F.explode("tags").alias("tag"))
        .select("tag", "posts", F.explode("tags").alias("other"))
        .groupBy("tag", "other")
        .agg(F.sum("posts").alias("together"))
        .where(F.col("together") >= min_posts)
    )
    best = Window.partitionBy("tag").orderBy(F.desc("together"), "other")
    first = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + largest)
    # A tag goes with itself in all its posts, so the greatest count is the number of those.
    companions = first.groupBy("tag").agg(
        F.max("together").alias("posts"), F.collect_list(F.struct("together", "other")).alias("others")
    ).select(
        "tag", F.transform("others", lambda o: F.struct((-o["together"] / F.col("posts")).alias("order"), o["other"])).alias("others")
    )

    popular = pairs.where("tag = other").orderBy(F.desc("together"), "tag").limit(k)
    most_used = popular.select(F.sort_array(F.collect_list(F.struct(-F.col("together"), "tag")))["tag"]).scalar()
    candidates = F.array_sort(F.flatten(F.collect_list("others")))["other"]
    suggested = (
        sets.select("tags", F.explode("tags").alias("tag"))
        .join(companions, "tag")
        .groupBy("tags")
        .agg(candidates.alias("candidates"))
        .select("tags", F.slice(F.array_except("candidates", "tags"), 1, k).alias("suggestions"))
    )
    none = F.when(F.size("tags") == 0, most_used).otherwise(F.array().cast("array<string>"))
    return tagged.join(suggested, "tags", "left").select("post_id", F.coalesce("suggestions", none).alias("suggestions"))
