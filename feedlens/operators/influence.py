"""Influence of accounts in the graph of mentions.

An account links to every handle it mentions.  Its influence is what a reader follows who moves
along a random link of the account at hand, and starts afresh at any account with a chance of
15 %, or when there is no link to follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.session import checkpoint_root

FOLLOWED = 0.85
# Greatest relative change of any score in the last round.  What later rounds would still add is
# at most FOLLOWED / (1 - FOLLOWED) times as much.
SETTLED = 2e-5
# Rounds between two checkpoints.
ROUNDS = 5


def _mentioned() -> Column:
    return F.transform(F.coalesce("mentions", F.array().cast("array<string>")), lambda m: F.regexp_replace(m, "^@", ""))


def mention_links(posts: DataFrame) -> DataFrame:
    """``source, target``: who mentions whom, once each.  Nobody links to themselves."""
    pairs = posts.select(F.col("username").alias("source"), F.explode(_mentioned()).alias("target"))
    return pairs.where("source <> '' and target <> '' and source <> target").distinct()


def _weights(links: DataFrame, degrees: DataFrame) -> DataFrame:
    """``handle, weight`` of every mentioned handle, in proportion to its influence.

    Starting afresh adds the same to every account, so the weights solve
    ``weight(b) = 1 + 0.85 * sum(weight(a) / links(a))`` over all a that link to b, and only their
    sum needs scaling afterwards.  Accounts that nobody mentions weigh 1, so what they pass on is
    added up once; the rounds repeat the sums over the other links until no weight changes."""
    shares = links.join(degrees.select(F.col("handle").alias("source"), "mentioned_by", "links"), "source")
    shares = shares.select("source", "target", "mentioned_by", (FOLLOWED / F.col("links")).alias("share"))
    fixed = shares.groupBy(F.col("target").alias("handle")).agg(
        (1 + F.coalesce(F.sum(F.when(F.col("mentioned_by") == 0, F.col("share"))), F.lit(0.0))).alias("fixed")
    )
    fixed = fixed.checkpoint()
    inner = shares.where("mentioned_by > 0").select("source", "target", "share").checkpoint()
    weights, change = fixed.select("handle", F.col("fixed").alias("weight")), 1.0
    while change > SETTLED:
        for _ in range(ROUNDS):
            before = weights
            passed = (
                inner.join(weights.withColumnRenamed("handle", "source"), "source")
                .groupBy(F.col("target").alias("handle"))
                .agg(F.sum(F.col("share") * F.col("weight")).alias("passed"))
            )
            weights = fixed.join(passed, "handle", "left").select(
                "handle", (F.col("fixed") + F.coalesce("passed", F.lit(0.0))).alias("weight")
            )
        both = weights.join(before.withColumnRenamed("weight", "before"), "handle").checkpoint()
        change = both.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.col("weight"))).first()[0] or 0.0
        weights = both.select("handle", "weight")
    return weights


def mention_influence(posts: DataFrame) -> DataFrame:
    """``handle, mentioned_by, links, score`` of every account that posts or is mentioned.

    Handles are compared exactly, without the leading ``@`` of a mention; NULL and empty ones are
    left out.  Mentioning an account again adds nothing.  ``mentioned_by`` and ``links`` count
    distinct accounts; the scores sum to 1.  Sums are taken on the map side first, so an account
    that very many mention sends one row per task."""
    checkpoint_root(posts.sparkSession)
    links = mention_links(posts).checkpoint()
    seen = posts.select(F.explode(F.array_append(_mentioned(), F.col("username"))).alias("handle")).where("handle <> ''")
    counted = seen.select("handle", F.lit(0).alias("mentioned_by"), F.lit(0).alias("links"))
    counted = counted.unionByName(links.select(F.col("target").alias("handle"), F.lit(1).alias("mentioned_by"), F.lit(0).alias("links")))
    counted = counted.unionByName(links.select(F.col("source").alias("handle"), F.lit(0).alias("mentioned_by"), F.lit(1).alias("links")))
    degrees = counted.groupBy("handle").agg(F.sum("mentioned_by").alias("mentioned_by"), F.sum("links").alias("links"))
    degrees = degrees.checkpoint()
    weights = degrees.join(_weights(links, degrees), "handle", "left").fillna(1.0, ["weight"])
    total = weights.agg(F.sum("weight")).first()[0]
    return weights.select("handle", "mentioned_by", "links", (F.col("weight") / F.lit(total)).alias("score"))
