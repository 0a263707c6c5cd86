"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each node of ``edges`` (a, b) is linked to.

    Every round gives each node the smallest label among its neighbours, then follows that
    label to its own label, so the number of rounds grows with the logarithm of the longest
    chain.  Labels live in the checkpoint folder between rounds; neighbours are aggregated
    before they meet, so a node with very many links is no burden."""
    both = edges.where("a <> b").select("a", "b").distinct()
    both = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    labels = labels.select("node", F.least("node", "m").alias("component")).checkpoint()
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("new"))
        target = labels.select(F.col("node").alias("new"), F.col("component").alias("far"))
        moved = (
            lower.join(target, "new", "left")
            .select("node", F.col("component").alias("old"), F.least("new", "far").alias("component"))
            .checkpoint()
        )
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
