"""Exact token-length histogram of a corpus.

Documents are encoded with a byte-level BPE vocabulary and aggregated by encoded length.
The histogram answers, for every context limit, how many documents and tokens there are,
how many documents a limit would cut and how many tokens would remain, without another
pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.bpe import load_encoding

# Lengths that share one block of the running totals: a block holds at most this many rows.
BLOCK = 4096


def with_token_count(docs: DataFrame, ranks_path: str, text_col: str = "text", out_col: str = "n_tokens") -> DataFrame:
    """Add the encoded length of each whole text; NULL and empty texts have 0 tokens.
    An existing column named ``out_col`` is replaced."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(ranks_path)
        for texts in batches:
            yield pd.Series([len(encoding.encode_ordinary(t)) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn(out_col, count(F.col(text_col)))


def length_histogram(docs: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """``n_tokens, n_docs``: documents per encoded length (no length is NULL)."""
    return docs.groupBy(F.col(length_col).alias("n_tokens")).agg(F.count("*").alias("n_docs"))


def limits_report(histogram: DataFrame) -> DataFrame:
    """One row per encoded length taken as a context limit.

    ``context_limit``; ``n_docs`` of exactly that length; ``docs_within`` and ``docs_over``
    the limit; ``share_within``, the quantile at which the limit lies; ``tokens_within``, all
    tokens of documents within the limit; ``tokens_truncated``, what remains of the corpus
    when every document is cut at the limit; ``total_docs`` and ``total_tokens``.  An empty
    histogram gives no rows.

    Running totals are kept in two levels: inside blocks of :data:`BLOCK` lengths, and over
    the block sums, so no task sorts the lengths of the whole corpus.
    """
    h = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).withColumn(
        "tokens", F.col("n_tokens") * F.col("n_docs")
    )
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = (
        h.groupBy("block")
        .agg(F.sum("n_docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
        .select(
            "block",
            F.coalesce(F.sum("block_docs").over(before), F.lit(0)).alias("docs_before"),
            F.coalesce(F.sum("block_tokens").over(before), F.lit(0)).alias("tokens_before"),
            F.sum("block_docs").over(everything).alias("total_docs"),
            F.sum("block_tokens").over(everything).alias("total_tokens"),
        )
    )
    running = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    return (
        h.join(blocks, "block")
        .withColumn("docs_within", F.col("docs_before") + F.sum("n_docs").over(running))
        .withColumn("tokens_within", F.col("tokens_before") + F.sum("tokens").over(running))
        .withColumn("docs_over", F.col("total_docs") - F.col("docs_within"))
        .select(
            F.col("n_tokens").alias("context_limit"),
            "n_docs",
            "docs_within",
            "docs_over",
            (F.col("docs_within") / F.col("total_docs")).alias("share_within"),
            "tokens_within",
            (F.col("tokens_within") + F.col("docs_over") * F.col("n_tokens")).alias("tokens_truncated"),
            "total_docs",
            "total_tokens",
        )
    )
