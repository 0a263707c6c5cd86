"""How stable caption themes are: the same documents clustered from two different starts.

Theme numbers mean nothing across runs, so themes are paired one to one such that as many
documents as possible lie in paired themes.  Only the table of shared documents, at most k by k,
reaches the driver, where the best pairing is found exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedlens.plans.themes import document_vectors, ngram_tfidf, prepare_vectors, settled_model

COLUMNS = "theme int, other_theme int, posts bigint, paired boolean, unchanged_share double"


def best_pairing(shared: list[list[int]]) -> list[int]:
    """The column paired with each row of a square table, for the greatest sum.

    Rows join one by one.  Prices on rows and columns keep every pair's profit at or below their
    sum; the cheapest chain of changes from the new row to a free column keeps the pairing best."""
    size = len(shared)
    row_price = [max(row, default=0) for row in shared]
    column_price, owner = [0] * size, [-1] * size
    for new in range(size):
        slack, reached_from, done, row, column = [float("inf")] * size, [-1] * size, [False] * size, new, -1
        while True:
            for j in range(size):
                loss = row_price[row] + column_price[j] - shared[row][j]
                if not done[j] and loss < slack[j]:
                    slack[j], reached_from[j] = loss, column
            nearest = min((j for j in range(size) if not done[j]), key=slack.__getitem__)
            step = slack[nearest]
            row_price[new] -= step
            for j in range(size):
                if done[j]:
                    column_price[j] += step
                    row_price[owner[j]] -= step
                else:
                    slack[j] -= step
            done[nearest], column = True, nearest
            if owner[column] < 0:
                break
            row = owner[column]
        while column >= 0:  # hand the columns on along the chain
            before = reached_from[column]
            owner[column] = new if before < 0 else owner[before]
            column = before
    pairing = [0] * size
    for column, row in enumerate(owner):
        pairing[row] = column
    return pairing


def theme_stability(posts: DataFrame, k: int = 10, seeds: tuple[int, int] = (42, 43), max_iter: int = 1000) -> DataFrame:
    """``theme, other_theme, posts, paired, unchanged_share``: one row per theme of the first run and
    theme of the second that share documents.

    ``unchanged_share``, the same on every row, is the share of documents whose two themes are
    paired.  Fewer documents than ``k`` give no rows."""
    spark, tfidf = posts.sparkSession, ngram_tfidf(posts)
    vectors = prepare_vectors(document_vectors(tfidf.documents, tfidf.vocabulary))
    try:
        if vectors.limit(k).count() < k:
            return spark.createDataFrame([], COLUMNS)
        both = vectors
        for name, seed in zip(("theme", "other_theme"), seeds):
            both = settled_model(vectors, k, seed, max_iter, name).transform(both)
        counts = [tuple(r) for r in both.groupBy("theme", "other_theme").count().collect()]
    finally:
        vectors.unpersist()
    shared = [[0] * k for _ in range(k)]
    for a, b, count in counts:
        shared[a][b] = count
    pairing = best_pairing(shared)
    share = sum(shared[a][b] for a, b in enumerate(pairing)) / sum(c for _, _, c in counts)
    return spark.createDataFrame([(a, b, c, pairing[a] == b, share) for a, b, c in sorted(counts)], COLUMNS)
