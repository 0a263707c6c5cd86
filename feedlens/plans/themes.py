"""Caption themes: TF-IDF over caption prose, k-means clustering and theme summaries.

Term frequencies are summed within each task, then by term.  The pruned vocabulary (at most
``max_features`` terms with their IDF) is the only state that reaches the driver; it turns each
document into a sparse vector within its own task.  The term weights are the entries of these
vectors, and Spark ML's distributed k-means clusters them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    StopWordsRemover,
    RegexTokenizer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark import StorageLevel

from feedlens.functions import text as X
from feedlens.functions.engagement import total_engagement


def default_stop_words() -> list[str]:
    """Spark ML's English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


# ---------------------------------------------------------------- hashed TF-IDF


def hashed_tfidf(df: DataFrame, num_features: int = 1000, text_col: str = "cleaned_content") -> DataFrame:
    """Whitespace tokens of the cleaned caption (empty pieces dropped), English stop words
    removed, hashed into ``num_features`` term-frequency slots and weighted by inverse
    document frequency."""
    prepared = df.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    tokenizer = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"\s+", minTokenLength=1)
    tokens = tokenizer.transform(prepared)
    filtered = StopWordsRemover(inputCol="_words", outputCol="_filtered").transform(tokens)
    tf = HashingTF(inputCol="_filtered", outputCol="_tf", numFeatures=num_features).transform(filtered)
    model = IDF(inputCol="_tf", outputCol="tfidf").fit(tf)
    return model.transform(tf).drop("_text", "_words", "_filtered", "_tf")


def with_sparse_slots(df: DataFrame, vector_col: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``slots`` and ``weights``: the non-zero slots of an ML vector
    column and their weights, as two plain arrays that any reader understands.  The
    (slot, weight) pairs are built once, in their own projection."""
    pairs = F.filter(
        F.transform(vector_to_array(vector_col), lambda x, i: F.struct(i.alias("slot"), x.alias("weight"))),
        lambda p: p["weight"] != 0,
    )
    paired = df.select(*keep, pairs.alias("_pairs"))
    return paired.select(
        *keep,
        F.transform("_pairs", lambda p: p["slot"]).alias("slots"),
        F.transform("_pairs", lambda p: p["weight"]).alias("weights"),
    )


# ---------------------------------------------------------------- n-gram TF-IDF


@dataclass
class Vocabulary:
    """The pruned n-gram vocabulary: terms in vocabulary order with their IDF weights."""

    terms: list[str]
    idf: list[float]
    documents: int


def caption_documents(posts: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """One document per post row (replays included) with a unique ``doc_key``, its
    engagement total and its terms: unigrams then bigrams of the stop-word-filtered prose
    tokens."""
    stop = default_stop_words() if stop_words is None else stop_words
    tokens = X.theme_tokens(X.strip_tags("content"), stop)
    return posts.select(
        F.monotonically_increasing_id().alias("doc_key"),
        "post_id",
        total_engagement().alias("total_engagement"),
        X.with_bigrams(tokens).alias("terms"),
    )


def fit_vocabulary(docs: DataFrame, documents: int, max_features: int = 1000, min_df: int = 2) -> Vocabulary:
    """Terms with document frequency >= ``min_df``, the ``max_features`` most frequent
    overall (ties by term), with ``idf = ln((1 + N) / (1 + df)) + 1``.

    Both frequencies are summed inside each task first, so only its distinct terms are shuffled."""

    def counted(terms: Column, df: int, total: int) -> Column:
        return F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(df).alias("df"), F.lit(total).alias("total")))

    seen = F.concat(counted(F.col("terms"), 0, 1), counted(F.array_distinct("terms"), 1, 0))
    stats = (
        docs.select(F.inline(seen))
        .groupBy("term")
        .agg(F.sum("df").alias("df"), F.sum("total").alias("total"))
        .where(F.col("df") >= min_df)
        .orderBy(F.col("total").desc(), F.col("term").asc())
        .limit(max_features)
    )
    rows = stats.collect()
    terms = [r["term"] for r in rows]
    idf = [math.log((1.0 + documents) / (1.0 + r["df"])) + 1.0 for r in rows]
    return Vocabulary(terms, idf, documents)


def document_vectors(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Sparse unit TF-IDF vectors (``features``) over the vocabulary; a document without
    vocabulary terms is the zero vector."""
    counts = CountVectorizerModel.from_vocabulary(vocab.terms or ["\u0000"], inputCol="terms", outputCol="_tf")
    tf = counts.transform(docs)
    idf = Vectors.dense(vocab.idf or [0.0])
    scaled = ElementwiseProduct(scalingVec=idf, inputCol="_tf", outputCol="_tfidf").transform(tf)
    return Normalizer(p=2.0, inputCol="_tfidf", outputCol="features").transform(scaled).drop("_tf", "_tfidf")


def term_weights(vectors: DataFrame, vocab: Vocabulary) -> DataFrame:
    """The columns of the documents besides their vectors, with ``term, weight`` for every
    vocabulary term of every document: the entries of its sparse vector, without a shuffle."""
    plain = [c for c in vectors.columns if c not in ("features", "terms")]
    sparse = F.unwrap_udt("features")
    entries = F.arrays_zip(sparse["indices"].alias("place"), sparse["values"].alias("weight"))
    rows = vectors.select(*plain, F.inline(entries).alias("place", "weight"))
    return rows.select(*plain, F.element_at(F.lit(vocab.terms or ["\u0000"]), F.col("place") + 1).alias("term"), "weight")


@dataclass
class CaptionTfidf:
    """Documents, their weighted terms and the vocabulary they were weighted with."""

    documents: DataFrame
    weights: DataFrame
    vocabulary: Vocabulary


def ngram_tfidf(
    posts: DataFrame, max_features: int = 1000, min_df: int = 2, stop_words: list[str] | None = None
) -> CaptionTfidf:
    """Fit the pruned n-gram vocabulary over all captions and weight every document."""
    docs = caption_documents(posts, stop_words)
    vocab = fit_vocabulary(docs, docs.count(), max_features, min_df)
    return CaptionTfidf(docs, term_weights(document_vectors(docs, vocab), vocab), vocab)


def term_weight_rows(tfidf: CaptionTfidf) -> DataFrame:
    """One ``(post_id, term, weight)`` row per document and weighted term."""
    return tfidf.weights.where(F.col("weight") > 0).select("post_id", "term", "weight")


# ---------------------------------------------------------------- clustering


# Documents per partition of the clustered vectors.
ROWS_PER_PART = 20_000
# A centre that moves less than this stands still.  Executors add up a centre's documents in any
# order, so the last digits of a settled centre keep changing.
STILL = 1e-10


def prepare_vectors(vectors: DataFrame) -> DataFrame:
    """The documents in partitions and an order that follow from them alone, persisted."""
    vectors = vectors.select("doc_key", "post_id", "total_engagement", "features")
    parts = -(-vectors.count() // ROWS_PER_PART) or 1
    content = F.xxhash64(vector_to_array("features"), "total_engagement")
    vectors = vectors.withColumn("_content", content).repartition(parts, "post_id", "_content")
    return vectors.sortWithinPartitions("post_id", "_content").drop("_content").persist(StorageLevel.MEMORY_AND_DISK)


def settled_model(vectors: DataFrame, k: int, seed: int, max_iter: int, theme: str = "theme") -> KMeansModel:
    """Cluster until the centres stand still.  Given the vectors alone, Spark keeps them ready for
    its iterations, instead of unpacking the persisted rows each time."""
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, tol=STILL, featuresCol="features", predictionCol=theme)
    model = kmeans.fit(vectors.select("features"))
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"themes did not settle within {max_iter} iterations")
    return model


def cluster_themes(
    vectors: DataFrame, k: int = 10, seed: int = 42, max_iter: int = 1000
) -> tuple[DataFrame | None, DataFrame]:
    """Euclidean k-means over all documents, iterated until no centre moves (see :data:`STILL`),
    so each document ends at its nearest centre and every centre is its members' mean.
    Returns the documents with ``theme`` (``None`` when there are fewer than ``k``) and the
    persisted vectors, which the caller unpersists when done.

    The start depends on the partitions and their order, so both are made to follow from the
    documents alone: the same posts and seed give the same themes on any cluster."""
    vectors = prepare_vectors(vectors)
    if vectors.limit(k).count() < k:
        return None, vectors
    return settled_model(vectors, k, seed, max_iter).transform(vectors), vectors


def theme_summary(assigned: DataFrame, weights: DataFrame, n_terms: int = 10) -> DataFrame:
    """Per non-empty theme: the ``n_terms`` terms of greatest mean weight (zero weights
    left out, ties by term), post count, mean engagement and share of all documents.
    ``assigned`` holds ``doc_key``, ``theme`` and ``total_engagement``; ``weights`` holds
    ``term``, ``weight`` and either ``theme`` or ``doc_key``."""
    sizes = assigned.groupBy("theme").agg(
        F.count(F.lit(1)).alias("post_count"), F.avg("total_engagement").alias("avg_engagement")
    )
    documents = assigned.select(F.count(F.lit(1))).scalar()
    if "theme" not in weights.columns:
        weights = weights.join(assigned.select("doc_key", "theme"), "doc_key")
    term_sums = weights.groupBy("theme", "term").agg(F.sum("weight").alias("weight_sum"))
    # At most k rows: one per theme.
    means = term_sums.join(F.broadcast(sizes.select("theme", "post_count")), "theme").select(
        "theme", "term", (F.col("weight_sum") / F.col("post_count")).alias("mean_weight")
    )
    order = Window.partitionBy("theme").orderBy(F.col("mean_weight").desc(), F.col("term").asc())
    top = (
        means.where(F.col("mean_weight") > 0)
        .withColumn("r", F.row_number().over(order))
        .where(F.col("r") <= n_terms)
        .groupBy("theme")
        .agg(F.sort_array(F.collect_list(F.struct("r", "term"))).alias("ranked"))
        .select("theme", F.transform("ranked", lambda x: x["term"]).alias("top_terms"))
    )
    summary = sizes.join(F.broadcast(top), "theme", "left")
    return summary.select(
        F.concat(F.lit("theme_"), F.col("theme").cast("string")).alias("theme"),
        F.coalesce(F.col("top_terms"), F.array().cast("array<string>")).alias("top_terms"),
        "post_count",
        "avg_engagement",
        (F.lit(100.0) * F.col("post_count") / documents).alias("posts_percentage"),
        F.col("theme").alias("theme_index"),
    )


@dataclass
class ThemeRun:
    """A clustering run: documents with ``theme`` (``None`` when there are fewer documents
    than themes), the TF-IDF it was built on, and the persisted vectors k-means iterated
    over.  Call :meth:`release` once the results have been written or collected."""

    assigned: DataFrame | None
    tfidf: CaptionTfidf
    vectors: DataFrame | None = None

    def release(self) -> None:
        if self.vectors is not None:
            self.vectors.unpersist()


def caption_themes(
    posts: DataFrame, k: int = 10, seed: int = 42, max_features: int = 1000, min_df: int = 2,
    stop_words: list[str] | None = None,
) -> ThemeRun:
    """Vectorise captions and cluster them."""
    tfidf = ngram_tfidf(posts, max_features, min_df, stop_words)
    assigned, vectors = cluster_themes(document_vectors(tfidf.documents, tfidf.vocabulary), k, seed)
    if assigned is not None:
        tfidf.weights = term_weights(assigned, tfidf.vocabulary)
    return ThemeRun(assigned, tfidf, vectors)


def collect_theme_summary(run: ThemeRun, n_terms: int = 10) -> list:
    """The theme summary rows (at most k), collected so the run's cache can be released."""
    if run.assigned is None:
        return []
    return theme_summary(run.assigned, run.tfidf.weights, n_terms).orderBy("theme_index").collect()
