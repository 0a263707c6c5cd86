"""Caption TF-IDF against a brute-force computation, and k-means convergence laws."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from feedlens.plans import themes
from tests.rows import posts

STOP = ["the", "a", "and", "of"]
# Captions made up for the test, with repeats, stop words, tags and a near-empty one.
CAPTIONS = [
    "The red fox and the red hen #farm",
    "Red fox runs fast",
    "A hen lays eggs, the hen rests",
    "Fast cars and red cars @max",
    "Quiet evening of reading",
    "#only #tags",
    "Red fox runs fast",
    None,
]


def brute_force(captions, stop, max_features, min_df):
    import re

    docs = []
    for c in captions:
        text = re.sub(r"#\w+", "", c or "")
        text = re.sub(r"@\w+", "", text)
        toks = [t for t in re.findall(r"\w{2,}", text.lower()) if t not in stop]
        docs.append(toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])])
    n = len(docs)
    df = Counter(t for d in docs for t in set(d))
    total = Counter(t for d in docs for t in d)
    vocab = sorted((t for t in df if df[t] >= min_df), key=lambda t: (-total[t], t))[:max_features]
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in vocab}
    out = []
    for i, d in enumerate(docs):
        tf = Counter(t for t in d if t in idf)
        raw = {t: c * idf[t] for t, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        out += [(str(i), t, v / norm) for t, v in raw.items() if v > 0]
    return sorted(out)


@pytest.mark.parametrize("max_features,min_df", [(1000, 2), (3, 2), (1000, 1)])
def test_ngram_tfidf_matches_brute_force(spark, max_features, min_df):
    df = posts(spark, *[{"post_id": str(i), "content": c} for i, c in enumerate(CAPTIONS)])
    tfidf = themes.ngram_tfidf(df, max_features, min_df, STOP)
    got = sorted((r["post_id"], r["term"], r["weight"]) for r in themes.term_weight_rows(tfidf).collect())
    want = brute_force(CAPTIONS, STOP, max_features, min_df)
    assert [(p, t) for p, t, _ in got] == [(p, t) for p, t, _ in want]
    for (_, _, g), (_, _, w) in zip(got, want):
        assert g == pytest.approx(w, abs=1e-12)
    sums = {}
    for p, _, w in got:
        sums[p] = sums.get(p, 0.0) + w * w
    assert all(abs(s - 1) < 1e-9 for s in sums.values())


def test_document_vectors_equal_weight_rows(spark):
    df = posts(spark, *[{"post_id": str(i), "content": c} for i, c in enumerate(CAPTIONS)])
    tfidf = themes.ngram_tfidf(df, 1000, 2, STOP)
    vecs = themes.document_vectors(tfidf.documents, tfidf.vocabulary)
    vocab = tfidf.vocabulary.terms
    from_vectors = sorted(
        (r["post_id"], vocab[i], v)
        for r in vecs.select("post_id", vector_to_array("features").alias("v")).collect()
        for i, v in enumerate(r["v"])
        if v > 0
    )
    from_rows = sorted((r["post_id"], r["term"], r["weight"]) for r in themes.term_weight_rows(tfidf).collect())
    assert [(p, t) for p, t, _ in from_vectors] == [(p, t) for p, t, _ in from_rows]
    assert np.allclose([w for *_, w in from_vectors], [w for *_, w in from_rows])


def test_kmeans_partition_is_converged(spark, mid_dir):
    from feedlens.sources.tables import read_posts

    post_rows = read_posts(spark, mid_dir)
    run = themes.caption_themes(post_rows, k=10, seed=42)
    assigned, tfidf = run.assigned, run.tfidf
    pdf = assigned.select("theme", vector_to_array("features").alias("v")).toPandas()
    x = np.stack(pdf["v"].to_numpy())
    labels = pdf["theme"].to_numpy()
    assert len(labels) == post_rows.count()
    present = sorted(set(labels))
    assert len(present) <= 10
    centres = {c: x[labels == c].mean(axis=0) for c in present}
    dist = np.stack([((x - centres[c]) ** 2).sum(axis=1) for c in present], axis=1)
    own = dist[np.arange(len(labels)), [present.index(c) for c in labels]]
    assert (own - dist.min(axis=1) <= 1e-9).all()

    summary = themes.theme_summary(assigned, tfidf.weights).collect()
    assert sum(r["post_count"] for r in summary) == len(labels)
    assert sum(r["posts_percentage"] for r in summary) == pytest.approx(100.0)
    assert all(len(r["top_terms"]) <= 10 for r in summary)
    run.release()


def test_too_few_documents_give_no_themes(spark):
    df = posts(spark, *[{"post_id": str(i), "content": c} for i, c in enumerate(CAPTIONS[:3])])
    run = themes.caption_themes(df, k=10, seed=42, stop_words=STOP)
    assert run.assigned is None
    run.release()


def test_theme_summary_on_fixed_assignment(spark):
    assigned = spark.createDataFrame(
        [(0, 0, 10), (1, 0, 20), (2, 1, None), (3, 1, 5)], "doc_key long, theme int, total_engagement bigint"
    )
    weights = spark.createDataFrame(
        [(0, "b", 0.6), (0, "a", 0.8), (1, "a", 1.0), (3, "z", 1.0), (2, "y", 0.0)],
        "doc_key long, term string, weight double",
    )
    got = {r["theme"]: r for r in themes.theme_summary(assigned, weights).collect()}
    assert got["theme_0"]["top_terms"] == ["a", "b"] and got["theme_0"]["avg_engagement"] == 15.0
    assert got["theme_1"]["top_terms"] == ["z"] and got["theme_1"]["avg_engagement"] == 5.0
    assert got["theme_0"]["posts_percentage"] == 50.0


def test_hashed_tfidf_slots(spark):
    from feedlens import jobs
    from feedlens.functions import text as X
    from feedlens.plans.themes import hashed_tfidf, with_sparse_slots

    df = posts(spark, *[{"post_id": str(i), "content": c} for i, c in enumerate(CAPTIONS)])
    cleaned = df.select("post_id", X.clean_text_strict("content").alias("cleaned_content"))
    vectors = with_sparse_slots(hashed_tfidf(cleaned, 1000), "tfidf", ["post_id", "tfidf"])
    rows = {r["post_id"]: r for r in vectors.withColumnsRenamed({"slots": "s", "weights": "w"}).collect()}
    for r in rows.values():
        assert list(r["s"]) == [int(i) for i in r["tfidf"].indices if r["tfidf"][int(i)] != 0]
        assert all(0 <= s < 1000 for s in r["s"]) and len(r["s"]) == len(r["w"])
    assert rows["7"]["s"] == []
    assert jobs.hashed_tfidf_vectors_job.__doc__


def test_term_weights_belong_to_their_posts(spark, small_dir):
    """Weights per post as computed from the collected documents one by one."""
    import math
    from collections import Counter, defaultdict

    from feedlens import jobs
    from feedlens.sources.tables import read_posts

    docs = [(r["post_id"], Counter(r["terms"])) for r in themes.caption_documents(read_posts(spark, small_dir)).collect()]
    total, df = Counter(), Counter()
    for _, terms in docs:
        total.update(terms)
        df.update(terms.keys())
    kept = sorted((t for t in total if df[t] >= 2), key=lambda t: (-total[t], t))[:1000]
    idf = {t: math.log((1 + len(docs)) / (1 + df[t])) + 1 for t in kept}
    expected = defaultdict(list)
    for post, terms in docs:
        weights = {t: n * idf[t] for t, n in terms.items() if t in idf}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        for t, w in weights.items():
            expected[post, t].append(round(w / norm, 6))
    got = defaultdict(list)
    for r in jobs.caption_ngram_tfidf_job(spark, small_dir).collect():
        got[r["post_id"], r["term"]].append(round(r["weight"], 6))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}


def test_themes_do_not_depend_on_the_partitions(spark, small_dir):
    from feedlens.sources.tables import read_posts

    found = []
    for parts in (4, 8):
        run = themes.caption_themes(read_posts(spark, small_dir).repartition(parts), k=10, seed=42)
        found.append(sorted((r["post_id"], r["theme"]) for r in run.assigned.select("post_id", "theme").collect()))
        run.release()
    assert found[0] == found[1]


def test_term_weights_need_no_shuffle(spark):
    df = posts(spark, *[{"post_id": str(i), "content": c} for i, c in enumerate(CAPTIONS)])
    weights = themes.term_weight_rows(themes.ngram_tfidf(df, 1000, 2, STOP))
    assert "Exchange" not in weights._jdf.queryExecution().executedPlan().toString()
