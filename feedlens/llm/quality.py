"""Quality rules: text statistics, fixed limits, and robust outlier rejection.

Every document gets a handful of counts.  Documents that break a fixed limit fail outright.
The others are judged by a vector of transformed statistics: each language and source has its
own centre and covariance, estimated from its most concentrated three quarters (a minimum
covariance determinant estimate), and a document far from its centre in Mahalanobis distance
is rejected.  Small sources are judged by the estimate of their language, as texts of another
language differ in word length and capitals alone.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.columns import packed, unpacked
from feedlens.session import new_work_path

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8

# Transformed statistics that make up the judged vector.
FEATURES = ("f_length", "f_symbols", "f_capitals", "f_repeats", "f_marks")
# Least standard deviation of a feature: keeps a statistic that is constant in clean text
# from turning tiny differences into large distances.
FLOOR = 0.06
# Share of a group that the estimate rests on, and the factor that makes the covariance of
# that share consistent for five normal features.
CORE = 0.75
CONSISTENCY = 1.48
# Rows that an estimate needs at least.
LEAST_GROUP = 100
STEPS = 3
CUTOFF = 5.5


def _windows_twice(doc: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside 8-word windows that occur more than once."""
    n = F.size("words")
    starts = F.when(n >= WINDOW, F.sequence(F.lit(1), n - (WINDOW - 1))).otherwise(F.array().cast("array<int>"))
    doc = doc.withColumn("windows", F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    pairs = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))
    doc = doc.withColumn("ordered", pairs)
    last = F.size("ordered") - 1

    def repeated(x: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get("ordered", k - 1)["h"] == x["h"]).otherwise(False)
        after = F.when(k < last, F.get("ordered", k + 1)["h"] == x["h"]).otherwise(False)
        return before | after

    doc = doc.withColumn("twice", F.array_sort(F.transform(F.filter("ordered", repeated), lambda x: x["i"])))
    covered = F.transform(
        "twice", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("twice", k + 1) - p, F.lit(WINDOW)))
    )
    return doc.withColumn(
        "n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda total, x: total + x)
    ).drop("windows", "ordered", "twice")


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts of each whole text; existing columns of the same names are replaced.

    ``n_words``: runs of non-space characters; ``word_chars``: their characters;
    ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an
    earlier line; ``n_repeat_words``: words inside 8-word windows found twice or more;
    ``n_capitals`` and ``n_marks``: upper-case letters, and signs that are neither letters,
    digits nor white space.  A NULL or empty text has 0 of each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    doc = packed(docs, text=text_col).withColumn("words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    doc = _windows_twice(doc).withColumn("lines", lines)
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_marks": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]")),
    }
    # Generated columns: a filter on a count is not pushed below and does not count again.
    row = F.array(F.struct(*[c.cast("long").alias(name) for name, c in counts.items()]))
    return doc.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in counts], F.inline(row))


def base_failed() -> Column:
    """The fixed limits: fewer than 20 words, or over 30 % of words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _features(stats: DataFrame) -> DataFrame:
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return (
        stats.withColumn("f_length", F.log(chars / words))
        .withColumn("f_symbols", F.sqrt(F.col("n_symbols") / chars))
        .withColumn("f_capitals", F.sqrt(F.col("n_capitals") / chars))
        .withColumn("f_repeats", F.col("n_repeat_words") / words)
        .withColumn("f_marks", F.sqrt(F.col("n_marks") / chars))
    )


def _distance(rows: DataFrame) -> DataFrame:
    """Add ``distance``: Mahalanobis distance from the centre ``m_*`` under the lower Cholesky
    factor ``l_i_j``, by forward substitution."""
    for i, f in enumerate(FEATURES):
        rest = F.col(f) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"y_{j}")
        rows = rows.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
    square = sum(F.col(f"y_{i}") * F.col(f"y_{i}") for i in range(len(FEATURES)))
    return rows.withColumn("distance", F.sqrt(square)).drop(*[f"y_{i}" for i in range(len(FEATURES))])


def _estimate(core: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of each group's covariance."""
    size = len(FEATURES)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    model = core.groupBy("grp").agg(
        *[F.avg(f).alias(f"m_{i}") for i, f in enumerate(FEATURES)],
        *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c_{i}_{j}") for i, j in pairs],
    )
    for i, j in pairs:
        rest = F.col(f"c_{i}_{j}") * CONSISTENCY
        for k in range(j):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        value = F.sqrt(F.greatest(rest, F.lit(0.0)) + FLOOR**2) if i == j else rest / F.col(f"l_{j}_{j}")
        model = model.withColumn(f"l_{i}_{j}", value)
    return model.drop(*[f"c_{i}_{j}" for i, j in pairs])


def _start(rows: DataFrame) -> DataFrame:
    """First estimate: medians, and independent spreads from the quartiles."""
    size = len(FEATURES)
    quartiles = rows.groupBy("grp").agg(
        *[F.percentile_approx(f, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, f in enumerate(FEATURES)]
    )
    spread = {
        f"l_{i}_{j}": F.greatest((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.35, F.lit(FLOOR)) if i == j else F.lit(0.0)
        for i in range(size)
        for j in range(i + 1)
    }
    return quartiles.select(
        "grp", *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(size)], *[v.alias(k) for k, v in spread.items()]
    )


def _group(*columns: str) -> Column:
    """Key of an estimate: the values of a language, or of a language and a source."""
    return F.to_json(F.array(*[F.col(c).cast("string") for c in columns]))


def fit(stats: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Robust estimates from the rows of :func:`with_statistics`.

    One row per group with its key ``grp``, centre and Cholesky factor.  Every language is a
    group, and so is every language and source.  Only rows within the fixed limits count, and
    groups of fewer than :data:`LEAST_GROUP` such rows have no estimate.  Starting from medians
    and quartiles, each of :data:`STEPS` concentration steps keeps the closest
    :data:`CORE` of each group and estimates anew, which never raises the determinant.
    """
    rows = _features(stats.where(~base_failed()))
    groups = F.array(_group(lang_col), _group(lang_col, source_col))
    rows = rows.select(groups.alias("groups"), *FEATURES).checkpoint()
    rows = rows.select(F.explode("groups").alias("grp"), *FEATURES)
    large = rows.groupBy("grp").count().where(F.col("count") >= LEAST_GROUP).select("grp").checkpoint()
    rows = rows.join(_small(large), "grp")
    model = _start(rows).checkpoint()
    for _ in range(STEPS):
        judged = _distance(rows.join(_small(model), "grp")).select("grp", "distance", *FEATURES)
        within = judged.groupBy("grp").agg(F.percentile_approx("distance", CORE, 1000).alias("reach"))
        core = judged.join(_small(within.checkpoint()), "grp").where("distance <= reach")
        model = _estimate(core).checkpoint()
    return model


# One row per group is broadcast up to this many groups; beyond it Spark picks the join.
BROADCAST_GROUPS = 20_000


def _few(groups: DataFrame) -> bool:
    return groups.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS


def _small(groups: DataFrame) -> DataFrame:
    return F.broadcast(groups) if _few(groups) else groups


def judge(stats: DataFrame, model: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to rows with statistics.

    ``kept`` is false for rows that break a fixed limit and for rows farther than
    :data:`CUTOFF` from the centre of their language and source or, where that has no estimate,
    of their language.  Where neither has one, ``distance`` is NULL and only the limits decide."""
    plain = stats.columns
    model = _small(model)
    own = [c for c in model.columns if c != "grp"]
    shared = model.select(F.col("grp").alias("lang_grp"), *[F.col(c).alias(f"lang_{c}") for c in own])
    rows = _features(stats).withColumns({"grp": _group(lang_col, source_col), "lang_grp": _group(lang_col)})
    rows = rows.join(model, "grp", "left").join(_small(shared), "lang_grp", "left")
    for c in own:
        rows = rows.withColumn(c, F.coalesce(c, f"lang_{c}"))
    return (
        _distance(rows)
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF))
        .select(*[c for c in plain if c not in ("base_failed", "distance", "kept")], "base_failed", "distance", "kept")
    )


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The documents that pass the limits and are no outliers, with their own columns."""
    path = new_work_path(docs.sparkSession, "quality-statistics")
    counted = with_statistics(packed(docs, text=text_col, lang=lang_col, source=source_col)).drop("text")
    counted.write.parquet(path)  # texts are counted once, for the estimates and the verdicts
    stats = docs.sparkSession.read.parquet(path)
    return unpacked(judge(stats, fit(stats)).where("kept"), docs.columns)
