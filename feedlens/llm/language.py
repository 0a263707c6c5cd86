"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its hashed byte 3- and 4-grams; a linear softmax on
that average names the language.  Embeddings and softmax are trained together by stochastic
gradient descent in numpy on a bounded sample of labelled texts.  The softmax temperature is
calibrated on labelled texts kept out of training, and the same texts give the score below
which a prediction should be rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
DIMENSIONS = 16
EPOCHS = 8
UNKNOWN = "und"
# Different labelled texts that training takes (about), shared evenly by the labels, and the
# n-grams that stand for each.
TRAINING_ROWS = 6000
GRAMS = 2048
# Characters of a text that are worked on at a time.
PIECE = 1 << 17


def subword_buckets(text: str) -> np.ndarray:
    """Bucket of every byte 3-gram and 4-gram of the lower-cased text, white space unified."""
    data = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(data) < 4:
        data = np.concatenate([data, np.zeros(4 - len(data), np.uint32)])
    three = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    four = (three[:-1] << 8) | data[3:]
    mixed = np.concatenate([three * np.uint32(2654435761), (four ^ np.uint32(0x5BD1E995)) * np.uint32(2246822519)])
    return (mixed >> np.uint32(16)).astype(np.uint16)


def pieces(text: str) -> Iterator[str]:
    """The text in pieces of bounded length; n-grams do not reach across them."""
    return (text[i : i + PIECE] for i in range(0, len(text), PIECE))


def spread_buckets(text: str) -> np.ndarray:
    """At most :data:`GRAMS` buckets of a training text, evenly spread over all of it."""
    step = -(-2 * len(text) // GRAMS)
    found = np.concatenate([subword_buckets(piece)[::step] for piece in pieces(text)])
    return found[:: -(-len(found) // GRAMS)]


@dataclass
class LanguageModel:
    labels: list[str]
    scores: np.ndarray  # BUCKETS x labels: each bucket's embedding times the softmax weights
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0  # predictions scored lower should be rejected

    def logits(self, text: str) -> np.ndarray:
        total, size = np.zeros(len(self.bias)), 0
        for piece in pieces(text):
            buckets = subword_buckets(piece)
            total += self.scores[buckets].sum(axis=0, dtype=np.float64)
            size += len(buckets)
        return total / size + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        z = np.exp((logits - logits.max(axis=-1, keepdims=True)) / self.temperature)
        return z / z.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[str, np.ndarray, np.ndarray]], seed: int = 7) -> LanguageModel:
    """Fit on (label, buckets, counts); every fifth row calibrates instead of training."""
    labels = sorted({label for label, _, _ in rows})
    number = {label: i for i, label in enumerate(labels)}
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(labels)), np.float32) + rng.normal(0, 0.1, (DIMENSIONS, len(labels)))
    bias = np.zeros(len(labels))
    order = rng.permutation(len(rows))
    calibration, training = (order[::5], order) if len(rows) < 5 * len(labels) else (order[::5], np.delete(order, np.s_[::5]))
    steps, step = EPOCHS * len(training), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(training):
            label, buckets, counts = rows[i]
            share = (counts / counts.sum())[:, None]
            mean = (vectors[buckets] * share).sum(axis=0)
            logits = mean @ weights + bias
            wrong = np.exp(logits - logits.max())
            wrong /= wrong.sum()
            wrong[number[label]] -= 1
            rate = 1.0 * (1 - step / steps)
            back = weights @ wrong
            weights -= rate * np.outer(mean, wrong)
            bias -= 0.05 * rate * wrong
            # Few buckets carry the weight of a text, so their vectors may move far.
            vectors[buckets] -= (20 * rate * share * back).astype(np.float32)
            step += 1
    model = LanguageModel(labels, (vectors @ weights).astype(np.float32), bias)
    held = [rows[i] for i in calibration]
    logits = np.array([(model.scores[b] * (c / c.sum())[:, None]).sum(axis=0) + bias for _, b, c in held])
    truth = np.array([number[label] for label, _, _ in held])

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(np.maximum(model.probabilities(logits)[np.arange(len(truth)), truth], 1e-12)).mean()

    model.temperature = min(np.geomspace(0.2, 5, 25), key=loss)
    sure = model.probabilities(logits).max(axis=1)
    right = sure[logits.argmax(axis=1) == truth]
    model.least_score = float(np.quantile(right, 0.01)) if len(right) else 0.0
    return model


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Train on about ``max_rows`` different texts that have a label and a letter, evenly over labels.

    Copies of a text count once.  The executors turn the sampled texts into packed buckets, so the
    texts themselves never reach the caller.  Without any labelled text the model knows no label."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    labelled = labelled.select(F.col(lang_col).alias("label"), F.col(text_col).alias("text"))
    labelled = labelled.withColumn("place", F.xxhash64("text", F.lit("sample")))
    sizes = labelled.groupBy("label").agg(F.approx_count_distinct("place", 0.02).alias("texts")).checkpoint()
    labels = sizes.count()
    # Chosen by the text's own hash: the same texts at every partitioning.
    share = F.pmod("place", F.lit(1 << 40)) / F.lit(1 << 40)
    chosen = labelled.join(F.broadcast(sizes) if labels <= max_rows else sizes, "label")
    chosen = chosen.where(share * F.col("texts") <= max_rows / max(1, labels))

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([spread_buckets(t).tobytes() for t in texts], dtype=object)

    rows = chosen.groupBy("label", "place").agg(F.first("text").alias("text")).select("label", packed("text").alias("buckets"))
    found = sorted((r["label"], bytes(r["buckets"])) for r in rows.toLocalIterator())
    if not found:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    return train([(label, *np.unique(np.frombuffer(data, np.uint16), return_counts=True)) for label, data in found])


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to every row.

    Whole texts are read.  A text that is NULL or has no letter is :data:`UNKNOWN` with score 0,
    as is every text when the model knows no label.  ``accepted`` is false for those and for
    predictions below the model's calibrated least score.  Existing columns of these names are
    replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            out = []
            for text in texts:
                if text and known.labels:
                    p = known.probabilities(known.logits(text))
                    out.append((known.labels[int(p.argmax())], float(p.max())))
                else:
                    out.append((UNKNOWN, 0.0))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    judged = docs.withColumn("_has_letter", has_letter).withColumn("_guess", run(F.col(text_col)))
    return judged.withColumns(
        {
            "lang_pred": F.when(F.col("_has_letter"), F.col("_guess.lang_pred")).otherwise(UNKNOWN),
            "score": F.when(F.col("_has_letter"), F.col("_guess.score")).otherwise(0.0),
            "accepted": F.col("_has_letter") & (F.col("_guess.score") >= max(model.least_score, math.ulp(0))),
        }
    ).drop("_guess", "_has_letter")
