"""Language identification on made-up texts."""

import random
import tracemalloc

from pyspark.sql import functions as F

from feedlens.llm import language

SYLLABLES = {"aa": "ka lo mi ru ta ne", "bb": "schu ber ung ein lich zt", "cc": "на по ре то ли ка"}
SCHEMA = "doc_id int, text string, lang string, score string, place string, label string"


def text_in(rng, lang, words):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(4)
    rows = [(i, text_in(rng, lang, rng.randint(5, 60)), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=600))]
    # Copies of one text outnumber all others; they must not push a language out of training.
    rows += [(1000 + i, rows[0][1], rows[0][2]) for i in range(2000)]
    docs = spark.createDataFrame([(*r, "own", "own", "own") for r in rows], SCHEMA)
    model = language.fit(docs.where("doc_id % 3 <> 1"), max_rows=200)
    assert model.labels == sorted(SYLLABLES)
    judged = language.predict(docs.where("doc_id % 3 = 1 and doc_id < 600"), model)
    right, rows = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.97 and rows == 200
    assert {r["place"] for r in judged.select("place").collect()} == {"own"}


def test_long_texts_take_little_memory():
    rng = random.Random(5)
    rows = [(lang, *language.np.unique(language.spread_buckets(text_in(rng, lang, 50)), return_counts=True)) for lang in list(SYLLABLES) * 20]
    model = language.train(rows)
    long = text_in(rng, "bb", 200_000) * 10
    tracemalloc.start()
    logits = model.logits(long)
    assert tracemalloc.get_traced_memory()[1] < 3 * len(long)
    tracemalloc.stop()
    assert model.labels[int(logits.argmax())] == "bb"
    assert len(language.spread_buckets(long)) <= language.GRAMS
