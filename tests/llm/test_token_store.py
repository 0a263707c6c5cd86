"""Token ids as columns and as an ordered ORC table.  All texts are made up."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.orc as orc
import pytest
from pyspark.sql import functions as F

from feedlens.llm import bpe, token_store

RANKS = bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken")
WORDS = ["river", "stone", "don't", "日本語", "naïve", "🐎", "42", "--"]
RNG = random.Random(3)
TEXTS = [None, "", " ", "river\n\n stone", " ".join(RNG.choices(WORDS, k=300_000)), *[" ".join(RNG.choices(WORDS, k=30)) for _ in range(60)]]
SCHEMA = "doc_id bigint, text string, ids string, shard string, coded int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % len(TEXTS), TEXTS[i * 7 % len(TEXTS)], "own", "own", 1) for i in range(len(TEXTS))]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_encoded_columns_equal_plain_encoder(spark, docs):
    plain = bpe.load_encoding(RANKS)
    for row in bpe.encode(docs, RANKS, out_col="tokens", decoded_col="back").collect():
        text = TEXTS[row["doc_id"]] or ""
        assert row["tokens"] == plain.encode_ordinary(text) and bytes(row["back"]).decode() == text
        assert (row["ids"], row["shard"], row["coded"]) == ("own", "own", 1)
    again = bpe.decode(bpe.encode(docs, RANKS), RANKS).select("doc_id", F.col("decoded").cast("string"))
    assert {r[0]: r[1] for r in again.collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert bpe.encode(docs.limit(0), RANKS, decoded_col="back").count() == 0


def test_stored_ids_follow_each_other(spark, docs, tmp_path):
    path, plain = str(tmp_path / "ids"), bpe.load_encoding(bpe.vocabulary_path("byte_bpe_50k.tiktoken"))
    token_store.write_tokens(docs, path, bpe.vocabulary_path("byte_bpe_50k.json"))
    stored = token_store.read_tokens(spark, path)
    start = 0
    for row in stored.withColumn("crc", token_store.ids_crc32("ids")).orderBy("id").collect():
        expected = plain.encode_ordinary(TEXTS[row["id"]] or "") + [0]
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(expected), expected)
        assert row["crc"] == zlib.crc32(np.array(expected, "<u4").tobytes())
        start += len(expected)
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,9)" in stored.where("id = 9")._jdf.queryExecution().toString()


def test_files_are_ordered_and_hold_several_stripes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "STRIPE_BYTES", 1 << 16)
    docs = spark.range(20_000).select((F.lit(20_000) - F.col("id")).alias("doc_id"), F.expr("repeat(uuid(), 4)").alias("text"))
    token_store.write_tokens(docs, str(tmp_path / "ids"), bpe.vocabulary_path("byte_bpe_50k.json"))
    files = sorted(Path(tmp_path, "ids", "ids").glob("*.orc"))
    ids = [orc.ORCFile(f).read(["id"]).column(0).to_pylist() for f in files]
    assert sum(ids, []) == list(range(1, 20_001)) and max(orc.ORCFile(f).nstripes for f in files) > 1


def test_empty_tables_and_repeated_ids(spark, tmp_path):
    vocabulary = bpe.vocabulary_path("byte_bpe_50k.json")
    rows = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b"), (1, None)], "doc_id int, text string")
    for name, docs in (("none", rows.limit(0)), ("some", rows)):
        token_store.write_tokens(docs, str(tmp_path / name), vocabulary)
    assert token_store.read_tokens(spark, str(tmp_path / "none")).count() == 0
    got = token_store.read_tokens(spark, str(tmp_path / "some")).orderBy("start").collect()
    assert [r["id"] for r in got] == [None, 1, 1, 1] and [r["start"] for r in got][1:] in ([2, 4, 6], [2, 3, 5], [2, 4, 5])
