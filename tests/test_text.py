"""Caption cleaning, counting and tag extraction on hand-made captions."""

import pytest
from pyspark.sql import functions as F

from feedlens.functions import text as X
from feedlens.operators import features
from tests.rows import TERMS, posts

# (content, strict, light, strict words, light tokens, whole-word pos/neg, substring pos/neg)
CAPTIONS = [
    ("Great day! ✨ #Love @bo", "great day  #love @bo", "great day! ✨ #love @bo", 5, 5, (2, 0), (2, 0)),
    ("see https://x.io/a?b=1#top now", "see #top now", "see #top now", 3, 3, (0, 0), (0, 0)),
    ("Whatever, my glove badge", "whatever my glove badge", "whatever, my glove badge", 4, 4, (0, 0), (1, 2)),
    ("bad bad BAD but great?", "bad bad bad but great", "bad bad bad but great?", 5, 5, (1, 3), (1, 1)),
    ("Café déjà-vu\n\n#x", "café déjàvu #x", "café déjà-vu #x", 3, 3, (0, 0), (0, 0)),
    ("", "", "", 1, 0, (0, 0), (0, 0)),
    (None, "", "", 1, 0, (0, 0), (0, 0)),
    ("  tab\there\r\nnbsp ", "tab here nbsp", "tab here nbsp", 3, 3, (0, 0), (0, 0)),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    df = posts(spark, *[{"post_id": str(i), "content": c[0]} for i, c in enumerate(CAPTIONS)])
    cols = {
        **{f"s_{k}": v for k, v in features.strict_text_columns().items()},
        **{f"l_{k}": v for k, v in features.light_text_columns().items()},
        **{f"w_{k}": v for k, v in features.lexicon_count_columns(TERMS).items()},
        **{f"p_{k}": v for k, v in features.lexicon_presence_columns(TERMS).items()},
    }
    rows = df.select("post_id", *[c.alias(n) for n, c in cols.items()]).collect()
    return {int(r["post_id"]): r for r in rows}


@pytest.mark.parametrize("i", range(len(CAPTIONS)))
def test_caption_cleaning(cleaned, i):
    content, strict, light, words, tokens, whole, substr = CAPTIONS[i]
    r = cleaned[i]
    assert r["s_cleaned_content"] == strict
    assert r["s_content_length"] == len(strict)
    assert r["s_word_count"] == words
    assert r["l_light_content"] == light
    assert r["l_word_count"] == tokens
    assert (r["w_positive_word_count"], r["w_negative_word_count"]) == whole
    assert (r["p_positive_word_count"], r["p_negative_word_count"]) == substr


def test_sentiment_ratio(cleaned):
    assert cleaned[3]["w_sentiment_ratio"] == pytest.approx(1 / 3)
    assert cleaned[0]["w_sentiment_ratio"] == 2.0


def test_strip_tags_and_caption_tags(spark):
    df = posts(
        spark,
        {"post_id": "a", "content": "Fun day!\n\n#love #Café @ana_2 #"},
        {"post_id": "b", "content": "a#b #Fun! # #x#y"},
        {"post_id": "c", "content": None},
    )
    rows = {
        r["post_id"]: r
        for r in df.select("post_id", X.strip_tags("content").alias("prose"), X.caption_tags("content").alias("tags")).collect()
    }
    assert rows["a"]["prose"] == "Fun day! #"
    assert rows["b"]["tags"] == ["#Fun!", "#", "#x#y"]
    assert rows["c"]["tags"] == [] and rows["c"]["prose"] == ""


def test_punctuation_counts(spark):
    df = posts(spark, {"content": "Wow!! really? ！¿ https://a.b/?x!"}, {"post_id": "p2", "content": None})
    rows = df.select(*[c.alias(n) for n, c in features.punctuation_columns().items()]).collect()
    assert (rows[0][0], rows[0][1]) == (3, 2)
    assert (rows[1][0], rows[1][1]) == (0, 0)


def test_parse_tag_list(spark):
    # Tag lists as text, some of them deliberately broken for the test.
    cases = [("['#a', '#b']", ["#a", "#b"]), ('["#a"]', ["#a"]), ("[]", []), ("[oops", []), ("#a", []),
             ("", []), (None, []), ("word", [])]
    df = spark.createDataFrame([(str(i), t) for i, (t, _) in enumerate(cases)], "post_id string, txt string")
    got = {r["post_id"]: r["tags"] for r in features.parse_tag_lists(df, "txt").collect()}
    for i, (_, want) in enumerate(cases):
        assert got[str(i)] == want


def test_vocabulary_words_split_on_ascii_punctuation(spark):
    df = spark.createDataFrame([("it's a_b#c@d  e-f déjà",)], "t string")
    assert df.select(X.vocabulary_words(F.col("t"))).first()[0] == ["it's", "a", "b", "c", "d", "e", "f", "déjà"]


def test_theme_tokens_and_bigrams(spark):
    df = spark.createDataFrame([("The cat and a dog x of the déjà vu",)], "t string")
    toks = X.theme_tokens(F.col("t"), ["the", "and", "a", "of", "don't"])
    row = df.select(toks.alias("t"), X.with_bigrams(toks).alias("b")).first()
    assert row["t"] == ["cat", "dog", "déjà", "vu"]
    assert row["b"] == ["cat", "dog", "déjà", "vu", "cat dog", "dog déjà", "déjà vu"]


def test_tag_lists_keep_backslashes_and_apostrophes(spark):
    """Made-up tags with signs that other quoting rules would swallow."""
    rows = [(r"['#a\b', '#it's', '#c']", [r"#a\b", "#it's", "#c"]), (r"['#a\x']", [r"#a\x"]), ("[]", []), ("['#a'", [])]
    df = spark.createDataFrame(rows, "text string, tags array<string>")
    assert all(r["got"] == r["tags"] for r in df.select("tags", X.parse_tag_list("text").alias("got")).collect())


def test_event_time_rejects_a_line_break(spark):
    from feedlens.functions.time import parse_event_time

    df = spark.createDataFrame([("2025-06-01T10:00:00\n",), ("2025-06-01T10:00:00",)], "t string")
    assert [r[0] is None for r in df.select(parse_event_time("t")).collect()] == [True, False]
