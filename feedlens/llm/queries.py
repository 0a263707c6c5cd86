"""The corpus operators applied to a folder of tables.

Every function takes a session and the folder that holds the tables ``documents`` (doc_id,
text, lang, source, n_chars), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text),
reads the whole table it works on and returns one row per document or page, unless its
docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (
    bpe,
    decontaminate,
    html_text,
    jaccard_join,
    language,
    quality,
    repeated_text,
    token_counts,
    token_store,
    url_filter,
)
from feedlens.session import checkpoint_root, new_work_path
from feedlens.sources.tables import table_path

# Rank file that token ids and token counts are based on, and the vocabulary of stored ids.
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
STORED_VOCABULARY = "byte_bpe_50k.json"
# Bytes of text that one Arrow batch carries to a Python worker.
BATCH_BYTES = 4 << 20

# Listed domain rules: the longest that fits a URL decides.
DOMAIN_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table of the folder.  Sees to a checkpoint folder, and bounds the Arrow batches by
    bytes, as a batch of very long texts would not fit a worker's memory."""
    checkpoint_root(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(table_path(base_dir, name))


def sha256_of_list(items) -> F.Column:
    """Lower-case hex digest of the values, comma-joined."""
    return F.sha2(F.array_join(items, ",").cast("binary"), 256)


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark: words, words inside 10-word benchmark
    windows, and how many items they come from, with a digest of the item ids."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_overlaps(docs, read_table(spark, base_dir, "benchmark")).drop("text")
    return found.select(
        "doc_id",
        F.col("overlap.n_words").alias("n_words"),
        decontaminate.hit_words().alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        sha256_of_list("overlap.items").alias("items_sha256"),
        (F.size("overlap.runs") > 0).alias("contaminated"),
    )


def context_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every context limit keeps of the corpus; one row per encoded document length."""
    docs = read_table(spark, base_dir, "documents").select("text")
    counted = token_counts.with_token_count(docs, bpe.vocabulary_path(MULTILINGUAL_RANKS)).drop("text")
    return token_counts.limits_report(token_counts.length_histogram(counted).checkpoint())


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL: listed domain rules first, then blocked topics."""
    rules = [url_filter.domain_rule(*r) for r in DOMAIN_RULES]
    rules += [url_filter.word_rule("block", w) for w in url_filter.TOPIC_WORDS]
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, url_filter.rules_frame(spark, rules))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every text to token ids and decode it again: counts and digests of both."""
    path = bpe.vocabulary_path(MULTILINGUAL_RANKS)
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    both = bpe.encode(docs, path, decoded_col="decoded").drop("text")
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256_of_list("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of every document to an ordered ORC table and read it back: each
    document's place in the sequence of all ids, its length and a checksum."""
    docs, path = read_table(spark, base_dir, "documents"), new_work_path(spark, "token-ids")
    token_store.write_tokens(docs, path, bpe.vocabulary_path(STORED_VOCABULARY))
    stored = token_store.read_tokens(spark, path).withColumnRenamed("id", "doc_id")
    return stored.select("doc_id", "start", "n_tokens", token_store.ids_crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document.  A third of the documents, by checksum of the id,
    is held out from learning."""
    docs = read_table(spark, base_dir, "documents")
    docs = docs.select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"))
    model = language.fit(docs.where(~F.col("held_out")))
    judged = language.predict(docs.drop("lang"), model)
    return judged.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept for training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang", "source")
    stats = quality.with_statistics(docs).drop("text").checkpoint()
    judged = quality.judge(stats, quality.fit(stats))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance",
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return html_text.extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near-duplicate texts that each document belongs to, and its number of links."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return jaccard_join.similar_classes(docs).withColumnRenamed("id", "doc_id")


def repeated_text_cuts(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that occur more than once."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    cut = repeated_text.remove_repeats(docs)
    return cut.select(
        "doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256")
    )
