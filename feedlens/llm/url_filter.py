"""URL filter: pattern rules indexed by their rarest literal token.

A rule is a regular expression over ``host + path`` together with the literal tokens that any
matching URL must contain.  The rule is filed under the one of its tokens that is rarest in the
URLs at hand; each URL looks up its own tokens, and only the rules found there run their
regular expression.  Everything is DataFrame joins and expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE_SCHEMA = "rule string, verdict string, weight int, pattern string, tokens array<string>"

# Blocked topics: a host label that contains one of these word pairs or words is blocked
# unless a listed domain rule says otherwise.
TOPIC_WORDS = (
    "adult", "ads", "bets", "casino", "gambling", "malware", "pills", "phishing", "poker", "porn",
    "spam", "track", "viagra", "warez", "xxx",
)


def domain_rule(verdict: str, host: str, path: str = "/") -> tuple:
    """Rule for a host with all its subdomains and the paths that start with ``path``."""
    pattern = rf"^([^/?#]*\.)?{re.escape(host)}{re.escape(path)}"
    # A path's last token may go on in the URL, so only complete tokens can index the rule.
    complete = path[: len(path) - len(re.split(r"[^A-Za-z0-9]", path)[-1])]
    return (host + path, verdict, len(host + path), pattern, _tokens(host) + _tokens(complete))


def word_rule(verdict: str, word: str) -> tuple:
    """Rule for hosts with ``word`` as a label or as a hyphenated part of one."""
    return (None, verdict, 0, rf"^([^/]*[.-])?{re.escape(word)}([.-][^/]*)?(/|$)", [word])


def _tokens(text: str) -> list[str]:
    return [t for t in re.split(r"[^a-z0-9]+", text.lower()) if t]


def rules_frame(spark: SparkSession, rules: list[tuple]) -> DataFrame:
    """Rules as a table: ``rule`` (its name, or NULL), ``verdict``, ``weight``, ``pattern``,
    ``tokens`` (at least one)."""
    return spark.createDataFrame(rules, RULE_SCHEMA)


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty without ``://`` or for NULL.
    Existing columns of these names are replaced."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return pages.withColumns(
        {
            "host": F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER),
            "path": F.regexp_extract(url, parts, 2),
        }
    )


def _url_tokens() -> Column:
    words = F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+")
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The matching rule of the greatest ``weight`` decides (ties: 'allow' first, then the
    smaller name); without any, the verdict is 'allow' and ``rule`` is NULL.  Every input row
    comes back once, repeated rows included; existing columns of these names are replaced.
    """
    pages = with_host_and_path(pages, url_col).drop("rule", "verdict")
    addresses = pages.select("host", "path").distinct().withColumn("token", F.explode(_url_tokens()))
    # How common each rule token is among the URLs decides where the rule is filed.
    used = rules.select(F.explode("tokens").alias("token")).distinct()
    common = addresses.join(used, "token").groupBy("token").count()
    index = (
        rules.withColumn("token", F.explode(F.array_distinct("tokens")))
        .join(common, "token", "left")
        .groupBy("rule", "verdict", "weight", "pattern")
        .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), F.col("token"))).alias("token"))
    )
    better = F.struct("weight", (F.col("verdict") == "allow").alias("allow"), F.col("rule"))
    hits = (
        addresses.join(index, "token")
        .where(F.regexp_like(F.concat("host", "path"), F.col("pattern")))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), better).alias("hit"))
    )
    return (
        pages.join(hits, ["host", "path"], "left")
        .withColumns({"rule": F.col("hit.rule"), "verdict": F.coalesce("hit.verdict", F.lit("allow"))})
        .drop("hit")
    )
