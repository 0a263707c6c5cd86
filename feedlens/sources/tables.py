"""Readers for the post tables and the fixed word lists."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# A word list is configuration, not data: refuse anything implausibly large before
# bringing it to the driver.
MAX_TERMS = 10_000


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed posts table ``social_posts``."""
    return spark.read.parquet(table_path(base_dir, "social_posts"))


def read_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw topic records ``post_messages``."""
    return spark.read.parquet(table_path(base_dir, "post_messages"))


def read_follower_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audience readings ``follower_counts``."""
    return spark.read.parquet(table_path(base_dir, "follower_counts"))


@dataclass(frozen=True)
class TermLists:
    """Sentiment lexicons and the tracked tags, each in list order."""

    positive_basic: list[str] = field(default_factory=list)
    negative_basic: list[str] = field(default_factory=list)
    positive_extra: list[str] = field(default_factory=list)
    negative_extra: list[str] = field(default_factory=list)
    flag_tags: list[str] = field(default_factory=list)

    @property
    def positive(self) -> list[str]:
        """The long positive lexicon: basic then extra terms."""
        return self.positive_basic + self.positive_extra

    @property
    def negative(self) -> list[str]:
        return self.negative_basic + self.negative_extra


def term_lists_from_frame(df: DataFrame) -> TermLists:
    """Collect the (list_name, position, term) table into :class:`TermLists`.

    The table is a fixed configuration table; its size is checked before it is brought to
    the driver so a wrong input cannot flood it.
    """
    rows = (
        df.select("list_name", "position", "term")
        .dropDuplicates(["list_name", "position"])
        .limit(MAX_TERMS + 1)
        .collect()
    )
    if len(rows) > MAX_TERMS:
        raise ValueError(f"term list table holds more than {MAX_TERMS} rows")
    lists: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        lists.setdefault(r["list_name"], []).append((r["position"], r["term"]))
    ordered = {name: [t for _, t in sorted(items)] for name, items in lists.items()}
    return TermLists(
        positive_basic=ordered.get("positive_basic", []),
        negative_basic=ordered.get("negative_basic", []),
        positive_extra=ordered.get("positive_extra", []),
        negative_extra=ordered.get("negative_extra", []),
        flag_tags=ordered.get("flag_tags", []),
    )


def read_term_lists(spark: SparkSession, base_dir: str) -> TermLists:
    return term_lists_from_frame(spark.read.parquet(table_path(base_dir, "term_lists")))
