"""Hashtag and mention array functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_count(col: Column | str) -> Column:
    """Number of elements, repeats included; a NULL array counts 0."""
    arr = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.array_size(arr), F.lit(0))


def hashtag_text(col: Column | str = "hashtags") -> Column:
    """Tags joined by one space in array order; a NULL array gives ``""``."""
    arr = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.concat_ws(" ", arr), F.lit(""))


def tag_flag(tag: str, col: Column | str = "hashtags") -> Column:
    """1 when the array holds exactly ``#<tag>`` (case-sensitive), else 0."""
    arr = F.col(col) if isinstance(col, str) else col
    return F.when(F.array_contains(arr, "#" + tag), 1).otherwise(0)


def flag_column_name(tag: str) -> str:
    return f"has_{tag}"
