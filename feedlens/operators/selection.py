"""Exact order statistics without sorting: values are counted in ranges until few are left."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ranges counted in one pass, and rows that are few enough to be sorted by one task.
RANGES = 4096
FEW = 10_000


def nth_value(df: DataFrame, column: str, n: int) -> int:
    """The ``n``-th smallest (from 1) of the integers in ``column``, NULL left out.

    Each pass counts the values in :data:`RANGES` equal ranges and goes on with the range that
    holds the ``n``-th, so no task ever sees more than its share of the rows."""
    values = df.select(F.col(column).cast("decimal(20,0)").alias("v")).where("v is not null")
    low, high, rows = values.agg(F.min("v"), F.max("v"), F.count("*")).first()
    if not 1 <= n <= rows:
        raise ValueError(f"there is no value {n} among {rows}")
    low, high = int(low), int(high)
    while low < high:
        within = values.where((F.col("v") >= low) & (F.col("v") <= high))
        if rows <= FEW:
            return int(within.orderBy("v").offset(n - 1).first()[0])
        width = -(-(high - low + 1) // RANGES)
        place = F.floor((F.col("v") - F.lit(low).cast("decimal(20,0)")) / F.lit(width).cast("decimal(20,0)"))
        counts = {int(r["place"]): r["count"] for r in within.groupBy(place.alias("place")).count().collect()}
        for place in sorted(counts):
            if n <= counts[place]:
                low, high, rows = low + place * width, min(high, low + (place + 1) * width - 1), counts[place]
                break
            n -= counts[place]
    return low


def quantile(df: DataFrame, column: str, q: float) -> float | None:
    """The exact ``q`` quantile of integers, interpolated between neighbours; None without values."""
    rows = df.where(F.col(column).isNotNull()).count()
    if not rows:
        return None
    place = q * (rows - 1)
    below = nth_value(df, column, math.floor(place) + 1)
    above = nth_value(df, column, math.ceil(place) + 1) if place % 1 else below
    return below + (above - below) * (place % 1)
