"""Names for working columns that do not clash with a table's own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spare_name(table: DataFrame, name: str) -> str:
    """``name``, or the first of ``name_``, ``name__``, ... that the table has no column of."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def packed(table: DataFrame, without: tuple[str, ...] = (), **working: Column | str) -> DataFrame:
    """The table's own columns as one struct ``row``, ``without`` some, beside working columns."""
    own = F.struct(*[F.col(c) for c in table.columns if c not in without]).alias("row")
    return table.select(own, *[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in working.items()])


def unpacked(table: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns back out of ``row``, some of them with new values."""
    return table.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in columns])
