"""Result tables that a stream keeps current by key.

A micro-batch writes only the rows that it changed, into a folder named by its number.  A repeated
micro-batch replaces its own folder, so nothing is written twice.  Readers take the newest row of
each key; the counters in it are complete, as they come from the stream's state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def start_table(rows: DataFrame, path: str) -> None:
    """Lay down an empty table of the rows' columns, unless there is one, so that it can be read
    before anything has arrived."""
    empty = rows.sparkSession.createDataFrame([], rows.schema)
    empty.write.mode("ignore").parquet(f"{path}/{BATCH}=-1")


def write_changes(path: str) -> Callable[[DataFrame, int], None]:
    """Function for ``foreachBatch`` that stores the changed rows below ``path``."""

    def store(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return store


def read_current(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The table as of its last micro-batch: the newest row of each key."""
    rows = spark.read.option("basePath", path).parquet(path)
    values = [c for c in rows.columns if c not in [*keys, BATCH]]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH).cast("bigint")).alias("newest"))
    return newest.select(*keys, "newest.*")
