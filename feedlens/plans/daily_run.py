"""The daily job over the topic backlog: land new posts, train, report, check and summarise.

Everything lies below one folder.  Each run lands its records as a batch with folders of its own; a
published list names the batches and how far each topic partition has been read.  A batch counts
only once the list names it, so a run that crashed and is repeated lands no record twice.  One run
at a time may work on a folder.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.features import flat_post_features
from feedlens.operators.messages import decoded_fields, processing_time, with_record
from feedlens.plans.report import trend_report
from feedlens.plans.sentiment import train_and_save
from feedlens.schema import POST_COLUMNS, POST_SCHEMA
from feedlens.session import checkpoint_root
from feedlens.sources import files, versions
from feedlens.sources.tables import TermLists

BATCHES_DDL = "batch string, partition int, last_offset bigint"
SUMMARY_DDL = "task string, count bigint, status string"
SEVERITY = ["ok", "warning", "critical"]

log = logging.getLogger(__name__)


def landed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and topic partition, the last offset read."""
    path = versions.current(spark, f"{root}/batches")
    return spark.read.schema(BATCHES_DDL).parquet(path) if path else spark.createDataFrame([], BATCHES_DDL)


def _batch_folders(spark: SparkSession, root: str, table: str) -> list[str]:
    batches = landed_batches(spark, root).select("batch").distinct().collect()
    return [f"{root}/{table}/batch={row['batch']}" for row in batches]


def _records(spark: SparkSession, root: str, state: str) -> DataFrame | None:
    """Records of all batches in ``state``; each batch has the two states as folders."""
    folders = _batch_folders(spark, root, "records")
    if not folders:
        return None
    return spark.read.option("basePath", f"{root}/records").parquet(*folders).where(F.col("state") == state)


def landed_posts(spark: SparkSession, root: str) -> DataFrame:
    """All posts landed so far, retries included."""
    records = _records(spark, root, "landed")
    return spark.createDataFrame([], POST_SCHEMA) if records is None else records.select(*POST_COLUMNS)


def quarantined_records(spark: SparkSession, root: str) -> DataFrame:
    """All records set aside so far because their value is not one JSON object."""
    records = _records(spark, root, "quarantined")
    if records is None:
        return spark.createDataFrame([], "partition int, offset bigint, key string, value string")
    return records.select("partition", "offset", "key", "value")


def dashboard_features(spark: SparkSession, root: str) -> DataFrame:
    """The flat features of all landed posts, from the daily CSV files."""
    folders = _batch_folders(spark, root, "features")
    return files.read_features_csv(spark, folders, basePath=f"{root}/features").drop("batch")


def land_new_records(messages: DataFrame, terms: TermLists, root: str, as_of: dt.datetime | None = None) -> None:
    """Land the records that came since the last run, with their flat features as CSV."""
    spark = messages.sparkSession
    batches = landed_batches(spark, root)
    # One row per topic partition.
    read = batches.groupBy("partition").agg(F.max("last_offset").alias("_read"))
    new = messages.join(F.broadcast(read), "partition", "left").where("_read is null or offset > _read").drop("_read")
    ends = [(row["partition"], row["end"]) for row in new.groupBy("partition").agg(F.max("offset").alias("end")).collect()]
    if not ends:
        return
    # Records that arrive while this run works are left for the next one.
    until = spark.createDataFrame(ends, "partition int, _end bigint")
    present = new.join(F.broadcast(until), "partition").where("offset <= _end").drop("_end")

    batch = uuid.uuid4().hex
    landing = f"{root}/records/batch={batch}"
    is_object = F.col("_record").isNotNull()
    with_record(present).select(
        "partition", "offset", "key",
        F.when(~is_object, F.col("value")).alias("value"),
        *decoded_fields(),
        processing_time(as_of).alias("processed_timestamp"),
        F.when(is_object, "landed").otherwise("quarantined").alias("state"),
    ).write.partitionBy("state").parquet(landing)
    posts = spark.read.parquet(landing).where("state = 'landed'").select(*POST_COLUMNS)
    files.write_daily_csv(flat_post_features(posts, terms), f"{root}/features/batch={batch}", as_of)

    added = spark.createDataFrame([(batch, partition, end) for partition, end in ends], BATCHES_DDL)
    versions.publish(spark, f"{root}/batches", batches.unionByName(added).coalesce(1).write.parquet)


def _train(posts: DataFrame, root: str) -> int:
    """Train and publish the sentiment model; the number of test rows."""
    tested = []
    versions.publish(posts.sparkSession, f"{root}/sentiment_model", lambda path: tested.append(train_and_save(posts, path)))
    return tested[0].split.where("part = 'test'").count()


def _report(posts: DataFrame, root: str, as_of: dt.datetime | None) -> int:
    """Publish the trend report as JSON; the number of its hashtag trends."""
    spark = posts.sparkSession
    path = versions.publish(spark, f"{root}/trend_report", lambda path: files.write_report(trend_report(posts, as_of), path))
    return files.read_report(spark, path).select(F.size("hashtag_trends")).first()[0]


def _attempt(task: str, work: Callable[[], int], empty: str) -> tuple[str, int, str]:
    """Run one task and describe it; a failure is logged and reported, and the run goes on."""
    try:
        count = work()
    except Exception:
        log.exception("daily run: %s failed", task)
        return task, 0, "critical"
    return task, count, "ok" if count else empty


def daily_run(messages: DataFrame, terms: TermLists, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Run all tasks over the records present and return the summary, which is saved below ``root``.

    One row per task: ``processing`` counts all landed posts, ``sentiment_training`` the model's test
    rows, ``trend_analysis`` the hashtags of the trend report and ``validation`` the tasks that are
    not ``ok``.  A task without posts or hashtags gives a ``warning``; one that failed, or saved no
    model or report, is ``critical`` with count 0.  ``validation`` has the worst status of the others."""
    spark = messages.sparkSession
    checkpoint_root(spark)

    def process() -> int:
        land_new_records(messages, terms, root, as_of)
        return landed_posts(spark, root).count()

    rows = [
        _attempt("processing", process, "warning"),
        _attempt("sentiment_training", lambda: _train(landed_posts(spark, root), root), "ok"),
        _attempt("trend_analysis", lambda: _report(landed_posts(spark, root), root, as_of), "warning"),
    ]
    states = [status for _, _, status in rows]
    rows.append(("validation", sum(s != "ok" for s in states), max(states, key=SEVERITY.index)))
    summary = spark.createDataFrame(rows, SUMMARY_DDL).coalesce(1)
    return spark.read.schema(SUMMARY_DDL).json(versions.publish(spark, f"{root}/summary", summary.write.json))
