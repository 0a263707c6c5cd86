"""File sinks and sources: the landing Parquet table, daily CSV folders and the JSON report.

Each writer appends or overwrites through Spark's own committers; each reader takes an
explicit schema so nothing is inferred from the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from feedlens.functions.time import parse_event_time, utc_wall_clock
from feedlens.schema import FLAT_SCHEMA, POST_SCHEMA, REPORT_SCHEMA

# CSV settings that keep captions intact both ways: quotes doubled, no whitespace
# trimming, multi-line records.  NULL is written as an unquoted empty field and an empty
# string as "".  On reading, the NULL marker is a NUL character, which the parser puts in
# place of unquoted empty fields only, so a quoted "" stays an empty string.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "quoteAll": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "\u0000",
    "mode": "FAILFAST",
}
# JSON timestamps with all six fraction digits.
JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

LANDED_SCHEMA = T.StructType(POST_SCHEMA.fields + [T.StructField("event_date", T.DateType())])
DAILY_SCHEMA = T.StructType(FLAT_SCHEMA.fields + [T.StructField("batch_date", T.DateType())])


def _missing(err: Exception) -> bool:
    return isinstance(err, AnalysisException) and "PATH_NOT_FOUND" in str(err)


def write_posts_parquet(df: DataFrame, path: str) -> None:
    """Append posts to a Parquet folder partitioned by the date of their event time;
    unparsable times land in the NULL-date partition."""
    dated = df.withColumn("event_date", F.to_date(parse_event_time("timestamp")))
    # One task per date and bounded size writes it, instead of every task writing every date.
    dated.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(path)


def read_posts_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Every file of a landed-posts folder; a missing folder is an error."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def batch_date(as_of: dt.datetime | Column | None) -> Column:
    if as_of is None:
        stamp = F.current_timestamp()
    elif isinstance(as_of, Column):
        stamp = as_of
    else:
        stamp = F.lit(as_of).cast("timestamp")
    return F.to_date(utc_wall_clock(stamp))


def write_daily_csv(flat: DataFrame, path: str, as_of: dt.datetime | Column | None = None) -> None:
    """Append flat features as headed CSV under ``batch_date=<UTC date of as_of>``."""
    dated = flat.withColumn("batch_date", batch_date(as_of))
    # One task per date and bounded size writes it, instead of every task writing every date.
    dated.hint("rebalance", "batch_date").write.mode("append").partitionBy("batch_date").options(**CSV_WRITE_OPTIONS).csv(path)


def read_features_csv(spark: SparkSession, path: str | list[str], **options: str) -> DataFrame:
    """All daily CSV folders below one or several paths: the 23 flat columns with their explicit schema plus
    ``batch_date`` from the folder names; a folder with no files is an empty table.

    The data schema leaves ``batch_date`` out so that Spark adds it as the partition column,
    both for plain folders and for folders a streaming sink commits through its log."""
    try:
        df = spark.read.schema(FLAT_SCHEMA).options(**CSV_READ_OPTIONS, **options).csv(path)
    except AnalysisException as err:
        if _missing(err):
            return spark.createDataFrame([], DAILY_SCHEMA)
        raise
    if "batch_date" not in df.columns:
        return df.withColumn("batch_date", F.lit(None).cast("date"))
    return df.withColumn("batch_date", F.col("batch_date").cast("date"))


def empty_report(spark: SparkSession) -> DataFrame:
    """The report of no data: zero counts, empty lists, NULL times and hour."""
    row = {
        "analysis_timestamp": None,
        "period_start": None,
        "period_end": None,
        "total_posts": 0,
        "hashtag_trends": [],
        "hourly": [],
        "peak_hours": [],
        "viral_posts": 0,
        "content_trends": [],
        "top_hashtags": [],
        "trending_themes": 0,
        "peak_engagement_hour": None,
    }
    return spark.createDataFrame([tuple(row[f] for f in REPORT_SCHEMA.fieldNames())], REPORT_SCHEMA)


def write_report(report: DataFrame, path: str) -> None:
    """Replace the saved report with this one-row report."""
    report.coalesce(1).write.mode("overwrite").options(**JSON_TIME_OPTIONS).json(path)


def report_exists(spark: SparkSession, path: str) -> bool:
    try:
        return not spark.read.schema(REPORT_SCHEMA).options(**JSON_TIME_OPTIONS).json(path).isEmpty()
    except AnalysisException as err:
        if _missing(err):
            return False
        raise


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The saved report, or :func:`empty_report` when none is saved at ``path``."""
    if not report_exists(spark, path):
        return empty_report(spark)
    return spark.read.schema(REPORT_SCHEMA).options(**JSON_TIME_OPTIONS).json(path)
