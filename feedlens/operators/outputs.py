"""Audit of the job outputs a daily run leaves behind: processed features, the trend
report and the saved sentiment model.

Each check is one row (``check``, ``status``, ``detail``); a failed check is reported, never
raised.  Table checks are counts computed by Spark and combined with ``unionByName``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AUDIT_DDL = "check string, status string, detail string"


def _row(spark: SparkSession, check: str, status: str, detail: str) -> DataFrame:
    return spark.createDataFrame([(check, status, detail)], AUDIT_DDL)


def _count_check(frame: DataFrame | None, check: str, spark: SparkSession, empty_status: str) -> DataFrame:
    if frame is None:
        return _row(spark, check, empty_status, "no table")
    counted = frame.agg(F.count(F.lit(1)).alias("n"))
    return counted.select(
        F.lit(check).alias("check"),
        F.when(F.col("n") > 0, "ok").otherwise(empty_status).alias("status"),
        F.concat(F.col("n").cast("string"), F.lit(" rows")).alias("detail"),
    )


def audit_outputs(
    spark: SparkSession, features: DataFrame | None, report: DataFrame | None, model_path: str | None
) -> DataFrame:
    """One row per check: processed rows (warning when none), the trend report (critical
    when missing), its hashtag trends (warning when empty) and the sentiment model
    (critical when it cannot be loaded)."""
    checks = [_count_check(features, "processed_data", spark, "warning")]
    if report is None:
        checks.append(_row(spark, "trend_report", "critical", "no saved report"))
        checks.append(_row(spark, "hashtag_trends", "warning", "no saved report"))
    else:
        checks.append(_count_check(report, "trend_report", spark, "critical"))
        trends = report.select(F.explode("hashtag_trends").alias("t"))
        checks.append(_count_check(trends, "hashtag_trends", spark, "warning"))
    checks.append(_model_check(spark, model_path))
    audit = checks[0]
    for c in checks[1:]:
        audit = audit.unionByName(c)
    return audit


def _model_check(spark: SparkSession, model_path: str | None) -> DataFrame:
    from pyspark.ml import PipelineModel

    if not model_path:
        return _row(spark, "sentiment_model", "critical", "no saved model")
    try:
        stages = len(PipelineModel.load(model_path).stages)
    except Exception as err:  # an unreadable model is a failed check, reported as such
        return _row(spark, "sentiment_model", "critical", f"cannot load: {type(err).__name__}")
    return _row(spark, "sentiment_model", "ok", f"{stages} stages")
