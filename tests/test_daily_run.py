"""The daily run: what it lands after crashes and with new records, and how it reports failed tasks."""

import pytest

from feedlens.plans import daily_run as D
from tests.rows import TERMS
from tests.test_messages import records, wire


def test_failed_tasks_are_reported(spark, tmp_path):
    summary = D.daily_run(records(spark, [("k", wire())]).limit(0), TERMS, str(tmp_path))
    assert {r["task"]: (r["count"], r["status"]) for r in summary.collect()} == {
        "processing": (0, "warning"), "sentiment_training": (0, "critical"), "trend_analysis": (0, "warning"),
        "validation": (3, "critical"),
    }
