"""Session settings and the shared working folder.

Jobs that write tables (landing, daily files, reports, models, stream sinks) put them under
the folder the cluster names in ``spark.checkpoint.dir``, which on a cluster is shared
storage.  Only when that setting is missing, as in a local test, does :func:`work_root`
pick a temporary folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job over large post tables wants: adaptive execution with skew splitting,
# UTC as the session clock, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "feedlens", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.  Unset, it becomes a temporary folder in local mode; on a
    cluster that is an error, as its machines do not share such a folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        current = tempfile.mkdtemp(prefix="feedlens-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder under the checkpoint folder that holds the tables jobs write."""
    return f"{checkpoint_root(spark)}/feedlens"


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path for one run's output ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
