"""Stream jobs equal their batch counterparts, micro-batch by micro-batch and across restarts."""

import os
import tempfile

import pytest
from feedlens.functions.time import parse_event_time
from feedlens.operators.features import enrich_posts_strict, flat_post_features
from feedlens.sources import files
from feedlens.sources.tables import read_messages

LANDED_DEPENDENT = {"processed_timestamp", "hour_of_day", "day_of_week"}


@pytest.fixture()
def topic_dir(spark, small_dir):
    """The sample topic split into four files, so that one file is one micro-batch."""
    root = tempfile.mkdtemp(prefix="feedlens-topic-")
    src = read_messages(spark, small_dir)
    parts = src.randomSplit([1.0, 1.0, 1.0, 1.0], seed=3)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(root, "in", f"batch={i}"))
    return root


def _link_batches(root, upto):
    """Expose the first ``upto`` batch files in a flat folder the stream watches."""
    watched = os.path.join(root, "watched")
    os.makedirs(watched, exist_ok=True)
    for i in range(upto):
        src = os.path.join(root, "in", f"batch={i}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                dst = os.path.join(watched, f"b{i}-{name}")
                if not os.path.exists(dst):
                    os.symlink(os.path.join(src, name), dst)
    return watched


def _without(df, cols):
    return df.select(*[c for c in df.columns if c not in cols])


def test_stream_reads_a_topic_table_of_several_files(spark, small_dir, tmp_path):
    from feedlens import jobs
    from feedlens.sources.tables import read_messages

    records = read_messages(spark, small_dir)
    records.repartition(3).write.parquet(str(tmp_path / "post_messages.parquet"))
    records.limit(1).write.parquet(str(tmp_path / "post_messages.parquet_old"))
    for folder in (small_dir, str(tmp_path)):
        query = jobs._message_stream(spark, folder).writeStream.format("memory").queryName("seen").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table("seen").count() == records.count()
