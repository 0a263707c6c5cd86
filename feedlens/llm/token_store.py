"""Token ids on disk: an ordered ORC table that training jobs read in parallel.

Documents are encoded with a byte-level BPE vocabulary and written in ascending order of their id,
an end id after each.  ORC packs the ids with its integer run-length encoding.  Every stripe holds
the least and greatest document id and every row group a Bloom filter on them, so a reader that
looks for some documents skips what cannot hold them, and tasks read whole stripes side by side.

A small table beside the ids lists the written shards with the number of ids before each, which
gives every document its place in the sequence of all ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.bpe import id_lists, load_bpe

STRIPE_BYTES = 16 << 20
ROWS_PER_INDEX = 1000


def write_tokens(
    docs: DataFrame, path: str, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0
) -> None:
    """Encode whole texts and write them below ``path``, which must not exist yet.

    NULL and empty texts consist of the end id alone.  Rows with a NULL id come first; rows that
    share an id follow each other, ordered by a hash of their texts.  Other columns are left out."""
    spark = docs.sparkSession
    order = ["id", F.xxhash64("text")]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.repartitionByRange(*order).sortWithinPartitions(*order)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, shard, at = load_bpe(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, sizes = bpe.encode_all([text or "" for text in batch.column("text").to_pylist()])
            ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
            before = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            columns = [batch.column("id"), pa.array([shard] * len(sizes), pa.int32()), before, sizes, id_lists(ids, sizes)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["id", "shard", "place", "n_tokens", "ids"])

    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.mapInArrow(coded, f"id {kind}, shard int, place bigint, n_tokens bigint, ids array<int>")
    options = {
        "orc.stripe.size": STRIPE_BYTES, "orc.row.index.stride": ROWS_PER_INDEX, "orc.create.index": "true",
        "orc.bloom.filter.columns": "id", "orc.bloom.filter.fpp": 0.01,
    }
    rows.write.options(**options).orc(f"{path}/ids")
    shards = spark.read.orc(f"{path}/ids").groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens")).collect()
    start, table = 0, []
    for row in sorted(shards):  # one row per written shard
        table.append((row["shard"], start))
        start += row["n_tokens"]
    spark.createDataFrame(table, "shard int, start bigint").coalesce(1).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids``, the end id included.  A filter on ``id`` skips files, stripes and row groups."""
    shards = F.broadcast(spark.read.parquet(f"{path}/shards"))
    rows = spark.read.orc(f"{path}/ids").join(shards, "shard")
    return rows.select("id", (F.col("start") + F.col("place")).alias("start"), "n_tokens", "ids")


def ids_crc32(ids: str) -> Column:
    """Unsigned CRC-32 of an id list as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def run(rows: pa.Array) -> pa.Array:
        data = [row.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes() if row.is_valid else b"" for row in rows]
        return pa.array([zlib.crc32(d) for d in data], pa.int64())

    return run(F.col(ids))
