"""Set-similarity self-join of texts on word 5-grams, by chosen paths.

Texts are sets of word 5-grams; two texts are linked when their sets have a Jaccard similarity
of 0.8 or more.  Texts with equal sets are one class and take part once.

The search repeats :data:`RUNS` times.  Each run samples tokens of a set with a shared hash, so
that similar sets tend to choose the same token, and sets with a common choice meet in a
bucket.  Buckets that are too large are split again by sampling a further shared token.  Small
buckets compare all their members by sketches; what looks alike forms candidate groups.  Inside
a candidate group the similarities are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.components import connected_components
from feedlens.llm.hashing import ODD, mix, run_hashes, word_hashes

WORDS = 5
SIMILARITY = 0.8
# At similarity 0.8 one run brings a pair together with a chance of about a half, so all runs
# together miss fewer than one such pair in two thousand; more similar pairs are safer still.
RUNS = 12
CHOICES = 1.5
LEVELS = 3
BUCKET = 400
# Sketch: one byte for each of 128 ranges of the hash values.
BINS = 128
# Sketches are off by a few hundredths, so candidates may fall short of the target by this much.
SLACK = 0.12
# Estimated similarity from which a member of a large bucket stands for another.
TIED = 0.9
# Large buckets whose representatives are broadcast (150 bytes each); beyond it Spark picks the join.
BROADCAST_BUCKETS = 50_000
# Members of a candidate group that are compared in one task.
GROUP = 1000

SET = (
    "struct<key: binary, sketch: binary, level1: array<bigint>,"
    " level2: array<struct<up: bigint, path: bigint>>, level3: array<struct<up: bigint, path: bigint>>>"
)
_STARTS = np.arange(BINS, dtype=np.uint64) << np.uint64(57)
_SEEDS = mix(np.arange(1, RUNS + 1, dtype=np.uint64) * ODD)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's word 5-grams; a shorter text is one n-gram."""
    return np.unique(run_hashes(word_hashes(text), WORDS))


def sketch(values: np.ndarray) -> np.ndarray:
    """The next eight bits of the smallest value in each range, 0 where a range is empty."""
    at = np.searchsorted(values, _STARTS)
    found = values[np.minimum(at, len(values) - 1)]
    held = (at < len(values)) & ((found >> np.uint64(57)) == (_STARTS >> np.uint64(57)))
    return np.where(held, ((found >> np.uint64(49)) & np.uint64(0xFF)) % np.uint64(255) + np.uint64(1), 0).astype(np.uint8)


def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of sketches, row by row."""
    return ((a == b) & (a != 0)).sum(axis=-1) / np.maximum(1, ((a | b) != 0).sum(axis=-1))


def _choose(values: np.ndarray, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Extend each path by the tokens it samples: (index of the path, extended path)."""
    limit = np.uint64(min(1.0, CHOICES / len(values)) * (2**64 - 2**12))
    ups, found = [], []
    step = max(1, (1 << 20) // len(values))  # bounds the table of paths by tokens
    for start in range(0, len(paths), step):
        drawn = mix(values[None, :] ^ paths[start : start + step, None])
        up, token = np.nonzero(drawn <= limit)
        ups.append(up + start)
        found.append(mix(drawn[up, token] + paths[start + up] * ODD))
    return np.concatenate(ups or [np.zeros(0, int)]), np.concatenate(found or [np.zeros(0, np.uint64)])


def _digest(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()


def with_sets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``set``: the class key (digest of the set), its sketch and its sampled paths.
    Texts without words have a NULL set."""

    @F.pandas_udf(SET)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                values = shingles(text)
                if not len(values):
                    rows.append((None, None, None, None, None))
                    continue
                _, one = _choose(values, _SEEDS)
                up2, two = _choose(values, one)
                up3, three = _choose(values, two)
                links = [
                    [{"up": a, "path": b} for a, b in zip(up.view(np.int64).tolist(), path.view(np.int64).tolist())]
                    for up, path in ((one[up2], two), (two[up3], three))
                ]
                rows.append((_digest(values), sketch(values).tobytes(), one.view(np.int64).tolist(), *links))
            yield pd.DataFrame(rows, columns=["key", "sketch", "level1", "level2", "level3"])

    return docs.withColumn("set", run(F.col(text_col)))


def _buckets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``path, key, sketch``: members of the buckets with two or more sets, after splitting; and
    ``a, b``: members tied to another one on the way.

    A large group of near copies shares nearly all tokens, so no token splits it.  In each bucket
    that is too large, one member stands for all that closely resemble it: they are tied to it, and
    it goes on alone.  Large buckets of the last level that share this member hold nearly the same
    sets, as one group lands in many of them, so they become one bucket."""
    sketches = sets.select("key", "sketch")
    rows = sets.select("key", F.explode("level1").alias("path"))
    found, tied, crowded = [], [], []
    for level in range(1, LEVELS + 1):
        sizes = rows.groupBy("path").agg(F.count("*").alias("members")).where("members > 1")
        rows = rows.join(sizes, "path").select("path", "key", "members").checkpoint()
        found.append(rows.where(F.col("members") <= BUCKET).select("path", "key"))
        large = rows.where(F.col("members") > BUCKET)
        pivots = large.groupBy("path").agg(F.min("key").alias("pivot"))
        renamed = sketches.select(F.col("key").alias("pivot"), F.col("sketch").alias("pivot_sketch"))
        pivots = pivots.join(renamed, "pivot").checkpoint()
        buckets = pivots.count()
        if not buckets:
            break
        pivots = F.broadcast(pivots) if buckets <= BROADCAST_BUCKETS else pivots
        close = F.pandas_udf(_alike, "double")("sketch", "pivot_sketch") >= TIED
        large = large.join(sketches, "key").join(pivots, "path")
        large = large.select("path", "key", "sketch", "pivot", close.alias("close")).checkpoint()
        tied.append(large.where("close and key <> pivot").select(F.col("key").alias("a"), F.col("pivot").alias("b")))
        rest = large.where("not close or key = pivot")
        if level == LEVELS:
            shared = rest.select(F.col("pivot").alias("path"), "key", "sketch").dropDuplicates(["path", "key"])
            crowded.append(_meet_by_parts(shared))
            break
        deeper = rest.select("key", F.col("path").alias("up")).join(sets.select("key", f"level{level + 1}"), "key")
        following = F.filter(f"level{level + 1}", lambda x: x["up"] == F.col("up"))
        rows = deeper.select("key", F.explode(F.transform(following, lambda x: x["path"])).alias("path"))
    none = sets.sparkSession.createDataFrame([], "a binary, b binary")
    met = reduce(DataFrame.unionByName, found).join(sketches, "key")
    return reduce(DataFrame.unionByName, crowded, met), reduce(DataFrame.unionByName, tied, none).distinct()


def _meet_by_parts(rows: DataFrame) -> DataFrame:
    """Buckets that no token splits further, as smaller ones in which all their members still meet:
    a bucket is dealt into parts, and every two parts make a bucket."""
    size = F.count("*")
    parts = F.when(size <= BUCKET, 1).otherwise(F.ceil(2 * size / BUCKET)).cast("int")
    dealt = rows.join(rows.groupBy("path").agg(parts.alias("parts")), "path")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.where("parts = 1 or part <> other")
    path = F.xxhash64("path", F.least("part", "other"), F.greatest("part", "other"))
    return dealt.select(path.alias("path"), "key", "sketch")


def _alike(a: pd.Series, b: pd.Series) -> pd.Series:
    first, second = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), BINS) for x in (a, b))
    return pd.Series(alike(first, second))


def _link_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links each bucket member to the smallest key among those it resembles, directly or
    through others; rows come sorted by bucket and key."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = rows["path"].iloc[-1]
        rest = rows[rows["path"] == last]  # the bucket may go on in the next batch
        yield _links(rows[rows["path"] != last])
    if rest is not None:
        yield _links(rest)


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    path, keys = rows["path"].to_numpy(), rows["key"].to_numpy()
    if len(rows) < 2:
        return pd.DataFrame({"a": [], "b": []})
    marks = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), BINS)
    root, pairs = np.arange(len(rows)), []
    at, back = np.arange(len(rows)), 0
    while True:  # compare every member with the one ``back`` places before it
        back += 1
        at = at[at >= back]
        at = at[path[at] == path[at - back]]
        if not len(at):
            break
        for part in np.array_split(at, -(-len(at) // 50_000)):
            close = part[alike(marks[part], marks[part - back]) >= SIMILARITY - SLACK]
            close = close[root[close] != root[close - back]]  # not yet known to be connected
            if len(close):
                pairs.append(np.stack([close, close - back]))
                root = _smallest_linked(root, pairs[-1:])
    root = _smallest_linked(root, pairs)
    linked = np.flatnonzero(root != np.arange(len(rows)))
    return pd.DataFrame({"a": keys[linked], "b": keys[root[linked]]})


def _smallest_linked(root: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
    """Lower each place's root to the smallest that the pairs connect it to."""
    if not pairs:
        return root
    a, b = np.concatenate(pairs, axis=1)
    while True:
        low = np.minimum(root[a], root[b])
        best = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(best, side, low)
        best = best[best]
        if (best == root).all():
            return root
        root = best


def exact_links(sets: list[np.ndarray]) -> np.ndarray:
    """Which of the sets are linked to which, as a square boolean table."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, token, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[token] > 1  # others cannot be in two sets
    rank = np.cumsum(seen > 1) - 1
    owner, token = owner[shared], rank[token[shared]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for start in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        low, high = np.searchsorted(token, [start, start + width])
        table = np.zeros((len(sets), width), np.float32)
        table[owner[low:high], token[low:high] - start] = 1
        common += table @ table.T
    linked = common >= SIMILARITY * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    return linked


def _verify_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Exact links inside candidate groups; rows come sorted by group and block."""
    held: dict[bytes, tuple] = {}
    block = None
    for batch in batches:
        for row in zip(batch["component"], batch["low"], batch["high"], batch["part"], batch["key"], batch["text"]):
            if held and block != row[:3]:
                yield _verified([*held.values()])
                held = {}
            block, values = row[:3], shingles(row[5])
            if _digest(values) == row[4]:  # repeated ids may bring another text along
                held[row[4]] = (*row[:5], values)
    if held:
        yield _verified([*held.values()])


def _verified(rows: list[tuple]) -> pd.DataFrame:
    low, high = rows[0][1:3]
    linked = exact_links([r[5] for r in rows])
    if low != high:  # links inside a part are counted in that part's own block
        part = np.array([r[3] for r in rows])
        linked &= part[:, None] != part[None, :]
    keys = [r[4] for r in rows]
    root = np.arange(len(rows))
    while True:  # smallest row that each row is linked to, directly or through others
        best = np.minimum(root, np.where(linked, root[None, :], len(rows)).min(axis=1))
        best = best[best]
        if (best == root).all():
            break
        root = best
    return pd.DataFrame({"key": keys, "links": linked.sum(axis=1), "root": [keys[i] for i in root]})


def similar_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, class_id, n_links`` for every document.

    ``class_id`` is the smallest id among all documents that the document is linked to,
    directly or through others; a document without links and copies has its own.  ``n_links``
    counts the other texts of similarity 0.8 or more, texts with the same set of 5-grams
    counting once.  Texts without words are never alike: they keep their own id and 0 links.
    Rows with a NULL id take no part in links and name no class; repeated rows are copies."""
    sets = with_sets(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text")
    sets = sets.select("id", "set.*").checkpoint()
    classes = (
        sets.where("key is not null")
        .groupBy("key")
        .agg(
            F.min("id").alias("first_id"),
            *[F.first(c).alias(c) for c in ("sketch", "level1", "level2", "level3")],
        )
        .checkpoint()
    )
    buckets, tied = _buckets(classes)
    buckets = buckets.repartition("path").sortWithinPartitions("path", "key")
    groups = connected_components(buckets.mapInPandas(_link_buckets, "a binary, b binary").unionByName(tied))

    # Large groups are compared block by block, each part against each part.
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
    members = groups.join(sizes, "component").join(classes.select(F.col("key").alias("node"), "first_id"), "node")
    texts = docs.select(F.col(id_col).alias("first_id"), F.col(text_col).alias("text"))
    members = members.join(texts, "first_id").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = members.select(
        "component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part",
        F.col("node").alias("key"), "text",
    )
    blocks = blocks.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
    verified = blocks.mapInPandas(_verify_groups, "key binary, links bigint, root binary").checkpoint()
    joined = connected_components(verified.select(F.col("key").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("key").agg(F.sum("links").alias("n_links"))
    found = (
        classes.select("key", "first_id")
        .join(links, "key", "left")
        .join(joined.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("component", F.coalesce("component", "key"))
        .checkpoint()
    )
    names = found.groupBy("component").agg(F.min("first_id").alias("class_id"))
    found = found.join(names, "component").select("key", "class_id", "n_links")
    return sets.select("id", "key").join(found, "key", "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each class the one with the smallest id stays.
    Rows that share an id are one document and stay or go together; rows without an id stay."""
    classes = similar_classes(docs, id_col, text_col)
    gone = classes.where("id <> class_id").select(F.col("id").alias(id_col)).distinct()
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)
