"""Hard negatives for contrastive training, by exact search in a multiway hyperplane tree.

An anchor's positives are its best-scoring neighbours of the same label; its hard negatives have
another label and a score within a band below the positive's.  Scores are inner products of
integer vectors.  One further coordinate puts all vectors on a sphere, where a greater score is a
smaller distance, so a band of scores is a ring around the anchor.

The tree is fitted on a bounded sample.  Every node has a few split points, and each vector goes to
the child of the nearest one.  For each split point and each child, a range holds the distances
from the point to all vectors below that child.  A search drops every child whose range misses
the anchor's ring for any of the split points.  Leaves are searched exactly, in blocks of bounded
size, and every vector of the table is in a leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import new_work_path

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# Percent of the positive's score that a hard negative's score lies between.
BAND = (30, 90)
# Rows that the tree is fitted on (about), split points of a node, and sampled rows of a leaf.
SAMPLE = 20_000
POINTS = 12
LEAF = 300
DEPTH = 12
# Rows of one searched block, and anchors that are sent out at a time.
BLOCK = 1000
CHUNK = 256
# Sums of products below this are exact in floating point.
EXACT = 2**53

WINDOW = "struct<positive: bigint, positive_score: bigint, low: bigint, high: bigint>"


@dataclass
class Node:
    """Split points with their heights (the further coordinate); ``children`` are numbers of nodes,
    or of leaves where negative.  ``low``, ``high``: distance ranges by split point and child."""

    points: np.ndarray
    heights: np.ndarray
    children: list[int] = field(default_factory=list)
    low: np.ndarray | None = None
    high: np.ndarray | None = None


@dataclass
class Tree:
    """Tree over vectors of norm up to ``radius``, with the rows it was fitted on."""

    radius: float
    nodes: list[Node]
    leaves: int
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    blocks: list[range] = field(default_factory=list)

    def heights(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, self.radius**2 - (vectors**2).sum(axis=1)))

    def distances(self, node: Node, vectors: np.ndarray) -> np.ndarray:
        """Distances of stored vectors to the node's split points."""
        products = vectors @ node.points.T + np.outer(self.heights(vectors), node.heights)
        return np.sqrt(np.maximum(0, 2 * (self.radius**2 - products)))

    def paths(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """How the vectors go down: (node, places of the vectors, their distances, chosen children)."""
        rest = [(0, np.arange(len(vectors)))] if self.nodes else []
        while rest:
            number, places = rest.pop()
            node = self.nodes[number]
            away = self.distances(node, vectors[places])
            chosen = away.argmin(axis=1)
            yield number, places, away, chosen
            for k, child in enumerate(node.children):
                if child >= 0 and (chosen == k).any():
                    rest.append((child, places[chosen == k]))

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        found = np.zeros(len(vectors), np.int64)
        for number, places, _, chosen in self.paths(vectors):
            found[places] = -1 - np.array(self.nodes[number].children)[chosen]
        return found

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that may hold scores from ``low`` to ``high`` for the anchors, with the places of
        those anchors."""
        if not self.nodes:
            yield 0, np.arange(len(anchors))
            return
        base = (anchors**2).sum(axis=1) + self.radius**2
        slack = 1e-6 * np.sqrt(base)
        far = np.sqrt(np.maximum(0, base - 2 * low)) + slack
        near = np.sqrt(np.maximum(0, base - 2 * high)) - slack
        rest = [(0, np.arange(len(anchors)))]
        while rest:
            number, places = rest.pop()
            node = self.nodes[number]
            away = np.sqrt(np.maximum(0, base[places, None] - 2 * anchors[places] @ node.points.T))
            first = np.maximum(away - far[places, None], near[places, None] - away)
            last = away + far[places, None]
            for k, child in enumerate(node.children):
                met = places[((first <= node.high[:, k]) & (last >= node.low[:, k])).all(axis=1)]
                if len(met):
                    if child < 0:
                        yield -1 - child, met
                    else:
                        rest.append((child, met))


def scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; numbers too large for floating point take longer."""
    largest = np.abs(anchors).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, vectors.shape[1])
    if largest < EXACT:
        return (anchors @ vectors.T).astype(np.int64)
    whole = anchors.astype(np.int64).astype(object) @ vectors.astype(np.int64).astype(object).T
    return whole.astype(np.int64)


def fit_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, radius: float, seed: int = 5) -> Tree:
    """Split the sampled vectors until leaves are small."""
    rng, tree = np.random.default_rng(seed), Tree(radius, [], 0, ids, labels, vectors)
    heights = tree.heights(vectors)
    rest: list[tuple] = [(np.arange(len(vectors)), None, 0)]
    while rest:
        places, parent, depth = rest.pop()
        points = places[:0]
        if len(places) > LEAF and depth < DEPTH:
            drawn = rng.choice(places, min(len(places), 4 * POINTS), replace=False)
            points, gap = drawn[:1], np.full(len(drawn), np.inf)
            while len(points) < POINTS:  # the drawn vector that is farthest from all points so far
                last = points[-1]
                gap = np.minimum(gap, ((vectors[drawn] - vectors[last]) ** 2).sum(axis=1) + (heights[drawn] - heights[last]) ** 2)
                if gap.max() <= 0:
                    break
                points = np.append(points, drawn[gap.argmax()])
        if len(points) < 2:
            number, tree.leaves = -1 - tree.leaves, tree.leaves + 1
        else:
            number = len(tree.nodes)
            tree.nodes.append(Node(vectors[points], heights[points]))
            chosen = tree.distances(tree.nodes[-1], vectors[places]).argmin(axis=1)
            rest += [(places[chosen == k], number, depth + 1) for k in reversed(range(len(points)))]
        if parent is not None:
            tree.nodes[parent].children.append(number)
    return tree


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Integer lists as rows; missing last components are 0."""
    sizes = np.diff(column.offsets.to_numpy())
    table = np.zeros((len(column), width))
    table[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return table


def _vectors(table: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, q``: the rows that take part, with integer vectors."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(usable, F.lit(False)))
    return rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("q"),
    )


def _in_leaves(rows: DataFrame, tree, width: int) -> DataFrame:
    """Write the rows with their leaf and a running number within leaf and task, and read them."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(max(1, tree.value.leaves), np.int64)
        for batch in batches:
            leaf = tree.value.leaf_of(_matrix(batch.column("q"), width))
            order = np.argsort(leaf, kind="stable")
            kinds, first, sizes = np.unique(leaf[order], return_index=True, return_counts=True)
            number = np.empty(len(leaf), np.int64)
            number[order] = np.arange(len(leaf)) - np.repeat(first - seen[kinds], sizes)
            seen[kinds] += sizes
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaf.astype(np.int32)), pa.array(number), *[batch.column(c) for c in ("id", "label", "q")]],
                ["leaf", "number", "id", "label", "q"],
            )

    path = new_work_path(rows.sparkSession, "vector-leaves")
    rows.mapInArrow(assign, "leaf int, number bigint, id bigint, label string, q array<bigint>").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _set_ranges(tree: Tree, shared, rows: DataFrame, width: int) -> None:
    """Fill in the distance ranges of all nodes from all rows."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for node, _, away, chosen in shared.value.paths(_matrix(batch.column("q"), width)):
                for k in np.unique(chosen):
                    low, high = away[chosen == k].min(axis=0), away[chosen == k].max(axis=0)
                    before = found.get((node, k), (low, high))
                    found[node, k] = np.minimum(low, before[0]), np.maximum(high, before[1])
        out = [(n, k, i, a, b) for (n, k), (low, high) in found.items() for i, (a, b) in enumerate(zip(low, high))]
        if out:
            types = [pa.int32()] * 3 + [pa.float64()] * 2
            columns = [pa.array(np.array(c), t) for c, t in zip(zip(*out), types)]
            yield pa.RecordBatch.from_arrays(columns, ["node", "child", "point", "low", "high"])

    for node in tree.nodes:
        size = len(node.points)
        node.low, node.high = np.full((size, size), np.inf), np.full((size, size), -np.inf)
    parts = rows.select("q").mapInArrow(ranges, "node int, child int, point int, low double, high double")
    # A row for each node, child and split point: bounded by the sample.
    for r in parts.groupBy("node", "child", "point").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
        node = tree.nodes[r["node"]]
        node.low[r["point"], r["child"]], node.high[r["point"], r["child"]] = r["low"], r["high"]


def _best(found: np.ndarray, ids: np.ndarray, fits: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest scores among those that fit; ties go by id."""
    places = np.flatnonzero(fits)
    if len(places) > k:
        least = np.partition(found[places], len(places) - k)[len(places) - k]
        places = places[found[places] >= least]
    return places[np.lexsort((ids[places], -found[places]))][:k]


def _fitting(found, labels, ids, anchor, label, same: bool, low, high) -> np.ndarray:
    kind = (labels == label) & (ids != anchor) if same else labels != label
    return kind & (found >= low) & (found <= high)


def _route(anchors: DataFrame, shared, width: int, same: bool, k: int) -> DataFrame:
    """Send each anchor to the blocks that may hold something for one of its windows.  The sampled
    rows show how much an anchor's result is worth at least, which narrows its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        for whole in batches:
            for start in range(0, len(whole), CHUNK):
                batch = whole.slice(start, CHUNK)
                vectors = _matrix(batch.column("q"), width)
                known = scores(vectors, tree.vectors)
                ids, labels = batch.column("id").to_pylist(), batch.column("label").to_pylist()
                windows = batch.column("windows").to_pylist()
                owner, low, high = [], [], []
                for a, own in enumerate(windows):
                    for w in own:
                        fits = _fitting(known[a], tree.labels, tree.ids, ids[a], labels[a], same, w["low"], w["high"])
                        if fits.sum() >= k:
                            w["low"] = int(known[a][_best(known[a], tree.ids, fits, k)[-1]])
                        owner.append(a)
                        low.append(w["low"])
                        high.append(w["high"])
                if not owner:
                    continue
                owner, norm = np.array(owner), np.sqrt((vectors**2).sum(axis=1)) * tree.radius + 1
                low = np.maximum(np.array(low, float), -norm[owner])
                high = np.minimum(np.array(high, float), norm[owner])
                sent = [
                    (block, a)
                    for leaf, met in tree.reached(vectors[owner], low, high)
                    for a in np.unique(owner[met]).tolist()
                    for block in tree.blocks[leaf]
                ]
                for i in range(0, len(sent), 10 * CHUNK):
                    blocks, places = zip(*sent[i : i + 10 * CHUNK])
                    rows = batch.take(pa.array(places))
                    columns = [pa.array(blocks, pa.int64()), *[rows.column(c) for c in ("id", "label", "q")]]
                    columns.append(pa.array([windows[a] for a in places], batch.schema.field("windows").type))
                    yield pa.RecordBatch.from_arrays(columns, ["block", "id", "label", "q", "windows"])

    return anchors.mapInArrow(run, f"block bigint, id bigint, label string, q array<bigint>, windows array<{WINDOW}>")


def _search(blocks: DataFrame, anchors: DataFrame, width: int, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor's windows in every block it was sent to."""
    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, ready = None, [], None
        for batch in batches:
            block = batch.column("block").to_numpy()
            stored = batch.column("windows").is_null().to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(block) != 0) | (np.diff(stored.astype(np.int8)) != 0)) + 1
            out = []
            for start, end in zip([0, *edges], [*edges, len(batch)]):
                part = batch.slice(start, end - start)
                vectors = _matrix(part.column("q"), width)
                ids, labels = part.column("id").to_numpy(), np.array(part.column("label").to_pylist(), object)
                if block[start] != current:
                    current, held, ready = block[start], [], None
                if stored[start]:
                    held.append((ids, labels, vectors))
                    continue
                if ready is None and held:
                    ready = [np.concatenate(c) for c in zip(*held)]
                if ready is None:
                    continue
                for first in range(0, len(part), CHUNK):
                    table = scores(vectors[first : first + CHUNK], ready[2])
                    for a, own in enumerate(part.column("windows").slice(first, CHUNK).to_pylist(), first):
                        found = table[a - first]
                        for w in own:
                            fits = _fitting(found, ready[1], ready[0], ids[a], labels[a], same, w["low"], w["high"])
                            for place in _best(found, ready[0], fits, k):
                                out.append((int(ids[a]), w["positive"], w["positive_score"], int(ready[0][place]), int(found[place])))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)

    rows = blocks.unionByName(anchors, allowMissingColumns=True)
    rows = rows.repartition("block").sortWithinPartitions("block", F.col("windows").isNotNull())
    found = rows.mapInArrow(run, ", ".join(f"{n} bigint" for n in names))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    table: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` is a condition on the table's columns.  Each component x counts as
    ``floor(256 * x)``, and a missing last one as 0.  The :data:`POSITIVES` best other rows of an
    anchor's label are its positives; for each, the :data:`NEGATIVES` best rows of other labels
    within :data:`BAND` of its score follow by ``rank``.  Greater scores come first, ties by smaller
    id.  Rows with a NULL id, label or vector, or with a NULL or non-finite component take no part.
    Repeated rows count each, but an anchor is searched for once and is never its own positive."""
    spark = table.sparkSession
    rows = _vectors(table, id_col, vector_col, label_col)
    norm = F.aggregate("q", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, width, square = rows.agg(F.count("*"), F.max(F.size("q")), F.max(norm)).first()
    width = width or 0
    sample = rows.sample(min(1.0, SAMPLE / max(1, count)), seed=3).toArrow()
    vectors = _matrix(sample.column("q").combine_chunks(), width) if len(sample) else np.zeros((0, width))
    labels = np.array(sample.column("label").to_pylist(), object)
    tree = fit_tree(sample.column("id").to_numpy(), labels, vectors, np.sqrt(square or 0.0))

    leaves = _in_leaves(rows, spark.sparkContext.broadcast(tree), width)
    _set_ranges(tree, spark.sparkContext.broadcast(tree), leaves, width)
    sizes = {r["leaf"]: r["count"] for r in leaves.groupBy("leaf").count().collect()}  # one row per leaf
    start = 0
    for leaf in range(tree.leaves):
        tree.blocks.append(range(start, start + -(-sizes.get(leaf, 0) // BLOCK)))
        start = tree.blocks[-1].stop
    shared = spark.sparkContext.broadcast(tree)
    first = F.element_at(F.lit([b.start for b in tree.blocks]), F.col("leaf") + 1)
    parts = F.element_at(F.lit([max(1, len(b)) for b in tree.blocks]), F.col("leaf") + 1)
    blocks = leaves.select((first + F.col("number") % parts).cast("long").alias("block"), "id", "label", "q")

    asked = _vectors(table.where(anchors), id_col, vector_col, label_col)
    asked = asked.groupBy("id").agg(F.min(F.struct("label", "q")).alias("row")).select("id", "row.*").checkpoint()
    everything = F.array(F.struct(
        F.lit(None).cast("long").alias("positive"), F.lit(None).cast("long").alias("positive_score"),
        F.lit(-(2**63)).alias("low"), F.lit(2**63 - 1).alias("high"),
    ))
    sent = _route(asked.withColumn("windows", everything), shared, width, True, POSITIVES)
    positives = _search(blocks, sent, width, True, POSITIVES).checkpoint()
    score = F.col("score").cast("decimal(20,0)")
    window = F.struct(
        F.col("id").alias("positive"), F.col("score").alias("positive_score"),
        F.ceil(score * BAND[0] / 100).cast("long").alias("low"), F.floor(score * BAND[1] / 100).cast("long").alias("high"),
    )
    windows = positives.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("windows"))
    sent = _route(asked.join(windows, "id"), shared, width, False, NEGATIVES)
    return _search(blocks, sent, width, False, NEGATIVES).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
