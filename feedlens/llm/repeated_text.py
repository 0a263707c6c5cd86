"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of 400 bytes that also starts anywhere else goes, in whichever
document.  Copies of a string share an anchor of 336 bytes at the same place in it (see
:mod:`feedlens.llm.anchors`), so only places with a common anchor need comparing.  Where the
surroundings of two anchors are equal as well, everything around them is repeated.  At the edges
of a repeated passage the surroundings differ; there, suffix arrays over what surrounds the
common part tell to the byte which strings occur twice.

A common anchor is split further by more common bytes on its two sides.  A passage that very many
documents share can still leave more places together than one suffix array takes.  Around such
anchors the strings themselves are counted, which Spark does in parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from feedlens.llm.anchors import ANCHOR, LENGTH, SIDE, anchors
from feedlens.llm.columns import packed, unpacked
from feedlens.llm.suffix_array import suffix_array
from feedlens.session import new_work_path

# The strings around an anchor reach 0 to 64 bytes to its left.  Each family covers a range of
# STEP + 1 such reaches; its members share all the other bytes.
STEP = 16
FAMILIES = SIDE // STEP
# Symbols that one suffix array takes, those that small groups fill it with, and those of each place.
ARRAY = 1 << 19
FILLED = 1 << 17
WIDTH = 2 * STEP + 2
# Crowded anchors are broadcast up to this many; beyond it Spark picks the join.
BROADCAST_ANCHORS = 100_000
# Strings that a task hands on at a time.
STRINGS = 100_000
# Filter of the documents that hold a common anchor: a fixed number of bits, 8 MB.
FILTER_BITS = 1 << 26
BITMAP = 32768


def _data(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, found = [], []
        for row, text in zip(batch["id"], batch["text"]):
            for part in anchors(_data(text)):
                found.append(part)
                ids.append(np.full(len(part[0]), row))
        if found:
            at, anchor, around = (np.concatenate(c) for c in zip(*found))
            yield pd.DataFrame(
                {
                    "id": np.concatenate(ids),
                    "at": at.astype(np.int32),
                    "anchor": anchor.view(np.int64),
                    "around": around.view(np.int64),
                }
            )


def _common_anchors(docs: DataFrame) -> DataFrame:
    """``id, at, anchor, whole, first, crowded``: anchors that occur more than once.  ``whole``: the
    same surroundings occur elsewhere too; ``first``: stands for all with these surroundings;
    ``crowded``: true once for each anchor with more surroundings than one suffix array takes."""
    rows = docs.mapInPandas(_anchor_rows, "id bigint, at int, anchor bigint, around bigint")
    order = Window.partitionBy("anchor").orderBy("around")
    rows = rows.withColumn("before", F.lag("around").over(order)).withColumn("after", F.lead("around").over(order))
    rows = rows.withColumn("kinds", F.dense_rank().over(order))
    same_before = F.coalesce(F.col("before") == F.col("around"), F.lit(False))
    same_after = F.coalesce(F.col("after") == F.col("around"), F.lit(False))
    rows = rows.where("before is not null or after is not null")
    path = new_work_path(docs.sparkSession, "common-anchors")
    rows.select(
        "id", "at", "anchor", (same_before | same_after).alias("whole"), (~same_before).alias("first"),
        (~same_before & (F.col("kinds") == ARRAY // WIDTH + 1)).alias("crowded"),
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def _may_hold(ids: DataFrame):
    """Expression that is true for every id of ``ids`` and for few others."""
    slots = ids.select(_slot("id").alias("slot")).distinct()
    maps = slots.groupBy(F.floor(F.col("slot") / BITMAP).alias("map")).agg(
        F.bitmap_construct_agg(F.col("slot") % BITMAP).alias("bits")
    )
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in maps.collect():  # at most FILTER_BITS in all
        bits[row["map"] * BITMAP // 8 : (row["map"] + 1) * BITMAP // 8] = np.frombuffer(row["bits"], np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def test(slot: pd.Series) -> pd.Series:
        at = slot.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7)) & 1 == 1)

    return test(_slot("id"))


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per anchor and family: the hash of the shared bytes, and STEP bytes beyond them on
    either side (fewer at the ends of a text)."""
    for batch in batches:
        rows = []
        for row, text, places in zip(batch["id"], batch["text"], batch["places"]):
            data = _data(text)
            for place in places:
                at, anchor = place["at"], place["anchor"]
                end = at + ANCHOR
                for family in range(FAMILIES):
                    left, right = at - family * STEP, end + SIDE - (family + 1) * STEP
                    if left >= 0 and right <= len(data):
                        common = xxh3_64_intdigest(data[left:at] + data[end:right], (anchor + family) % 2**64) - 2**63
                        rows.append((row, at, family, common, data[max(0, left - STEP) : left], data[right : right + STEP]))
        yield pd.DataFrame(rows, columns=["id", "at", "family", "common", "left", "right"])


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per anchor and string of LENGTH bytes around it, with the string's hash."""
    columns = ["id", "at", "family", "reach", "string"]
    rows = []
    for batch in batches:
        for row, text, places in zip(batch["id"], batch["text"], batch["places"]):
            data = _data(text)
            for place in places:
                at, anchor = place["at"], place["anchor"]
                end = at + ANCHOR
                for reach in range(max(0, end + SIDE - len(data)), min(SIDE, at) + 1):
                    string = xxh3_64_intdigest(data[at - reach : at] + data[end : end + SIDE - reach], (anchor + reach) % 2**64)
                    family = min(reach // STEP, FAMILIES - 1)
                    rows.append((row, at, family, reach - family * STEP, string - 2**63))
                if len(rows) >= STRINGS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
    yield pd.DataFrame(rows, columns=columns)


def _by_count(texts: DataFrame) -> DataFrame:
    """Which strings around the anchors ``places`` of each text occur twice, by counting them."""
    path = new_work_path(texts.sparkSession, "crowded-strings")
    texts.mapInPandas(_strings, "id bigint, at int, family int, reach int, string bigint").write.parquet(path)
    strings = texts.sparkSession.read.parquet(path)
    twice = strings.groupBy("string").count().where("count > 1").select("string")
    found = strings.join(twice, "string", "left_semi")
    return found.groupBy("id", "at", "family").agg(F.expr("bit_or(shiftleft(1L, reach))").alias("reaches"))


def _by_array(texts: DataFrame) -> DataFrame:
    """Which strings around the anchors ``places`` of each text occur twice, by suffix arrays."""
    sides = texts.mapInPandas(
        _surroundings, "id bigint, at int, family int, common bigint, left binary, right binary"
    )
    sides = sides.repartition("common").sortWithinPartitions("common")
    return sides.mapInPandas(_compare, "id bigint, at int, family int, reaches bigint")


def _edges(texts: DataFrame, common: DataFrame) -> DataFrame:
    """``id, at, family, reaches``: the strings around common anchors that occur twice."""

    def places(anchors: DataFrame) -> DataFrame:
        return anchors.groupBy("id").agg(F.collect_list(F.struct("at", "anchor")).alias("places"))

    first = common.where("first")
    crowded = common.where("crowded").select("anchor").checkpoint()
    count = crowded.count()
    if not count:
        return _by_array(texts.join(places(first), "id"))
    crowded = F.broadcast(crowded) if count <= BROADCAST_ANCHORS else crowded
    counted = _by_count(texts.join(places(first.join(crowded, "anchor", "left_semi")), "id"))
    return _by_array(texts.join(places(first.join(crowded, "anchor", "left_anti")), "id")).unionByName(counted)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Which strings around each anchor occur twice; rows come sorted by ``common``."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = rows["common"].iloc[-1]
        # A group may go on in the next batch; most batches end after many complete groups.
        yield from _repeated(rows[rows["common"] != last])
        rest = rows[rows["common"] == last]
    if rest is not None:
        yield from _repeated(rest)


def _repeated(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    common = rows["common"].to_numpy()
    if len(common) < 2:
        return
    new = np.concatenate([[True], common[1:] != common[:-1]])
    number = np.cumsum(new) - 1
    several = np.bincount(number)[number] > 1
    rows, number = rows[several], number[several]
    start = 0
    while start < len(rows):  # whole groups, about FILLED symbols at a time
        end = start + FILLED // WIDTH
        end = len(rows) if end >= len(rows) else int(np.searchsorted(number, number[end], "right"))
        part = rows.iloc[start:end]
        mask = repeated_reaches(part["left"].tolist(), part["right"].tolist(), number[start:end])
        found = mask > 0
        yield pd.DataFrame(
            {"id": part["id"][found], "at": part["at"][found], "family": part["family"][found], "reaches": mask[found]}
        )
        start = end


def repeated_reaches(left: list[bytes], right: list[bytes], group: np.ndarray) -> np.ndarray:
    """For each member a bit per reach 0 to STEP: the string of so many last bytes of ``left``,
    the group's common part and the first bytes of ``right``, STEP bytes together, occurs for
    another member of the group too."""
    size, width = len(left), WIDTH
    table = np.zeros((size, width), np.int64)  # 0 separates members and stands for missing bytes
    table[:, :STEP] = _bytes(left, True)
    table[:, STEP] = 1000 + group
    table[:, STEP + 1 : -1] = _bytes(right, False)
    text = table.ravel()
    order = suffix_array(text)
    order = order[order % width <= STEP]  # strings that hold the common part
    pairs = np.ones(max(0, len(order) - 1), bool)
    whole = np.ones(len(order), bool)
    for k in range(STEP + 1):
        symbol = text[order + k]
        pairs &= symbol[1:] == symbol[:-1]
        whole &= symbol != 0
    twice = np.zeros(len(order), bool)
    twice[1:] |= pairs
    twice[:-1] |= pairs
    hits = order[twice & whole]
    mask = np.zeros(size, np.int64)
    np.bitwise_or.at(mask, hits // width, np.int64(1) << (STEP - hits % width))
    return mask


def _bytes(parts: list[bytes], at_end: bool) -> np.ndarray:
    """Bytes plus one in rows of STEP, filled up with 0 before or after."""
    lengths = np.array([len(p) for p in parts])
    padded = b"".join(p.rjust(STEP, b"\0") if at_end else p.ljust(STEP, b"\0") for p in parts)
    values = np.frombuffer(padded, np.uint8).reshape(len(parts), STEP).astype(np.int64) + 1
    column = np.arange(STEP)
    missing = column[None, :] < STEP - lengths[:, None] if at_end else column[None, :] >= lengths[:, None]
    return np.where(missing, 0, values)


def repeated_spans(size: int, places) -> list[tuple[int, int]]:
    """Maximal covered runs of a text of ``size`` bytes from its places ``at, family, reaches``
    (family -1: everything around the anchor is repeated)."""
    spans = []
    for place in places:
        at, family, reaches = place["at"], place["family"], place["reaches"]
        if family < 0:
            spans.append((max(0, at - SIDE), min(size, at + ANCHOR + SIDE)))
            continue
        for reach in range(STEP + 1):
            if reaches >> reach & 1:
                first = at - family * STEP - reach
                spans.append((first, first + LENGTH))
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


CUT = "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>"


def _cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, marks in batches:
        out = []
        for text, places in zip(texts, marks):
            data = _data(text)
            spans = repeated_spans(len(data), places) if places is not None else []
            kept, at = [], 0
            for first, last in spans:
                kept.append(data[at:first])
                at = last
            kept.append(data[at:])
            out.append((len(data), sum(b - a for a, b in spans), len(spans), b"".join(kept)))
        yield pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``cut`` to every document: ``n_bytes`` of its UTF-8 text, ``n_removed`` of them,
    ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes.

    ``id_col`` is an integer that names a row.  A NULL text has no bytes; texts shorter than 400
    bytes are kept whole; all copies of a repeated string go.  Rows with a NULL id are kept
    whole and repeated ids with different texts are not supported.  An existing column named
    ``cut`` is replaced."""
    plain = [c for c in docs.columns if c != "cut"]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    common = _common_anchors(texts)
    edges = _edges(texts.where(_may_hold(common)), common)
    whole = common.where("whole").select("id", "at", F.lit(-1).alias("family"), F.lit(0).cast("long").alias("reaches"))
    marks = edges.unionByName(whole).groupBy("id").agg(F.collect_list(F.struct("at", "family", "reaches")).alias("marks"))
    marks = marks.checkpoint()
    held = packed(docs, ("cut",), id=F.col(id_col).cast("long"), text=text_col)
    known = F.coalesce(F.col("id").isNotNull() & _may_hold(marks), F.lit(False))
    held = held.withColumn("known", known)
    joined = held.where("known").join(marks, "id", "left").select("row", "text", "marks")
    rest = held.where("not known").select("row", "text", F.lit(None).cast(marks.schema["marks"].dataType).alias("marks"))
    cut = joined.unionByName(rest).withColumn("cut", F.pandas_udf(CUT)(_cut)(F.col("text"), F.col("marks")))
    return cut.select(*[F.col("row")[c].alias(c) for c in plain], "cut")


def shorten(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents with their own columns, the repeated strings cut out of their texts.  A
    character that a cut splits goes too; a text that was NULL stays NULL."""

    @F.pandas_udf("string")
    def readable(kept: pd.Series) -> pd.Series:
        return pd.Series([bytes(k).decode("utf-8", "ignore") for k in kept], dtype=object)

    text = F.when(F.col("text").isNotNull(), readable(F.col("cut.kept")))
    return unpacked(remove_repeats(packed(docs, id=id_col, text=text_col), "id", "text"), docs.columns, **{text_col: text})
