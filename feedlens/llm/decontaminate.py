"""Benchmark decontamination: find and remove test passages in training documents.

The benchmark's n-grams of normalised words form a hash set that every executor holds.  Each
document's word windows are hashed in one vectorised pass; windows whose hash is in the set are
verified word by word.  Documents are then dropped or lose the matching spans.

The hash set is bounded: a benchmark with more than :data:`BLOCK_WINDOWS` distinct n-grams is
cut into blocks of that size, and the documents are scanned once per block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.columns import packed, unpacked

WINDOW = 10
BLOCK_WINDOWS = 300_000

# Words are runs of digits, ASCII letters and everything beyond ASCII.
_WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")
_WORD_TEXT = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_PRIMES = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) | 1 for k in range(64)], np.uint64)
_FILTER_BITS = 21

OVERLAP = "struct<n_words: bigint, runs: array<struct<first: int, last: int>>, items: array<string>>"


def words_of(text: str | None) -> list[bytes]:
    """Normalised words: A-Z lower-cased, UTF-8."""
    return _WORD_BYTES.findall(text.encode("utf-8", "replace").lower()) if text else []


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, item_col: str = "item_id", text_col: str = "text"):
    """Distinct ``words, item`` of the benchmark: each run of ``window`` words, space-joined,
    with the item it comes from.  A shorter item is one window; an item without words has none."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"]):
                words = words_of(text)
                runs = {b" ".join(words[i : i + window]).decode() for i in range(max(1, len(words) - window + 1))}
                found = sorted(runs - {""})
                yield pd.DataFrame({"words": found, "item": [item] * len(found)}, dtype=object)

    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return rows.mapInPandas(cut, "words string, item string").distinct()


class WindowSet:
    """Hash set over n-grams, with the items that each comes from."""

    def __init__(self, rows: list[tuple[str, str | None]]):
        self.ids: dict[bytes, int] = {}
        self.items: dict[tuple, set[str]] = {}
        for words, item in rows:
            key = tuple(self.ids.setdefault(w, len(self.ids) + 1) for w in words.encode().split(b" "))
            self.items.setdefault(key, set()).update([item] if item is not None else [])
        self.filters: dict[int, np.ndarray] = {}
        for size in {len(k) for k in self.items}:
            keys = np.array([k for k in self.items if len(k) == size], np.uint64)
            present = np.zeros(1 << _FILTER_BITS, bool)
            present[self._slots(keys.T)] = True
            self.filters[size] = present

    @staticmethod
    def _slots(columns) -> np.ndarray:
        total = np.zeros(len(columns[0]), np.uint64)
        for word, prime in zip(columns, _PRIMES):
            total += (word ^ (word << np.uint64(7))) * prime
        total ^= total >> np.uint64(29)
        return (total * _PRIMES[1]) >> np.uint64(64 - _FILTER_BITS)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Maximal runs (first word, word after the last) inside occurrences, and their items."""
        get = self.ids.get
        ids = np.array([get(w, 0) for w in words], np.uint64)
        spans, items = [], set()
        for size, present in self.filters.items():
            if len(ids) >= size:
                columns = [ids[k : len(ids) - size + 1 + k] for k in range(size)]
                for start in np.flatnonzero(present[self._slots(columns)]).tolist():
                    found = self.items.get(tuple(ids[start : start + size].tolist()))
                    if found is not None:
                        spans.append((start, start + size))
                        items |= found
        return merge_runs(spans), items


def merge_runs(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open intervals as maximal runs."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    benchmark_text_col: str = "text",
    window: int = WINDOW,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Add ``overlap`` to every document: ``n_words``; ``runs`` of word positions (``last`` is
    excluded) inside occurrences of benchmark windows; ``items``, the ids of the items whose
    windows occur, sorted as text.

    A NULL text has no words; an empty benchmark gives no runs.  Items with a NULL id are found
    but not listed.  Repeated documents are judged alike.  An existing column named ``overlap``
    is replaced."""
    windows = benchmark_windows(benchmark, window, item_col, benchmark_text_col).checkpoint()
    blocks = max(1, -(-windows.count() // block_windows))
    windows = windows.withColumn("block", F.pmod(F.xxhash64("words", "item"), F.lit(blocks)))
    docs = docs.withColumn("overlap", F.lit(None).cast(OVERLAP))
    for block in range(blocks):
        rows = windows.where(F.col("block") == block).select("words", "item").collect()
        shared = docs.sparkSession.sparkContext.broadcast(WindowSet([tuple(r) for r in rows]))
        docs = docs.withColumn("overlap", _scan(shared)(F.col(text_col), F.col("overlap.runs"), F.col("overlap.items")))
        if blocks > 1:  # one block at a time in the executors' memory
            docs = docs.checkpoint()
    return docs


def _scan(shared):
    @F.pandas_udf(OVERLAP)
    def run(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts, runs, items in batches:
            out = []
            for text, earlier, listed in zip(texts, runs, items):
                words = words_of(text)
                spans, found = known.scan(words)
                if earlier is not None:
                    spans = merge_runs([*spans, *((r["first"], r["last"]) for r in earlier)])
                    found = found | set(listed)
                out.append((len(words), [{"first": a, "last": b} for a, b in spans], sorted(found)))
            yield pd.DataFrame(out, columns=["n_words", "runs", "items"])

    return run


def hit_words():
    """Number of words inside occurrences, from ``overlap``."""
    return F.aggregate("overlap.runs", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    found = find_overlaps(packed(docs, text=text_col), benchmark, **options)
    return unpacked(found.where(F.size("overlap.runs") == 0), docs.columns)


def cut_spans(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """All documents, without the text from the first to the last word of each matching run."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, runs):
            if text is not None and len(spans):
                places = [m.span() for m in _WORD_TEXT.finditer(text)]
                at, parts = 0, []
                for r in spans:
                    parts.append(text[at : places[r["first"]][0]])
                    at = places[r["last"] - 1][1]
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    found = find_overlaps(packed(docs, text=text_col), benchmark, **options)
    return unpacked(found, docs.columns, **{text_col: cut(F.col("text"), F.col("overlap.runs"))})
