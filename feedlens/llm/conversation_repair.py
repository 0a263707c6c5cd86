"""Repair of chat structure by branch and bound.

Training needs conversations of the form ``system? (user assistant)+``, without blank or repeated
messages.  Messages can be kept, deleted or given another role, and empty messages can be inserted;
every edit has a cost, and the cheapest edits win.

The search goes depth first with an explicit stack.  Its nodes are (messages consumed, last role).
A suffix bound says what the remaining messages cost at least; branches that cannot beat the
incumbent are cut.  A dominance table keeps the best way to reach each node, so worse ways are
cut too, and what remains when the stack is empty is proven to be the cheapest.

Conversations arrive sorted and are worked on in blocks of :data:`BLOCK` messages.  Between blocks
only the best way into each of the four states is carried on, so a very long conversation never
has to fit in memory; what grows with it are its edit string and a digest of each message.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Messages that one search takes: its effort can double with every few messages more.
BLOCK = 16
RESTORE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# What was put out so far: nothing, the system message, a user's message last, or an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {
    START: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}
ROLES = {"u": "user", "a": "assistant"}
# The letter that an inserted or changed message takes in each state.
WANTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
LEGAL = {"su", "ua", "au"}
ENDS = {START: 0, ASSISTANT: 0}  # complete conversations; both compete for one place
EACH = {state: state for state in NEXT}

_LAST = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")
REPORT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint,"
    " audit string, repaired_sha256 string"
)


def cheapest_edits(messages: list[tuple[str, str]], entry: int = START, goals: dict = ENDS) -> dict:
    """Cheapest edits of (role initial, fault) pairs that lead from state ``entry`` to the goals.

    Returns ``{goal: (cost, audit, state)}``.  ``goals`` maps final states to the place they compete
    for.  ``audit`` spells the edits by their initials (Keep, Rerole, Delete, Insert); of equally
    cheap ones the smallest string wins.  A blank or repeated message must be deleted."""
    size = len(messages)
    rest = [0] * (size + 1)
    for i in range(size - 1, -1, -1):
        letter, fault = messages[i]
        odd = RESTORE if letter not in ("s", "u", "a") else 0
        rest[i] = rest[i + 1] + (DELETE if fault in ("blank", "duplicate") else min(DELETE, odd + (fault == "truncated")))
    best: dict[int, tuple] = {}
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    places = len(set(goals.values()))
    limit = float("inf")  # the worst incumbent, once every goal has one
    stack = [(0, entry, 0, "")]
    while stack:
        at, state, cost, audit = stack.pop()
        if cost + rest[at] > limit:
            continue
        known = reached.get((at, state))
        if known is not None and known <= (cost, audit):
            continue
        reached[at, state] = (cost, audit)
        if at == size and state in goals:
            goal = goals[state]
            if goal not in best or (cost, audit) < best[goal][:2]:
                best[goal] = (cost, audit, state)
                if len(best) == places:
                    limit = max(b[0] for b in best.values())
        wanted = WANTED[state]
        stack.append((at, NEXT[state][wanted], cost + INSERT, audit + "I"))
        if at == size:
            continue
        letter, fault = messages[at]
        stack.append((at + 1, state, cost + DELETE, audit + "D"))
        if fault in ("blank", "duplicate"):
            continue
        cost += TRUNCATED if fault == "truncated" else 0
        if letter != wanted:
            stack.append((at + 1, NEXT[state][wanted], cost + RESTORE, audit + "R"))
        if letter in NEXT[state]:
            stack.append((at + 1, NEXT[state][letter], cost, audit + "K"))
    return best


def apply_edits(audit: str, messages: Iterator[tuple[str, str]], state: int) -> Iterator[tuple[str, str, str]]:
    """Edited (role, text, edit) triples of messages (role, text), from ``state`` on."""
    for edit in audit:
        role, text = next(messages) if edit != "I" else ("", "")
        if edit == "D":
            continue
        letter = role[:1] if edit == "K" else WANTED[state]
        yield (role if edit == "K" else ROLES[letter]), text, edit
        state = NEXT[state][letter]


class _Conversation:
    """Report of one conversation whose messages arrive in order."""

    def __init__(self):
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.turns = 0
        self.first_turn = self.last_turn = None
        self.before: str | None = None
        self.seen: set[bytes] = set()
        self.block: list[tuple[str, str]] = []
        self.judged: list[tuple[str, str]] = []
        self.ways = {START: (0, "", hashlib.sha256())}

    def add(self, turn: int | None, role: str, text: str) -> None:
        letter, last = role[:1], _LAST.search(text)
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "replace"), digest_size=16).digest()
        fault = "blank" if not last else "duplicate" if digest in self.seen else "" if last[1] in ".!?" else "truncated"
        self.seen.add(digest)
        if fault:
            self.counts[fault] += 1
        if self.before is not None:
            self.illegal += self.before + letter not in LEGAL
        self.before = letter
        if turn is not None:
            self.turns += turn != self.last_turn
            self.first_turn, self.last_turn = turn if self.first_turn is None else self.first_turn, turn
        if len(self.block) == BLOCK:
            self._advance(EACH)
        self.block.append((role, text))
        self.judged.append((letter, fault))

    def _advance(self, goals: dict) -> None:
        """Carry the best way to each goal over the block at hand."""
        found: dict[int, tuple] = {}
        for entry, (cost, audit, _) in self.ways.items():
            for goal, (more, edits, state) in cheapest_edits(self.judged, entry, goals).items():
                way = (cost + more, audit + edits, state, entry, edits)
                if goal not in found or way[:2] < found[goal][:2]:
                    found[goal] = way
        ways = {}
        for cost, audit, state, entry, edits in found.values():
            digest, fresh = self.ways[entry][2].copy(), not set(self.ways[entry][1]) - {"D"}
            for role, text, _ in apply_edits(edits, iter(self.block), entry):
                digest.update(("" if fresh else "\n").encode() + f"{role}:{text}".encode("utf-8", "replace"))
                fresh = False
            ways[state] = (cost, audit, digest)
        self.ways, self.block, self.judged = ways, [], []

    def report(self) -> tuple:
        self._advance(ENDS)
        ((cost, audit, digest),) = self.ways.values()
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return (gaps, *self.counts.values(), self.illegal, cost, audit, digest.hexdigest())


def _sorted(messages: DataFrame, heads: DataFrame) -> DataFrame:
    """Messages by conversation and turn, behind one head row for each conversation in ``heads``."""
    rows = messages.unionByName(heads, allowMissingColumns=True)
    return rows.repartition("id").sortWithinPartitions("id", F.col("audit").isNull(), "turn", "role", "text")


def _columns(messages: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    return messages.select(
        F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.lit(None).cast("string").alias("audit"),
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[batch.column(c).to_pylist() for c in ("id", "turn", "role", "text", "audit")])


def _in_batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)


def repair_report(
    messages: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    conversations: DataFrame | None = None,
) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that repair it.

    Messages go by turn, NULL turns first, ties by role and text.  Each has its first fault only:
    ``blank``, ``duplicate`` (role and text seen earlier), ``truncated`` (ends without ``.!?``).
    ``gaps``: missing turns between the first and the last; ``illegal``: neighbours whose roles must
    not follow each other; ``cost`` and ``audit``: see :func:`cheapest_edits`; ``repaired_sha256``:
    digest of the repaired ``role:text`` lines.  NULL roles and texts count as empty; rows with a
    NULL id form one conversation.  ``conversations`` names ids that get a row even without any
    message.  The result has the id column and these columns, whatever else the messages carry."""
    rows = _columns(messages, id_col, turn_col, role_col, text_col)
    named = rows if conversations is None else conversations.select(F.col(id_col).alias("id"))
    heads = named.select("id").distinct().withColumn("audit", F.lit(""))
    kind = rows.schema["id"].dataType.simpleString()

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, talk = None, None
        for number, turn, role, text, audit in _rows(batches):
            if talk is None or number != current:
                if talk is not None:
                    yield (current, *talk.report())
                current, talk = number, _Conversation()
            if audit is None:
                talk.add(turn, role, text)
        if talk is not None:
            yield (current, *talk.report())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", *[c.split()[0] for c in REPORT.split(", ")]]
        first = next(batches, None)
        if first is not None:
            types = [first.schema.field("id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
            yield from _in_batches(reports(_chain(first, batches)), names, types)

    return _sorted(rows, heads).mapInArrow(run, f"id {kind}, {REPORT}").withColumnRenamed("id", id_col)


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def repaired_messages(
    messages: DataFrame,
    report: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The repaired conversations: id, ``place`` (from 0), ``role``, ``text`` and ``edit`` (K, R or I)
    of every message, by the edits in ``report``, a result of :func:`repair_report` for them."""
    rows = _columns(messages, id_col, turn_col, role_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    heads = report.select(F.col(id_col).alias("id"), "audit")

    def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
        for number, _, _, _, audit in rows:  # each edit string takes the messages behind it
            talk = ((role, text) for _, _, role, text, _ in rows)
            for place, message in enumerate(apply_edits(audit, talk, START)):
                yield (number, place, *message)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            types = [first.schema.field("id").type, pa.int64(), *[pa.string()] * 3]
            names = ["id", "place", "role", "text", "edit"]
            yield from _in_batches(edited(_rows(_chain(first, batches))), names, types)

    result = _sorted(rows, heads).mapInArrow(run, f"id {kind}, place bigint, role string, text string, edit string")
    return result.withColumnRenamed("id", id_col)
