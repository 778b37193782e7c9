"""The cheapest edits that give every conversation a regular order of turns.

A repaired conversation is empty or has an optional system turn followed by pairs of a user and an assistant
turn. Which edits are cheapest is a Viterbi search over the turns with four states: nothing yet, and after a
system, user or assistant turn. It runs from the last turn to the first and keeps, for each state, the least
cost of the rest.

All turns are sorted over all tasks, so a long conversation is cut into chunks. A chunk can't know the costs
behind it, so it first runs from speculative cost vectors, one for each state, until they differ only by constants:
from there on the rest of the conversation has no influence. Stitching the results gives each chunk its true
vector; it runs once more from that one and traces the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.session import checkpoint_root, ship_package

WHITE_SPACE = " \t\n\x0b\f\r"
# Kinds of turns: the place of the role's initial in INITIALS (3: any other), plus 4 times the fault.
INITIALS = "sua"
TRUNCATED, BLANK, DUPLICATE = 1, 2, 3
DELETE, INSERT, REROLE = 3, 2, 2
# States: 0 nothing yet, 1 after a system turn, 2 after a user turn, 3 after an assistant turn.
_KEEPS = {(0, 0): 1, (0, 1): 2, (1, 1): 2, (2, 2): 3, (3, 1): 2}
_NEXT = (2, 2, 3, 2)
_ROLES = {2: "user", 3: "assistant"}
_END = (0, 2 * INSERT, INSERT, 0)
_LAST_EDITS = ("", "II", "I", "")
_SPECULATIVE = tuple(tuple(0 if q == state else inf for q in range(4)) for state in range(4))


@lru_cache(maxsize=100_000)
def step(after: tuple, kind: int) -> tuple[tuple, float, tuple]:
    """The least costs before a turn from those after it, less their minimum; that minimum; and the edits.

    The edits of each state are the letters up to the one that deals with the turn itself, and the state they lead to.
    Each first letter leads to one state, so the least letter among the cheapest gives the least audit.
    """
    fault, initial = divmod(kind, 4)

    def best(state: int, inserts: int = 2) -> tuple:
        options = [(DELETE + after[state], "D", state)]
        if inserts:
            cost, letters, to = best(_NEXT[state], inserts - 1)
            options.append((INSERT + cost, "I" + letters, to))
        if fault <= TRUNCATED:
            if to := _KEEPS.get((state, initial)):
                options.append((fault + after[to], "K", to))
            options.append((REROLE + fault + after[_NEXT[state]], "R", _NEXT[state]))
        return min(options)

    found = [best(state) for state in range(4)]
    least = min(cost for cost, _, _ in found)
    return tuple(cost - least for cost, _, _ in found), least, tuple((letters, to) for _, letters, to in found)


def speculate(kinds: bytes) -> list[list[float]]:
    """The costs before a chunk if only one state were possible after it, for each such state."""
    vectors, added = list(_SPECULATIVE), [0.0] * 4
    for at in range(len(kinds) - 1, -1, -1):
        if len(set(vectors)) == 1:
            vector, more = vectors[0], 0.0
            for kind in reversed(kinds[: at + 1]):
                vector, least, _ = step(vector, kind)
                more += least
            return [[cost + more + base for cost in vector] for base in added]
        for i, vector in enumerate(vectors):
            vectors[i], least, _ = step(vector, kinds[at])
            added[i] += least
    return [[cost + base for cost in vector] for vector, base in zip(vectors, added, strict=True)]


def trace(kinds: bytes, after: Iterable[float], states: Iterable[int]) -> list[tuple[float, str, int]]:
    """For each state before a chunk: the cost from there, the audit of the chunk and the state behind it."""
    after = tuple(after)
    total = min(after)
    vector, edits = tuple(cost - total for cost in after), []
    for kind in reversed(kinds):
        vector, least, edit = step(vector, kind)
        total += least
        edits.append(edit)
    out = []
    for first in states:
        letters, state = [], first
        for edit in reversed(edits):
            some, state = edit[state]
            letters.append(some)
        out.append((vector[first] + total, "".join(letters), state))
    return out


@dataclass
class Chunk:
    """The turns of one conversation in one task."""

    conv_id: int
    kinds: bytearray = field(default_factory=bytearray)
    first: int | None = None
    last: int | None = None
    turns: int = 0

    def add(self, turn: int | None, kinds: bytes) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        self.kinds += kinds


_CHUNK = "conv_id long, chunk int, edge boolean, kinds binary, first long, last long, turns long"
_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns to one row for each conversation; the first and last of a task may go on elsewhere."""
    part, chunk, original, done, edge = TaskContext.get().partitionId(), None, None, [], True

    def rows(chunks: list[tuple[Chunk, bool]]) -> pa.RecordBatch:
        values = [(c.conv_id, part, at_edge, bytes(c.kinds), c.first, c.last, c.turns) for c, at_edge in chunks]
        types = [pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*values, strict=True), types, strict=True)],
                                          ["conv_id", "chunk", "edge", "kinds", "first", "last", "turns"])

    for batch in batches:
        for conv_id, turn, role, digest, kind, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if chunk is None or chunk.conv_id != conv_id:
                if chunk is not None:
                    done.append((chunk, edge))
                    edge = False
                chunk = Chunk(conv_id)
            if copies == 0:
                original = (turn, role, digest)
                continue
            repeated = kind if kind // 4 == BLANK else kind % 4 + 4 * DUPLICATE
            first = kind if original == (turn, role, digest) else repeated
            chunk.add(turn, bytes([first]) + bytes([repeated]) * (copies - 1))
        if done:
            yield rows(done)
            done = []
    if chunk is not None:
        yield rows([(chunk, True)])


def _counts(kinds: bytes) -> list[int]:
    """Blank, duplicate and truncated turns, and neighbours whose roles don't follow each other."""
    values = np.frombuffer(kinds, np.uint8)
    faults, initial = values // 4, values % 4
    pairs = initial[:-1] * 4 + initial[1:]
    illegal = len(pairs) - np.isin(pairs, [1, 6, 9]).sum()
    return [int((faults == f).sum()) for f in (BLANK, DUPLICATE, TRUNCATED)] + [int(illegal)]


def _report(conv_id: int, chunks: list[dict], traces: list[list[tuple[float, str, int]]]) -> dict:
    """One conversation from its chunks in order; each has a trace for every state it can start in."""
    counts = np.sum([_counts(c["kinds"]) for c in chunks], axis=0)
    for before, after in zip(chunks, chunks[1:]):
        counts[3] += _counts(before["kinds"][-1:] + after["kinds"][:1])[3]
    known = [c for c in chunks if c["turns"]]
    turns = sum(c["turns"] for c in known) - sum(a["last"] == b["first"] for a, b in zip(known, known[1:]))
    gaps = known[-1]["last"] - known[0]["first"] + 1 - turns if known else 0
    audit, state = [], 0
    for own in traces:
        _, letters, state = own[state]
        audit.append(letters)
    blank, duplicate, truncated, illegal = map(int, counts)
    return {"conv_id": conv_id, "gaps": gaps, "blank": blank, "duplicate": duplicate, "truncated": truncated,
            "illegal": illegal, "cost": int(traces[0][0][0]), "audit": "".join(audit) + _LAST_EDITS[state]}


_REPORT_SCHEMA = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in _REPORT.split(", ")])


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_report(c["conv_id"], [c], [trace(c["kinds"], _END, [0])]) for c in batch.to_pylist()], _REPORT_SCHEMA)


def _speculate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs = pa.array([speculate(kinds.as_py()) for kinds in batch.column(2)], pa.list_(pa.list_(pa.float64())))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], costs], ["conv_id", "chunk", "costs"])


def _stitch(table: pa.Table) -> pa.Table:
    """The true costs behind each chunk of a conversation, from the last to the first."""
    table = table.sort_by([("chunk", "descending")])
    after, out = list(_END), []
    for costs in table["costs"].to_pylist():
        out.append(after)
        after = [min(after[to] + costs[to][state] for to in range(4)) for state in range(4)]
    return pa.table({"conv_id": table["conv_id"], "chunk": table["chunk"], "after": pa.array(out, pa.list_(pa.float64()))})


def _trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        traces = [trace(row["kinds"], row["after"], range(4)) for row in rows]
        columns = [pa.array([[t[i] for t in own] for own in traces], pa.list_(kind))
                   for i, kind in enumerate((pa.float64(), pa.string(), pa.int32()))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], "costs", "audits", "states"])


def _assemble(table: pa.Table) -> pa.Table:
    chunks = table.sort_by("chunk").to_pylist()
    traces = [list(zip(c["costs"], c["audits"], c["states"], strict=True)) for c in chunks]
    return pa.Table.from_pylist([_report(chunks[0]["conv_id"], chunks, traces)], _REPORT_SCHEMA)


def _with_digest(turns: DataFrame) -> DataFrame:
    """Turns with a conversation, nulls as one space, and a checksum that orders rows of the same turn and role."""
    filled = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return filled.withColumn("digest", F.xxhash64("role", "text"))


def _kind() -> Column:
    said = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = F.when(said == "", BLANK).when(~said.rlike("[.!?]\\z"), TRUNCATED).otherwise(0)
    initial = F.instr(F.lit(INITIALS), F.substring("role", 1, 1)) - 1
    known = (F.col("role") != "") & (initial >= 0)
    return (F.when(known, initial).otherwise(3) + 4 * fault).cast("int")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults of each conversation of `turns` (conv_id, turn, role, text) and its cheapest repair.

    Turns are taken by number, nulls first; those with the same number by role and a checksum. A turn's first fault
    counts: blank (only white space), duplicate (the same role and text came before) or truncated (it does not end
    with `.`, `!` or `?`). To keep a turn costs 0, to give it to the user or assistant 2, to delete it 3, to insert an
    empty turn of theirs 2. Blank and duplicate turns must go, a truncated one that stays adds 1. Repaired, the
    initials of the roles read `(s?(ua)+)?`.

    Returns for each conversation: gaps, the missing turn numbers; blank, duplicate and truncated turns; illegal, the
    neighbours whose roles don't follow each other; the least cost; and audit, the initials of the edits in order, the least
    in ASCII among the cheapest. Rows without conv_id are left out, null roles and texts count as one space, other columns
    are ignored. A conversation may have any number of turns; a task holds one byte for each of its own.
    """
    ship_package(turns.sparkSession)
    checkpoint_root(turns.sparkSession)
    place = ["conv_id", "turn", "role", "digest"]
    rows = _with_digest(turns).select(*place, _kind().alias("kind")).groupBy(*place, "kind").agg(
        F.count(F.lit(1)).alias("copies")).checkpoint()
    # The first of all equal turns is marked by a row of its own, which is sorted directly before it.
    marks = (rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"))
             .select("conv_id", "first.turn", "role", "digest", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("copies")))
    ordered = rows.unionByName(marks).repartitionByRange(*place).sortWithinPartitions(*place, "copies")
    chunks = ordered.mapInArrow(_chunks, _CHUNK).checkpoint()
    whole = chunks.where("not edge").mapInArrow(_solve, _REPORT)
    edges = chunks.where("edge")
    after = (edges.select("conv_id", "chunk", "kinds").mapInArrow(_speculate, "conv_id long, chunk int, costs array<array<double>>")
             .groupBy("conv_id").applyInArrow(_stitch, "conv_id long, chunk int, after array<double>"))
    traced = edges.join(after, ["conv_id", "chunk"]).select(*chunks.columns, "after").mapInArrow(
        _trace, f"{_CHUNK}, costs array<double>, audits array<string>, states array<int>")
    return whole.unionByName(traced.groupBy("conv_id").applyInArrow(_assemble, _REPORT))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each conversation's audit through its turns; the audit comes before them."""
    conv_id, audit, at, state, place = None, "", 0, 0, 0
    for batch in batches:
        out = []

        def emit(to: int, role: str, text: str, out=out) -> None:
            nonlocal state, place
            out.append((conv_id, place, role, text))
            state, place = to, place + 1

        def insert() -> None:
            """Insert empty turns up to the edit of the next turn, or to the end of the audit."""
            nonlocal at
            while at < len(audit) and audit[at] == "I":
                emit(_NEXT[state], _ROLES[_NEXT[state]], "")
                at += 1

        for own, letters, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if letters is not None:
                conv_id, audit, at, state, place = own, letters, 0, 0, 0
                insert()
                continue
            edit = audit[at]
            at += 1
            if edit == "K":
                emit(_KEEPS[state, INITIALS.index(role[0])], role, text)
            elif edit == "R":
                emit(_NEXT[state], _ROLES[_NEXT[state]], text)
            insert()
        if out:
            types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*out, strict=True), types, strict=True)],
                                             ["conv_id", "place", "role", "text"])


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Apply the audits of :func:`audit_conversations` to the same turns.

    Returns conv_id, place (from 0), role and text. Partitions hold whole conversations, in order. A conversation of
    which nothing is left has no row.
    """
    ship_package(turns.sparkSession)
    order = ["conv_id", "is_turn", "turn", "role", "digest"]
    none = F.lit(None)
    rows = _with_digest(turns).select("*", F.lit(1).alias("is_turn"), none.cast("string").alias("audit"))
    edits = audits.select("conv_id", none.cast("long").alias("turn"), none.cast("string").alias("role"), none.cast("string").alias("text"),
                          none.cast("long").alias("digest"), F.lit(0).alias("is_turn"), "audit")
    return (rows.unionByName(edits).repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "audit", "role", "text").mapInArrow(_apply, "conv_id long, place long, role string, text string"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv_id, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": pa.array(ids, pa.int64()), "sha256": pa.array(digests, pa.string())})

    for batch in batches:
        ids, digests = [], []
        for own, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if place == 0:
                if digest:
                    ids.append(conv_id)
                    digests.append(digest.hexdigest())
                conv_id, digest = own, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield row()
    if digest:
        ids, digests = [conv_id], [digest.hexdigest()]
        yield row()


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of the lines `role:text` of each conversation of :func:`repaired_turns`, in bounded memory."""
    return repaired.mapInArrow(_digest, "conv_id long, sha256 string")
