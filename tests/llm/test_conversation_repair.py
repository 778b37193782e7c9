"""Repairs against an exhaustive search, in one chunk and cut into many."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from emberflow.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string"


def faults_of(rows):
    """The first fault of each turn, in order."""
    seen, out = set(), []
    for role, text in rows:
        said = text.rstrip(" \t\n\x0b\f\r")
        out.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, audit and repaired turns of the first repair that a uniform-cost search completes."""
    faults = faults_of(rows)
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, audit, at, turns = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        if not re.fullmatch("s?(ua)*u?", initials) or (at, initials, audit) in done:
            continue
        done.add((at, initials, audit))
        for role in ("user", "assistant"):
            if not audit.endswith("II"):
                heapq.heappush(queue, (cost + 2, audit + "I", at, (*turns, (role, ""))))
        if at < len(rows):
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, turns))
            if faults[at] in ("", "truncated"):
                more = cost + (faults[at] == "truncated")
                heapq.heappush(queue, (more, audit + "K", at + 1, (*turns, rows[at])))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (more + 2, audit + "R", at + 1, (*turns, (role, rows[at][1]))))


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns with faults of every kind."""
    rnd, out = random.Random(4), []
    texts = ["Yes.", "No!", "Why", "", " \n", "A long answer. ", "Wait", "So?", "And then.", "Fine."]
    for conv_id in range(60):
        for turn in range(rnd.randint(1, 7)):
            role = rnd.choice(["system", "user", "assistant", "user", "assistant", "tool", ""])
            out.append((conv_id, 2 * turn + rnd.randint(0, 1), role, rnd.choice(texts)))
    return out


@pytest.mark.parametrize("partitions", ["1", "40"])
def test_repairs_are_the_cheapest(spark, conversations, partitions):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        turns = spark.createDataFrame(conversations, SCHEMA).withColumn("audit", F.lit("clash"))
        audits = repair.audit_conversations(turns).checkpoint()
        repaired = repair.repaired_turns(turns, audits)
        digests = dict(map(tuple, repair.conversation_digests(repaired).collect()))
        got = {r.conv_id: r for r in audits.collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(got) == 60
    for conv_id, row in got.items():
        rows = sorted((t, r, x) for c, t, r, x in conversations if c == conv_id)
        assert len({t for t, _, _ in rows}) == len(rows)
        numbers, rows = [t for t, _, _ in rows], [(r, x) for _, r, x in rows]
        cost, audit, turns = cheapest(rows)
        assert (row.cost, row.audit) == (cost, audit)
        faults = faults_of(rows)
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.gaps == numbers[-1] - numbers[0] + 1 - len(rows)
        initials = [r[:1] for r, _ in rows]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        text = "\n".join(f"{r}:{x}" for r, x in turns)
        assert digests.get(conv_id, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def test_a_chunk_gives_the_same_costs_from_speculative_vectors():
    rnd = random.Random(2)
    for _ in range(300):
        kinds = bytes(rnd.choice([0, 1, 2, 3, 5, 6, 8, 13]) for _ in range(rnd.randint(1, 12)))
        after = [rnd.randint(0, 4) for _ in range(4)]
        stitched = [min(after[to] + costs[state] for to, costs in enumerate(repair.speculate(kinds))) for state in range(4)]
        assert stitched == [cost for cost, _, _ in repair.trace(kinds, after, range(4))]


def test_odd_conversations(spark):
    """Nulls, one turn many times, only blank turns, a row without conversation; made up."""
    rows = [(1, None, "user", "Hi."), (1, None, None, None), (1, 5, "assistant", "Yes."), (None, 1, "user", "Lost."),
            *[(2, 0, "user", "Again.")] * 50, (3, 1, "user", " "), (3, 4, "assistant", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in repair.audit_conversations(turns).collect()}
    assert {c: (r.gaps, r.blank, r.duplicate, r.cost) for c, r in got.items()} == {
        1: (0, 1, 0, 3), 2: (0, 0, 49, 49 * 3 + 2), 3: (2, 2, 0, 6)}
    assert got[2].audit == "K" + "D" * 49 + "I" and got[3].audit == "DD"
    assert repair.audit_conversations(turns.limit(0)).count() == 0
