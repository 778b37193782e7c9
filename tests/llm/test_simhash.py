"""Groups of near copies against all pairs of fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from emberflow.llm import simhash


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, most_bits=4):
    """The smallest id that each id leads to, by comparing all pairs."""
    group = {i: i for i in prints}
    while True:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= most_bits) for i in prints}
        if new == group:
            return group
        group = new


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies with a few changed words, repeated rows, short, empty and null ones."""
    rnd, out = random.Random(3), []
    for _ in range(25):
        base = [rnd.choice("river stone Cloud glass maple amber north quiet".split()) + str(rnd.randint(0, 40)) for _ in range(400)]
        for _ in range(rnd.randint(1, 6)):
            changed = list(base)
            for _ in range(rnd.randint(0, 3)):
                changed[rnd.randrange(len(changed))] = "changed"
            out.append(rnd.choice([" ", "\n"]).join(changed))
    return [*out, "", None, " \t", "one", "ONE", "one two three", "é à", "word " * 30_000]


def test_groups_equal_all_pairs(spark, texts):
    rows = [(i, text) for i, text in enumerate(texts, 5)] + [(5, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    got = simhash.join_by_fingerprint(docs).collect()
    prints = {i: plain_fingerprint(text) for i, text in rows}
    assert len(got) == len(rows)
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == plain_groups(prints)
    assert len(set(plain_groups(prints).values())) < len({*prints.values()})


def test_many_fingerprints_at_one_anchor_are_compared_in_blocks(spark, monkeypatch):
    """Nearly 300 fingerprints within three bits of each other, in groups of 50 rows and more."""
    monkeypatch.setattr(simhash, "ROWS_PER_BLOCK", 50)
    rnd = random.Random(8)
    prints = {i: sum(1 << b for b in rnd.sample(range(64), 3)) for i in range(300)}
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    signed = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, size: docs)
    got = {r.doc_id: r.component_id for r in simhash.join_by_fingerprint(signed).collect()}
    assert got == plain_groups(prints)


def test_every_close_pair_meets_at_an_anchor():
    rnd = random.Random(5)
    for _ in range(500):
        a = np.uint32(rnd.getrandbits(32))
        b = a ^ np.uint32(sum(1 << bit for bit in rnd.sample(range(32), rnd.randint(0, 2))))
        assert set(simhash.anchors(np.array([a]))[1]) & set(simhash.anchors(np.array([b]))[1])


def test_no_documents(spark):
    assert simhash.join_by_fingerprint(spark.createDataFrame([], "doc_id long, text string")).count() == 0
