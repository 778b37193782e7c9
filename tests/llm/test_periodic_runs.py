"""Runs against a search through all periods."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from emberflow.llm import periodic_runs


def plain_runs(words):
    out = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            own = words[i : i + length]
            if length >= max(6, 4 * q) and not any(own[r:] == own[:-r] for r in range(1, q)):
                out.append((i, length, q))
            i = max(i + 1, end)
    return sorted(out, key=lambda run: (run[0], run[2]))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few different words, half of them with an end that repeats."""
    rnd, out = random.Random(1), []
    for _ in range(1500):
        n, kinds = rnd.randint(0, 60), rnd.choice([1, 2, 3, 7])
        words = [rnd.choice("a b c d ée f g".split()[:kinds]) for _ in range(n)]
        if n and rnd.random() < 0.5:
            start = rnd.randrange(n)
            period = rnd.randint(1, max(1, (n - start) // 4))
            words = [words[i] if i < start else words[start + (i - start) % period] for i in range(n)]
        out.append(rnd.choice(["", "\n"]) + rnd.choice([" ", " \t"]).join(words) + rnd.choice(["", " "]))
    long = [f"w{i % 7001}" for i in range(30_000)]
    return [*out, None, "", "   ", "A a A a A a A a", " ".join(long), "x " * 20_000]


def test_runs_and_collapsed_texts(spark, texts):
    docs = spark.createDataFrame([(i // 2, text) for i, text in enumerate(texts)], "doc_id long, text string")
    found = periodic_runs.periodic_runs(docs.withColumn("runs", F.lit(1)))
    got = sorted((r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in found.collect())
    want = []
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 100 else [(0, len(words), 7001 if "w1" in words else 1)]
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        want.append((i // 2, runs, " ".join(w for at, w in enumerate(words) if at not in dropped)))
    assert got == sorted(want)


def test_report(spark):
    text = "so so so so so so then on and on and on and on and on"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, none = periodic_runs.run_report(periodic_runs.periodic_runs(docs)).orderBy("doc_id").collect()
    assert tuple(one[:6]) == (1, 2, 7, 9, 2, 4500)
    assert one.runs_sha256 == hashlib.sha256(b"0,6,1\n7,9,2\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"so then on and").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(none) == (2, 0, None, None, None, None, empty, empty)


def test_no_documents(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
