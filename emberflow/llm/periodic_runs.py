"""Stretches of a text in which the same words come round again and again.

The search builds a dictionary of basic factors: every run of 1, 2, 4, 8, ... words gets a name, made from
the names of its two halves. Where a factor comes again soon, the distance to its next occurrence proposes a
period, and neighbouring positions with the same distance form one run.

A factor at least as long as the period can't recur earlier than one period later, or the period would not be
the smallest. So each period is read off the shortest factors that are no shorter than it, every run is found
once, and its first and last position are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberflow.llm.words import Texts, Words, mix, slices, words
from emberflow.session import ship_package

LEAST_WORDS = 6
LEAST_PERIODS = 4
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_runs(found: Words, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """All runs as rows (text, first word in all texts, length, period), by text, start and period.

    `least_periods` must be 3 or more: a shorter run may hold no repeated factor as long as its period.
    """
    if least_periods < 3:
        raise ValueError("runs of fewer than 3 periods can't be told from chance repeats")
    of, ends = found.text_index(), found.offsets[1:]
    longest_period = np.diff(found.offsets) // least_periods
    names, at, length, runs = found.hash.copy(), np.arange(len(of)), 1, []
    while len(at):
        order = np.argsort(names[at], kind="stable")
        here, after = at[order[:-1]], at[order[1:]]
        soon = (names[here] == names[after]) & (of[here] == of[after])
        soon &= after - here <= longest_period[of[here]]
        here, after = here[soon], after[soon]
        # Half a factor may still be too short for its period, so only longer distances count.
        near = (after - here <= length) & (2 * (after - here) > length)
        start = np.sort(here[near])
        if len(start):
            distance = np.zeros(len(of), np.int64)
            distance[here] = after - here
            period = distance[start]
            first = np.flatnonzero(np.append(True, (np.diff(start) != 1) | (np.diff(period) != 0)))
            last = np.append(first[1:], len(start)) - 1
            words_in_run = start[last] - start[first] + length + period[first]
            whole = words_in_run >= np.maximum(least_words, least_periods * period[first])
            runs.append(np.stack([of[start[first]], start[first], words_in_run, period[first]], axis=1)[whole])
        # A longer factor can only recur where both of its halves do.
        again = np.zeros(len(of) + 1, bool)
        again[here] = again[after] = True
        at = np.flatnonzero(again)
        at = at[at + 2 * length <= ends[of[at]]]
        at = at[again[at + length]]
        names[at] = mix(names[at] * _MULTIPLIER + names[at + length])
        length *= 2
    out = np.concatenate(runs) if runs else np.zeros((0, 4), np.int64)
    return out[np.lexsort((out[:, 3], out[:, 1]))]


def collapse(part: Texts, found: Words, runs: np.ndarray) -> pa.StringArray:
    """The texts with one period left of each run, and one space between words."""
    change = np.zeros(len(found.start) + 1, np.int64)
    np.add.at(change, runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, runs[:, 1] + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    of = found.text_index()[kept]
    follows = np.append(of[1:] == of[:-1], False)[: len(kept)]
    data = part.data.copy()
    data[found.end[kept[follows]]] = 32
    inside = np.zeros(len(data) + 1, np.int8)
    inside[found.start[kept]] += 1
    inside[found.end[kept] + follows] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    offsets = np.concatenate(([0], np.cumsum(inside)))[part.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(part), pa.py_buffer(offsets), pa.py_buffer(data[inside]))


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Find the runs of each text of `docs` (doc_id, text), and the text without its repetitions.

    A run is a stretch of at least `least_words` words and `least_periods` periods in which every word equals
    the one a period before, and which can't be made longer; its period is the smallest. Returns doc_id; runs,
    an array of (start, length, period) in words, by start and period; and collapsed, the words that no run
    repeats, with single spaces. Null and empty texts have no runs and collapse to the empty text. Repeated
    rows give a row each; other columns are ignored. A task holds a few megabytes of text at a time, or one text.
    """
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found = words(part, lower=False)
                runs = find_runs(found, least_words, least_periods)
                collapsed = collapse(part, found, runs)
                bounds = np.searchsorted(runs[:, 0], np.arange(len(part) + 1)).astype(np.int32)
                columns = [runs[:, 1] - found.offsets[runs[:, 0]], runs[:, 2], runs[:, 3]]
                rows = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part)), pa.ListArray.from_arrays(bounds, rows), collapsed],
                    ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """One row of figures and digests for each row of :func:`periodic_runs`.

    n_runs; start, length, period and exponent_milli (1000 times the number of periods, rounded down) of the
    longest run, the first on ties, null without runs; and SHA-256 digests of the list of runs and of the
    collapsed text.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"),
                                                                 (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.withColumn("_l", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_l.s")).alias("start"), F.col("_l.length").alias("length"),
        (-F.col("_l.p")).alias("period"),
        F.floor(F.expr("1000 * _l.length div -_l.p")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
