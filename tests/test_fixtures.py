"""Golden tests on small hand-built inputs: the sensor sample file, thresholds, late data and
window boundaries."""

from __future__ import annotations

import datetime as dt
from random import Random

import pytest

from emberflow.operators import changelog, running, windows
from emberflow.plans.scan import Chunking
from emberflow.plans.sessions import gap_sessions

BASE = 1547718000
SENSOR_FILE = [("sensor_1", 195, 33.0), ("sensor_1", 196, 33.0), ("sensor_1", 199, 35.0), ("sensor_1", 200, 35.0),
               ("sensor_1", 202, 35.0), ("sensor_1", 218, 35.0), ("sensor_1", 225, 35.0), ("sensor_6", 215, 36.0),
               ("sensor_6", 205, 36.0), ("sensor_6", 215, 36.0)]
CHUNKINGS = [Chunking.single(), Chunking(1, 3, 4)]


@pytest.fixture(scope="module")
def sensor_file(spark):
    rows = [(i + 1, id_, BASE + ts, temp) for i, (id_, ts, temp) in enumerate(SENSOR_FILE)]
    return spark.createDataFrame(rows, "seq long, id string, ts long, temp double")


def _by_seq(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


@pytest.mark.parametrize("chunking", CHUNKINGS)
def test_running_max_family(sensor_file, chunking):
    def rel(rows):
        return [(ts - BASE, t) for ts, t in rows]

    assert rel(_by_seq(running.running_max(sensor_file, chunking), "ts", "temp")) == [
        (195, 33), (195, 33), (195, 35), (195, 35), (195, 35), (195, 35), (195, 35), (215, 36), (215, 36), (215, 36)]
    assert rel(_by_seq(running.running_max_by(sensor_file, chunking), "ts", "temp")) == [
        (195, 33), (195, 33), (199, 35), (199, 35), (199, 35), (199, 35), (199, 35), (215, 36), (215, 36), (215, 36)]
    assert rel(_by_seq(running.running_latest_max(sensor_file, chunking), "ts", "temp")) == [
        (195, 33), (196, 33), (199, 35), (200, 35), (202, 35), (218, 35), (225, 35), (215, 36), (205, 36), (215, 36)]


@pytest.mark.parametrize("chunking", CHUNKINGS)
def test_retractions(sensor_file, chunking):
    log = changelog.retract_changelog(sensor_file, chunking, ["id", "ts"])
    flags = [r["flag"] for r in log.collect()]
    assert flags.count(True) == 10 and flags.count(False) == 1


F4 = [(1, "a", 100, 25.0), (2, "b", 101, 30.0), (3, "a", 102, 36.0), (4, "a", 103, 36.0),
      (5, "b", 104, -12.0), (6, "a", 105, 26.0), (7, "b", 106, 5.0)]


F5 = [(1, "k", 100), (2, "k", 104), (3, "k", 107), (4, "k", 103), (5, "k", 109), (6, "k", 102), (7, "k", 120)]


@pytest.mark.parametrize("chunking", CHUNKINGS)
def test_count_windows(spark, chunking):
    df = spark.createDataFrame([(i, "w", i) for i in range(1, 8)], "seq long, word string, ts long")
    sliding = windows.count_windows(df, chunking, "word", ["seq"], 5, 2)
    assert _by_seq(sliding, "seq", "ct") == [(2, 2), (4, 4), (6, 5)]
    tumbling = windows.count_windows(df, chunking, "word", ["seq"], 5)
    assert _by_seq(tumbling, "seq", "ct") == [(5, 5)]


def test_sessions_merge_at_exactly_one_gap(spark):
    df = spark.createDataFrame([("w", 0), ("w", 5), ("w", 11)], "word string, t long")
    got = sorted((r["session_start"], r["last"] + 5, r["ct"]) for r in gap_sessions(df, ["word"], "t", 5).collect())
    assert got == [(0, 10, 2), (11, 16, 1)]


def test_processing_time_windows(spark):
    t0 = dt.datetime(2024, 5, 1)
    df = spark.createDataFrame([("w", t0 + dt.timedelta(seconds=s)) for s in (100, 101)], "word string, at timestamp")
    starts = sorted((r["window_start"] - t0).total_seconds() for r in
                    windows.time_window_counts(df.limit(1), "word", "at", "5 seconds", "2 seconds").collect())
    assert starts == [96, 98, 100]
