"""Python callbacks: whole-window functions, per-task resources and keyed folds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from emberflow.operators import callbacks, windows
from emberflow.session import ship_package


def test_window_apply_with_python_function_equals_count(spark):
    ship_package(spark)
    t0 = dt.datetime(2024, 5, 1)
    rows = [("a", t0 + dt.timedelta(seconds=s)) for s in (0, 1, 4, 5, 11)] + [("b", t0)]
    df = spark.createDataFrame(rows, "word string, at timestamp")
    by_fn = windows.window_apply(df, "word", "at", "5 seconds", fn=len)
    by_agg = windows.window_apply(df, "word", "at", "5 seconds")
    assert sorted(by_fn.collect()) == sorted(by_agg.collect())
    assert sorted(r["ct"] for r in by_agg.collect()) == [1, 1, 1, 3]


@pytest.mark.parametrize("fails", [False, True])
def test_rich_map_closes_its_resource_also_on_failure(spark, tmp_path, fails):
    ship_package(spark)
    log = str(tmp_path / "calls")

    def note(word):
        with open(log, "a") as f:
            f.write(word + " ")

    def pass_on(batch, resource):
        if fails:
            raise ValueError("bad batch")
        return batch

    df = spark.range(0, 10, 1, 1)
    out = callbacks.rich_map(df, pass_on, df.schema, setup=lambda: note("open"), teardown=lambda _: note("close"))
    if fails:
        with pytest.raises(PySparkException, match="bad batch"):
            out.collect()
    else:
        assert len(out.collect()) == 10
    with open(log) as f:
        assert f.read() == "open close "


def test_running_reduce_matches_latest_max(spark):
    ship_package(spark)
    df = spark.createDataFrame([(1, "a", 100, 33.0), (2, "a", 101, 35.0), (3, "a", 102, 34.0)],
                               "seq long, id string, ts long, temp double")

    def latest_max(acc, row):
        return {**row, "temp": max(acc["temp"], row["temp"])}

    out = callbacks.running_reduce(df, "id", "seq", latest_max, df.schema)
    assert [(r["ts"], r["temp"]) for r in out.orderBy("seq").collect()] == [(100, 33.0), (101, 35.0), (102, 35.0)]
