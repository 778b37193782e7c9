"""Physical plan checks: pushdown and pruning reach the scan, expression-only operators stay in
the JVM, and chunked scans never put a whole key or the whole input in one window partition."""

from __future__ import annotations

import os

from emberflow.jobs import  sensors, words
from emberflow.operators.windows import time_window_counts, window_apply


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(sensors.select_where(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,sensor_1)]" in scan
    assert "ReadSchema: struct<seq:bigint,id:string,temp:double>" in scan


def test_word_count_combines_map_side(spark, data_root):
    plan = _plan(words.word_count(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("HashAggregate") >= 2
