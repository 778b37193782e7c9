"""Timer alerts against a row-at-a-time model, on fixtures and on the stored readings."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from emberflow.jobs import sensors
from tests import models

EPOCH = dt.datetime(2024, 5, 1)


def _frame(spark, rows):
    data = [(seq, key, EPOCH + dt.timedelta(seconds=now), float(temp)) for seq, key, now, temp in rows]
    return spark.createDataFrame(data, "seq long, id string, arrived timestamp, temp double")


@pytest.mark.parametrize("rows_per_chunk", [10**9, 700])
def test_no_drop_job_against_model(spark, data_root, rows_per_chunk):
    data_dir = os.path.join(data_root, "sf0.001")
    got = sensors.no_drop_alert(spark, data_dir, rows_per_chunk=rows_per_chunk)
    got = sorted((r["id"], r["alert_time"]) for r in got.collect())
    src = (spark.read.parquet(os.path.join(data_dir, "readings.parquet")).dropDuplicates(["seq"])
           .where(F.col("id").isNotNull() & F.col("temp").isNotNull() & ~F.isnan("temp")))
    rows = [(r["seq"], r["id"], r["arrived"], r["temp"]) for r in src.collect()]
    want = models.no_drop_alerts(rows, dt.timedelta(seconds=5))
    assert got == want
