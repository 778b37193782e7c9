"""Shared fixtures: one local Spark session, the data folders, and result comparison helpers."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from emberflow.session import build_session

TABLES = ["readings", "kafka_messages", "text_lines", "sensor_temp", "sensor_counts", "sensor_names"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("emberflow-tests", master="local[4]", shuffle_partitions=4,
                            **{"spark.driver.memory": "4g", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="emberflow-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalize(rows, columns) -> list[tuple]:
    out = []
    for r in rows:
        out.append(tuple(_norm_value(r[c] if not isinstance(r, tuple) else r[i]) for i, c in enumerate(columns)))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return cols, normalize(rows, cols)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    return cols, normalize(rows, cols)


def assert_same(df, con, sql: str) -> None:
    """The DataFrame and the SQL give the same rows as a multiset, with the same column names."""
    cols, got = spark_rows(df)
    dcols, want = duck_rows(con, sql)
    assert cols == dcols, (cols, dcols)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")


def assert_same_frames(got, want) -> None:
    """Two DataFrames hold the same rows as a multiset (NaN equal to NaN, doubles rounded)."""
    cols = want.columns
    g = normalize([tuple(r[c] for c in cols) for r in got.select(*cols).collect()], cols)
    w = normalize([tuple(r[c] for c in cols) for r in want.collect()], cols)
    assert len(g) == len(w), (len(g), len(w))
    assert g == w
