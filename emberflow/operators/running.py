"""Per-key running aggregates that emit one row per input row, in an explicit order.

All of them are built on :func:`emberflow.plans.scan.keyed_scan`, so a sensor or word holding
a large share of the input is split across tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.operators.clean import above
from emberflow.plans.scan import Chunking, Running, keyed_scan


def running_max(df: DataFrame, chunking: Chunking, key: str = "id", order: str = "seq") -> DataFrame:
    """Highest temp so far, with the timestamp of the key's first row (not of the maximum)."""
    out = keyed_scan(df, [key], [order], [
        Running("_first", "min", F.struct(F.col(order).alias("o"), F.col("ts").alias("v"))),
        Running("_max", "max", F.col("temp")),
    ], chunking)
    return out.select(order, key, F.col("_first.v").alias("ts"), F.col("_max").alias("temp"))


def running_max_by(df: DataFrame, chunking: Chunking, key: str = "id", order: str = "seq") -> DataFrame:
    """The whole row with the highest temp so far; among equal temps the earliest wins."""
    best = F.struct(F.col("temp").alias("temp"), (-F.col(order)).alias("neg_order"), F.col("ts").alias("ts"))
    out = keyed_scan(df, [key], [order], [Running("_best", "max", best)], chunking)
    return out.select(order, key, F.col("_best.ts").alias("ts"), F.col("_best.temp").alias("temp"))


def running_latest_max(df: DataFrame, chunking: Chunking, key: str = "id", order: str = "seq") -> DataFrame:
    """The current row's timestamp with the highest temp so far."""
    out = keyed_scan(df, [key], [order], [Running("_max", "max", F.col("temp"))], chunking)
    return out.select(order, key, "ts", F.col("_max").alias("temp"))


def running_sum(df: DataFrame, chunking: Chunking, value: str = "temp", key: str = "id",
                order: str = "seq", name: str = "total") -> DataFrame:
    """Running sum of a value column; on a column of ones it is a running count."""
    out = keyed_scan(df, [key], [order], [Running(name, "sum", F.col(value))], chunking)
    return out.select(order, key, name)


def running_count(df: DataFrame, chunking: Chunking, keys: list[str], order: list[str],
                  name: str = "n") -> DataFrame:
    """Number of the key's rows up to and including this one (1 for its first)."""
    return keyed_scan(df, keys, order, [Running(name, "sum", F.lit(1).cast("long"))], chunking)


def with_previous(df: DataFrame, chunking: Chunking, value: str, key: str = "id", order: str = "seq",
                  name: str = "last_value") -> DataFrame:
    """Add the value of the key's previous row in order (null for its first row)."""
    prev = F.struct(F.col(order).alias("o"), F.col(value).alias("v"))
    out = keyed_scan(df, [key], [order], [Running("_prev", "max", prev)], chunking, inclusive=False)
    return out.withColumn(name, F.col("_prev.v")).drop("_prev")


def side_totals(df: DataFrame, chunking: Chunking, key: str = "id", order: str = "seq") -> DataFrame:
    """How many keys are high and how many low, each time a key appears or changes sides (NaN is low)."""
    tagged = df.withColumn("status", F.when(above("temp", 30.0), "high").otherwise("low"))
    known = with_previous(tagged, chunking, "status", key, order, name="before")
    changes = known.where(~F.col("status").eqNullSafe(F.col("before"))).select(order, key, "status", "before")

    def change(side: str) -> Column:
        return ((F.col("status") == side).cast("long")
                - F.coalesce(F.col("before") == side, F.lit(False)).cast("long"))

    out = keyed_scan(changes, [], [order], [Running(side, "sum", change(side)) for side in ("high", "low")], chunking)
    return out.select(order, key, "status", "high", "low")


def temp_jump_alerts(df: DataFrame, chunking: Chunking, limit: float = 10.0, mode: str = "delta",
                     key: str = "id", order: str = "seq") -> DataFrame:
    """Alerts on temperature changes, with the previous temperature of the sensor.

    ``mode="delta"``: the sensor has an earlier reading and ``abs(temp - last_temp) > limit``.
    ``mode="absolute"``: ``abs(temp) > limit``, first readings included with a null last_temp.
    """
    out = with_previous(df, chunking, "temp", key, order, name="last_temp")
    if mode == "delta":
        cond = F.col("last_temp").isNotNull() & (F.abs(F.col("temp") - F.col("last_temp")) > F.lit(limit))
    elif mode == "absolute":
        cond = F.abs(F.col("temp")) > F.lit(limit)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return out.where(cond).select(order, key, "last_temp", "temp")
