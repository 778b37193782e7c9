"""Keyed aggregates: counts, first occurrences and the latest row per key.

All are two-phase hash aggregates (map-side partial results, then one shuffle on the key), so a
key holding much of the input sends one partial row per map task, not all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: list[str], name: str = "ct") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_sql(spark: SparkSession, df: DataFrame, view: str = "readings") -> DataFrame:
    """Readings per (id, ts) as SQL text over a registered view; a null ts is its own group."""
    df.createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, ts, count(id) AS ct FROM {view} WHERE id IS NOT NULL GROUP BY id, ts")


def first_occurrence(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Each key once, with the order columns of its first occurrence."""
    first = F.min(F.struct(*[F.col(o) for o in order])).alias("_first")
    return df.groupBy(key).agg(first).select(key, *[F.col(f"_first.{o}").alias(o) for o in order])


def latest_by(df: DataFrame, key: str | list[str], order: Column, values: list[str]) -> DataFrame:
    """The values of each key's latest row by ``order`` (the last arrival wins)."""
    keys = [key] if isinstance(key, str) else key
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), order).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])
