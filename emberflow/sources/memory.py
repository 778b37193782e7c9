"""Typed in-memory records, for small fixed inputs and tests."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SENSOR_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("temp", T.DoubleType()),
])


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType = SENSOR_SCHEMA) -> DataFrame:
    """A DataFrame of the given rows with a declared schema (nothing is inferred)."""
    return spark.createDataFrame(list(rows), schema)
