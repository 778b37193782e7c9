"""Shared inputs of the jobs: cleaned readings and the chunking of their arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.operators.clean import one_reading_per_seq, usable_temp
from emberflow.plans.scan import DEFAULT_ROWS_PER_CHUNK, GLOBAL_ROWS_PER_CHUNK, Chunking
from emberflow.sources import tables


def readings(spark: SparkSession, data_dir: str, columns: list[str], need_id: bool = False,
             need_ts: bool = False, need_temp: bool = False, need_number: bool = False) -> DataFrame:
    """Readings with one row per ``seq``, projected to ``columns`` and filtered on nulls.

    The filters run before the deduplication (copies are identical rows, so this is the same
    result) and reach the Parquet scan as pushed filters.
    """
    df = tables.readings(spark, data_dir)
    cond = F.lit(True)
    if need_id:
        cond = cond & F.col("id").isNotNull()
    if need_ts:
        cond = cond & F.col("ts").isNotNull()
    if need_temp:
        cond = cond & F.col("temp").isNotNull()
    if need_number:
        cond = cond & usable_temp("temp")
    cols = list(dict.fromkeys(["seq", *columns]))
    return one_reading_per_seq(df.where(cond).select(*cols))


def seq_chunking(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> Chunking:
    """Chunks of the readings' arrival order (one small job over ``seq``)."""
    return Chunking.measure(tables.readings(spark, data_dir).select("seq"), "seq", rows_per_chunk)


def global_chunking(spark: SparkSession, data_dir: str, rows_per_chunk: int = GLOBAL_ROWS_PER_CHUNK) -> Chunking:
    """Finer chunks of the arrival order for scans over all sensors together (the watermark)."""
    return seq_chunking(spark, data_dir, rows_per_chunk)


def seq_chunkings(spark: SparkSession, data_dir: str, *rows_per_chunk: int) -> list[Chunking]:
    """Several chunkings of the arrival order from one statistics job."""
    statistics = Chunking.statistics(tables.readings(spark, data_dir), "seq")
    return [Chunking.from_statistics(statistics, rows) for rows in rows_per_chunk]


# DuckDB: readings with one row per seq (copies are identical rows).
READINGS_CTE = "r AS (SELECT DISTINCT seq, id, ts, temp, arrived FROM readings)"


def nan_sql(col: str) -> str:
    """DuckDB test for NaN that survives its statistics: Parquet min/max exclude NaN, so the
    optimizer may fold ``isnan(col)`` to false on a Parquet view."""
    return f"(lower(CAST({col} AS VARCHAR)) LIKE '%nan')"


# DuckDB: a double printed as the JVM prints it (NaN as NaN, null as null).
TEMP_TEXT = f"CASE WHEN temp IS NULL THEN 'null' WHEN {nan_sql('temp')} THEN 'NaN' ELSE CAST(temp AS VARCHAR) END"
