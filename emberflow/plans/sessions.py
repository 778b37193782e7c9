"""Gap sessions per key without sorting a whole key in one task.

Two times of a key belong to one session when no gap larger than ``gap`` separates them. Inside
an epoch-aligned bucket of width ``gap`` no two times can be more than ``gap`` apart, so session
boundaries only fall between buckets. The rows are first reduced to one row per
``(key, bucket)`` (a partial aggregate, so a hot key costs one row per bucket and map task), and
sessions are formed over that small table, whose size per key is bounded by the key's time span
divided by the gap, not by its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(df: DataFrame, keys: list[str], time: str, gap: int) -> DataFrame:
    """One row per key and session: ``session_start`` (first time), ``last`` (last time), ``ct``.

    ``time`` is an integral column; times exactly ``gap`` apart stay in one session.
    """
    t = F.col(time)
    buckets = (df.where(t.isNotNull())
               .groupBy(*keys, (t - F.pmod(t, F.lit(gap))).alias("_bucket"))
               .agg(F.min(time).alias("_first"), F.max(time).alias("_last"), F.count(F.lit(1)).alias("_ct")))
    w = Window.partitionBy(*keys).orderBy("_bucket")
    starts = buckets.withColumn(
        "_start", F.when(F.lag("_last").over(w).isNull() | (F.col("_first") - F.lag("_last").over(w) > gap),
                         F.col("_first")))
    sessions = starts.withColumn(
        "session_start", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (sessions.groupBy(*keys, "session_start")
            .agg(F.max("_last").alias("last"), F.sum("_ct").alias("ct")))
