"""Time windows over processing or event time, count windows, and whole-window functions."""

from __future__ import annotations

from math import gcd
from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberflow.plans.scan import Chunking
from emberflow.plans.sessions import gap_sessions
from emberflow.operators.running import running_count

ROWS_PER_BLOCK = 100_000


def _window(time: str, size: str, slide: str | None) -> Column:
    return F.window(time, size) if slide is None else F.window(time, size, slide)


def time_window_counts(df: DataFrame, key: str, time: str, size: str, slide: str | None = None) -> DataFrame:
    """Rows per key and window ``[start, start + size)`` every ``slide``, epoch aligned.

    A two-phase aggregate: partial counts per map task, so a hot key costs one row per window
    and task before the shuffle. Empty windows give no row. Overlapping windows add up the counts
    of the panes that they share, so no row is copied.
    """
    count = F.count(F.lit(1))
    if slide is not None:
        pane = gcd(*(pd.Timedelta(x) // pd.Timedelta(microseconds=1) for x in (size, slide)))
        df = df.groupBy(key, F.window(time, f"{pane} microseconds").alias("w")).agg(count.alias("_ct")).select(key, F.col("w.start").alias(time), "_ct")
        count = F.sum("_ct")
    return (df.groupBy(key, _window(time, size, slide).alias("w"))
            .agg(count.alias("ct"))
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ct"))


def window_apply(df: DataFrame, key: str, time: str, size: str, slide: str | None = None,
                 agg: Column | None = None,
                 fn: Callable[[pd.DataFrame], object] | None = None,
                 result_type: T.DataType = T.LongType(), drop_key: bool = True) -> DataFrame:
    """Apply a whole-window function to each key's rows in each window.

    ``agg``: an aggregate Column (JVM-side, partially aggregated; the fast path, e.g. a sum).
    Without either, the function is the number of rows.
    ``fn``: a Python function of all the window's rows as a pandas DataFrame, for logic no
    aggregate expresses; it runs per group with ``applyInPandas``. The result column is ``ct``.
    """
    if fn is None and agg is None:
        counts = time_window_counts(df, key, time, size, slide).withColumn("ct", F.col("ct").cast(result_type))
        return counts.drop(key) if drop_key else counts
    w = _window(time, size, slide)
    grouped = df.select("*", w.alias("w"))
    if fn is None:
        out = grouped.groupBy(key, "w").agg(agg.cast(result_type).alias("ct"))
    else:
        schema = T.StructType([
            T.StructField(key, df.schema[key].dataType),
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField("ct", result_type),
        ])

        def run(pdf: pd.DataFrame) -> pd.DataFrame:
            first = pdf.iloc[0]
            return pd.DataFrame({key: [first[key]], "window_start": [first["window_start"]],
                                 "window_end": [first["window_end"]], "ct": [fn(pdf)]})

        flat = grouped.select("*", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).drop("w")
        out = flat.groupBy(key, "window_start", "window_end").applyInPandas(run, schema)
        out = out.select(key, F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).alias("w"), "ct")
    cols = ([] if drop_key else [key]) + [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ct"]
    return out.select(*cols)


def session_counts(df: DataFrame, key: str, time: str, gap_seconds: int) -> DataFrame:
    """Rows per key and gap session on a timestamp column; ``session_end`` = last time + gap."""
    micros = df.select(key, F.unix_micros(F.col(time)).alias("_t"))
    gap = gap_seconds * 1_000_000
    s = gap_sessions(micros, [key], "_t", gap)
    return s.select(key, F.timestamp_micros("session_start").alias("session_start"),
                    F.timestamp_micros(F.col("last") + F.lit(gap)).alias("session_end"), "ct")


def silences(df: DataFrame, key: str, time: str, gap_seconds: int) -> DataFrame:
    """Where two neighbouring times of a key are more than ``gap_seconds`` apart: ``last_seen`` and ``back_at``.

    ``time`` is in microseconds. The last time of each key has a null ``back_at``.
    """
    sessions = gap_sessions(df, [key], time, gap_seconds * 1_000_000)
    following = F.lead("session_start").over(Window.partitionBy(key).orderBy("session_start"))
    return sessions.select(key, F.col("last").alias("last_seen"), following.alias("back_at"))


def over_last_rows(numbered: DataFrame, key: str, size: int, values: dict[str, Column],
                   n: str = "_n", rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add aggregates over each row and the ``size - 1`` rows of its key before it.

    ``n`` numbers a key's rows without gaps. They are cut into blocks by that number, and the last rows of a block are
    also sent to the next, so a task never needs a whole key.
    """
    at = F.col(n) - 1
    block = F.floor(at / rows_per_block)
    shared = at % rows_per_block > rows_per_block - size
    blocks = F.when(shared, F.array(block, block + 1)).otherwise(F.array(block))
    window = Window.partitionBy(key, "_block").orderBy(n).rowsBetween(1 - size, Window.currentRow)
    out = numbered.withColumn("_block", F.explode(blocks)).select("*", *[v.over(window).alias(name) for name, v in values.items()])
    return out.where(F.col("_block") == block).drop("_block")


def count_windows(df: DataFrame, chunking: Chunking, key: str, order: list[str], size: int,
                  slide: int | None = None, values: dict[str, Column] | None = None) -> DataFrame:
    """Count windows: every ``slide``-th row of a key emits how many of its last ``size`` rows exist.

    ``values`` adds aggregates of those rows, such as a sum or a mean of one of their columns.

    ``slide=None`` gives tumbling windows: every ``size``-th row emits ``size``, and a partial
    group at the end never fires. The n-th row of a key is numbered by a skew-safe running count.
    """
    numbered = running_count(df, chunking, [key], order, name="_n")
    if values:
        numbered = over_last_rows(numbered, key, size, values)
    step = slide or size
    emit = numbered.where(F.col("_n") % F.lit(step) == 0)
    return emit.withColumn("ct", F.least(F.col("_n"), F.lit(size)).cast("long")).drop("_n")
