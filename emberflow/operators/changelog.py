"""Changelog (retract) form of a continuously updated count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberflow.plans.scan import Chunking
from emberflow.operators.running import running_count


def retract_changelog(df: DataFrame, chunking: Chunking, keys: list[str], order: str = "seq") -> DataFrame:
    """For the n-th row of a group: ``(true, n)`` and, when ``n > 1``, ``(false, n - 1)``.

    Adding the true counts and subtracting the false ones per group ends at the final count.
    Group keys may be null: a null forms its own group.
    """
    surrogate = []
    prepared = df
    for k in keys:
        prepared = (prepared.withColumn(f"_isnull_{k}", F.col(k).isNull())
                    .withColumn(f"_key_{k}", F.coalesce(F.col(k).cast("string"), F.lit(""))))
        surrogate += [f"_isnull_{k}", f"_key_{k}"]
    numbered = running_count(prepared, chunking, surrogate, [order], name="_n")
    flags = F.explode(F.when(F.col("_n") > 1, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True))))
    out = numbered.select("*", flags.alias("flag"))
    return out.select(order, "flag", *keys,
                      F.when(F.col("flag"), F.col("_n")).otherwise(F.col("_n") - 1).cast("long").alias("ct"))
