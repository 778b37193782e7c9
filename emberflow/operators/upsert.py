"""Upserts expressed as DataFrames: the table a keyed merge leaves behind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merged_table(current: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``changes`` replace rows of ``current`` with the same key; other rows stay.

    ``changes`` must hold one row per key. Applying the same changes again gives the same
    table, so a batch can be repeated safely after a failure.
    """
    changed = changes.select(*current.columns).withColumn("_changed", F.lit(True)).alias("n")
    both = current.alias("o").join(changed, on=keys, how="full_outer")
    return both.select(*[F.col(c) if c in keys else
                         F.when(F.col("_changed"), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
                         for c in current.columns])
