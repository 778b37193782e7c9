"""Removing redelivered copies and unusable rows before the real work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per identity key, for sources that deliver at least once.

    Planned as a two-phase aggregate, so copies collapse before the shuffle: a key with very
    many copies costs one row per map task, not a hot reducer.
    """
    return df.dropDuplicates(keys)


def one_per_identity(df: DataFrame, identity: list[str]) -> DataFrame:
    """Keep one row per identity, for sources whose redelivered copies are identical rows.

    Grouping on the identity together with the other exact-valued columns gives the same rows,
    lets filters on those columns (an id, a topic, a time range) pass below the deduplication
    into the scan, and keeps the aggregate a hash aggregate (no per-group ``first`` of a string).
    Floating-point columns stay out of the key, because grouping normalises -0.0 and NaN.
    """
    exact = [f.name for f in df.schema.fields
             if f.name not in identity and not isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return one_per_key(df, [*identity, *exact])


def one_reading_per_seq(df: DataFrame) -> DataFrame:
    """Readings repeated with the same ``seq`` are copies of one reading."""
    return one_per_identity(df, ["seq"])


def usable_temp(temp: Column | str = "temp") -> Column:
    """A temperature that is present and a number (not NaN)."""
    t = F.col(temp) if isinstance(temp, str) else temp
    return t.isNotNull() & ~F.isnan(t)


def above(temp: Column | str, threshold: float) -> Column:
    """Strictly above the threshold; NaN, which Spark orders above every number, is not."""
    t = F.col(temp) if isinstance(temp, str) else temp
    return (t > F.lit(threshold)) & ~F.isnan(t)
