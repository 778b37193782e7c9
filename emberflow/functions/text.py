"""Splitting text the way the JVM's ``String.split`` does, as a pure column expression."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip_trailing(v: Column, sep: str) -> Column:
    """Remove trailing separators: a plain trim for one character, a regex otherwise."""
    if len(sep) == 1:
        return F.rtrim(v, F.lit(sep))
    return F.regexp_replace(v, f"(?:{re.escape(sep)})+\\z", "")


def java_split(value: Column | str, sep: str) -> Column:
    """Split on a literal separator and drop trailing empty fields.

    Leading and inner empty fields stay, the empty string gives one empty field, a non-empty
    value made only of separators gives no field, and null gives null. Spark's ``split`` keeps
    trailing empty fields, so they are removed from the text first.
    """
    v = _col(value)
    pattern = re.escape(sep)
    stripped = _strip_trailing(v, sep)
    return (F.when(v.isNull(), F.lit(None).cast("array<string>"))
            .when(v == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def tokens(value: Column | str) -> Column:
    """Words of a line: split on the single space character only, as the word jobs do.

    Tabs and other white space stay inside tokens; case, punctuation and Unicode code points are
    kept as they are.
    """
    return java_split(value, " ")


def with_split(df, value: str, sep: str, out: str, keep: list[str] | None = None):
    """Add ``out`` = :func:`java_split` of ``value``, computing the stripped text only once.

    Two projections instead of one expression: Spark does not merge them, because that would
    copy the regular-expression work into every place the intermediate result is used.
    """
    pattern = re.escape(sep)
    cols = keep if keep is not None else [c for c in df.columns]
    v = F.col(value)
    staged = df.select(*cols, *([] if value in cols else [v]), _strip_trailing(v, sep).alias("_stripped"))
    split = (F.when(v.isNull(), F.lit(None).cast("array<string>"))
             .when(v == "", F.array(F.lit("")))
             .when(F.col("_stripped") == "", F.array().cast("array<string>"))
             .otherwise(F.split(F.col("_stripped"), pattern, -1)))
    return staged.select(*cols, split.alias(out))
