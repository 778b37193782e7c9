"""Text renderings of readings, matching the JVM's number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c: Column | str, null_text: str | None = "null") -> Column:
    """A number as the JVM prints it: 33 as ``33.0``, NaN as ``NaN``; null as ``null_text``."""
    text = _col(c).cast("string")
    return text if null_text is None else F.coalesce(text, F.lit(null_text))


def reading_line(id_: Column | str = "id", ts: Column | str = "ts", temp: Column | str = "temp") -> Column:
    """The line ``id,ts,temp``; a null field prints as ``null``."""
    return F.concat(F.coalesce(_col(id_), F.lit("null")), F.lit(","),
                    number_text(ts), F.lit(","), number_text(temp))


def csv_pair(first: Column | str, second: Column | str) -> Column:
    """Two fields as one CSV record: a null field is empty, a field holding a comma or quote is quoted."""
    def field(c: Column) -> Column:
        text = c.cast("string")
        quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
        return F.coalesce(F.when(text.rlike('[,"\\r\\n]'), quoted).otherwise(text), F.lit(""))
    return F.concat(field(_col(first)), F.lit(","), field(_col(second)))
