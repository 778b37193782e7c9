"""Headerless CSV folders: appended in batch, or exactly once from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

# Values are written as they are: leading and trailing spaces of ids are data, not padding.
_CSV_OPTIONS = {"header": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def append_csv(df: DataFrame, folder: str) -> None:
    """Append rows as headerless CSV files to a folder."""
    df.write.mode("append").options(**_CSV_OPTIONS).csv(folder)


def stream_csv(df: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream's rows as CSV files; the file sink's log makes each batch land once,
    also when the query restarts from its checkpoint."""
    writer = (df.writeStream.format("csv").options(**_CSV_OPTIONS)
              .option("path", folder).option("checkpointLocation", checkpoint).outputMode("append"))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_csv(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    """Read a headerless CSV folder with a declared schema; white space is kept."""
    return (spark.read.schema(schema).options(**_CSV_OPTIONS)
            .option("mode", "PERMISSIVE").csv(folder))
