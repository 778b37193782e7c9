"""Printing rows, optionally with a label, on batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def labelled(df: DataFrame, label: str | None) -> DataFrame:
    return df if label is None else df.select(F.lit(label).alias("label"), *df.columns)


def print_rows(df: DataFrame, label: str | None = None) -> None:
    """Print every row of a batch DataFrame, one partition in memory at a time."""
    for row in labelled(df, label).toLocalIterator():
        print(*row, sep=",")


def print_stream(df: DataFrame, label: str | None = None, output_mode: str = "append",
                 checkpoint: str | None = None) -> StreamingQuery:
    """Print every row of every micro-batch of a streaming DataFrame."""
    writer = df.writeStream.foreachBatch(lambda batch, _: print_rows(batch, label)).outputMode(output_mode)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
