"""Declared schemas of the stored tables and readers that apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from emberflow.session import table_path

READINGS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("arrived", T.TimestampType()),
])

MESSAGES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

SENSOR_TEMP_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("temp", T.DoubleType()),
])

SENSOR_COUNTS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ct", T.LongType()),
])

SENSOR_NAMES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "kafka_messages": MESSAGES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "sensor_temp": SENSOR_TEMP_SCHEMA,
    "sensor_counts": SENSOR_COUNTS_SCHEMA,
    "sensor_names": SENSOR_NAMES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the same table as a stream: every Parquet file of it that appears is new input."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The pattern matches a single file as well as a folder of part files.
    return reader.parquet(f"{table_path(data_dir, name)}*")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def messages(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """The message log; a topic filter is pushed down to the Parquet scan."""
    df = read_table(spark, data_dir, "kafka_messages")
    return df if topic is None else df.where(df.topic == topic)


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")
