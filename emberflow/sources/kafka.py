"""Kafka topics as streams of text records.

The result has the columns of the Spark Kafka source with ``key`` and ``value`` as strings, the
shape every log job here consumes; offsets are tracked in the query's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                 **options: str) -> DataFrame:
    """Subscribe to a topic; ``starting_offsets`` applies only when the checkpoint has none."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).options(**options).load())
    return as_text_records(raw)


def kafka_batch(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Read a topic's current contents as a batch."""
    raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).options(**options).load())
    return as_text_records(raw)


def as_text_records(raw: DataFrame) -> DataFrame:
    return raw.select("topic", "partition", "offset", "timestamp",
                      F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
