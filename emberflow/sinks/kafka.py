"""Message payloads and writers for a Kafka topic.

The payload is a DataFrame with ``key`` and ``value`` strings, which is what the Spark Kafka sink
consumes; building it needs no broker, so it is checked without one. Delivery is at least once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def payload(df: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """Rows as messages: ``key`` (null for unkeyed messages) and ``value`` text."""
    k = F.lit(None).cast("string") if key is None else key.cast("string")
    return df.select(k.alias("key"), value.cast("string").alias("value"))


def write_topic(messages: DataFrame, servers: str, topic: str, **options: str) -> None:
    """Publish a batch of messages to a topic."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).options(**options).save())


def stream_topic(messages: DataFrame, servers: str, topic: str, checkpoint: str, **options: str) -> StreamingQuery:
    """Publish a stream of messages to a topic (at least once)."""
    return (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).options(**options).start())


class TopicTable:
    """A topic declared as a sink table: rows inserted into it become CSV or raw messages."""

    def __init__(self, name: str, servers: str, topic: str, columns: list[str]):
        self.name, self.servers, self.topic, self.columns = name, servers, topic, columns

    def messages(self, rows: DataFrame) -> DataFrame:
        from emberflow.functions.format import csv_pair
        if len(self.columns) == 2:
            value = csv_pair(F.col(self.columns[0]), F.col(self.columns[1]))
        else:
            value = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in self.columns])
        return payload(rows.select(*self.columns), value)

    def insert(self, rows: DataFrame) -> None:
        write_topic(self.messages(rows), self.servers, self.topic)
