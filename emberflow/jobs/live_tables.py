"""Jobs that keep tables current from the live message log: latest values, counts, names and an hourly history.

Each reads the stored log as a stream to its end and returns the table afterwards. Messages may come late or
twice, and the stream may stop and resume at any point: the table is the same. Invalid messages are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.jobs.common import nan_sql
from emberflow.jobs.messages import PARSED_CTE, _msg_cte
from emberflow.operators import messages
from emberflow.operators.clean import above
from emberflow.operators.running import running_count
from emberflow.plans.scan import DEFAULT_ROWS_PER_CHUNK, Chunking
from emberflow.session import scratch_path
from emberflow.sinks.archive import archive_stream, read_archive
from emberflow.sources import tables as stored
from emberflow.streaming import tables
from emberflow.streaming.jobs import each_once

_LAST = "row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, partition DESC, \"offset\" DESC) = 1"


def _merge_topic(spark: SparkSession, data_dir: str, topic: str, parse: tables.Parse, *targets) -> None:
    log = stored.stream_table(spark, data_dir, "kafka_messages").where(F.col("topic") == topic)
    tables.merge_messages(log, parse, list(targets), scratch_path(spark, "quarantine"), scratch_path(spark, "merge-ckpt"),
                          trigger={"availableNow": True}, state_partitions=spark.sparkContext.defaultParallelism).awaitTermination()


def _latest(spark: SparkSession, data_dir: str, name: str, value: str) -> tables.MergedTable:
    """A table of last values that starts from the stored one."""
    table = tables.latest_table(scratch_path(spark, name), "id")
    table.start(tables.arrivals(stored.read_table(spark, data_dir, name), "id", value))
    return table


def kafka_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor_temp table, kept at each sensor's last-arriving temperature by the sensor topic."""
    table = _latest(spark, data_dir, "sensor_temp", "temp")
    _merge_topic(spark, data_dir, "sensor", messages.split_valid, (table, lambda good: tables.arrivals(good, "id", "temp")))
    return table.read(spark).select("id", "latest.temp")


KAFKA_UPSERT_LATEST_SQL = (
    f"WITH {PARSED_CTE}, l AS (SELECT id, temp FROM v WHERE valid QUALIFY {_LAST}) SELECT id, temp FROM l UNION ALL "
    "SELECT id, temp FROM sensor_temp WHERE id NOT IN (SELECT id FROM l)")


def upsert_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor_names table, kept at the last valid ``id,name`` line of each integer id."""
    table = _latest(spark, data_dir, "sensor_names", "name")
    _merge_topic(spark, data_dir, "names", messages.name_updates, (table, lambda good: tables.arrivals(good, "id", "name")))
    return table.read(spark).select("id", "latest.name")


UPSERT_NAMES_SQL = (
    f"WITH {_msg_cte('names')}, v AS (SELECT TRY_CAST(fs[1] AS INTEGER) AS id, fs[2] AS name, timestamp, partition, "
    "\"offset\" FROM f WHERE len(fs) >= 2 AND regexp_full_match(fs[1], '-?[0-9]+') "
    f"AND TRY_CAST(fs[1] AS INTEGER) IS NOT NULL), l AS (SELECT CAST(id AS BIGINT) AS id, name FROM v QUALIFY {_LAST}) "
    "SELECT id, name FROM l UNION ALL SELECT id, name FROM sensor_names WHERE id NOT IN (SELECT id FROM l)")


def sync_sensor_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables of latest temperatures and of reading counts, both kept current by one read of the sensor topic."""
    temps = _latest(spark, data_dir, "sensor_temp", "temp")
    counts = tables.count_table(scratch_path(spark, "sensor_counts"), "id")
    none = F.lit(None).cast("long")
    counts.start(stored.read_table(spark, data_dir, "sensor_counts").select("id", none.alias("seen"), F.col("ct").alias("stored")))
    _merge_topic(spark, data_dir, "sensor", messages.split_valid, (temps, lambda good: tables.arrivals(good, "id", "temp")),
                 (counts, lambda good: good.select("id", F.lit(1).cast("long").alias("seen"), none.alias("stored"))))
    ct = F.coalesce("seen", "stored").alias("ct")
    return (temps.read(spark).select("id", "latest.temp").join(counts.read(spark).select("id", ct), "id", "full_outer")
            .select("id", "temp", "ct"))


SYNC_SENSOR_TABLES_SQL = (
    f"WITH {PARSED_CTE}, l AS (SELECT id, temp FROM v WHERE valid QUALIFY {_LAST}), "
    "c AS (SELECT id, count(*) AS ct FROM v WHERE valid GROUP BY id), "
    "t AS (SELECT * FROM l UNION ALL SELECT id, temp FROM sensor_temp WHERE id NOT IN (SELECT id FROM l)), "
    "n AS (SELECT * FROM c UNION ALL SELECT id, ct FROM sensor_counts WHERE id NOT IN (SELECT id FROM c)) "
    "SELECT coalesce(t.id, n.id) AS id, temp, ct FROM t FULL JOIN n ON t.id = n.id")


def hourly_table(path: str) -> tables.MergedTable:
    """Temperatures per sensor and hour, in parts of a day each, so late hours rewrite their own day only."""
    sums = [F.sum(c).alias(c) for c in ("ct", "total", "high_ct")]
    return tables.MergedTable(path, lambda rows: rows.groupBy("id", "hour_start").agg(
        *sums, F.min("min_temp").alias("min_temp"), F.max("max_temp").alias("max_temp")),
        lambda: F.floor(F.col("hour_start") / 86_400))


def hourly_rows(readings: DataFrame) -> DataFrame:
    """Each reading as an hour of its own, to be combined; NaN temperatures are left out."""
    hour = F.try_subtract("ts", F.pmod("ts", F.lit(3600))).alias("hour_start")
    temp = F.col("temp")
    return readings.where(~F.isnan(temp)).select(
        "id", hour, F.lit(1).cast("long").alias("ct"), temp.alias("total"), above("temp", 30.0).cast("long").alias("high_ct"),
        temp.alias("min_temp"), temp.alias("max_temp"))


def hourly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, lowest, highest and mean temperature of each sensor and hour of event time, however late they came."""
    table = hourly_table(scratch_path(spark, "hourly"))
    _merge_topic(spark, data_dir, "sensor", messages.split_valid, (table, hourly_rows))
    return table.read(spark).select("id", "hour_start", "ct", "min_temp", "max_temp",
                                    F.round(F.col("total") / F.col("ct"), 6).alias("mean_temp"), "high_ct")


HOURLY_HISTORY_SQL = (
    f"WITH {PARSED_CTE} SELECT id, ts - ((ts % 3600) + 3600) % 3600 AS hour_start, count(*) AS ct, min(temp) AS min_temp, "
    "max(temp) AS max_temp, round(avg(temp), 6) AS mean_temp, count(*) FILTER (WHERE temp > 30) AS high_ct "
    f"FROM v WHERE valid AND NOT {nan_sql('temp')} GROUP BY ALL")


def archive_report(messages: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Messages of each topic, partition and hour of their log time, and how many offsets among them are missing.

    An offset that is archived under another hour is not missing: each message is numbered within its partition, and the
    numbers show how many messages lie between two offsets.
    """
    chunking = Chunking.measure(messages, "offset", rows_per_chunk)
    numbered = running_count(messages.select("topic", "partition", "offset", "timestamp", F.col("value").isNull().alias("empty")),
                             chunking, ["topic", "partition"], ["offset"])
    second = F.unix_seconds("timestamp")
    hours = numbered.groupBy("topic", "partition", F.timestamp_seconds(second - F.pmod(second, F.lit(3600))).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("ct"), F.count_if("empty").alias("null_ct"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), (F.max("n") - F.min("n")).alias("between"))
    return hours.withColumn("missing", F.col("last_offset") - F.col("first_offset") - F.col("between")).drop("between")


def archive_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every message of the log, once, and report per hour what arrived and what is missing."""
    log = each_once(stored.stream_table(spark, data_dir, "kafka_messages"), ["topic", "partition", "offset"])
    path = scratch_path(spark, "archive")
    archive_stream(log, path, scratch_path(spark, "archive-ckpt"), trigger={"availableNow": True}).awaitTermination()
    return archive_report(read_archive(spark, path, stored.MESSAGES_SCHEMA))


ARCHIVE_TOPICS_SQL = (
    "WITH m AS (SELECT DISTINCT topic, partition, \"offset\", timestamp, value FROM kafka_messages), "
    "n AS (SELECT *, row_number() OVER (PARTITION BY topic, partition ORDER BY \"offset\") AS n FROM m) "
    "SELECT topic, partition, date_trunc('hour', timestamp) AS hour_start, count(*) AS ct, count(*) FILTER (WHERE value IS NULL) AS null_ct, "
    "min(\"offset\") AS first_offset, max(\"offset\") AS last_offset, "
    "max(\"offset\") - min(\"offset\") - (max(n) - min(n)) AS missing FROM n GROUP BY ALL")
