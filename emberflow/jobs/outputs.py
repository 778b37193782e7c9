"""Jobs that deliver readings to files, topics, search indexes and database tables.

Each returns what its target holds afterwards (or the payload it sends), so the delivery can be
checked without the external system; the writers in :mod:`emberflow.sinks` do the sending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.functions.format import reading_line
from emberflow.jobs.common import READINGS_CTE, TEMP_TEXT, readings
from emberflow.operators import aggregates
from emberflow.operators.upsert import merged_table
from emberflow.session import scratch_path
from emberflow.sinks import files, kafka
from emberflow.sources import tables


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor_temp table after upserting each sensor's latest temperature (null included)."""
    df = readings(spark, data_dir, ["id", "temp"], need_id=True)
    latest = df.groupBy("id").agg(F.max_by("temp", "seq").alias("temp"))
    return merged_table(tables.read_table(spark, data_dir, "sensor_temp"), latest, ["id"])


UPSERT_LATEST_SQL = (f"WITH {READINGS_CTE}, l AS (SELECT id, temp FROM r WHERE id IS NOT NULL QUALIFY row_number() "
                     "OVER (PARTITION BY id ORDER BY seq DESC) = 1) SELECT id, temp FROM l UNION ALL "
                     "SELECT id, temp FROM sensor_temp WHERE id NOT IN (SELECT id FROM l)")


def upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor_counts table after merging in the reading count of every sensor."""
    counts = aggregates.count_by(readings(spark, data_dir, ["id"], need_id=True), ["id"])
    return merged_table(tables.read_table(spark, data_dir, "sensor_counts"), counts, ["id"])


UPSERT_COUNTS_SQL = (f"WITH {READINGS_CTE}, l AS (SELECT id, count(*) AS ct FROM r WHERE id IS NOT NULL GROUP BY id) "
                     "SELECT id, ct FROM l UNION ALL SELECT id, ct FROM sensor_counts WHERE id NOT IN (SELECT id FROM l)")


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append (id, temp) of every reading as headerless CSV to a new folder and read it back."""
    folder = scratch_path(spark, "readings-csv")
    files.append_csv(readings(spark, data_dir, ["id", "temp"]).select("id", "temp"), folder)
    return files.read_csv(spark, folder, "id STRING, temp DOUBLE")


WRITE_CSV_SQL = f"WITH {READINGS_CTE} SELECT id, temp FROM r"


def write_kafka_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the unkeyed messages ``id,ts,temp``, one per reading."""
    df = readings(spark, data_dir, ["id", "ts", "temp"])
    return kafka.payload(df, reading_line()).select("value")


WRITE_KAFKA_LINES_SQL = (f"WITH {READINGS_CTE} SELECT coalesce(id, 'null') || ',' || coalesce(CAST(ts AS VARCHAR), "
                         f"'null') || ',' || ({TEMP_TEXT}) AS value FROM r")


def write_kafka_csv(spark: SparkSession, data_dir: str, servers: str = "", topic: str = "sensor_out") -> DataFrame:
    """CSV messages of sensor_1's (id, temp), selected by SQL and inserted into a topic table."""
    readings(spark, data_dir, ["id", "temp"]).createOrReplaceTempView("readings")
    rows = spark.sql("SELECT id, temp FROM readings WHERE id = 'sensor_1'")
    sink = kafka.TopicTable("sensor_topic", servers, topic, ["id", "temp"])
    return sink.messages(rows).select("value")


WRITE_KAFKA_CSV_SQL = (f"WITH {READINGS_CTE} SELECT id || ',' || CASE WHEN temp IS NULL THEN '' ELSE ({TEMP_TEXT}) END "
                       "AS value FROM r WHERE id = 'sensor_1'")


def write_es_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed fields (id, temp) of sensor_1's documents, selected by SQL, appended without ids.

    ``sinks.keyvalue.documents`` turns the rows into JSON, where a NaN is null.
    """
    readings(spark, data_dir, ["id", "temp"]).createOrReplaceTempView("readings")
    return spark.sql("SELECT id, temp FROM readings WHERE id = 'sensor_1'")


WRITE_ES_APPEND_SQL = f"WITH {READINGS_CTE} SELECT id, temp FROM r WHERE id = 'sensor_1'"


def write_es_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents keyed ``id_ts`` holding the reading count of each (id, ts) group."""
    df = readings(spark, data_dir, ["id", "ts"], need_id=True)
    counts = aggregates.count_by(df, ["id", "ts"])
    doc_id = F.concat(F.col("id"), F.lit("_"), F.coalesce(F.col("ts").cast("string"), F.lit("null")))
    return counts.select(doc_id.alias("doc_id"), "id", "ts", "ct")


WRITE_ES_UPSERT_SQL = (f"WITH {READINGS_CTE} SELECT id || '_' || coalesce(CAST(ts AS VARCHAR), 'null') AS doc_id, "
                       "id, ts, count(*) AS ct FROM r WHERE id IS NOT NULL GROUP BY id, ts")
