"""Sinks: CSV round trip, pipelined hash writes and bulk documents through recording clients."""

from __future__ import annotations

import json
import os
import tempfile
import time

from pyspark.sql import functions as F

from emberflow.sinks import files, jdbc, kafka, keyvalue


class RecordingClient:
    """Stands in for a Redis or search client: appends every call to a file under /tmp."""

    def __init__(self, path):
        self.path = path
        self.pending = []

    def pipeline(self):
        return self

    def hset(self, name, field, value):
        self.pending.append(["hset", name, field, value])

    def execute(self):
        with open(self.path, "a") as f:
            for p in self.pending:
                f.write(json.dumps(p) + "\n")
        self.pending = []

    def bulk(self, actions):
        with open(self.path, "a") as f:
            for a in actions:
                f.write(json.dumps(["index", a]) + "\n")

    def close(self):
        pass


def _records(folder):
    out = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as f:
            out += [json.loads(line) for line in f]
    return out


def test_csv_round_trip_keeps_spaces_and_nulls(spark):
    # Ids with edge spaces and a comma are made up for the test.
    df = spark.createDataFrame([(" sensor_1", 1.5), ("sensor_2 ", None), ("a,b", float("nan")), (None, 3.0)],
                               "id string, temp double")
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/out"
    files.append_csv(df, folder)
    back = files.read_csv(spark, folder, "id STRING, temp DOUBLE").collect()
    norm = sorted(((r["id"] or "", "nan" if r["temp"] != r["temp"] else r["temp"]) for r in back), key=str)
    assert norm == sorted([(" sensor_1", 1.5), ("sensor_2 ", None), ("a,b", "nan"), ("", 3.0)], key=str)


def test_hash_fields_are_written_once_per_field(spark):
    folder = tempfile.mkdtemp(prefix="hash-", dir="/tmp")
    df = spark.createDataFrame([("sensor_1", "35"), ("sensor_6", "36")], "field string, value string")
    keyvalue.write_hash(df.repartition(2), lambda: RecordingClient(f"{folder}/{os.getpid()}-{id(object())}"), "sensor")
    got = sorted(tuple(r[1:]) for r in _records(folder))
    assert got == [("sensor", "sensor_1", "35"), ("sensor", "sensor_6", "36")]


def test_bulk_documents_with_and_without_ids(spark):
    folder = tempfile.mkdtemp(prefix="docs-", dir="/tmp")
    df = spark.createDataFrame([("s1", 1, 2), ("s1", None, 1)], "id string, ts long, ct long")
    docs = keyvalue.documents(df.withColumn("doc_id", F.concat("id", F.lit("_"), F.coalesce(
        F.col("ts").cast("string"), F.lit("null")))), ["id", "ts", "ct"], id_col="doc_id")
    keyvalue.bulk_index(docs, lambda: RecordingClient(f"{folder}/{id(object())}"), "sensor")
    got = sorted((r[1]["_id"], r[1]["_source"]["ct"]) for r in _records(folder))
    assert got == [("s1_1", 2), ("s1_null", 1)]


def test_topic_table_messages(spark):
    df = spark.createDataFrame([("sensor_1", 35.8), ("sensor_1", None)], "id string, temp double")
    sink = kafka.TopicTable("t", "broker:9092", "sensor", ["id", "temp"])
    assert sorted(r["value"] for r in sink.messages(df).collect()) == ["sensor_1,", "sensor_1,35.8"]
    assert sink.messages(df).where("key IS NOT NULL").count() == 0


def test_merge_statement():
    sql = jdbc.merge_statement("sensor_temp", "sensor_temp_staging", ["id"], ["id", "temp"])
    assert sql == ("MERGE INTO sensor_temp t USING sensor_temp_staging s ON t.id = s.id "
                   "WHEN MATCHED THEN UPDATE SET temp = s.temp "
                   "WHEN NOT MATCHED THEN INSERT (id, temp) VALUES (s.id, s.temp)")


def test_mysql_statement_updates_existing_keys():
    assert jdbc.mysql_statement("sensor_temp", "staged", ["id"], ["id", "temp"]) == (
        "INSERT INTO sensor_temp (id, temp) SELECT id, temp FROM staged ON DUPLICATE KEY UPDATE temp = VALUES(temp)")
    assert jdbc.mysql_statement("seen", "staged", ["id"], ["id"]).endswith("ON DUPLICATE KEY UPDATE id = VALUES(id)")


def test_count_documents_are_replaced_over_a_restart(spark, tmp_path):
    """The client writes what it is sent to a file for each process. Readings are made up."""
    from emberflow.streaming import jobs
    sent, schema = str(tmp_path / "sent"), "seq long, id string, ts long"
    os.makedirs(sent)

    class Client:
        def bulk(self, actions):
            with open(f"{sent}/{os.getpid()}", "a") as f:
                f.writelines(json.dumps([time.time(), a]) + "\n" for a in actions)

    for name, rows in (("a", [(1, "x", 5), (2, "x", 5), (3, "y", None)]), ("b", [(2, "x", 5), (4, "x", 5), (5, None, 1)])):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "live" / name))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "live" / "*"))
        jobs.upsert_count_documents(stream, str(tmp_path / "ckpt"), Client, "counts", trigger={"availableNow": True}).awaitTermination()
    actions = sorted((json.loads(line) for f in os.listdir(sent) for line in open(f"{sent}/{f}")), key=lambda a: a[0])
    assert {a["_id"]: a["_source"]["ct"] for _, a in actions} == {"x_5": 3, "y_null": 1}
