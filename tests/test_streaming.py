"""Streaming forms: restart from the checkpoint, exactly-once ingestion and batch parity."""

from __future__ import annotations

import os
import random
import shutil
import tempfile
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from emberflow.jobs import live_tables, reports
from emberflow.jobs import sensors as sensor_jobs
from emberflow.jobs import words as word_jobs
from emberflow.operators import messages as message_ops
from emberflow.operators.text import rising_words
from emberflow.sources.tables import MESSAGES_SCHEMA, READINGS_SCHEMA, TEXT_LINES_SCHEMA
from emberflow.streaming import jobs
from emberflow.streaming import tables as merged
from tests.conftest import assert_same, assert_same_frames, duck

ONCE = {"availableNow": True}


def _split_into_files(spark, df, folder, order, parts):
    """Write a table as ``parts`` files in arrival order, so a file stream replays it in order.

    Done with Spark so that nulls and NaN stay distinct (a pandas round trip would merge them).
    """
    from pyspark.sql import Window
    order = [order] if isinstance(order, str) else order
    ranked = df.withColumn("_r", F.row_number().over(Window.orderBy(*order))).persist()
    size = -(-ranked.count() // parts)
    files = []
    for i in range(parts):
        chunk = ranked.where((F.col("_r") > i * size) & (F.col("_r") <= (i + 1) * size)).drop("_r")
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}")
        files += [os.path.join(f"{folder}/part{i:03d}", f) for f in os.listdir(f"{folder}/part{i:03d}")
                  if f.endswith(".parquet")]
    ranked.unpersist()
    return files


def _collector(folder):
    def write(batch, batch_id):
        batch.write.mode("overwrite").parquet(jobs.batch_folder(folder, batch_id))
    return write


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)


def test_running_word_count_resumes_after_stop(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    lines = spark.read.schema(TEXT_LINES_SCHEMA).parquet(os.path.join(data_dir, "text_lines.parquet"))
    work = tempfile.mkdtemp(prefix="rwc-", dir="/tmp")
    parts = _split_into_files(spark, lines, f"{work}/staged", "line_id", 4)
    live, out, ckpt = f"{work}/live", f"{work}/out", f"{work}/ckpt"
    os.makedirs(live)
    for i, part in enumerate(parts):
        os.rename(part, f"{live}/part{i:03d}.parquet")
        stream = _stream(spark, TEXT_LINES_SCHEMA, live)
        jobs.running_word_counts(stream, ckpt, _collector(out), trigger=ONCE).awaitTermination()
    got = spark.read.parquet(out).select("line_id", "pos", "word", "ct")
    want = word_jobs.running_word_count(spark, data_dir)
    assert_same_frames(got, want)


def test_side_output_delivers_both_outputs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="side-", dir="/tmp")
    readings = spark.readStream.schema(READINGS_SCHEMA).option("pathGlobFilter", "readings.parquet").parquet(data_dir)
    jobs.deliver_side_output(readings.dropDuplicates(["seq"]), f"{work}/main", f"{work}/low", f"{work}/ckpt",
                             trigger=ONCE).awaitTermination()
    want = sensor_jobs.side_output(spark, data_dir)
    assert spark.read.parquet(f"{work}/main").count() == want.where("output = 'main'").count()
    assert spark.read.parquet(f"{work}/low").count() == want.where("output = 'low'").count()


def test_versioned_upsert_is_safe_to_repeat(spark):
    from emberflow.operators.upsert import merged_table
    current = spark.createDataFrame(pd.DataFrame({"id": ["a", "b"], "temp": [1.0, 2.0]}))
    changes = spark.createDataFrame(pd.DataFrame({"id": ["b", "c"], "temp": [5.0, 6.0]}))
    once = merged_table(current, changes, ["id"])
    twice = merged_table(once, changes, ["id"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [("a", 1.0), ("b", 5.0), ("c", 6.0)]


def test_timer_processors_match_batch(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="timers-", dir="/tmp")
    readings = (spark.readStream.schema(READINGS_SCHEMA).option("pathGlobFilter", "readings.parquet")
                .parquet(data_dir).dropDuplicates(["seq"]))
    jobs.drain(jobs.delayed_notices(readings, f"{work}/ckpt-n", _collector(f"{work}/notices")))
    got = spark.read.parquet(f"{work}/notices").select("id", "kind", F.timestamp_micros("at_us").alias("at"))
    want = sensor_jobs.delayed_notice(spark, data_dir)
    millis = F.when(F.col("kind") == "notice", F.date_trunc("millisecond", "at")).otherwise(F.col("at"))
    assert_same_frames(got, want.withColumn("at", millis).distinct().unionByName(
        want.where("kind = 'id'").exceptAll(want.where("kind = 'id'").distinct())))


def test_ingest_keeps_lagging_messages_and_drops_late_copies(spark):
    """A partition three hours behind, and a copy in a later batch, from a table stored as a folder."""
    from emberflow.sources.tables import stream_table
    work = tempfile.mkdtemp(prefix="lag-", dir="/tmp")
    ddl = "topic string, partition int, offset long, timestamp timestamp, key string, value string"
    new, old = datetime(2024, 5, 1, 12), datetime(2024, 5, 1, 9)
    batches = [[("sensor", 0, i, new, None, f"sensor_1,{i},20.5") for i in range(5)],
               [("sensor", 1, i, old, None, f"sensor_2,{i},20.5") for i in range(5)]
               + [("sensor", 0, 0, new, None, "sensor_1,0,20.5"), ("sensor", 1, 9, old, None, "bad")]]
    for rows in batches:
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(f"{work}/kafka_messages.parquet")
        jobs.ingest_sensor_lines(stream_table(spark, work, "kafka_messages"), f"{work}/good", f"{work}/bad", f"{work}/ckpt",
                                 trigger=ONCE).awaitTermination()
    got = spark.read.parquet(f"{work}/good").select("partition", "offset").collect()
    assert sorted(map(tuple, got)) == [(p, i) for p in (0, 1) for i in range(5)]
    assert [r.value for r in spark.read.parquet(f"{work}/bad").collect()] == ["bad"]


def _replay(spark, df, order, work, parts, run, late=False):
    """Run a stream over ``parts`` files and stop after each; an earlier file comes again at the end.

    With ``late``, the newest rows come first.
    """
    files = _split_into_files(spark, df, f"{work}/staged", order, parts)
    os.makedirs(f"{work}/live")
    for i, part in enumerate([*(reversed(files) if late else files), files[0]]):
        shutil.copy(part, f"{work}/live/part{i:03d}.parquet")
        run(_stream(spark, df.schema, f"{work}/live")).awaitTermination()


@pytest.mark.parametrize("late", [False, True])
def test_merged_tables_do_not_depend_on_batches(spark, data_root, late):
    data_dir = os.path.join(data_root, "odd")
    log = spark.read.schema(MESSAGES_SCHEMA).parquet(os.path.join(data_dir, "kafka_messages.parquet"))
    for topic, parse, job in (("sensor", message_ops.split_valid, "hourly_history"), ("names", message_ops.name_updates, "upsert_names")):
        work = tempfile.mkdtemp(prefix="merge-", dir="/tmp")
        if topic == "names":
            table, rows = merged.latest_table(f"{work}/table", "id"), lambda good: merged.arrivals(good, "id", "name")
            table.start(merged.arrivals(spark.read.parquet(os.path.join(data_dir, "sensor_names.parquet")), "id", "name"))
        else:
            table, rows = live_tables.hourly_table(f"{work}/table"), live_tables.hourly_rows
        _replay(spark, log.where(F.col("topic") == topic), ["timestamp", "partition", "offset"], work, 3, late=late,
                run=lambda stream: merged.merge_messages(stream, parse, [(table, rows)], f"{work}/bad", f"{work}/ckpt", trigger=ONCE))
        got, want = table.read(spark), getattr(live_tables, job)(spark, data_dir)
        if topic == "names":
            got = got.select("id", "latest.name")
        else:
            got = got.withColumn("mean_temp", F.round(F.col("total") / F.col("ct"), 6)).select(*want.columns)
        assert_same_frames(got, want)


def test_a_repeated_batch_changes_no_merged_table(spark):
    table = merged.count_table(tempfile.mkdtemp(prefix="count-", dir="/tmp"), "id")
    rows = lambda n: spark.createDataFrame([("a", n, None), ("b", 1, None)], "id string, seen long, stored long")
    table.start(spark.createDataFrame([("a", None, 70), ("c", None, 5)], "id string, seen long, stored long"))
    for batch_id, n in ((0, 2), (1, 3), (1, 3), (2, 4), (2, 4)):
        table.merge(rows(n), batch_id)
    assert sorted(map(tuple, table.read(spark).collect())) == [("a", 9, 70), ("b", 3, None), ("c", None, 5)]


def test_hourly_words_do_not_depend_on_batches(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    lines = spark.read.schema(TEXT_LINES_SCHEMA).parquet(os.path.join(data_dir, "text_lines.parquet"))
    work = tempfile.mkdtemp(prefix="hourly-words-", dir="/tmp")
    table = reports.hourly_words(f"{work}/table")
    _replay(spark, lines, "line_id", work, 3, lambda stream: reports.count_hourly_words(stream, table, f"{work}/ckpt", trigger=ONCE))
    assert_same(rising_words(table.read(spark)), duck(data_dir), reports.TRENDING_WORDS_SQL)


def test_unified_topics_hold_every_message_once(spark, data_root):
    """Made-up JSON messages beside the stored ones: repeated fields, quoted numbers, text after the object."""
    texts = ['{"id":"a","temp":1,"temp":2.5}', '{"id":"a","id":7,"temp":1}', '{"id":"a","temp":"1"}', '{"id":"a","temp":1} x',
             ' {"id":"a","temp":3,"ts":5.0}\n', '[{"id":"a","temp":1}]', '{"id":"a","temp":1,"ts":9223372036854775808}', None]
    own = spark.createDataFrame([("sensor_json", 90, i, datetime(2024, 5, 1), None, t) for i, t in enumerate(texts)], MESSAGES_SCHEMA)
    stored = spark.read.schema(MESSAGES_SCHEMA).parquet(os.path.join(data_root, "odd", "kafka_messages.parquet"))
    work = tempfile.mkdtemp(prefix="unify-", dir="/tmp")
    log = stored.unionByName(own)
    _replay(spark, log, ["timestamp", "partition", "offset"], work, 2,
            lambda stream: jobs.unify_topics(stream, f"{work}/good", f"{work}/bad", f"{work}/ckpt", trigger=ONCE))
    good, bad = (spark.read.parquet(f"{work}/{name}").select("topic", "partition", "offset") for name in ("good", "bad"))
    assert_same_frames(good.unionByName(bad), log.where("topic != 'names'").select("topic", "partition", "offset").distinct())
    rows = spark.read.parquet(f"{work}/good").where("partition = 90").orderBy("offset").select("offset", "id", "ts", "temp").collect()
    assert [tuple(r) for r in rows] == [(0, "a", None, 2.5), (4, "a", None, 3.0), (6, "a", None, 1.0)]


def test_distinct_words_resume_without_repeats(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    lines = spark.read.schema(TEXT_LINES_SCHEMA).parquet(os.path.join(data_dir, "text_lines.parquet"))
    work = tempfile.mkdtemp(prefix="distinct-", dir="/tmp")
    parts = _split_into_files(spark, lines, f"{work}/staged", "line_id", 3)
    live = f"{work}/live"
    os.makedirs(live)
    for i, part in enumerate(parts):
        os.rename(part, f"{live}/part{i:03d}.parquet")
        stream = _stream(spark, TEXT_LINES_SCHEMA, live)
        jobs.distinct_words(stream, f"{work}/ckpt", _collector(f"{work}/out"), trigger=ONCE).awaitTermination()
    got = spark.read.parquet(f"{work}/out").select("word", "line_id", "pos")
    assert got.count() == got.select("word").distinct().count()
    assert_same_frames(got, word_jobs.distinct_words(spark, data_dir))


def test_csv_stream_resumes_without_duplicates(spark, data_root):
    from emberflow.jobs import outputs
    from emberflow.sinks import files
    data_dir = os.path.join(data_root, "sf0.001")
    readings = spark.read.parquet(os.path.join(data_dir, "readings.parquet")).dropDuplicates(["seq"])
    work = tempfile.mkdtemp(prefix="csvs-", dir="/tmp")
    parts = _split_into_files(spark, readings, f"{work}/staged", "seq", 3)
    live = f"{work}/live"
    os.makedirs(live)
    for i, part in enumerate(parts):
        os.rename(part, f"{live}/part{i:03d}.parquet")
        stream = _stream(spark, READINGS_SCHEMA, live).select("id", "temp")
        files.stream_csv(stream, f"{work}/csv", f"{work}/ckpt", trigger=ONCE).awaitTermination()
    got = files.read_csv(spark, f"{work}/csv", "id STRING, temp DOUBLE")
    assert_same_frames(got, outputs.write_csv(spark, data_dir))


def test_window_counts_keep_one_state_entry_for_each_window(spark):
    """Made-up readings; copies come in the same batch and in a later one, and count once."""
    rows = [(i, f"s{i % 2}", 100 + i % 8, 1.0, datetime(2024, 1, 1)) for i in range(40)]
    work = tempfile.mkdtemp()
    for part in (rows[:30] + rows[:3], rows[20:]):
        spark.createDataFrame(part, READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/in")
        query = jobs.event_window_counts(_stream(spark, READINGS_SCHEMA, f"{work}/in"), f"{work}/ckpt", _collector(f"{work}/out"),
                                         trigger={"availableNow": True}, state_partitions=2)
        query.awaitTermination()
        assert [s["numRowsTotal"] for s in query.lastProgress["stateOperators"]] == [4]
    got = spark.read.parquet(f"{work}/out").groupBy("id", "window_start").agg(F.max("ct").alias("ct")).collect()
    assert {(r.id, r.window_start): r.ct for r in got} == {
        (f"s{k}", start): sum(r[1] == f"s{k}" and start <= r[2] < start + 5 for r in rows) for k in range(2) for start in (100, 105)}
