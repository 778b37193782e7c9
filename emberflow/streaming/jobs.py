"""Streaming jobs: ingestion, stateful running operators, routing and window counts on streams.

Every job takes a streaming DataFrame and a checkpoint folder, so it resumes where it stopped:
source offsets, state and sink progress all live in the checkpoint.
"""

from __future__ import annotations

import time
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberflow.operators import messages, routing, text
from emberflow.session import DEFAULT_CONF, ship_package
from emberflow.sinks.console import print_stream
from emberflow.streaming.processors import DelayedNotice, FirstSeen, RunningCount


def start_query(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None] | None = None,
                fmt: str | None = None, path: str | None = None, mode: str = "append",
                trigger: dict | None = None, name: str | None = None,
                state_partitions: int | None = None, settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start a query; ``state_partitions`` sets how many partitions its state is split into.

    The number is fixed in the checkpoint at the first start. It and other ``settings`` of the session are
    changed only while the query starts (the query keeps its own copy of the session).
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    elif fmt:
        writer = writer.format(fmt)
    conf = df.sparkSession.conf
    settings = dict(settings or {})
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {name: conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        return writer.start(path) if path else writer.start()
    finally:
        for name, value in previous.items():
            conf.set(name, value)


def drain(query: StreamingQuery, timeout_s: float = 600.0) -> None:
    """Process everything the sources hold now, then stop the query.

    Queries with processing-time timers keep running micro-batches for their timers even when
    no input is left, so neither ``availableNow`` nor ``processAllAvailable`` ends them. The
    query is stopped once a micro-batch has completed after the last one that read input (the
    timers due by then have fired) and the sources report no new data.
    """
    deadline = time.monotonic() + timeout_s
    try:
        while query.isActive:
            if time.monotonic() >= deadline:
                raise TimeoutError(f"the query still had input after {timeout_s} seconds")
            error = query.exception()
            if error is not None:
                raise error
            progress = query.recentProgress
            with_input = [p["batchId"] for p in progress if p["numInputRows"] > 0]
            last = progress[-1]["batchId"] if progress else -1
            idle = not query.status["isDataAvailable"]
            if idle and ((with_input and last > with_input[-1]) or (not with_input and last >= 1)):
                break
            time.sleep(0.2)
        error = query.exception()
        if error is not None:
            raise error
    finally:
        query.stop()


def batch_folder(root: str, batch_id: int) -> str:
    """Where one micro-batch writes: rewriting the same batch after a restart replaces it."""
    return f"{root}/batch_id={batch_id}"


def each_once(rows: DataFrame, identity: list[str]) -> DataFrame:
    """Drop redelivered copies of rows, however late they come.

    The identities of all rows stay in the state store, on disk. A watermark would bound them, but
    would also drop rows of a source that lags behind the others.
    """
    return rows.dropDuplicates(identity)


def ingest_sensor_lines(log: DataFrame, table: str, quarantine: str, checkpoint: str,
                        trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Append parsed readings of a sensor topic to ``table``, invalid lines to ``quarantine``.

    ``log`` has the Kafka source's columns (partition, offset, timestamp, value). Redelivered
    copies of a message are dropped by keyed state, and no message is too late to be kept.
    Each micro-batch writes its own folder, overwritten if the batch is replayed after a failure,
    and the source offsets commit with the checkpoint: every message lands exactly once.
    """
    once = each_once(log.select("partition", "offset", "value"), messages.IDENTITY)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good, bad = messages.split_valid(batch, messages.IDENTITY)
            good.write.mode("overwrite").parquet(batch_folder(table, batch_id))
            bad.write.mode("overwrite").parquet(batch_folder(quarantine, batch_id))
        finally:
            batch.unpersist()

    return start_query(once, checkpoint, sink=write, trigger=trigger, state_partitions=state_partitions)


def unify_topics(log: DataFrame, table: str, quarantine: str, checkpoint: str, trigger: dict | None = None,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Append the readings of text and JSON messages to one ``table`` and all other messages to ``quarantine``.

    ``log`` has the topics ``sensor`` (lines) and ``sensor_json``. Every message lands in one of the two folders, once.
    """
    identity = ["topic", *messages.IDENTITY]
    once = each_once(log.where(F.col("topic").isin("sensor", "sensor_json")).select(*identity, "value"), identity)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            lines = messages.split_valid(batch.where("topic = 'sensor'"), identity)
            objects = messages.json_sensor_messages(batch.where("topic = 'sensor_json'"), identity)
            for folder, line, json in zip((table, quarantine), lines, objects, strict=True):
                line.unionByName(json).write.mode("overwrite").parquet(batch_folder(folder, batch_id))
        finally:
            batch.unpersist()

    return start_query(once, checkpoint, sink=write, trigger=trigger, state_partitions=state_partitions)


def route_sensor_lines(log: DataFrame, high: str, low: str, quarantine: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Parse a sensor topic and write high (id, temp) and low (id, ts, temp) readings to separate
    folders and invalid lines to a quarantine folder, from one read of each micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good, bad = messages.split_valid(batch, messages.IDENTITY)
            hot, cold = routing.high_and_low(good)
            hot.select(*messages.IDENTITY, "id", "temp").write.mode("overwrite").parquet(batch_folder(high, batch_id))
            cold.select(*messages.IDENTITY, "id", "ts", "temp").write.mode("overwrite").parquet(batch_folder(low, batch_id))
            bad.write.mode("overwrite").parquet(batch_folder(quarantine, batch_id))
        finally:
            batch.unpersist()

    once = each_once(log.select("partition", "offset", "value"), messages.IDENTITY)
    return start_query(once, checkpoint, sink=write, trigger=trigger)


def deliver_side_output(readings: DataFrame, main: str, low: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Readings above 30 to the ``main`` folder, ids of the rest to ``low``, one read per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        routing.deliver_outputs(routing.side_output(batch.where(F.col("temp").isNotNull())), {
            "main": lambda d: d.write.mode("overwrite").parquet(batch_folder(main, batch_id)),
            "low": lambda d: d.select("seq", "id").write.mode("overwrite").parquet(batch_folder(low, batch_id)),
        })

    return start_query(each_once(readings, ["seq"]), checkpoint, sink=write, trigger=trigger)


def running_word_counts(lines: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
                        trigger: dict | None = None) -> StreamingQuery:
    """Per token: the updated count of its word, kept in state across batches and restarts.

    ``lines`` carries ``line_id`` (arrival order) and ``value``.
    """
    ship_package(lines.sparkSession)
    words = text.tokenize(lines, ["line_id"])
    counted = words.groupBy("word").transformWithStateInPandas(
        statefulProcessor=RunningCount(["line_id", "pos"], ["line_id", "pos", "word"]),
        outputStructType="line_id LONG, pos INT, word STRING, ct LONG",
        outputMode="Append", timeMode="None")
    return start_query(counted, checkpoint, sink=sink, trigger=trigger)


def distinct_words(lines: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
                   trigger: dict | None = None) -> StreamingQuery:
    """Each word passed once, with its first occurrence; the seen-set is global state."""
    ship_package(lines.sparkSession)
    words = text.tokenize(lines, ["line_id"]).select("word", "line_id", "pos")
    first = words.groupBy("word").transformWithStateInPandas(
        FirstSeen(["line_id", "pos"]), "word STRING, line_id LONG, pos INT", "Append", "None")
    return start_query(first, checkpoint, sink=sink, trigger=trigger)


def read_version(spark: SparkSession, table: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{table}/v={version}")


def remove_version(spark: SparkSession, table: str, version: int) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/v={version}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def latest_version(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of a table that is written anew with every batch."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = [int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(path)
                if s.getPath().getName().startswith("v=")]
    return read_version(spark, table, max(versions))


# Open windows are kept on disk, not in the executors' heap. In update mode a batch without input would only clear old state,
# which the next batch does as well.
_LARGE_STATE = {"spark.sql.streaming.stateStore.providerClass": DEFAULT_CONF["spark.sql.streaming.stateStore.providerClass"],
                "spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def event_window_counts(readings: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
                        size: str = "5 seconds", slide: str | None = None, delay: str = "2 seconds",
                        lateness: str = "2 seconds", trigger: dict | None = None,
                        identity: str | None = "seq", state_partitions: int | None = None) -> StreamingQuery:
    """Counts per sensor and event-time window with the engine's own watermark.

    The engine's watermark is the highest event time of earlier micro-batches minus the delay.
    Allowed lateness is expressed by holding state for ``delay + lateness``; in update mode every
    change of a window's count is emitted again, so late rows within that bound correct it.
    Redelivered copies (same ``identity``) count once: the state of a window holds the identities of its readings,
    so there is one entry for each window and none for each reading.
    """
    t = F.timestamp_seconds("ts")
    hold = f"{_seconds(delay) + _seconds(lateness)} seconds"
    win = F.window("t", size) if slide is None else F.window("t", size, slide)
    timed = (readings.where(F.col("id").isNotNull() & F.col("ts").isNotNull()).withColumn("t", t)
             .withWatermark("t", hold))
    ct = F.size(F.collect_set(identity)).cast("long") if identity else F.count(F.lit(1))
    counts = (timed.groupBy("id", win.alias("w")).agg(ct.alias("ct"))
              .select("id", F.unix_seconds("w.start").alias("window_start"), F.unix_seconds("w.end").alias("window_end"), "ct"))
    return start_query(counts, checkpoint, sink=sink, mode="update", trigger=trigger, state_partitions=state_partitions,
                       settings=_LARGE_STATE)


def _seconds(interval: str) -> int:
    value, unit = interval.split()
    return int(value) * {"second": 1, "seconds": 1, "minute": 60, "minutes": 60}[unit]


def processing_time_word_counts(lines: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
                                size: str = "5 seconds", slide: str | None = None,
                                trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Word counts per processing-time window; each line is stamped with the wall clock on arrival.

    Update mode, so an idle stream still reports its open windows.
    """
    stamped = lines.withColumn("pt", F.current_timestamp())
    words = text.tokenize(stamped, ["pt"])
    win = F.window("pt", size) if slide is None else F.window("pt", size, slide)
    counts = (words.withWatermark("pt", "0 seconds").groupBy("word", win.alias("w")).count()
              .select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      F.col("count").alias("ct")))
    return start_query(counts, checkpoint, sink=sink, mode="update", trigger=trigger, state_partitions=state_partitions)


def socket_word_count(spark: SparkSession, host: str, port: int, checkpoint: str | None = None) -> StreamingQuery:
    """Running word counts over lines a network peer sends to a socket, printed as they arrive.

    A socket source cannot replay, so this is for development; use a log for production.
    """
    lines = spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
    words = text.tokenize(lines, [])
    counts = words.groupBy("word").count()
    return print_stream(counts, output_mode="update", checkpoint=checkpoint)


def delayed_notices(readings: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
                    delay_ms: int = 5000, trigger: dict | None = None) -> StreamingQuery:
    """Each reading's id at once and a notice ``delay_ms`` of processing time later (timers in state)."""
    ship_package(readings.sparkSession)
    rows = (each_once(readings, ["seq"]).where(F.col("id").isNotNull())
            .select("seq", "id", F.unix_micros("arrived").alias("arrived_us")))
    out = rows.groupBy("id").transformWithStateInPandas(
        DelayedNotice(delay_ms), "id STRING, kind STRING, at_us LONG", "Append", "ProcessingTime")
    return start_query(out, checkpoint, sink=sink, trigger=trigger)


def upsert_count_documents(readings: DataFrame, checkpoint: str, client_factory, index: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep one search document per (id, ts) with its reading count, replaced on every change.

    Update mode emits only the groups a micro-batch changed; each is written with document id
    ``id_ts`` (null ts as ``null``), so replaying a batch rewrites the same documents.
    """
    from emberflow.sinks import keyvalue

    counts = each_once(readings, ["seq"]).where(F.col("id").isNotNull()).groupBy("id", "ts").agg(F.count(F.lit(1)).alias("ct"))

    def write(batch: DataFrame, batch_id: int) -> None:
        doc_id = F.concat(F.col("id"), F.lit("_"), F.coalesce(F.col("ts").cast("string"), F.lit("null")))
        docs = keyvalue.documents(batch.withColumn("doc_id", doc_id), ["id", "ts", "ct"], id_col="doc_id")
        keyvalue.bulk_index(docs, client_factory, index)

    return start_query(counts, checkpoint, sink=write, mode="update", trigger=trigger)
