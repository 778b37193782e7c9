"""Reports for people: even series for charts, unusual readings, a board of all sensors, and trending words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberflow.jobs import live_tables, sensors
from emberflow.jobs.common import READINGS_CTE, nan_sql, readings
from emberflow.jobs.words import TOKENS_CTE
from emberflow.operators import routing, series, text
from emberflow.operators.clean import above
from emberflow.session import scratch_path
from emberflow.sources import tables as stored
from emberflow.streaming.jobs import each_once, start_query
from emberflow.streaming.tables import MergedTable

_FINITE = "abs(temp) < double('infinity')"
_FINITE_SQL = f"id IS NOT NULL AND NOT {nan_sql('temp')} AND abs(temp) < 'inf'::DOUBLE"


def minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One temperature per sensor and minute; gaps of up to an hour are filled in on a straight line."""
    df = readings(spark, data_dir, ["id", "ts", "temp"], need_id=True, need_ts=True, need_number=True)
    return series.minute_means(df.where(_FINITE))


MINUTE_SERIES_SQL = (
    f"WITH {READINGS_CTE}, m AS (SELECT id, ts - ((ts % 60) + 60) % 60 AS m, count(*) AS ct, avg(temp) AS t FROM r "
    f"WHERE ts IS NOT NULL AND {_FINITE_SQL} GROUP BY ALL), "
    "n AS (SELECT *, lead(m) OVER w AS nm, lead(t) OVER w AS nt FROM m WINDOW w AS (PARTITION BY id ORDER BY m)), "
    "f AS (SELECT *, unnest(range(m, CASE WHEN nm - m <= 3600 THEN nm ELSE m + 60 END, 60)) AS minute_start FROM n) "
    "SELECT id, minute_start, CASE WHEN minute_start = m THEN ct ELSE 0 END AS ct, "
    "round(round(CASE WHEN minute_start = m THEN t ELSE t + (nt - t) * (minute_start - m) / (nm - m) END, 11), 6) AS temp FROM f")


def unusual_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far from what is normal for their own sensor, by its median and the median distance from it."""
    df = readings(spark, data_dir, ["id", "ts", "temp"], need_id=True, need_number=True)
    return series.unusual_temps(df.where(_FINITE))


UNUSUAL_READINGS_SQL = (
    f"WITH {READINGS_CTE}, c AS (SELECT * FROM r WHERE {_FINITE_SQL}), m AS (SELECT id, median(temp) AS m FROM c GROUP BY id), "
    "d AS (SELECT c.*, m, abs(temp - m) AS d FROM c JOIN m USING (id)), s AS (SELECT id, median(d) AS s FROM d GROUP BY id) "
    "SELECT seq, id, ts, temp, round(m, 6) AS median_temp, round(0.6745::DOUBLE * d / s, 6) AS score FROM d JOIN s USING (id) "
    "WHERE s > 0 AND 0.6745::DOUBLE * d / s > 3.5")


def sensor_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor with its current name, latest temperature and status, number of readings and of temperature jumps.

    A sensor has a name if its id is ``sensor_`` and a number of the names table, written without leading zeros.
    """
    known = F.when(F.col("temp").isNotNull(), F.col("seq"))
    board = (readings(spark, data_dir, ["id", "ts", "temp"], need_id=True).groupBy("id")
             .agg(F.max_by(F.struct("ts", "temp"), known).alias("last"), F.count(F.lit(1)).alias("ct")))
    jumps = sensors.temp_jump_alert(spark, data_dir).groupBy("id").agg(F.count(F.lit(1)).alias("jumps"))
    names = live_tables.upsert_names(spark, data_dir).select(F.concat(F.lit("sensor_"), F.col("id").cast("string")).alias("id"), "name")
    status = F.when(above("last.temp", routing.THRESHOLD), "warn").when(F.col("last.temp").isNotNull(), "healthy")
    return (board.join(names.where(~F.startswith("id", F.lit("sensor_-"))), "id", "left").join(jumps, "id", "left")
            .select("id", "name", "last.ts", "last.temp", status.alias("status"), "ct", F.coalesce("jumps", F.lit(0)).alias("jumps")))


SENSOR_BOARD_SQL = (
    f"WITH {READINGS_CTE}, n AS ({live_tables.UPSERT_NAMES_SQL}), j AS ({sensors.TEMP_JUMP_ALERT_SQL}), l AS ({sensors.LATEST_STATUS_SQL}), "
    "b AS (SELECT id, count(*) AS ct FROM r WHERE id IS NOT NULL GROUP BY id) SELECT b.id, n.name, l.ts, l.temp, l.status, b.ct, "
    "(SELECT count(*) FROM j WHERE j.id = b.id) AS jumps FROM b LEFT JOIN l ON l.id = b.id LEFT JOIN n "
    "ON regexp_full_match(b.id, 'sensor_(0|[1-9][0-9]*)') AND TRY_CAST(substr(b.id, 8) AS BIGINT) = n.id")


def hourly_words(path: str) -> MergedTable:
    """How often each word occurred in each hour, in parts of a day each."""
    return MergedTable(path, lambda rows: rows.groupBy("hour_start", "word").agg(F.sum("ct").alias("ct")),
                       lambda: F.unix_date(F.to_date("hour_start")))


def count_hourly_words(lines: DataFrame, table: MergedTable, checkpoint: str, trigger: dict | None = None,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Keep a table of :func:`hourly_words` current from a stream of lines, each counted once; the empty word is left out."""
    def write(batch: DataFrame, batch_id: int) -> None:
        words = text.tokenize(batch.where(F.col("arrived").isNotNull()), ["arrived"]).where(F.col("word") != "")
        table.merge(words.select(F.date_trunc("hour", "arrived").alias("hour_start"), "word", F.lit(1).cast("long").alias("ct")), batch_id)
    once = each_once(lines.select("line_id", "arrived", "value"), ["line_id"])
    return start_query(once, checkpoint, sink=write, trigger=trigger, state_partitions=state_partitions)


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hour of the stream of lines, the ten words whose share rose most against the hour before."""
    table = hourly_words(scratch_path(spark, "hourly-words"))
    count_hourly_words(stored.stream_table(spark, data_dir, "text_lines"), table, scratch_path(spark, "words-ckpt"),
                       trigger={"availableNow": True}, state_partitions=spark.sparkContext.defaultParallelism).awaitTermination()
    return text.rising_words(table.read(spark))


TRENDING_WORDS_SQL = (
    f"WITH {TOKENS_CTE}, w AS (SELECT date_trunc('hour', arrived) AS hour_start, word, count(*) AS ct FROM tok WHERE word <> '' GROUP BY ALL), "
    "s AS (SELECT *, ct / sum(ct) OVER (PARTITION BY hour_start) AS share FROM w), "
    "c AS (SELECT s.hour_start, s.word, s.ct, coalesce(p.ct, 0) AS prev_ct, round(s.share - coalesce(p.share, 0), 9) AS rise FROM s "
    "LEFT JOIN s p ON p.word = s.word AND p.hour_start = s.hour_start - INTERVAL 1 HOUR "
    "WHERE s.hour_start - INTERVAL 1 HOUR IN (SELECT hour_start FROM w)) "
    "SELECT hour_start, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY rise DESC, word) AS INTEGER) AS rank, word, ct, prev_ct, rise "
    "FROM c WHERE rise > 0 QUALIFY rank <= 10")
