"""Jobs over the sensor readings table: routing, running aggregates, alerts and counts.

Input everywhere: readings with one row per ``seq`` (redelivered copies removed). Arrival order
is ``seq``; ids match as exact text.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.functions.format import reading_line
from emberflow.jobs.common import nan_sql, READINGS_CTE, TEMP_TEXT, readings, seq_chunking, seq_chunkings
from emberflow.operators import aggregates, alerts, changelog, routing, running
from emberflow.operators.clean import above
from emberflow.plans.scan import DEFAULT_ROWS_PER_CHUNK, GLOBAL_ROWS_PER_CHUNK
from emberflow.session import scratch_path
from emberflow.sinks.console import print_rows

_HOT = f"temp > 30 AND NOT {nan_sql('temp')}"
_CLEAN = f"c AS (SELECT * FROM r WHERE id IS NOT NULL AND temp IS NOT NULL AND NOT {nan_sql('temp')})"
_RUN = "PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def select_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and temperature of sensor_1's readings (exact id match; null temps kept)."""
    return routing.select_where_id(readings(spark, data_dir, ["id", "temp"]))


SELECT_WHERE_SQL = f"WITH {READINGS_CTE} SELECT seq, id, temp FROM r WHERE id = 'sensor_1'"


def sql_select_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same selection as SQL text over the readings registered as a view."""
    return routing.sql_select_where_id(spark, readings(spark, data_dir, ["id", "temp"]), view="readings")


SQL_SELECT_WHERE_SQL = SELECT_WHERE_SQL


def format_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading as the text line ``id,ts,temp``."""
    df = readings(spark, data_dir, ["id", "ts", "temp"])
    return df.select("seq", reading_line().alias("line"))


FORMAT_READINGS_SQL = (f"WITH {READINGS_CTE} SELECT seq, coalesce(id, 'null') || ',' || "
                       f"coalesce(CAST(ts AS VARCHAR), 'null') || ',' || ({TEMP_TEXT}) AS line FROM r")


def split_select(spark: SparkSession, data_dir: str, printed: tuple[str, ...] = ()) -> DataFrame:
    """Readings tagged ``high`` above 30 degrees, else ``low``; the ``printed`` branches are printed with their label."""
    tagged = routing.tag_high_low(readings(spark, data_dir, ["id", "ts", "temp"], need_temp=True))
    for label in printed:
        print_rows(routing.select_tags(tagged, [label]), label)
    return tagged


SPLIT_SELECT_SQL = (f"WITH {READINGS_CTE} SELECT seq, id, ts, temp, CASE WHEN {_HOT} THEN 'high' "
                    "ELSE 'low' END AS tag FROM r WHERE temp IS NOT NULL")


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high and low branches merged back, every row kept."""
    df = readings(spark, data_dir, ["id", "ts", "temp"], need_temp=True)
    high, low = routing.high_and_low(df)
    return routing.union_all(high, low)


UNION_ALL_SQL = f"WITH {READINGS_CTE} SELECT seq, id, ts, temp FROM r WHERE temp IS NOT NULL"


def connect_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """High readings as warnings with their temperature, the rest healthy without one."""
    df = readings(spark, data_dir, ["id", "temp"], need_temp=True)
    high, low = routing.high_and_low(df)
    return routing.connect_map(high, low, keep=["seq", "id"])


CONNECT_MAP_SQL = (f"WITH {READINGS_CTE} SELECT seq, id, CASE WHEN {_HOT} THEN temp END AS temp, "
                   f"CASE WHEN {_HOT} THEN 'warn' ELSE 'healthy' END AS status FROM r WHERE temp IS NOT NULL")


def side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole readings above 30 on the main output; only the ids of the rest on output ``low``."""
    df = readings(spark, data_dir, ["id", "ts", "temp"], need_temp=True)
    return routing.side_output(df)


SIDE_OUTPUT_SQL = (f"WITH {READINGS_CTE} SELECT seq, CASE WHEN {_HOT} THEN 'main' ELSE 'low' END AS output, id, "
                   f"CASE WHEN {_HOT} THEN ts END AS ts, CASE WHEN {_HOT} THEN temp END AS temp "
                   "FROM r WHERE temp IS NOT NULL")


def running_max(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sensor and reading: highest temp so far, with the sensor's first timestamp."""
    df = readings(spark, data_dir, ["id", "ts", "temp"], need_id=True, need_number=True)
    return running.running_max(df, seq_chunking(spark, data_dir, rows_per_chunk))


RUNNING_MAX_SQL = (f"WITH {READINGS_CTE}, {_CLEAN} SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts, "
                   f"max(temp) OVER ({_RUN}) AS temp FROM c")


def running_max_by(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sensor and reading: the reading with the highest temp so far, earliest winning ties."""
    df = readings(spark, data_dir, ["id", "ts", "temp"], need_id=True, need_number=True)
    return running.running_max_by(df, seq_chunking(spark, data_dir, rows_per_chunk))


RUNNING_MAX_BY_SQL = (f"WITH {READINGS_CTE}, {_CLEAN}, b AS (SELECT seq, id, max({{'t': temp, 'n': -seq, 'ts': ts}}) "
                      f"OVER ({_RUN}) AS m FROM c) SELECT seq, id, m.ts AS ts, m.t AS temp FROM b")


def running_latest_max(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sensor and reading: the current timestamp with the highest temp so far."""
    df = readings(spark, data_dir, ["id", "ts", "temp"], need_id=True, need_number=True)
    return running.running_latest_max(df, seq_chunking(spark, data_dir, rows_per_chunk))


RUNNING_LATEST_MAX_SQL = f"WITH {READINGS_CTE}, {_CLEAN} SELECT seq, id, ts, max(temp) OVER ({_RUN}) AS temp FROM c"


def running_sum(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sensor and reading: the running sum of temperatures."""
    df = readings(spark, data_dir, ["id", "temp"], need_id=True, need_number=True)
    return running.running_sum(df, seq_chunking(spark, data_dir, rows_per_chunk))


RUNNING_SUM_SQL = f"WITH {READINGS_CTE}, {_CLEAN} SELECT seq, id, sum(temp) OVER ({_RUN}) AS total FROM c"


def stateful_count(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sensor and reading: how many readings the sensor has sent so far."""
    df = readings(spark, data_dir, ["id"], need_id=True)
    out = running.running_count(df, seq_chunking(spark, data_dir, rows_per_chunk), ["id"], ["seq"])
    return out.select("seq", "id", "n")


STATEFUL_COUNT_SQL = (f"WITH {READINGS_CTE} SELECT seq, id, count(*) OVER ({_RUN}) AS n "
                      "FROM r WHERE id IS NOT NULL")


def count_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor id."""
    return aggregates.count_by(readings(spark, data_dir, ["id"], need_id=True), ["id"])


COUNT_BY_ID_SQL = f"WITH {READINGS_CTE} SELECT id, count(*) AS ct FROM r WHERE id IS NOT NULL GROUP BY id"


def count_by_id_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor id and timestamp, as SQL over a registered view."""
    return aggregates.count_by_sql(spark, readings(spark, data_dir, ["id", "ts"], need_id=True), view="readings")


COUNT_BY_ID_TS_SQL = (f"WITH {READINGS_CTE} SELECT id, ts, count(*) AS ct FROM r WHERE id IS NOT NULL "
                      "GROUP BY id, ts")


def retract_stream(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Changelog of the per (id, ts) count: every change retracts the old count, adds the new."""
    df = readings(spark, data_dir, ["id", "ts"], need_id=True)
    return changelog.retract_changelog(df, seq_chunking(spark, data_dir, rows_per_chunk), ["id", "ts"])


RETRACT_STREAM_SQL = (f"WITH {READINGS_CTE}, n AS (SELECT seq, id, ts, row_number() OVER (PARTITION BY id, ts "
                      "ORDER BY seq) AS n FROM r WHERE id IS NOT NULL) "
                      "SELECT seq, true AS flag, id, ts, n AS ct FROM n UNION ALL "
                      "SELECT seq, false AS flag, id, ts, n - 1 AS ct FROM n WHERE n > 1")


def temp_jump_alert(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Readings more than 10 degrees away from the sensor's previous reading."""
    df = readings(spark, data_dir, ["id", "temp"], need_id=True, need_number=True)
    return running.temp_jump_alerts(df, seq_chunking(spark, data_dir, rows_per_chunk), mode="delta")


_LAST = "l AS (SELECT seq, id, lag(temp) OVER (PARTITION BY id ORDER BY seq) AS last_temp, temp FROM c)"
TEMP_JUMP_ALERT_SQL = (f"WITH {READINGS_CTE}, {_CLEAN}, {_LAST} SELECT seq, id, last_temp, temp FROM l "
                       "WHERE last_temp IS NOT NULL AND abs(temp - last_temp) > 10")


def temp_absolute_alert(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Readings whose absolute temperature exceeds 10, with the previous temperature if any."""
    df = readings(spark, data_dir, ["id", "temp"], need_id=True, need_number=True)
    return running.temp_jump_alerts(df, seq_chunking(spark, data_dir, rows_per_chunk), mode="absolute")


TEMP_ABSOLUTE_ALERT_SQL = (f"WITH {READINGS_CTE}, {_CLEAN}, {_LAST} SELECT seq, id, last_temp, temp FROM l "
                           "WHERE abs(temp) > 10")


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of every sensor from its latest reading with a temperature."""
    df = readings(spark, data_dir, ["id", "ts", "temp"], need_id=True, need_temp=True)
    latest = aggregates.latest_by(df, "id", F.col("seq"), ["ts", "temp"])
    return latest.select("id", "ts", "temp",
                         F.when(above("temp", routing.THRESHOLD), "warn").otherwise("healthy").alias("status"))


LATEST_STATUS_SQL = (f"WITH {READINGS_CTE}, l AS (SELECT id, ts, temp FROM r WHERE id IS NOT NULL AND temp IS NOT NULL "
                     "QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) "
                     f"SELECT id, ts, temp, CASE WHEN {_HOT} THEN 'warn' ELSE 'healthy' END AS status FROM l")


def delayed_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's id at once, and a notice five seconds of processing time later."""
    df = readings(spark, data_dir, ["id", "arrived"], need_id=True)
    return alerts.delayed_notices(df)


DELAYED_NOTICE_SQL = (f"WITH {READINGS_CTE} SELECT id, 'id' AS kind, arrived AS at FROM r WHERE id IS NOT NULL "
                      "UNION ALL SELECT DISTINCT id, 'notice' AS kind, arrived + INTERVAL 5 SECOND AS at "
                      "FROM r WHERE id IS NOT NULL")


def no_drop_alert(spark: SparkSession, data_dir: str, rows_per_chunk: int = GLOBAL_ROWS_PER_CHUNK) -> DataFrame:
    """Alerts when a sensor's temperature has not dropped for five seconds of processing time."""
    df = readings(spark, data_dir, ["id", "temp", "arrived"], need_id=True, need_number=True)
    return alerts.no_drop_alerts(df, seq_chunking(spark, data_dir, rows_per_chunk))


def alert_branches(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                   printed: tuple[str, ...] = ()) -> DataFrame:
    """Each reading once for every alert tag it carries: high or low, jump, late.

    Every tag's readings are delivered to a folder of their own from one read; the result is read from there. The
    ``printed`` branches are also printed with their label.
    """
    df = readings(spark, data_dir, ["id", "ts", "temp"], need_id=True, need_ts=True, need_number=True)
    per_key, overall = seq_chunkings(spark, data_dir, rows_per_chunk, min(rows_per_chunk, GLOBAL_ROWS_PER_CHUNK))
    folder = scratch_path(spark, "branches")

    def deliver(tag: str) -> Callable[[DataFrame], None]:
        def write(branch: DataFrame) -> None:
            branch.write.parquet(f"{folder}/tag={tag}")
            if tag in printed:
                print_rows(branch, tag)
        return write

    tagged = routing.one_row_per_tag(alerts.with_alert_tags(df, per_key, overall))
    routing.deliver_outputs(tagged, {tag: deliver(tag) for tag in ("high", "low", "jump", "late")}, column="tag")
    return spark.read.parquet(folder).select("seq", "tag", "id", "ts", "temp")


ALERT_BRANCHES_SQL = (
    f"WITH {READINGS_CTE}, k AS (SELECT seq, id, ts, temp, lag(temp) OVER (PARTITION BY id ORDER BY seq) AS was, max(ts) OVER "
    "(ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM r WHERE id IS NOT NULL AND ts IS NOT NULL "
    f"AND temp IS NOT NULL AND NOT {nan_sql('temp')}), t AS (SELECT seq, unnest([CASE WHEN temp > 30 THEN 'high' ELSE 'low' END, "
    "CASE WHEN abs(temp - was) > 10 THEN 'jump' END, CASE WHEN ts < latest - 2 THEN 'late' END]) AS tag, id, ts, temp FROM k) "
    "SELECT * FROM t WHERE tag IS NOT NULL")
