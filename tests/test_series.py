"""Medians and minute series against plain Python, on made-up values."""

import random
import statistics

from pyspark.sql import functions as F

from emberflow.operators.series import medians, minute_means, unusual_temps


def test_medians_equal_plain_ones(spark):
    rng = random.Random(5)
    values = {"one": [3.5], "two": [-1.0, 4.0], "same": [2.0] * 9, "mostly same": [2.0] * 300 + [float(i) for i in range(299)],
              "halves": [0.0] * 50 + [1.0] * 50, "wide": [rng.gauss(0, 1e6) for _ in range(3001)], "even": [rng.random() for _ in range(2000)]}
    rows = spark.createDataFrame([(k, v) for k, own in values.items() for v in own], "id string, temp double")
    assert {r.id: r.median for r in medians(rows, "id", "temp").collect()} == {k: statistics.median(own) for k, own in values.items()}


def test_tasks_share_the_readings_of_a_busy_sensor(spark):
    temps = [float(i % 5) for i in range(400)] + [100.0 + i for i in range(60)]
    rows = spark.createDataFrame([(i, "busy", i, t) for i, t in enumerate(temps)], "seq long, id string, ts long, temp double")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "4"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = unusual_temps(rows).select("seq", "score", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    middle = statistics.median(temps)
    spread = statistics.median(abs(t - middle) for t in temps)
    assert {r.seq: r.score for r in found} == {i: round(0.6745 * (t - middle) / spread, 6) for i, t in enumerate(temps) if t >= 100}
    assert len({r.task for r in found}) > 1


def test_gaps_are_filled_up_to_an_hour_also_over_midnight(spark):
    midnight = 20_000 * 86_400
    rows = [("over", midnight - 60, 10.0), ("over", midnight + 3_540, 70.0), ("far", midnight - 60, 1.0), ("far", midnight + 3_600, 2.0),
            ("before 1970", -61, 1.0), ("before 1970", 59, 4.0), ("edge", -(1 << 63), 1.0), ("edge", (1 << 63) - 1, 1.0)]
    found = minute_means(spark.createDataFrame(rows, "id string, ts long, temp double")).collect()
    own = {name: sorted((r.minute_start, r.ct, r.temp) for r in found if r.id == name) for name in {r.id for r in found}}
    assert own["over"] == [(midnight - 60 + 60 * i, int(i in (0, 60)), 10.0 + i) for i in range(61)]
    assert own["far"] == [(midnight - 60, 1, 1.0), (midnight + 3_600, 1, 2.0)]
    assert own["before 1970"] == [(-120, 1, 1.0), (-60, 0, 2.5), (0, 1, 4.0)]
    assert own["edge"] == [((1 << 63) - 1 - ((1 << 63) - 1) % 60, 1, 1.0)]
