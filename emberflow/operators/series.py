"""Even series from irregular readings, and values that are unusual for their own key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberflow.session import checkpoint_root

_DAY = 86_400


def floor_to(seconds: Column | str, step: int) -> Column:
    """The largest multiple of ``step`` not above a number of seconds; null if 64 bits can't hold it."""
    value = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.try_subtract(value, F.pmod(value, F.lit(step)))


def minute_means(readings: DataFrame, max_gap: int = 3600) -> DataFrame:
    """Mean temp and number of readings (``ct``) of each sensor and minute of ``ts``; short gaps are filled in.

    If two neighbouring minutes with readings start at most ``max_gap`` seconds apart (a day at most), those between them lie on the
    straight line between their means and have a ``ct`` of 0. Neighbours are looked up within a sensor's day: the first minutes of a
    day also take part in the day before. So no task needs a sensor's whole series. The last digits of a mean depend on the order
    in which it was summed; they are rounded off first, so that halves always go up.
    """
    minute = F.col("minute")
    means = (readings.select("id", floor_to("ts", 60).alias("minute"), "temp").where(minute.isNotNull())
             .groupBy("id", "minute").agg(F.count(F.lit(1)).alias("ct"), F.avg("temp").alias("mean")))
    day = F.floor(minute / _DAY)
    in_days = F.when(F.pmod(minute, F.lit(_DAY)) < max_gap, F.array(day, day - 1)).otherwise(F.array(day))
    shared = means.withColumn("day", F.explode(in_days))
    following = Window.partitionBy("id", "day").orderBy("minute")
    ends = (shared.select("*", F.lead("minute").over(following).alias("next"), F.lead("mean").over(following).alias("next_mean"))
            .where(F.col("day") == day))
    length = F.col("next") - minute
    after = F.explode(F.when(length <= max_gap, F.sequence(F.lit(0).cast("long"), length - 60, F.lit(60).cast("long")))
                      .otherwise(F.array(F.lit(0).cast("long"))))
    rows = ends.select("*", after.alias("after"))
    seen = F.col("after") == 0
    line = F.col("mean") + (F.col("next_mean") - F.col("mean")) * F.col("after") / length
    return rows.select("id", (minute + F.col("after")).alias("minute_start"), F.when(seen, F.col("ct")).otherwise(0).alias("ct"),
                       F.round(F.round(F.when(seen, F.col("mean")).otherwise(line), 11), 6).alias("temp"))


def value_bin(value: Column | str) -> Column:
    """A whole number that never falls as the value rises; it steps by about 1 in 4,096 of the value, or of 1 if that is larger."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * 4096)


def medians(rows: DataFrame, key: str, value: str, name: str = "median", count: str | None = None) -> DataFrame:
    """The exact median of each key's values; the mean of the middle two if their number is even.

    A row stands for ``count`` equal values, or for one. No task sorts all values of a key: they are counted in narrow bins, and only the
    bin that holds the middle is sorted. Values that lie very close together would only make it larger.
    """
    v = F.col(value)
    binned = rows.select(key, value, (F.col(count) if count else F.lit(1)).alias("_ct"), value_bin(v).alias("_bin"))
    bins = binned.groupBy(key, "_bin").agg(F.sum("_ct").alias("_n"))
    of_key = Window.partitionBy(key).orderBy("_bin")
    upto = F.sum("_n").over(of_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("_n").over(of_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    low, high = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    middle = (bins.select(key, "_bin", (upto - F.col("_n")).alias("_before"), upto.alias("_upto"), total.alias("_total"))
              .where((F.col("_before") < high) & (F.col("_upto") >= low)).drop("_upto"))
    place = F.col("_before") + F.sum("_ct").over(Window.partitionBy(key, "_bin").orderBy(value))
    placed = binned.join(middle, [key, "_bin"]).withColumn("_place", place)
    pair = [F.min(F.when(F.col("_place") >= rank, v)) for rank in (low, high)]
    return placed.groupBy(key).agg(((pair[0] + pair[1]) / 2).alias(name))


def unusual_temps(readings: DataFrame, limit: float = 3.5) -> DataFrame:
    """Readings whose distance from their sensor's median is large against the median distance of its readings.

    The score is scaled so that for normally distributed temps it counts standard deviations. Sensors whose readings
    mostly agree have a median distance of 0 and no unusual readings. Equal temps of a sensor are judged once. What is known
    of a sensor is joined to its temps bin by bin, so no task needs all readings of a busy sensor.
    """
    checkpoint_root(readings.sparkSession)
    rows = readings.checkpoint()
    temps = rows.groupBy("id", "temp").agg(F.count(F.lit(1)).alias("ct")).withColumn("bin", value_bin("temp")).checkpoint()
    bins = temps.select("id", "bin").distinct()
    middle = medians(temps, "id", "temp", "median_temp", "ct").checkpoint()
    distance = F.abs(F.col("temp") - F.col("median_temp"))
    distances = temps.join(bins.join(middle, "id"), ["id", "bin"]).select("id", distance.alias("distance"), "ct")
    spread = medians(distances, "id", "distance", "spread", "ct").where("spread > 0")
    score = F.lit(0.6745) * distance / F.col("spread")
    unusual = (temps.join(bins.join(middle.join(spread, "id"), "id"), ["id", "bin"]).withColumn("score", score)
               .where(F.col("score") > limit).select("id", "temp", "median_temp", "score"))
    return (rows.join(unusual, ["id", "temp"])
            .select("seq", "id", "ts", "temp", F.round("median_temp", 6).alias("median_temp"), F.round("score", 6).alias("score")))
