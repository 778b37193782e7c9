"""Operators on raw message-log records: parsing sensor lines, JSON payloads and name updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.functions.parse import parsed_name, parsed_reading
from emberflow.functions.parse import with_parsed_reading as staged_parse
from emberflow.functions.text import with_split
from emberflow.operators.clean import one_per_identity

IDENTITY = ["partition", "offset"]


def one_per_message(df: DataFrame) -> DataFrame:
    """A message delivered twice is one message: keep one row per (partition, offset)."""
    return one_per_identity(df, IDENTITY)


def with_parsed_reading(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the struct ``_p`` = (valid, id, ts, temp) parsed from each line."""
    return df.withColumn("_p", parsed_reading(value))


def split_valid(df: DataFrame, keep: list[str], value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Parsed readings ``keep + (id, ts, temp)`` and the invalid lines ``keep + value``, from one parse."""
    parsed = staged_parse(df, keep=keep, value=value)
    good = parsed.where(F.col("_valid")).select(*keep, F.col("_id").alias("id"), F.col("_ts").alias("ts"),
                                                F.col("_temp").alias("temp"))
    bad = parsed.where(~F.col("_valid")).select(*keep, value)
    return good, bad


def three_field_lines(df: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """Lines with at least three fields, as text fields ``f1``, ``f2``, ``f3`` (no typing)."""
    return (with_split(df.where(F.col(value).isNotNull()), value, ",", "_f", keep=keep)
            .where(F.size("_f") >= 3)
            .select(*keep, F.col("_f")[0].alias("f1"), F.col("_f")[1].alias("f2"), F.col("_f")[2].alias("f3")))


def _single_object(df: DataFrame, value: str) -> DataFrame:
    """Add ``_v``, the JSON object that a text is, or null. Of a field that occurs twice, the last counts.

    The parser ignores what follows a complete value, so the text is parsed once within an array and once within an
    object; only a single value is valid in both.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    within_array = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit("]")))
    within_object = F.try_parse_json(F.concat(F.lit('{"v":'), F.col(value), F.lit("}")))
    parsed = df.withColumn("_v", F.when(within_object.isNotNull(), F.try_variant_get(within_array, "$[0]", "variant")))
    return parsed.withColumn("_v", F.when(F.schema_of_variant("_v").startswith("OBJECT"), F.col("_v")))


def _json_type(field: str) -> Column:
    return F.schema_of_variant(F.variant_get("_v", f"$.{field}", "variant"))


def json_sensor_messages(df: DataFrame, keep: list[str], value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Valid JSON readings ``keep + (id, ts, temp)`` and all other messages ``keep + value``.

    A valid one is a single object with a text ``id`` and a number ``temp``; ``ts`` is null unless it is a whole number
    that fits 64 bits.
    """
    parsed = _single_object(df, value)
    number = _json_type("temp").rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    valid = F.coalesce((_json_type("id") == "STRING") & number, F.lit(False))
    good = parsed.where(valid).select(
        *keep, F.variant_get("_v", "$.id", "string").alias("id"),
        F.when(_json_type("ts") == "BIGINT", F.variant_get("_v", "$.ts", "bigint")).alias("ts"),
        F.variant_get("_v", "$.temp", "double").alias("temp"))
    return good, parsed.where(~valid).select(*keep, value)


def json_readings(df: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """JSON objects read with declared columns ``id STRING`` and ``temp BIGINT``.

    Records that are not one JSON object and nothing else are dropped.
    ``id`` is kept only when it is a JSON string, ``temp`` only when it is a JSON whole number
    that fits 64 bits; decimals, quoted numbers, missing fields and nulls give null. Other
    fields are ignored.
    """
    return (_single_object(df, value).where(F.col("_v").isNotNull())
            .select(*keep, F.when(_json_type("id") == "STRING", F.variant_get("_v", "$.id", "string")).alias("id"),
                    F.when(_json_type("temp") == "BIGINT", F.variant_get("_v", "$.temp", "bigint")).alias("temp")))


def name_updates(df: DataFrame, keep: list[str], value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Valid ``id,name`` updates ``keep + (id, name)`` and the invalid lines ``keep + value``."""
    parsed = df.withColumn("_n", parsed_name(value))
    good = parsed.where(F.col("_n.valid")).select(*keep, "_n.id", "_n.name")
    bad = parsed.where(~F.col("_n.valid")).select(*keep, value)
    return good, bad


ARRIVAL = ["timestamp", "partition", "offset"]


def arrival_order():
    """Order of arrival in a log whose partitions are not ordered against each other."""
    return F.struct(*[F.col(c) for c in ARRIVAL])
