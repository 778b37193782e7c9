"""Column functions: splitting, parsing and number formatting, on hand-made edge cases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from emberflow.functions.format import csv_pair, number_text, reading_line
from emberflow.functions.text import java_split, tokens


@pytest.mark.parametrize("line,want", [
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("  ", []),
    ("x\ty z", ["x\ty", "z"]),
    ("Hello, héllo", ["Hello,", "héllo"]),
    (None, None),
])
def test_tokens_split_like_the_jvm(spark, line, want):
    df = spark.createDataFrame([(line,)], "v string")
    assert df.select(tokens("v").alias("t")).first()["t"] == want


@pytest.mark.parametrize("value,want", [
    ("a,b,,", ["a", "b"]), (",a", ["", "a"]), (",,,", []), ("", [""]), ("a,,b", ["a", "", "b"]),
])
def test_comma_split(spark, value, want):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(java_split("v", ",").alias("t")).first()["t"] == want


def test_numbers_print_like_the_jvm(spark):
    values = [33.0, 35.8, -12.0, 0.1, -0.0, 29.999999999999996] + [round(random.Random(i).uniform(-60, 60), 1)
                                                                  for i in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "t double")
    got = [r[0] for r in df.select(number_text("t")).collect()]
    assert got == [repr(v) for v in values]
    assert spark.createDataFrame([(float("nan"),), (None,)], "t double").select(number_text("t")).collect() == [
        ("NaN",), ("null",)]


def test_reading_line_and_csv_pair(spark):
    df = spark.createDataFrame([("s", 1, 33.0), (None, None, None), ("a,b", 2, None)], "id string, ts long, temp double")
    assert [r[0] for r in df.select(reading_line()).collect()] == ["s,1,33.0", "null,null,null", "a,b,2,null"]
    assert [r[0] for r in df.select(csv_pair(F.col("id"), F.col("temp"))).collect()] == ["s,33.0", ",", '"a,b",']
