"""Chunks of the order column: of even size, in order, whatever values the column has."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emberflow.plans.scan import Chunking


@pytest.mark.parametrize("outlier", [None, 10**15, -(10**15)])
@pytest.mark.parametrize("rows_per_chunk", [200, 1500, 100_000])
def test_no_chunk_holds_more_than_twice_the_rows(spark, outlier, rows_per_chunk):
    df = spark.range(20_000).select(F.when(F.col("id") < 10_000, F.col("id")).otherwise(F.col("id") * 1000).alias("seq"))
    if outlier:
        df = df.unionByName(spark.createDataFrame([(outlier,)], "seq long"))
    chunked = df.select("seq", Chunking.measure(df, "seq", rows_per_chunk).column("seq").alias("chunk"))
    sizes = chunked.groupBy("chunk").agg(F.count("*").alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")).orderBy("chunk").collect()
    assert max(r.n for r in sizes) <= 2 * rows_per_chunk
    assert len(sizes) <= 2 + 2 * 20_001 / rows_per_chunk
    assert all(a.hi < b.lo for a, b in zip(sizes, sizes[1:]))


def test_no_rows_and_one_value(spark):
    one = spark.createDataFrame([(7,)] * 5, "seq long")
    assert Chunking.measure(one.limit(0), "seq") == Chunking.single()
    assert one.select(Chunking.measure(one, "seq", 2).column("seq").alias("c")).distinct().count() == 1
