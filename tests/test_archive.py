"""Batches of the archive are visible as a whole or not at all; made-up rows."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberflow.sinks.archive import archive_stream, read_archive

ONCE = {"availableNow": True}
SCHEMA = StructType().add("n", "long").add("text", "string")


def test_failed_and_repeated_batches_add_nothing(spark, tmp_path):
    work, broken = str(tmp_path), str(tmp_path / "broken")
    rows = spark.range(40).select(F.col("id").alias("n"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("t"), "id")).alias("text"))

    @F.udf("string")
    def checked(n, text):
        if n == 31 and os.path.exists(broken):
            raise ValueError("no storage")
        return text

    def run():
        stream = spark.readStream.schema(SCHEMA).parquet(f"{work}/live/*")
        archive_stream(stream.select("n", checked("n", "text").alias("text")), f"{work}/archive", f"{work}/ckpt", trigger=ONCE).awaitTermination()

    def archived():
        return sorted(map(tuple, read_archive(spark, f"{work}/archive", SCHEMA).collect()))

    assert archived() == []
    first, second = (sorted(map(tuple, rows.where(c).collect())) for c in ("n < 20", "n >= 20"))
    rows.where("n < 20").write.parquet(f"{work}/live/a")
    run()
    assert archived() == first
    rows.where("n >= 20").repartition(3).write.parquet(f"{work}/live/b")
    open(broken, "w").close()
    with pytest.raises(PySparkException):
        run()
    assert archived() == first
    os.remove(broken)
    run()
    assert archived() == first + second
    # Without its entry in the checkpoint the last batch is run again.
    last = max(int(f) for f in os.listdir(f"{work}/ckpt/commits") if f.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{work}/ckpt/commits/{name}")
    run()
    assert archived() == first + second
