"""Tables that a stream keeps current by merging each micro-batch into them.

A table holds one row per key with values that can be combined in any order: counts, sums, extremes, and a value
beside the time of its arrival. So an older message never replaces a newer one, and the contents don't depend on how
the stream is cut into batches. Keys are dealt into parts, and a batch rewrites only the parts it touches. It combines its
rows with what earlier batches wrote, so a batch that is repeated after a failure writes the same again.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberflow.operators.messages import ARRIVAL, IDENTITY
from emberflow.streaming.jobs import batch_folder, each_once, start_query

PARTS = 16
Parse = Callable[[DataFrame, list[str]], tuple[DataFrame, DataFrame]]


def hashed(*keys: str, parts: int = PARTS) -> Column:
    """Deal keys evenly into parts."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts))


@dataclass
class MergedTable:
    """A table under ``path``: ``combine`` reduces rows to one per key, ``part`` deals keys into parts."""

    path: str
    combine: Callable[[DataFrame], DataFrame]
    part: Callable[[], Column]
    written: set[int] = field(default_factory=set)

    def _copies(self, spark: SparkSession) -> dict[str, list[tuple[int, str]]]:
        """The copies of each part that finished batches have written, oldest first."""
        jvm = spark.sparkContext._jvm
        fs = jvm.org.apache.hadoop.fs.Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = [[s.getPath() for s in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch=*/{name}")) or []]
                 for name in ("_SUCCESS", "part=*")]
        done = {p.getParent().getName() for p in found[0]}
        copies = defaultdict(list)
        for path in found[1]:
            batch = path.getParent().getName()
            if batch in done:
                copies[path.getName().removeprefix("part=")].append((int(batch.removeprefix("batch=")), path.toString()))
        return {part: sorted(own) for part, own in copies.items()}

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        dealt = rows.withColumn("part", self.part()).hint("rebalance", "part")
        dealt.write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/batch={batch_id}")
        self.written.add(batch_id)

    def start(self, rows: DataFrame) -> None:
        """Fill a table that no batch has written to yet."""
        if not self._copies(rows.sparkSession):
            self._write(self.combine(rows), -1)

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Combine the rows of one batch with the parts that hold their keys."""
        spark = rows.sparkSession
        changes = self.combine(rows).persist()
        try:
            touched = [str(r[0]) for r in changes.select(self.part()).distinct().collect()]
            copies = self._copies(spark)
            before = [[path for batch, path in copies.get(part, []) if batch < batch_id][-1:] for part in touched]
            paths = [path for own in before for path in own]
            known = changes.unionByName(spark.read.parquet(*paths)) if paths else changes
            self._write(self.combine(known), batch_id)
        finally:
            changes.unpersist()
        # The copy before this one is needed if the batch is repeated; what is older, and of this run, can go.
        for part in touched:
            for batch, path in [c for c in copies.get(part, []) if c[0] < batch_id][:-1]:
                if batch in self.written:
                    old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                    old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current contents. The table must have been started or merged into."""
        return spark.read.parquet(*[own[-1][1] for own in self._copies(spark).values()])


def latest_table(path: str, key: str) -> MergedTable:
    """Rows of :func:`arrivals`: per key the value that arrived last, in the struct ``latest``."""
    return MergedTable(path, lambda rows: rows.groupBy(key).agg(F.max("latest").alias("latest")), lambda: hashed(key))


def arrivals(rows: DataFrame, key: str, value: str) -> DataFrame:
    """A value beside its place in the order of arrival; rows without one are older than all messages."""
    order = [F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c)
             for c, kind in zip(ARRIVAL, ("timestamp", "int", "long"), strict=True)]
    return rows.select(key, F.struct(*order, F.col(value)).alias("latest"))


def count_table(path: str, key: str) -> MergedTable:
    """Per key the number of messages (``seen``), and the count stored before the first of them (``stored``)."""
    return MergedTable(path, lambda rows: rows.groupBy(key).agg(F.sum("seen").alias("seen"), F.max("stored").alias("stored")),
                       lambda: hashed(key))


def merge_messages(log: DataFrame, parse: Parse, targets: list[tuple[MergedTable, Callable[[DataFrame], DataFrame]]],
                   quarantine: str, checkpoint: str, trigger: dict | None = None,
                   state_partitions: int | None = None) -> StreamingQuery:
    """Keep tables current from a topic: each target gets its own rows of the valid messages of every batch.

    ``parse`` tells valid from invalid messages; the invalid ones go to the ``quarantine`` folder. Redelivered copies are
    dropped however late they come.
    """
    once = each_once(log.select(*ARRIVAL, "value"), IDENTITY)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good, bad = parse(batch, ARRIVAL)
            for table, rows in targets:
                table.merge(rows(good), batch_id)
            bad.write.mode("overwrite").parquet(batch_folder(quarantine, batch_id))
        finally:
            batch.unpersist()

    return start_query(once, checkpoint, sink=write, trigger=trigger, state_partitions=state_partitions)
