"""Connected components of a graph that no machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberflow.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """Give every node of `edges` (a, b: long) the smallest node it is connected to.

    Returns node and component for all nodes that are not the smallest of their own component.
    Each round hangs the neighbours of a node on the smallest of them, first the larger neighbours
    and then the smaller ones (Kiveris et al., 2014), until every component is a star. Only a count
    and a checksum of the edges reach the driver. Loops and repeated edges have no effect.
    """
    checkpoint_root(edges.sparkSession)
    down = (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct().checkpoint())
    seen = None
    while True:
        both = down.union(down.select("b", "a"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("a"), F.min("b")).alias("m"))
        large = (both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        least = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        joined = large.join(least, F.col("a") == F.col("n"))
        small = joined.select("a", F.col("m").alias("b")).union(joined.select(F.col("b").alias("a"), F.col("m").alias("b")))
        down = small.where("a != b").distinct().checkpoint()
        now = down.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
