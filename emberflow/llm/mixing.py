"""Mix sources to target shares by systematic sampling, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberflow.session import checkpoint_root

ROWS_PER_BLOCK = 100_000


def word_count(text: str) -> Column:
    """Number of runs of characters other than the space and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """Share the total size among sources by weight; none gets over `most` times its own size.

    `sources` has one row per `source` with its `source_size`. Weights repeat over the sources in
    code point order, null last. What a capped source cannot take is shared again by weight among
    the others. The shares follow from one level L: target = min(weight * L, most * size). L rises
    past the sources in order of size / weight, so one pass over that order finds it.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    whole = Window.partitionBy()
    ratio = Window.orderBy("full_at", F.col("source").isNull(), "source")
    ranked = (sources.withColumn("weight", weight)
              .withColumn("full_at", most * F.col("source_size") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(whole))
              .withColumn("capped", F.coalesce(
                  F.sum(most * F.col("source_size")).over(ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("free", F.sum("weight").over(ratio.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("rank", F.row_number().over(ratio))
              .withColumn("level", (F.col("total") - F.col("capped")) / F.col("free")))
    # The level is that of the first source, in order of ratio, that is not full at its own level.
    open_at = F.when(F.col("level") <= F.col("full_at"), F.struct("rank", "level"))
    level = F.min(open_at).over(whole)["level"]
    target = F.least(F.col("weight") * F.coalesce(level, F.lit(float("inf"))), most * F.col("source_size"))
    return ranked.select("source", "source_size", target.cast("double").alias("target"))


def systematic_copies(docs: DataFrame, expected: str, group: str, order: list[str], seed: int,
                      rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add `copies`: how often systematic sampling takes each row, `expected` times on average.

    Within each group the expected copies are summed up in `order`, whose first column is a number
    and whose columns together tell all rows apart. One offset in [0, 1) per group, drawn from the
    seed, is added; a row is taken once for each whole number that its part of the sum crosses.
    A group of any size is summed in blocks: value ranges of the first column, split by a hash
    where many rows share a range, so no task needs a whole group. `expected` must not be null.
    """
    parts = max(1, docs.count() // rows_per_block)
    first = F.col(order[0])
    # Ranges grow with the value, by a quarter of a power of two: 4 for each doubling.
    band = F.floor(F.log2(F.greatest(first, F.lit(0)) + 1) * 4).cast("int")
    part = F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int")
    blocked = docs.withColumn("_band", band).withColumn("_part", part)
    block = [F.col(group), F.col("_band"), F.col("_part")]
    sums = blocked.groupBy(*block).agg(F.sum(expected).alias("_sum"))
    before = Window.partitionBy(group).orderBy("_band", "_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col(group).alias("_group"), F.col("_band").alias("_b"), F.col("_part").alias("_p"),
                       F.coalesce(F.sum("_sum").over(before), F.lit(0.0)).alias("_before"))
    inside = Window.partitionBy(*block).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offset = F.pmod(F.xxhash64(F.lit(seed), group), F.lit(1 << 40)) / float(1 << 40)
    upto = F.round(F.col("_before") + F.col("_inside") + offset, 6)
    start = F.round(F.col("_before") + F.col("_inside") - F.col(expected) + offset, 6)
    return (blocked.withColumn("_inside", F.sum(expected).over(inside))
            .join(sums, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_band") == F.col("_b"))
                  & (F.col("_part") == F.col("_p")))
            .withColumn("copies", (F.floor(upto) - F.floor(start)).cast("int"))
            .drop("_band", "_part", "_inside", "_group", "_b", "_p", "_before"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0, seed: int = 17,
                rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Decide how often the mix takes each document, so that sources reach their target sizes.

    Whole documents are taken, so one long document can put a source far off its target. Those of
    at least twice their source's mean size are therefore drawn first, at target / source_size
    expected copies each. The expected copies of the others then make up for what that draw took
    too much or too little; on average over seeds they are the same.

    Returns doc_id, source, size in words, source_size, target and copies. A source whose texts
    are all empty has target 0 and gives no copies; null sources form one source of their own; an
    empty table gives no rows. Documents with equal ids and sizes in one source are told apart by a
    hash of their text; wholly equal rows may trade places, which changes no total.
    """
    checkpoint_root(docs.sparkSession)
    # The texts are read once; everything after works on one short row for each document.
    sized = docs.select("doc_id", "source", word_count("text").alias("size"),
                        F.xxhash64("text").alias("_text")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("_mean"))
    targets = capped_targets(totals, weights, most).join(
        totals.select(F.col("source").alias("_source"), "_mean"), F.col("source").eqNullSafe(F.col("_source")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = (sized.join(targets.drop("source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("_expected", rate))
    order = ["size", "doc_id", "_text"]
    large = F.col("size") >= 2 * F.col("_mean")
    first = systematic_copies(joined.where(large), "_expected", "source", order, seed, rows_per_block).checkpoint()
    drawn = first.groupBy(F.col("source").alias("_source")).agg(
        F.sum(F.col("copies") * F.col("size")).alias("_taken"), F.sum("size").alias("_large"))
    left = F.col("target") - F.coalesce(F.col("_taken"), F.lit(0))
    others = F.col("source_size") - F.coalesce(F.col("_large"), F.lit(0))
    rest = (joined.where(~large).join(drawn, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("_expected", F.when(others > 0, F.greatest(F.lit(0.0), F.least(left / others, F.lit(most))))
                        .otherwise(0.0)).drop("_source", "_taken", "_large"))
    second = systematic_copies(rest, "_expected", "source", order, seed + 1, rows_per_block)
    return first.unionByName(second).select("doc_id", "source", "size", "source_size", "target", "copies")
