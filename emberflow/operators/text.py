"""Word jobs: tokens of text lines and per-word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberflow.functions.text import with_split
from emberflow.operators.running import running_count
from emberflow.plans.scan import Chunking


def tokenize(lines: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """One row per token with its 0-based position ``pos`` in the line's split."""
    split = with_split(lines, value, " ", "_tokens", keep=keep)
    return split.select(*keep, F.posexplode("_tokens").alias("pos", "word"))


def word_count(words: DataFrame, word: str = "word") -> DataFrame:
    """How often each word occurs: a two-phase aggregate, so frequent words are combined map-side."""
    return words.groupBy(word).agg(F.count(F.lit(1)).alias("ct"))


def file_report(lines: DataFrame, chunking: Chunking, file: str = "path", order: str = "line_id", value: str = "value") -> DataFrame:
    """Size, vocabulary and most frequent word of each file, and which earlier file it is a copy of.

    Files are known by a digest of their numbered lines. It is an exclusive or of the lines' hashes, so it is combined from parts in any
    order, as are all counts: no task needs a whole file. Among equally frequent words the first in code point order counts.
    """
    words = tokenize(lines, [file]).groupBy(file, "word").agg(F.count(F.lit(1)).alias("ct"))
    vocabulary = words.groupBy(file).agg(F.sum("ct").alias("tokens"), F.count(F.lit(1)).alias("words"),
                                         F.min(F.struct((-F.col("ct")).alias("less"), "word")).alias("top"))
    numbered = running_count(lines.select(file, order, value), chunking, [file], [order])
    digests = numbered.groupBy(file).agg(
        F.count(F.lit(1)).alias("lines"), F.min(order).alias("first"), F.bit_xor(F.xxhash64("n", value)).alias("d1"),
        F.bit_xor(F.xxhash64(value, "n")).alias("d2")).checkpoint()
    same = ["lines", "d1", "d2"]
    originals = digests.groupBy(*same).agg(F.min(F.struct("first", file)).alias("original"))
    none = F.lit(0).cast("long")
    return (digests.join(originals, same).join(vocabulary, file, "left")
            .select(file, "lines", F.coalesce("tokens", none).alias("tokens"), F.coalesce("words", none).alias("words"),
                    F.col("top.word").alias("top_word"), F.coalesce(-F.col("top.less"), none).alias("top_ct"),
                    F.when(F.col(f"original.{file}") != F.col(file), F.col(f"original.{file}")).alias("copy_of")))


def rising_words(counts: DataFrame, top: int = 10) -> DataFrame:
    """The words whose share of an hour's words rose most against the hour before, from counts per ``hour_start`` and word.

    Hours without words, and those after them, are left out. Equal rises are in code point order.
    """
    hour, rise = F.col("hour_start"), F.col("rise")
    next_hour = (hour + F.expr("INTERVAL 1 HOUR")).alias("hour_start")
    totals = counts.groupBy("hour_start").agg(F.sum("ct").alias("total"))
    shares = counts.join(totals, "hour_start").select("hour_start", "word", "ct", (F.col("ct") / F.col("total")).alias("share"))
    before = shares.select(next_hour, "word", F.col("ct").alias("prev_ct"), F.col("share").alias("prev_share"))
    changes = (shares.join(totals.select(next_hour), "hour_start", "left_semi").join(before, ["hour_start", "word"], "left")
               .withColumn("rise", F.round(F.col("share") - F.coalesce("prev_share", F.lit(0.0)), 9)).where(rise > 0))
    rank = F.row_number().over(Window.partitionBy("hour_start").orderBy(rise.desc(), "word"))
    return (changes.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("hour_start", "rank", "word", "ct", F.coalesce("prev_ct", F.lit(0)).alias("prev_ct"), "rise"))
