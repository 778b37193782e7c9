"""From raw documents to a deduplicated, clean, mixed corpus of token ids, in five stages.

Each stage is a function of (spark, docs, data_dir). It works on all documents that the stage before
it kept and returns those it keeps itself, with the same columns; the last returns where each document
lies in the token files. Between stages the documents are written as Parquet, so a lost executor or a
stopped run costs one stage at most. An empty table passes through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm import jobs, leaks, mixing, near_copies, quality, token_files
from emberflow.session import scratch_path


def keyed(docs: DataFrame) -> DataFrame:
    """Each document as one value `doc`, with a `key`: merged corpora may give the same id to different texts."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("doc"))


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the `labels` table.

    Null and empty texts have the score of a text without any property. Without labels all documents stay.
    """
    model = quality.learn(docs.select("doc_id", "text"), jobs.table(spark, data_dir, "labels"))
    return docs.where(quality.quality("text", model) >= jobs.GOOD_ENOUGH)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one row of it.

    If different texts share that id, the one with the smallest checksum stays. Texts without words are no copies.
    """
    rows = keyed(docs)
    classes = near_copies.join_near_copies(rows.select(F.col("key").alias("doc_id"), "doc.text"))
    members = classes.select(F.col("doc_id").alias("key"), "class_id").join(rows.select("key", "doc.doc_id").distinct(), "key")
    kept = members.groupBy("class_id").agg(F.min(F.struct("doc_id", "key")).alias("least")).select("least.key")
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the `benchmark` table, also reworded.

    Many clean texts hold an item of fewer than five words, so such items drop none.
    """
    found = leaks.find_leaks(keyed(docs).select(F.col("key").alias("doc_id"), "doc.text"), jobs.table(spark, data_dir, "benchmark"),
                             least_words=leaks.LEAST_WORDS)
    # As a file the keys have a known size, so few of them are sent to the documents and not the other way round.
    path = scratch_path(spark, "leaks")
    found.select(F.col("doc_id").alias("key")).distinct().write.parquet(path)
    return keyed(docs).join(spark.read.parquet(path), "key", "left_anti").select("doc.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its share of all words; texts without words go."""
    rows = keyed(docs)
    mixed = mixing.mix_sources(rows.select(F.col("key").alias("doc_id"), "doc.source", "doc.text"))
    copies = mixed.where("copies > 0").select(F.col("doc_id").alias("key"), F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return rows.join(copies, "key").select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's place in them; null texts have only an end."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER)
    return token_files.token_index(token_files.write_token_files(docs, tokenizer, end_id=2))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_targets),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = jobs.documents(spark, data_dir)
    for _, stage in STAGES[:-1]:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, data_dir)
