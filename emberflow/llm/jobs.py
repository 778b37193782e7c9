"""Ready-made jobs over the stored tables; each is a function of the session and a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm import (
    language,
    language_model,
    leaks,
    mixing,
    near_copies,
    neighbours,
    passages,
    quality,
    secret_scan,
    simhash,
    token_files,
)
from emberflow.session import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
GOOD_ENOUGH = 0.3


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, with its source's target."""
    mixed = mixing.mix_sources(documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def write_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read back where each one lies."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return token_files.token_index(token_files.write_token_files(documents(spark, data_dir), tokenizer, end_id=2))


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per pattern, a digest of the pattern spans, and all spans."""
    found = secret_scan.find_secrets(documents(spark, data_dir).select("doc_id", "text"))
    base = secret_scan.joined_spans(*secret_scan.BASE_KINDS)
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"),
                        secret_scan.joined_spans(*secret_scan.KINDS).alias("spans"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; the labels of one fold in five are held out from learning."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    learning = fold(5) != 0
    model = quality.learn(docs.where(learning), table(spark, data_dir, "labels").where(learning))
    scored = docs.select("doc_id", (~learning).alias("held_out"), quality.quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_ENOUGH).cast("int"))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one fold in three is held out from learning."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    model = language.learn(docs.where(fold(3) != 1))
    found = docs.select("doc_id", (fold(3) == 1).alias("held_out"), language.language("text", model, docs).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with passages that other documents have too, and where those passages lie."""
    return passages.repeated_passages(documents(spark, data_dir)).select("doc_id", "passages", "repeated_bytes")


def join_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its class of near copies and how many documents are similar to it."""
    return near_copies.join_near_copies(documents(spark, data_dir))


def group_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group of near copies that it leads to."""
    return simhash.join_by_fingerprint(documents(spark, data_dir))


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth embedding."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or reworded."""
    return leaks.find_leaks(documents(spark, data_dir), table(spark, data_dir, "benchmark"))


def score_document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a language model finds every document; one fold in seven is held out from learning."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = language_model.learn(docs.where(fold(7) != 2))
    scored = docs.select("doc_id", (fold(7) == 2).alias("held_out"),
                         language_model.perplexity_scores("text", model, docs).alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
                         "s.base_score", "s.score")
