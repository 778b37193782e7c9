"""Passages that repeat across documents, by content-defined chunking.

A gear hash rolls over the bytes of a text. Where it falls below a threshold a chunk ends, so equal
passages are cut alike wherever they stand, and an insertion only moves the cuts next to it. A single
chunk is a few words that recur by chance, so documents are compared by runs of neighbouring chunks that
are as long as the shortest passage of interest. Runs that touch join into passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberflow.llm.words import hash_runs, mix, slices
from emberflow.session import checkpoint_root, ship_package

WINDOW = 16
MEAN_GAP = 22
LEAST_GAP = 4
LEAST_BYTES = 96
_STEP = 0x9E3779B97F4A7C15
_GEAR = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 16, 256, np.uint16)


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places after which a chunk ends, for texts laid end to end; each text also ends one.

    The hash has 16 bits and shifts by one for each byte, so a cut depends on the 16 bytes before
    it alone. A cut fewer than `LEAST_GAP` bytes after another is left out.
    """
    sizes = np.diff(offsets)
    # Zeros between the texts keep the hash of one from reaching into the next.
    place = np.arange(len(data)) + np.repeat(np.arange(len(sizes)) * WINDOW, sizes)
    rolled = np.zeros(len(data) + len(sizes) * WINDOW, np.uint16)
    rolled[place] = _GEAR[data]
    step = 1
    while step < WINDOW:
        rolled[step:] += rolled[:-step] << np.uint16(step)
        step *= 2
    at = np.flatnonzero(rolled[place] < (1 << 16) // MEAN_GAP) + 1
    at = at[np.diff(at, prepend=-LEAST_GAP) >= LEAST_GAP]
    return np.union1d(at, offsets[1:][sizes > 0])


def chunk_runs(start: np.ndarray, end: np.ndarray, of: np.ndarray, least_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last chunk of the shortest runs of `least_bytes` or more within one text.

    There is one from each chunk on, and one up to each chunk, so the runs in a copied passage cover all its
    chunks.
    """
    chunks = np.arange(len(end))
    last = np.searchsorted(end, start + least_bytes)
    forward = np.flatnonzero(of[np.minimum(last, len(end) - 1)] == of)
    forward = forward[last[forward] < len(end)]
    reached = np.zeros(len(end), bool)
    reached[last[forward]] = True
    first = np.searchsorted(start, end - least_bytes, "right") - 1
    backward = chunks[~reached & (first >= 0) & (of[np.maximum(first, 0)] == of)]
    return np.concatenate((forward, first[backward])), np.concatenate((last[forward], backward))


def run_digests(digests: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Digests of runs of chunks, from those of the chunks, in order."""
    powers, inverse = (np.full(len(digests) + 1, x, np.uint64) for x in (_STEP, pow(_STEP, -1, 1 << 64)))
    powers[0] = inverse[0] = 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(digests * np.multiply.accumulate(powers)[:-1], dtype=np.uint64)))
    return mix((sums[last + 1] - sums[first]) * np.multiply.accumulate(inverse)[first])


def repeated_passages(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Find passages of `docs` (doc_id, text) that other documents have too.

    Returns one row for each document with such a passage: doc_id; `passages`, an array of start, end
    (in UTF-8 bytes) and first_doc_id, the smallest id that has any part of the passage; `repeated_bytes`;
    and `copies`, an array of start and end of what documents with smaller ids have too. Another document
    must have `least_bytes` or more in one piece, so short phrases do not count. Up to one chunk at either
    end of a copied passage stays outside. A passage that repeats only within one document is none; rows
    with equal ids count as one document. Null and empty texts have no passages.
    """
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in slices(batch.column(1)):
                end = cuts(part.data, part.offsets)
                if len(end):
                    start = np.concatenate(([0], end[:-1]))
                    of = np.searchsorted(part.offsets, start, "right") - 1
                    first, last = chunk_runs(start, end, of, least_bytes)
                    digests = run_digests(hash_runs(part.data, start, end), first, last)
                    of = of[first]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(digests.view(np.int64)), pa.array(ids[part.first + of]),
                        pa.array((start[first] - part.offsets[of]).astype(np.int32)),
                        pa.array((end[last] - part.offsets[of]).astype(np.int32))], ["digest", "doc_id", "start", "end"])

    runs = (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(digest, "digest long, doc_id long, start int, end int"))
    # The aggregate combines on the map side. Written out, its result no longer ties the join below to
    # the same shuffle, so Spark can split a passage that a third of all documents have over many tasks.
    copied = (runs.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("digest", "first").checkpoint())
    found = runs.join(copied, "digest").select("doc_id", "start", "end", "first")
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    copy = F.col("first") < F.col("doc_id")
    # Both kinds of spans are numbered in one pass: those that any other document has, and those that an earlier one has.
    begins = F.col("start") > F.coalesce(F.max("end").over(before), F.lit(-1))
    copy_begins = copy & (F.col("start") > F.coalesce(F.max(F.when(copy, F.col("end"))).over(before), F.lit(-1)))
    numbered = (found.withColumn("begins", begins.cast("int")).withColumn("copy_begins", copy_begins.cast("int"))
                .withColumn("span", F.sum("begins").over(order)).withColumn("copy", F.sum("copy_begins").over(order)))
    parts = (numbered.groupBy("doc_id", "span", "copy")
             .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first").alias("first_doc_id"),
                  F.min(F.when(copy, F.col("start"))).alias("copy_start"), F.max(F.when(copy, F.col("end"))).alias("copy_end")))
    copies = F.collect_list(F.when(F.col("copy_start").isNotNull(), F.struct(
        F.col("copy_start").alias("start"), F.col("copy_end").alias("end"))))
    spans = (parts.groupBy("doc_id", "span")
             .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"),
                  copies.alias("copies")))
    return (spans.groupBy("doc_id")
            .agg(F.array_sort(F.collect_list(F.struct("start", "end", "first_doc_id"))).alias("passages"),
                 F.sum(F.col("end") - F.col("start")).alias("repeated_bytes"),
                 F.array_sort(F.flatten(F.collect_list("copies"))).alias("copies")))


def drop_copies(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Cut every repeated passage from the texts of `docs`, except in the document that had it first.

    Half characters at the ends of a cut go too. Documents without passages stay as they are.
    """
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            if text is not None and gone:
                data, kept, at = text.encode(), [], 0
                for span in gone:
                    kept.append(data[at : span["start"]].decode(errors="ignore"))
                    at = span["end"]
                text = "".join([*kept, data[at:].decode(errors="ignore")])
            out.append(text)
        return pa.array(out, pa.string())
    ship_package(docs.sparkSession)
    gone = passages.select("doc_id", "copies")
    joined = docs.select(F.struct("*").alias("row")).join(gone, F.col("row.doc_id") == F.col("doc_id"), "left")
    text = F.arrow_udf(cut, "string")(F.col("row.text"), F.col("copies"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
