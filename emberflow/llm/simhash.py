"""Near copies by SimHash fingerprints, found over anchor points.

The anchors are the words of a covering code: no 32-bit value is further than one bit from an anchor (a
Hamming code of 31 bits, and one free bit). Two fingerprints that differ in few bits differ in at most half
of them in one half of the fingerprint. There a value lies between the two, and its anchor is
close to both. So each fingerprint is sent to every anchor within the covering radius plus half of
what may differ, and only fingerprints at a common anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberflow.llm.components import components
from emberflow.session import checkpoint_root, ship_package

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
ROWS_PER_BLOCK = 4096
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_PLACES = np.arange(1, 32, dtype=np.uint32)
_CHECKS = [np.uint32(sum(1 << int(p - 1) for p in _PLACES if p >> j & 1)) for j in range(5)]


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if more than half of the hashes of the text's word shingles have it."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    many = max(1, len(words) - size + 1)
    ends = ends[-many:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:many].tolist(), ends, strict=True)), np.uint64, many)
    total = np.zeros(64, np.int64)
    for at in range(0, many, 1 << 16):
        total += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(2 * total > many).view(np.uint64)[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """The fingerprint of each text of `docs` (doc_id, text), as a signed 64-bit number."""
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", size) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        sign, "doc_id long, fingerprint long")


def nearest_anchor(values: np.ndarray) -> np.ndarray:
    """The code word that is equal to a 32-bit value or differs in one bit."""
    syndrome = np.zeros(values.shape, np.uint32)
    for j, check in enumerate(_CHECKS):
        syndrome |= (np.bitwise_count(values & check) & 1).astype(np.uint32) << np.uint32(j)
    wrong = np.where(syndrome > 0, np.uint32(1) << (np.maximum(syndrome, 1) - np.uint32(1)), np.uint32(0))
    return values ^ wrong


def anchors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors that share a closest point within one bit of a 32-bit value, as (index, anchor)."""
    flips = np.append(np.uint32(0), np.uint32(1) << np.arange(32, dtype=np.uint32))
    near = np.sort(nearest_anchor(values[:, None] ^ flips[None]), axis=1)
    new = np.ones(near.shape, bool)
    new[:, 1:] = near[:, 1:] != near[:, :-1]
    index, column = np.nonzero(new)
    return index, near[index, column]


def _replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        for half in (0, 1):
            index, anchor = anchors((prints >> np.uint64(32 * half)).astype(np.uint32))
            bucket = anchor.astype(np.int64) | half << 32
            yield pa.RecordBatch.from_arrays([pa.array(bucket), *(c.take(pa.array(index)) for c in batch.columns)],
                                             ["anchor", "fingerprint", "doc_id"])


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Add links between a and b to a forest in which every node points at the smallest of its tree."""
    while True:
        of_a, of_b = root[a], root[b]
        apart = of_a != of_b
        if not apart.any():
            return
        a, b, of_a, of_b = a[apart], b[apart], of_a[apart], of_b[apart]
        np.minimum.at(root, np.maximum(of_a, of_b), np.minimum(of_a, of_b))
        while (root[root] != root).any():
            root[:] = root[root]


def linked_rows(group: np.ndarray, prints: np.ndarray, most_bits: int) -> np.ndarray:
    """For each row the first row of its group that it is linked to, directly or over others.

    Rows of a group follow one another. Small groups are compared together, row by row at growing
    distance; each large one on its own, some rows against all at a time.
    """
    root = np.arange(len(group))
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    sizes = np.diff(np.append(starts, len(group)))
    large = sizes > 64
    left = np.repeat(np.where(large, 0, sizes), sizes) - (root - np.repeat(starts, sizes))
    rows = np.flatnonzero(left > 1)
    lag = 1
    while len(rows):
        close = rows[np.bitwise_count(prints[rows] ^ prints[rows + lag]) <= most_bits]
        unite(root, close, close + lag)
        lag += 1
        rows = rows[left[rows] > lag]
    for start, size in zip(starts[large], sizes[large], strict=True):
        own, tree = prints[start : start + size], np.arange(size)
        for at in range(0, size, 256):
            a, b = np.nonzero(np.bitwise_count(own[at : at + 256, None] ^ own[None]) <= most_bits)
            unite(tree, a + at, b)
        root[start : start + size] = tree + start
    return root


def _compare(most_bits: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((4, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            # The last group may go on in the next batch.
            change = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(0))
            if len(change):
                whole, held = held[:, : change[-1] + 1], held[:, change[-1] + 1 :]
                yield from links(whole)
        yield from links(held)

    def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not rows.shape[1]:
            return
        group = np.cumsum(np.append(0, (rows[:2, 1:] != rows[:2, :-1]).any(0)))
        root = linked_rows(group, rows[2].view(np.uint64), most_bits)
        to = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(rows[3][to]), pa.array(rows[3][root[to]])], ["a", "b"])

    return compare


def join_by_fingerprint(docs: DataFrame, size: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Group the texts of `docs` (doc_id, text) whose fingerprints differ in at most `most_bits` bits (0 to 4).

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id that links lead
    to, over any number of documents. A text of fewer than `size` words is one shingle. Null and empty texts and
    those of white space have fingerprint 0 and are linked like any other. Repeated rows give a row each.

    Equal fingerprints are reduced to one before they are sent to anchors. Where very many different ones
    share an anchor they are dealt into blocks, and every two blocks are compared in a group of their own; what leaves
    a group is a tree of links, not all pairs.
    """
    if not 0 <= most_bits <= 4:
        raise ValueError("the anchors find fingerprints that differ in at most 4 bits")
    checkpoint_root(docs.sparkSession)
    signed = fingerprints(docs, size).checkpoint()
    classes = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    members = classes.mapInArrow(_replicate, "anchor long, fingerprint long, doc_id long")
    shared = members.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / ROWS_PER_BLOCK)
    block = F.pmod(F.xxhash64("fingerprint"), blocks)
    placed = (members.join(shared, "anchor").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
              .select("anchor", (F.least(block, "other") * blocks + F.greatest(block, "other")).alias("blocks"),
                      "fingerprint", "doc_id"))
    links = (placed.repartition("anchor", "blocks").sortWithinPartitions("anchor", "blocks")
             .mapInArrow(_compare(most_bits), "a long, b long"))
    found = components(links)
    named = (classes.join(found, F.col("doc_id") == F.col("node"), "left")
             .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")))
    return signed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
