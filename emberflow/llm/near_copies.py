"""Similarity join of texts by the Jaccard similarity of their word shingles.

Candidates come from banded MinHash LSH: each tree hashes the same number of minimum hashes of a text into
one key, and texts with a common key are candidates. Every candidate pair is then verified on the full sets of
shingles. Pairs never become rows: each task counts the links of the texts in one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberflow.llm.components import components
from emberflow.llm.words import mix, shingles, slices, words
from emberflow.session import checkpoint_root, ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 14
DEPTH = 8
RECALL = 0.999
SHINGLES_PER_BLOCK = 400_000
_SEEDS = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, (64, 64), np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_length(similarity: float = SIMILARITY, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """The largest number of minimum hashes in a key, up to `depth`, that reaches the target recall.

    Two texts agree on a prefix of length k in one tree with probability similarity ** k; the recall
    is that of a pair just at the similarity that counts, so all closer pairs have a higher one.
    """
    for length in range(depth, 1, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    return 1


def _signatures(size: int, trees: int, length: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in slices(batch.column(1)):
                found, offsets = shingles(words(part), size)
                some = np.flatnonzero(np.diff(offsets))
                if not len(some):
                    continue
                at = offsets[some]
                keys = np.zeros((len(some), trees), np.uint64)
                for tree in range(trees):
                    for level in range(length):
                        least = np.minimum.reduceat(found * _SEEDS[tree, level], at)
                        keys[:, tree] = mix(keys[:, tree] * np.uint64(31) + least)
                columns = [ids[part.first + some], np.add.reduceat(mix(found), at).view(np.int64),
                           np.add.reduceat(mix(found ^ _SEEDS[63, 63]), at).view(np.int64), np.diff(offsets)[some]]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * trees, pa.int32()),
                                                 pa.array(keys.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), lists], ["doc_id", "d1", "d2", "size", "keys"])
    return sign


def _spread(size: int):
    """One row for each bucket that a text takes part in, with the text's set of shingles."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch.column(2).to_pylist()
            for part in slices(batch.column(1)):
                found, offsets = shingles(words(part), size)
                for i in range(len(part)):
                    at = part.first + i
                    own = np.unique(found[offsets[i] : offsets[i + 1]]).view(np.int64)
                    rows = [{"doc_id": batch.column(0)[at].as_py(), "weight": batch.column(3)[at].as_py(),
                             "keys": batch.column(4)[at].as_py(), "tree": b["tree"], "key": b["key"], "block": b["block"],
                             "low": min(b["block"], other), "high": max(b["block"], other)}
                            for b in buckets[at] for other in range(b["blocks"])]
                    if rows:
                        table = pa.RecordBatch.from_pylist(rows, _MEMBER)
                        many = pa.array(np.arange(len(rows) + 1) * len(own), pa.int32())
                        sets = pa.ListArray.from_arrays(many, pa.array(np.tile(own, len(rows))))
                        yield pa.RecordBatch.from_arrays([*table.columns, sets], [*table.schema.names, "shingles"])
    return spread


_MEMBER = pa.schema([("doc_id", pa.int64()), ("weight", pa.int64()), ("keys", pa.list_(pa.int64())), ("tree", pa.int32()),
                     ("key", pa.int64()), ("block", pa.int32()), ("low", pa.int32()), ("high", pa.int32())])
_MEMBER_DDL = ("doc_id long, weight long, keys array<long>, tree int, key long, block int, low int, high int, "
               "shingles array<long>")


def overlaps(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, which are given one after the other."""
    n = len(offsets) - 1
    of = np.repeat(np.arange(n), np.diff(offsets))
    order = np.argsort(sets, kind="stable")
    values, of = sets[order], of[order]
    firsts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    counts = np.diff(np.append(firsts, len(values)))
    per_entry = np.repeat(counts, counts)
    common = np.zeros((n, n), np.float32)
    # A shingle of few sets adds to few pairs, one by one; those of many sets go through a product.
    rare, of_rare = values[per_entry <= 8], of[per_entry <= 8]
    for lag in range(1, 8):
        same = rare[lag:] == rare[:-lag]
        pairs = np.bincount(of_rare[:-lag][same] * n + of_rare[lag:][same], minlength=n * n).reshape(n, n)
        common += pairs + pairs.T
    often = per_entry > 8
    column = np.cumsum(np.append(True, np.diff(values[often].view(np.int64)) != 0)[: int(often.sum())]) - 1
    of_often = of[often]
    step = max(1, 4_000_000 // n)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, (start, start + step))
        block = np.zeros((n, step), np.float32)
        block[of_often[a:b], column[a:b] - start] = 1
        common += block @ block.T
    np.fill_diagonal(common, np.diff(offsets))
    return common


def _link(similarity: float):
    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("doc_id")
        sets = table["shingles"].combine_chunks()
        offsets = np.concatenate(([0], np.cumsum(sets.value_lengths().to_numpy())))
        common = overlaps(sets.flatten().to_numpy(), offsets)
        sizes = np.diff(offsets)
        linked = common >= similarity * (sizes[:, None] + sizes[None] - common) - 1e-3
        np.fill_diagonal(linked, False)
        low, high, block = table["low"][0].as_py(), table["high"][0].as_py(), table["block"].to_numpy()
        if low != high:
            linked &= block[:, None] != block[None]
        # Links that an earlier tree has found too are counted there.
        keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(len(sizes), -1)
        new = linked.copy()
        for tree in range(table["tree"][0].as_py()):
            new &= keys[:, tree][:, None] != keys[:, tree][None]
        root = np.arange(len(sizes))
        while True:
            least = np.minimum(root, np.where(linked, root[None], len(root)).min(1))
            least = least[least]
            if (least == root).all():
                break
            root = least
        ids = table["doc_id"].to_numpy()
        return pa.table({"doc_id": ids, "root": ids[root], "links": (new @ table["weight"].to_numpy()).astype(np.int64)})
    return link


def join_near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, similarity: float = SIMILARITY, trees: int = TREES,
                     depth: int = DEPTH, recall: float = RECALL) -> DataFrame:
    """Find for each text of `docs` (doc_id, text) all others with a similarity of at least `similarity`.

    Returns doc_id; class_id, the smallest id that the document is linked to, directly or over others
    (its own if none); copy_of, the smallest id with exactly the same shingles; and n_links, the number
    of other documents at or above the similarity. A text of fewer than `size` words is one shingle;
    letters A to Z match in either case. Null and empty texts are linked to nothing. Documents with equal
    ids and texts are one document with a row each; ids should otherwise be unique.

    Exact copies are reduced to one text before the join, so any number of them costs one row each. A
    bucket of near copies that holds too many shingles for one task is split into blocks, and every pair
    of blocks is compared in a task of its own.
    """
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sign = _signatures(size, trees, prefix_length(similarity, trees, depth, recall))
    signed = docs.mapInArrow(sign, "doc_id long, d1 long, d2 long, size long, keys array<long>").checkpoint()
    classes = signed.groupBy("d1", "d2").agg(
        F.min("doc_id").alias("copy_of"), F.count(F.lit(1)).alias("weight"), F.first("size").alias("size"),
        F.first("keys").alias("keys")).checkpoint()

    members = classes.select("copy_of", "size", F.posexplode("keys").alias("tree", "key"))
    mark = F.xxhash64("copy_of")
    buckets = (members.groupBy("tree", "key")
               .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(mark).alias("f1"), F.bit_xor(F.xxhash64(mark)).alias("f2"),
                    F.sum("size").alias("shingles"))
               .where("n > 1")
               # Trees that put the same texts together need one comparison, in the first of them.
               .groupBy("n", "f1", "f2").agg(F.min(F.struct("tree", "key", "shingles")).alias("b")).select("b.*"))
    blocks = F.ceil(F.col("shingles") / SHINGLES_PER_BLOCK).cast("int")
    placed = (members.join(buckets, ["tree", "key"]).withColumn("blocks", blocks)
              .withColumn("block", F.pmod(F.xxhash64("copy_of"), F.col("blocks")).cast("int"))
              .groupBy("copy_of").agg(F.collect_list(F.struct("tree", "key", "block", "blocks")).alias("buckets")))
    taking_part = placed.join(classes.select("copy_of", "weight", "keys"), "copy_of")
    spread = (docs.join(taking_part, docs["doc_id"] == taking_part["copy_of"])
              .select("doc_id", "text", "buckets", "weight", "keys").mapInArrow(_spread(size), _MEMBER_DDL))
    links = (spread.groupBy("tree", "key", "low", "high")
             .applyInArrow(_link(similarity), "doc_id long, root long, links long").checkpoint())

    groups = components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy(F.col("doc_id").alias("copy_of")).agg(F.sum("links").alias("links"))
    known = (classes.select("d1", "d2", "copy_of", "weight").join(counts, "copy_of", "left")
             .join(groups, F.col("copy_of") == F.col("node"), "left")
             .select("d1", "d2", "copy_of", F.coalesce("component", "copy_of").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    linked = signed.select("doc_id", "d1", "d2").join(known, ["d1", "d2"]).select("doc_id", "class_id", "copy_of", "n_links")
    wordless = docs.where(~F.coalesce(F.col("text"), F.lit("")).rlike("[^\\x20\\x09-\\x0D]"))
    return linked.unionByName(wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.col("doc_id").alias("copy_of"),
                                              F.lit(0).cast("long").alias("n_links")))
