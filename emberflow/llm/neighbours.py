"""Nearest neighbours by largest inner product, searched in a few projected dimensions.

Vectors are projected to a few dimensions with Gaussian weights, which keep distances in a known way:
the squared distance of two projections over that of the vectors follows a chi-square law. A kd-tree
over the projections gives candidates from near to far. Each is verified on the original vectors, and
the search of a query ends once the law makes it unlikely that a nearer neighbour lies farther out
(Sun et al., 2014). One more component turns the largest inner product into the smallest distance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberflow.session import checkpoint_root, ship_package

PROJECTED = 8
CONFIDENCE = 0.95
LEAF = 128
VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 8_192


def chi_square_quantile(chance: float, dimensions: int) -> float:
    """The value that a chi-square variable of an even number of dimensions stays below with this chance."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < chance else (low, middle)
    return low


def kd_leaves(points: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Split points at the median of their widest dimension until at most `leaf` are left together."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= leaf:
            done.append(rows)
            continue
        part = points[rows]
        order = np.argpartition(part[:, np.ptp(part, axis=0).argmax()], len(rows) // 2)
        todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return done


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, spare: int,
           longest: float, confidence: float = CONFIDENCE, projected: int = PROJECTED) -> tuple[np.ndarray, ...]:
    """Up to `k` neighbours of every query among `vectors`, as (query index, vector index, inner product).

    `longest` is the largest squared length of any vector in the whole table. `spare` candidates beyond
    `k` are kept until the end, so that ties fall to smaller ids however the products were rounded.
    """
    weights = np.random.Generator(np.random.PCG64(5)).standard_normal((vectors.shape[1] + 1, projected))
    lift = np.sqrt(np.maximum(0, longest - (vectors**2).sum(1)))
    points = vectors @ weights[:-1] + lift[:, None] * weights[-1]
    leaves = kd_leaves(points)
    low, high = (np.array([f(points[rows], 0) for rows in leaves]) for f in (np.min, np.max))
    at = queries @ weights[:-1]
    away = np.zeros((len(queries), len(leaves)))
    for d in range(projected):
        away += np.maximum(0, np.maximum(low[:, d] - at[:, d, None], at[:, d, None] - high[:, d])) ** 2
    order = np.argsort(away, 1)
    away = np.append(np.take_along_axis(away, order, 1), np.full((len(queries), 1), np.inf), 1)
    limit = chi_square_quantile(confidence, projected)
    lengths = (queries**2).sum(1)
    best = np.full((len(queries), k + spare), -np.inf)
    found = np.full(best.shape, -1)
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        leaf_of = order[active, step]
        by_leaf = np.argsort(leaf_of, kind="stable")
        for group in np.split(active[by_leaf], np.flatnonzero(np.diff(leaf_of[by_leaf])) + 1):
            rows = leaves[order[group[0], step]]
            products = queries[group] @ vectors[rows].T
            products[query_ids[group][:, None] == ids[rows][None]] = -np.inf
            together = np.concatenate((best[group], products), 1)
            which = np.concatenate((found[group], np.broadcast_to(rows, products.shape)), 1)
            top = np.argpartition(-together, k + spare - 1, 1)[:, : k + spare]
            best[group], found[group] = np.take_along_axis(together, top, 1), np.take_along_axis(which, top, 1)
        kth = -np.partition(-best[active], k - 1, 1)[:, k - 1]
        farthest = np.maximum(0, longest + lengths[active] - 2 * kth)
        active = active[away[active, step + 1] < limit * farthest]
        if not len(active):
            break
    query, place = np.nonzero(np.isfinite(best))
    vector = found[query, place]
    # The same sum for every pair, so equal vectors have equal products.
    score = np.concatenate([(queries[query[i : i + 65536]] * vectors[vector[i : i + 65536]]).sum(1)
                            for i in range(0, len(query), 65536)] or [np.zeros(0)])
    ranked = np.lexsort((ids[vector], -score, query))
    query, vector, score = query[ranked], vector[ranked], score[ranked]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], vector[keep], score[keep]


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null, non-finite or only zero components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return table["id"].to_numpy(), flat.reshape(len(table), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, confidence: float = CONFIDENCE,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Find the `k` vectors with the largest inner product for every row that `is_query` holds for.

    Returns query_id, rank from 1, the neighbour's id as vec_id and the inner product as score; ties go to
    smaller ids. Rows with the query's own id are no candidates. Vectors that are null, zero or hold null
    or non-finite components take no part, nor do those of another length than most. With fewer than `k`
    candidates a query gets all of them.

    Vectors and queries are dealt into blocks, and each pair of blocks is searched in one task. Of equal
    vectors only the `k` + 1 with the smallest ids can be among the nearest, so no others are searched.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    rows = (vectors.where(usable(vector_column)).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks")).checkpoint())
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    rows = rows.where(F.size("vector") == length)
    copies = Window.partitionBy("vector").orderBy("id")
    held = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "vector")
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    count, asking, longest = rows.agg(
        F.count(F.lit(1)), F.count_if("asks"), F.coalesce(F.max(squares), F.lit(0.0))).first()
    vector_blocks, query_blocks = -(-count // VECTORS_PER_BLOCK) or 1, -(-asking // QUERIES_PER_BLOCK) or 1

    def deal(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return side.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        query_ids, wanted = _matrix(queries)
        ids, held = _matrix(candidates)
        query, vector, score = search(ids, held, query_ids, wanted, k, k + 1, longest, confidence)
        return pa.table({"query_id": query_ids[query], "vec_id": ids[vector], "score": score})

    asked = deal(rows.where("asks"), "q", query_blocks, "v", vector_blocks).groupBy("q", "v")
    found = asked.cogroup(deal(held, "v", vector_blocks, "q", query_blocks).groupBy("q", "v")).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
