"""Benchmark items that texts contain, also reworded, by latent semantic retrieval.

A randomised SVD of the TF-IDF vectors of all passages shows which words stand for each other: those that
occur in the same kind of passage. Each item's vector is widened by the words nearest to it in that space.
Every passage of every text is then multiplied with the vectors of all items. Candidates are items with a high
cosine, items that have much of their weight in the passage, and long items that hold much of the passage's: the
cosine alone would miss items of common words between rare ones. A candidate is a leak if the longest common
subsequence of its words with the passage is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberflow.llm.words import Texts, Words, mix, slices, words
from emberflow.session import checkpoint_root, ship_package

ITEMS_PER_BLOCK = 250
BLOCK = 16
BLOCKS_PER_PASSAGE = 3
# A copy of so many words holds a whole passage, wherever it begins.
LONG_ITEM = BLOCK * (BLOCKS_PER_PASSAGE + 1) - 1
LEAST_COSINE = 0.25
LEAST_SHARE = 0.25
LEAST_WORDS = 5
# Arrays of small slices stay in the processor's cache.
SLICE_BYTES = 1 << 18
DIRECTIONS = 32
# What a word of fewer texts stands for can't be told. The share bounds how many words there are, however many texts.
LEAST_TEXTS = 5
LEAST_TEXT_SHARE = 1 / 400
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32


def folded(column: pa.Array) -> Iterator[Texts]:
    """Texts in lower case, in slices."""
    return slices(pc.utf8_lower(pc.fill_null(column, "")), SLICE_BYTES)


def plain_words(texts: Texts) -> Words:
    """Words of letters and digits: every other ASCII character separates them, case does not matter."""
    return words(Texts(texts.first, _PLAIN[texts.data], texts.offsets))


class Vocabulary:
    """The distinct words of the items, found by hash."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        self.bits = np.uint64(64 - max(16, int(np.log2(len(self.hashes) + 1)) + 4))
        self.table = np.full(1 << int(64 - self.bits), -1, np.int32)
        slots = self.hashes >> self.bits
        # Words that share a slot are told apart by binary search, which few texts need.
        self.table[slots] = np.arange(len(self.hashes))
        self.shared = np.zeros(len(self.table), bool)
        self.shared[slots[1:][slots[1:] == slots[:-1]]] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each word, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        slots = hashes >> self.bits
        at = self.table[slots]
        tied = np.flatnonzero(self.shared[slots])
        at[tied] = np.minimum(np.searchsorted(self.hashes, hashes[tied]), len(self.hashes) - 1)
        return np.where((at >= 0) & (self.hashes[at] == hashes), at, -1)


@dataclass
class Index:
    """What a task needs to search texts for one block of items."""

    vocabulary: Vocabulary
    weights: np.ndarray
    unknown: float
    products: np.ndarray
    items: np.ndarray
    lengths: np.ndarray
    texts: list[list[int]]
    answers: list[list[int]]


@dataclass
class Terms:
    """Words of the texts, how rare they are, and the directions in which passages differ most."""

    vocabulary: Vocabulary
    weights: np.ndarray
    directions: np.ndarray

    def related(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that stand in passages like an item of the words `own`, as many as it has itself, and how much they do."""
        at = np.unique(self.vocabulary.find(own))
        at = at[at >= 0]
        if not len(at):
            return np.zeros(0, np.uint64), np.zeros(0, np.float32)
        weights = self.weights[at] / np.linalg.norm(self.weights[at])
        near = self.directions @ (weights @ self.directions[at])
        near[at] = 0
        best = np.argsort(-near, kind="stable")[: len(at)]
        best = best[near[best] > 0]
        return self.vocabulary.hashes[best], near[best]


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each element of `a`."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        if match := places.get(x, 0):
            hit = row & match
            row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def is_leak(item: list[int], answer: list[int], passage: list[int], reworded: float = 0.5, copied: float = 0.75) -> float:
    """The share of the item's words that the passage has in order, or 0 if that is no leak.

    A share of `copied` is enough. From `reworded` on, the passage must also hold the answer, in order.
    """
    # Most candidates lack too many of the words, in whatever order, and need no closer look.
    present = set(passage)
    if sum(map(present.__contains__, item)) / len(item) < min(reworded, copied):
        return 0.0
    share = common_subsequence(item, passage) / len(item)
    if share >= copied or share >= reworded and common_subsequence(answer, passage) >= 0.8 * len(answer):
        return share
    return 0.0


def count_texts(docs: DataFrame) -> DataFrame:
    """In how many texts each word occurs: `word`, its hash, and `texts`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in folded(batch.column(0)):
                found = plain_words(part)
                if not len(found.hash):
                    continue
                word, at = np.unique(found.hash, return_inverse=True)
                once = np.unique(found.text_index() * len(word) + at) % len(word)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(np.bincount(once))], ["word", "texts"])

    checkpoint_root(docs.sparkSession)
    return docs.select("text").mapInArrow(count, "word long, texts long").groupBy("word").agg(F.sum("texts").alias("texts")).checkpoint()


def document_frequencies(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """In how many texts each word of the vocabulary occurs, from the counts of all words."""
    shared = counts.sparkSession.sparkContext.broadcast(vocabulary)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = shared.value.find(batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(at[at >= 0], pa.int64()), batch.column(1).filter(pa.array(at >= 0))], ["at", "texts"])

    rows = counts.mapInArrow(known, "at long, texts long").toArrow()
    out = np.zeros(len(vocabulary.hashes), np.int64)
    out[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return out


def sum_groups(table: np.ndarray, rows: np.ndarray, first: np.ndarray, piece: int = 32) -> np.ndarray:
    """Sums of `table[rows]` over groups of neighbours; `first` is where each group begins in `rows`.

    Groups are cut into pieces of bounded length, and all pieces take one step at a time, the longest first.
    """
    sizes = np.diff(first, append=len(rows))
    pieces = -(-sizes // piece)
    begin = np.cumsum(pieces) - pieces
    before = (np.arange(pieces.sum()) - np.repeat(begin, pieces)) * piece
    size = np.minimum(np.repeat(sizes, pieces) - before, piece)
    order = np.argsort(-size, kind="stable")
    start = (np.repeat(first, pieces) + before)[order]
    longer = len(size) - np.cumsum(np.bincount(size, minlength=piece))
    sums = np.zeros((len(size), table.shape[1]), table.dtype)
    for step in range(piece):
        sums[: longer[step]] += table[rows[start[: longer[step]] + step]]
    out = np.empty_like(sums)
    out[order] = sums
    return np.add.reduceat(out, begin) if len(out) > len(first) else out


def principal_directions(rows: DataFrame, weights: np.ndarray, count: int, rounds: int = 3) -> np.ndarray:
    """Leading right singular vectors of a sparse matrix, by randomised subspace iteration.

    `rows` has some matrix rows each: `at`, the columns that are not 0, and `first`, where each matrix row begins in
    them. A value is the weight of its column; each matrix row is scaled to length 1. Tasks multiply their rows with
    the current directions; only one sum of the size of the directions for each core reaches the driver.
    """
    width = len(weights)
    count = min(count, width)
    context = rows.sparkSession.sparkContext
    basis = np.linalg.qr(np.random.Generator(np.random.PCG64(3)).standard_normal((width, count)))[0].astype(np.float32)
    for _ in range(rounds):
        shared = context.broadcast((weights**2, basis * weights[:, None]))

        def multiply(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            squares, weighted = shared.value
            total = np.zeros((width, count), np.float32)
            for batch in batches:
                for lists in zip(*batch.columns, strict=True):
                    at, first = (x.values.to_numpy() for x in lists)
                    products = sum_groups(weighted, at, first) / np.add.reduceat(squares[at], first)[:, None]
                    # Small integers are sorted much faster.
                    order = np.argsort(at.astype(np.uint16) if width <= 1 << 16 else at, kind="stable")
                    columns = np.flatnonzero(np.diff(at[order], prepend=-1))
                    row = np.repeat(np.arange(len(first)), np.diff(first, append=len(at)))[order]
                    total[at[order[columns]]] += sum_groups(products, row, columns)
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

        total = np.zeros((width, count), np.float32)
        sums = rows.select("at", "first").coalesce(context.defaultParallelism).mapInArrow(multiply, "total binary")
        for row in sums.collect():
            total += np.frombuffer(row.total, np.float32).reshape(width, count)
        shared.destroy()
        basis = np.linalg.qr(total * weights[:, None])[0].astype(np.float32)
    return basis


def learn_terms(docs: DataFrame, counts: DataFrame, count: int = DIRECTIONS) -> Terms:
    """Find related words in the passages of all texts; `counts` has the number of texts of each word."""
    texts = docs.count()
    found = counts.where(F.col("texts") >= max(LEAST_TEXTS, texts * LEAST_TEXT_SHARE)).toArrow()
    hashes = found.column(0).to_numpy().view(np.uint64)
    vocabulary = Vocabulary(hashes)
    weights = np.zeros(len(hashes), np.float32)
    weights[vocabulary.find(hashes)] = np.log(1 + texts / (found.column(1).to_numpy() + 1))
    if not len(weights):
        return Terms(vocabulary, weights, np.zeros((0, count), np.float32))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    width = len(weights)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = BLOCK * BLOCKS_PER_PASSAGE
        for batch in batches:
            for part in folded(batch.column(0)):
                found = plain_words(part)
                of, at = found.text_index(), shared.value.find(found.hash)
                before = np.cumsum([0, *-(-np.diff(found.offsets) // size)])
                passage = before[of] + (np.arange(len(of)) - found.offsets[of]) // size
                passage, at = np.divmod(np.unique((passage * width + at)[at >= 0]), width)
                if not len(at):
                    continue
                columns = {"at": at.astype(np.int32), "first": np.flatnonzero(np.diff(passage, prepend=-1)).astype(np.int32)}
                yield pa.RecordBatch.from_pydict({name: pa.ListArray.from_arrays([0, len(x)], pa.array(x)) for name, x in columns.items()})

    matrix = docs.select("text").mapInArrow(passages, "at array<int>, first array<int>").checkpoint()
    return Terms(vocabulary, weights, principal_directions(matrix, weights, count))


def build_index(docs: DataFrame, items: pa.Table, terms: Terms, counts: DataFrame | None = None) -> Index:
    """Weigh the words of one block of items, and those related to them, by all texts.

    `counts` has the number of texts of each word, if it is known.
    """
    lists = []
    for part in folded(items["text"]):
        found = plain_words(part)
        lists += np.split(found.hash, found.offsets[1:-1])
    answers = [found.hash[a:b] for part in folded(items["answer"]) for found in [plain_words(part)]
               for a, b in zip(found.offsets[:-1], found.offsets[1:], strict=True)]
    related = [terms.related(own) for own in lists]
    vocabulary = Vocabulary(np.concatenate([*lists, *(words for words, _ in related)]))
    texts_with, texts = document_frequencies(counts or count_texts(docs), vocabulary), docs.count()
    # No weight is 0, or items that many texts hold could not be found.
    weights = np.log(1 + (texts + 1) / (texts_with + 1)).astype(np.float32)
    products, lengths = np.zeros((len(weights), len(lists)), np.float32), []
    for i, (own, (words_near, near)) in enumerate(zip(lists, related, strict=True)):
        products[vocabulary.find(words_near), i] = near
        at = np.unique(vocabulary.find(own))
        lengths.append(np.linalg.norm(weights[at]))
        products[at, i] = weights[at] / lengths[-1]
    return Index(vocabulary, weights, float(np.median(weights)), products * weights[:, None],
                 items["item_id"].to_numpy(), np.array(lengths), [x.tolist() for x in lists],
                 [(a if len(a) else x[-LEAST_WORDS:]).tolist() for a, x in zip(answers, lists, strict=True)])


def search_texts(part: Texts, index: Index, least_cosine: float) -> Iterator[tuple[int, int, float, float]]:
    """Leaks in some texts, as (text, item, cosine, share of the item's words).

    A word-for-word copy is always a candidate: two passages cover an item of fewer than `LONG_ITEM` words, so
    one of them has half its weight, and a longer item holds a whole passage.
    """
    found = plain_words(part)
    counts = np.diff(found.offsets)
    blocks = -(-counts // BLOCK)
    first = np.concatenate(([0], np.cumsum(blocks)))
    if not first[-1]:
        return
    of = found.text_index()
    block = first[of] + (np.arange(len(of)) - found.offsets[of]) // BLOCK
    at = index.vocabulary.find(found.hash)
    weight = np.where(at >= 0, index.weights[at], np.float32(index.unknown))
    norms = np.bincount(block, weight**2, first[-1])
    known = np.flatnonzero(at >= 0)
    starts = np.flatnonzero(np.diff(block[known], prepend=-1))
    passages = np.zeros((first[-1], len(index.items)), np.float32)
    passages[block[known[starts]]] = sum_groups(index.products, at[known], starts)
    # Each row becomes the passage that begins with its block.
    of_block = np.repeat(np.arange(len(part)), blocks)
    for a in range(0, first[-1], 2000):
        here = np.arange(a, min(a + 2000, first[-1]))
        more, more_norms = np.zeros((len(here), passages.shape[1]), np.float32), np.zeros(len(here))
        for step in range(1, BLOCKS_PER_PASSAGE):
            same = np.flatnonzero(here + step < first[of_block[here] + 1])
            more[same] += passages[here[same] + step]
            more_norms[same] += norms[here[same] + step]
        passages[here] += more
        norms[here] += more_norms
    # The few words at the end of a text may stand in any item, so only whole passages can lie within one.
    whole = counts[of_block] - (np.arange(first[-1]) - first[of_block]) * BLOCK >= BLOCK * BLOCKS_PER_PASSAGE
    within = np.where(whole, norms, np.inf)
    norms = np.sqrt(norms)
    long = np.where([len(x) >= LONG_ITEM for x in index.texts], index.lengths, 1e-9)
    for a in range(0, first[-1], 2000):
        rows = slice(a, a + 2000)
        least = np.minimum(least_cosine * norms[rows, None], LEAST_SHARE * np.minimum(index.lengths, within[rows, None] / long))
        row, item = np.nonzero(passages[rows] >= least)
        for r, i in zip(row + a, item, strict=True):
            text = of_block[r]
            begin = found.offsets[text] + (r - first[text]) * BLOCK
            margin = max(BLOCK, len(index.texts[i]) - BLOCK)
            begin, end = max(found.offsets[text], begin - margin), begin + BLOCK * BLOCKS_PER_PASSAGE + margin
            passage = found.hash[begin : min(end, found.offsets[text + 1])].tolist()
            if share := is_leak(index.texts[i], index.answers[i], passage):
                yield part.first + int(text), int(i), float(min(1, passages[r, i] / norms[r])), share


def find_short_items(part: Texts, items: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int]]:
    """Texts that hold an item of few words in a row, as (text, item id); `items` has hashes and ids by length."""
    found = plain_words(part)
    of = found.text_index()
    for length, (hashes, ids) in items.items():
        at = np.arange(max(0, len(of) - length + 1))
        at = at[of[at] == of[at + length - 1]]
        runs = run_hash([found.hash[at + k] for k in range(length)])
        where = np.searchsorted(hashes, runs)
        for i in np.flatnonzero(hashes[np.minimum(where, len(hashes) - 1)] == runs):
            for item in range(where[i], np.searchsorted(hashes, runs[i], "right")):
                yield part.first + int(of[at[i]]), int(ids[item])


def run_hash(words: list[np.ndarray]) -> np.ndarray:
    """One hash for some words in a row."""
    out = np.zeros(len(words[0]), np.uint64)
    for word in words:
        out = mix(out * np.uint64(31) + word)
    return out


def _short_index(items: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    by_length: dict[int, list[tuple[int, int]]] = {}
    for part in folded(items["text"]):
        found = plain_words(part)
        for i, (a, b) in enumerate(zip(found.offsets[:-1], found.offsets[1:], strict=True)):
            if a < b:
                key = run_hash([found.hash[k : k + 1] for k in range(a, b)])[0]
                by_length.setdefault(int(b - a), []).append((int(key), items["item_id"][part.first + i].as_py()))
    return {length: (np.array([k for k, _ in sorted(rows)], np.uint64), np.array([i for _, i in sorted(rows)]))
            for length, rows in by_length.items()}


_FOUND = "doc_id long, item_id long, cosine double, share double"


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_cosine: float = LEAST_COSINE,
               items_per_block: int = ITEMS_PER_BLOCK, least_words: int = 1) -> DataFrame:
    """Find the items of `benchmark` (item_id, text, and answer if there is one) in `docs` (doc_id, text).

    Returns one row for each document and item found in it: doc_id, item_id, the highest cosine, and
    `share`, the part of the item's words that a passage has in the same order. Without an answer, the
    item's last words stand for it. An item of fewer than 5 words is found where a text has exactly its words in
    a row; `least_words` leaves out items that are too short to tell. Null and empty texts hold no item, and items
    without words are in no text. Repeated rows give one result. The items are searched in blocks of bounded size,
    each of which is sent to all tasks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    size = F.size(F.filter(F.split(F.lower("text"), "[\\x00-\\x7F&&[^a-z0-9]]+"), lambda word: word != ""))
    items = (benchmark.where("text is not null").select("item_id", "text", answer.alias("answer"), size.alias("size"))
             .where(F.col("size") >= max(1, least_words)).distinct().checkpoint())
    result = spark.createDataFrame([], _FOUND)
    counts = terms = None
    for is_short in (True, False):
        some = items.where((F.col("size") < LEAST_WORDS) == is_short)
        blocks = -(-some.count() // items_per_block)
        part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
        for block in range(blocks):
            held = some.where(part == block).orderBy("item_id", "text", "answer").toArrow()
            if not len(held):
                continue
            if not is_short:
                counts = counts or count_texts(docs)
                terms = terms or learn_terms(docs, counts)
            index = _short_index(held) if is_short else build_index(docs, held, terms, counts)
            shared = spark.sparkContext.broadcast(index)

            def search(batches: Iterator[pa.RecordBatch], shared=shared, is_short=is_short) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for texts in folded(batch.column(1)):
                        if is_short:
                            rows = [(text, item, 1.0, 1.0) for text, item in sorted(set(find_short_items(texts, shared.value)))]
                        else:
                            rows = [(text, int(shared.value.items[item]), *numbers)
                                    for text, item, *numbers in search_texts(texts, shared.value, least_cosine)]
                        if rows:
                            text, item, cosine, share = map(np.array, zip(*rows, strict=True))
                            yield pa.RecordBatch.from_arrays(
                                [batch.column(0).take(pa.array(text)), *map(pa.array, (item, cosine, share))],
                                ["doc_id", "item_id", "cosine", "share"])
            result = result.unionByName(docs.mapInArrow(search, _FOUND))
    return result.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("share").alias("share"))
