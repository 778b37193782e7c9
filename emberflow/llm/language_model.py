"""An interpolated modified Kneser-Ney model of words in a row, counted by Spark and mapped by its workers.

Single words count by the different words before them, pairs and longer runs by how often they occur. Each
order is interpolated with the one below by the mass that discounts take off its counts.

Words and pairs are known by 64-bit hashes. Each task writes its range of hashes as flat sorted arrays to
the shared folder (see `storage`); to score texts, workers map those files into memory, so the model may
be far larger than the memory of a process, and processes of one machine share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.llm.storage import map_array, shared_folder, write_arrays
from emberflow.llm.words import Texts, mix, slices, words
from emberflow.session import checkpoint_root, ship_package

END = np.uint64(0x5DEECE66D1234567)
ROWS_PER_FILE = 4_000_000
ORDER = 3
_WORD_BITS = np.uint64(24)


def unmix(values: np.ndarray) -> np.ndarray:
    """The inverse of `mix`."""
    out = values.astype(np.uint64)
    out ^= (out >> np.uint64(31)) ^ (out >> np.uint64(62))
    out *= np.uint64(0x319642B2D24D8EC3)
    out ^= (out >> np.uint64(27)) ^ (out >> np.uint64(54))
    out *= np.uint64(0x96DE1B173F119089)
    out ^= (out >> np.uint64(30)) ^ (out >> np.uint64(60))
    return out


def summed(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, each with the sums of its counts."""
    if not len(keys):
        return (keys, *counts)
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return (keys[firsts], *(np.add.reduceat(c[order], firsts) for c in counts))


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text closed by one end token, and where each text begins."""
    found = words(texts)
    offsets = found.offsets + np.arange(len(found.offsets))
    out = np.full(offsets[-1], END, np.uint64)
    inner = np.ones(len(out), bool)
    inner[offsets[1:] - 1] = False
    out[inner] = found.hash
    return out, offsets


@dataclass
class Files:
    """Sorted arrays in the shared folder; file i holds the keys whose highest bits are i."""

    folder: str
    names: list[str | None]
    sizes: np.ndarray
    open: dict = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "open": {}}

    def array(self, file: int, kind: str, dtype: str) -> np.ndarray:
        if (file, kind) not in self.open:
            name = self.names[file]
            self.open[file, kind] = np.zeros(0, dtype) if name is None else map_array(self.folder, name, kind, dtype)
        return self.open[file, kind]

    def find(self, keys: np.ndarray, kind: str) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """Look sorted keys up: for each file its number, the run of keys, their places and which were found."""
        shift = np.uint64(64 - int(np.log2(len(self.names))))
        of = keys >> shift if len(self.names) > 1 else np.zeros(len(keys), np.uint64)
        bounds = np.searchsorted(of, np.arange(len(self.names) + 1, dtype=np.uint64))
        for file, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            held = self.array(file, kind, "<u8") if a < b else ()
            if len(held):
                at = np.minimum(np.searchsorted(held, keys[a:b]), len(held) - 1)
                yield file, slice(a, b), at, held[at] == keys[a:b]


def _powers_of_two(rows: int) -> int:
    """Number of files for so many rows: a power of two."""
    return 1 << max(0, int(np.ceil(np.log2(max(1, rows) / ROWS_PER_FILE))))


def _dealt(rows: DataFrame, key: str, files: int) -> DataFrame:
    """Send each key to the task that writes its file. Hashes are even, so the files are of a size."""
    bits = int(np.log2(files))
    part = F.shiftrightunsigned(key, 64 - bits).cast("int") if bits else F.lit(0)
    return rows.repartitionById(files, part)


def _table(batches: Iterator[pa.RecordBatch], columns: int) -> list[np.ndarray]:
    parts = [[c.to_numpy(zero_copy_only=False) for c in batch.columns] for batch in batches]
    return [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i in range(columns)]


def _write_files(rows: DataFrame, files: int, folder: str, arrays, extra: int = 0) -> tuple[Files, np.ndarray]:
    """Let the task of each file write the arrays that `arrays` makes of its rows.

    `arrays` returns the arrays by kind, a size and `extra` numbers, whose sums over all files are returned.
    """
    columns = len(rows.columns)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        made, size, numbers = arrays(TaskContext.get().partitionId(), _table(batches, columns))
        yield pa.RecordBatch.from_pydict({"file": [TaskContext.get().partitionId()], "size": [size],
                                          "name": [write_arrays(folder, **made)], "numbers": [[int(x) for x in numbers]]})

    names: list[str | None] = [None] * files
    sizes, totals = np.zeros(files, np.int64), np.zeros(extra, np.int64)
    for row in rows.mapInArrow(write, "file long, size long, name string, numbers array<long>").collect():
        names[row.file], sizes[row.file] = row.name, row.size
        totals += np.array(row.numbers, np.int64)
    return Files(folder, names, sizes), totals


def discounts(counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, from how many things have counts 1 to 4."""
    n = np.maximum(counts.astype(float), 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.1 * k, k - 0.1) for k in (1, 2, 3))])


def contexts(found: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` tokens before each token; before a text there are only ends."""
    place = np.arange(len(found)) - np.repeat(offsets[:-1], np.diff(offsets))
    out = np.zeros(len(found), np.uint64)
    for back in range(1, size + 1):
        out = mix(out * np.uint64(31) + np.where(place >= back, np.roll(found, back), END))
    return out


def _run_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys that put all words after one context next to each other. The file adds the highest bits of the context."""
    return context << _WORD_BITS | word >> (np.uint64(64) - _WORD_BITS)


@dataclass
class Runs:
    """Runs of some length, sorted by the hash of all words but the last: those seen once, and the others with counts."""

    files: Files
    size: int
    off: np.ndarray

    def interpolate(self, found: np.ndarray, offsets: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Each token's probability after the words before it, from its probability after fewer words."""
        context = contexts(found, offsets, self.size - 1)
        order = np.argsort(context)
        context, key = context[order], _run_keys(context[order], found[order])
        first, last = _run_keys(context, np.uint64(0)), _run_keys(context, ~np.uint64(0))
        count, total, given = np.zeros((3, len(key)))
        bits = len(self.files.names).bit_length() - 1
        of = context >> np.uint64(64 - bits) if bits else np.zeros(len(key), np.uint64)
        bounds = np.searchsorted(of, np.arange(len(self.files.names) + 1, dtype=np.uint64))
        for file, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if a == b:
                continue
            once, more = (self.files.array(file, kind, "<u8") for kind in ("once", "more"))
            sums, twos = (self.files.array(file, kind, "<i8") for kind in ("sums", "twos"))
            singles = np.searchsorted(once, last[a:b], "right") - np.searchsorted(once, first[a:b])
            low, high = np.searchsorted(more, first[a:b]), np.searchsorted(more, last[a:b], "right")
            pairs = twos[high] - twos[low]
            total[a:b] = singles + sums[high] - sums[low]
            given[a:b] = singles * self.off[1] + pairs * self.off[2] + (high - low - pairs) * self.off[3]
            for held, many in ((once, None), (more, np.diff(sums))):
                if len(held):
                    at = np.minimum(np.searchsorted(held, key[a:b]), len(held) - 1)
                    count[a:b] += np.where(held[at] == key[a:b], 1 if many is None else many[at], 0)
        out = np.empty(len(key))
        seen = np.maximum(total, 1)
        out[order] = np.where(total > 0, (count - self.off[np.minimum(count, 3).astype(int)]) / seen + given / seen * lower[order], lower[order])
        return out


@dataclass
class Model:
    """Word and pair files with the few numbers that tie them together, and the files of longer runs."""

    words: Files
    pairs: Files
    followers: Files
    starts: np.ndarray
    n_tokens: int
    n_words: int
    n_pairs: int
    off_pair: np.ndarray
    off_word: np.ndarray
    spared: float
    longer: list[Runs] = field(default_factory=list)

    def ranks(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each of some sorted words in the whole vocabulary, or -1, and its count."""
        rank, count = np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        for file, run, at, known in self.words.find(keys, "hash"):
            rank[run] = np.where(known, at + self.starts[file], -1)
            count[run] = np.where(known, self.words.array(file, "count", "<i8")[at], 0)
        return rank, count

    def word_numbers(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words by rank: the mass their pairs give up, and how likely each is after a new word."""
        given, chance = np.zeros(len(rank)), np.full(len(rank), self.spared / (self.n_words + 1))
        file_of = np.searchsorted(self.starts, rank, "right") - 1
        for file in np.unique(file_of[rank >= 0]):
            mine = np.flatnonzero((file_of == file) & (rank >= 0))
            at = rank[mine] - self.starts[file]
            kinds = self.followers.array(int(file), "kinds", "<i8").reshape(-1, 4)[at]
            given[mine] = kinds[:, :3] @ self.off_pair[1:]
            before = kinds[:, 3]
            chance[mine] += (before - self.off_word[np.minimum(before, 3)]) / max(1, self.n_pairs)
        return given, chance

    def pair_counts(self, keys: np.ndarray) -> np.ndarray:
        """How often each pair of ranks was seen."""
        keys, back = np.unique(mix(keys), return_inverse=True)
        count = np.zeros(len(keys), np.int64)
        for _, run, _, known in self.pairs.find(keys, "once"):
            count[run] += known
        for file, run, at, known in self.pairs.find(keys, "more"):
            count[run] += np.where(known, self.pairs.array(file, "count", "<i8")[at], 0)
        return count[back]

    def score(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """For each text: tokens, known tokens, add-one score of single words, and the model's score."""
        found, offsets = tokens(texts)
        distinct, back = np.unique(found, return_inverse=True)
        rank, count = self.ranks(distinct)
        given, chance = self.word_numbers(rank)
        single = np.log10((count + 1) / (self.n_tokens + self.n_words + 1))
        own = back
        before = np.empty_like(own)
        before[1:] = own[:-1]
        # The word before a text's first is the end of another text.
        before[offsets[:-1]] = np.searchsorted(distinct, END)
        known = (rank[before] >= 0) & (rank[own] >= 0)
        pairs = np.zeros(len(own), np.int64)
        pairs[known] = self.pair_counts(_pair(rank[before[known]], rank[own[known]]))
        seen = np.maximum(count[before], 1)
        share = np.where(count[before] > 0, given[before] / seen, 1.0)
        likely = (pairs - self.off_pair[np.minimum(pairs, 3)]) / seen + share * chance[own]
        for runs in self.longer:
            likely = runs.interpolate(found, offsets, likely)
        at = offsets[:-1]
        return (np.diff(offsets), np.add.reduceat((count > 0)[back].astype(np.int64), at),
                np.add.reduceat(single[back], at), np.add.reduceat(np.log10(likely), at))


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before.astype(np.uint64) << np.uint64(32) | word.astype(np.uint64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [np.unique(tokens(part)[0], return_counts=True) for part in slices(batch.column(0))]
        keys, counts = summed(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])


def _word_arrays(_file: int, rows: list[np.ndarray]):
    keys, counts = summed(rows[0].view(np.uint64), rows[1])
    return {"hash": keys, "count": counts.astype("<i8")}, len(keys), [counts.sum()]


def _pair_arrays(_file: int, rows: list[np.ndarray]):
    keys, counts = summed(rows[0].view(np.uint64), rows[1])
    once = counts == 1
    of_counts = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
    return ({"once": keys[once], "more": keys[~once], "count": counts[~once].astype("<i8")}, len(keys), of_counts)


def _run_arrays(_file: int, rows: list[np.ndarray]):
    keys, counts = summed(rows[0].view(np.uint64), rows[2])
    once = counts == 1
    of_counts = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
    more = counts[~once]
    return ({"once": keys[once], "more": keys[~once], "sums": np.append(0, np.cumsum(more)).astype("<i8"),
             "twos": np.append(0, np.cumsum(more == 2)).astype("<i8")}, len(keys), of_counts)


def count_runs(texts: DataFrame, size: int, files: int, folder: str) -> Runs:
    """Count all runs of `size` tokens. A task writes all runs of its contexts."""
    bits = files.bit_length() - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                found, offsets = tokens(part)
                context = contexts(found, offsets, size - 1)
                _, at, counts = np.unique(mix(context * np.uint64(31) + found), return_index=True, return_counts=True)
                to = context[at] >> np.uint64(64 - bits) if bits else np.zeros(len(at))
                yield pa.RecordBatch.from_arrays([pa.array(_run_keys(context[at], found[at]).view(np.int64)),
                                                  pa.array(to.astype(np.int32)), pa.array(counts)], ["key", "to", "n"])

    counted = texts.mapInArrow(count, "key long, to int, n long").repartitionById(files, "to")
    written, of_counts = _write_files(counted, files, folder, _run_arrays, 4)
    return Runs(written, size, discounts(of_counts))


def learn(texts: DataFrame, order: int = ORDER) -> Model:
    """Count words and runs of up to `order` words (2 or more) in `texts` (text); write the model to the shared folder.

    First, words are counted and ranked by hash; then pairs of ranks are counted; then each word gets the
    numbers of different words after and before it; then longer runs are counted, one job for each length. Every task combines what it has counted before the
    shuffle, so frequent words cost one row for each batch. A null text is an empty one. Without any text every
    word is new, and each text has probability 1. At most 2 ** 32 different words can be ranked.
    """
    spark = texts.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    folder = shared_folder(spark, "language-model")
    texts = texts.select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About one different word in 25 bytes of a batch, and one different pair in 8.
    files = _powers_of_two(size // 50)
    word_files, (n_tokens,) = _write_files(
        _dealt(texts.mapInArrow(_count_words, "key long, n long"), "key", files), files, folder, _word_arrays, 1)
    starts = np.cumsum(word_files.sizes) - word_files.sizes
    n_words = int(word_files.sizes.sum())
    if n_words >= 1 << 32:
        raise ValueError(f"{n_words} different words; at most {1 << 32} can be ranked")
    model = Model(word_files, Files(folder, [None], np.zeros(1)), Files(folder, [None] * files, np.zeros(files)), starts,
                  int(n_tokens), n_words, 0, np.zeros(4), np.zeros(4), 1.0)
    ranked = spark.sparkContext.broadcast(model)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for part in slices(batch.column(0)):
                found, offsets = tokens(part)
                distinct, back = np.unique(found, return_inverse=True)
                rank = ranked.value.ranks(distinct)[0][back]
                before = np.empty_like(rank)
                before[1:] = rank[:-1]
                before[offsets[:-1]] = rank[-1]
                parts.append(np.unique(mix(_pair(before, rank)), return_counts=True))
            keys, counts = summed(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    files = _powers_of_two(size // 10)
    pair_files, of_pairs = _write_files(_dealt(texts.mapInArrow(count_pairs, "key long, n long"), "key", files),
                                        files, folder, _pair_arrays, 4)

    def count_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                keys = unmix(np.concatenate((pair_files.array(file, "once", "<u8"), pair_files.array(file, "more", "<u8"))))
                counts = np.ones(len(keys), np.int64)
                more = pair_files.array(file, "count", "<i8")
                counts[len(counts) - len(more) :] = more
                # Four small numbers in one: different words after this one seen once, twice, more often, and before it.
                kind = np.minimum(counts, 3) - 1
                before, word = keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)
                ranks = np.concatenate((before, word)).astype(np.int64)
                kinds = np.concatenate((kind, np.full(len(word), 3)))
                both, n = np.unique(ranks * 4 + kinds, return_counts=True)
                to = np.searchsorted(starts, both // 4, "right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(both), pa.array(n), pa.array(to.astype(np.int32))], ["place", "n", "to"])

    ends = np.append(starts[1:], n_words)

    def kind_arrays(file: int, rows: list[np.ndarray]):
        kinds = np.bincount(rows[0] - starts[file] * 4, rows[1], int(ends[file] - starts[file]) * 4).astype("<i8")
        before = kinds.reshape(-1, 4)[:, 3]
        of_counts = np.bincount(np.minimum(before, 5), minlength=6)
        return {"kinds": kinds}, len(before), [*of_counts[1:5], (before >= 3).sum()]

    every = spark.range(len(pair_files.names), numPartitions=len(pair_files.names))
    kinds = every.mapInArrow(count_kinds, "place long, n long, to int")
    followers, of_words = _write_files(kinds.repartitionById(len(starts), "to"), len(starts), folder, kind_arrays, 5)
    off_pair, off_word = discounts(of_pairs), discounts(of_words[:4])
    n_pairs = int(pair_files.sizes.sum())
    # Without pairs all the mass is spared for new words.
    spared = float(off_word[1:] @ [of_words[0], of_words[1], of_words[4]]) / n_pairs if n_pairs else 1.0
    return Model(word_files, pair_files, followers, starts, int(n_tokens), n_words, n_pairs, off_pair, off_word, spared,
                 [count_runs(texts, length, _powers_of_two(size // 6), folder) for length in range(3, order + 1)])


def perplexity_scores(text: str | Column, model: Model, docs: DataFrame) -> Column:
    """A struct for each text: n_tokens and n_known; base_score, the log10 probability of its tokens taken
    singly with one added to each count; and score, the model's log10 probability of the text.

    Perplexity is 10 ** (-score / n_tokens). A null or empty text has one token, the end.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [shared.value.score(part) for part in slices(column)]
            columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)] * 2
            yield pa.StructArray.from_arrays(list(map(pa.array, columns)), ["n_tokens", "n_known", "base_score", "score"])
    return F.arrow_udf(score, "struct<n_tokens:long,n_known:long,base_score:double,score:double>")(text)
