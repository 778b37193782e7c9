"""Language identification by cross-parsing.

A text is cut, from left to right, into the longest pieces that occur in sample text of a language.
The language that needs the fewest pieces for each letter is the answer (Ziv and Merhav, 1993). A suffix
automaton of each sample follows a piece one letter at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberflow.llm.words import Texts, slices
from emberflow.session import ship_package

UNKNOWN = "und"
TEXTS_PER_LANGUAGE = 30
LONG_TEXT = 4000
LANE = 512
OVERLAP = 128


def letters(texts: Texts) -> Texts:
    """The texts with every run of ASCII characters other than letters replaced by one space."""
    data = texts.data.copy()
    data[(data < 128) & ~((data >= 97) & (data <= 122))] = 32
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    kept = np.concatenate(([0], np.cumsum(keep)))
    return Texts(texts.first, data[keep], kept[texts.offsets])


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of the sample; state 0 is its start."""
    moves: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for symbol in sample:
        new = len(moves)
        moves.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = links[at]
        if at >= 0:
            onward = moves[at][symbol]
            if lengths[onward] == lengths[at] + 1:
                links[new] = onward
            else:
                copy = len(moves)
                moves.append(dict(moves[onward]))
                links.append(links[onward])
                lengths.append(lengths[at] + 1)
                while at >= 0 and moves[at].get(symbol) == onward:
                    moves[at][symbol] = copy
                    at = links[at]
                links[onward] = links[new] = copy
        last = new
    return moves


@dataclass
class Model:
    """All automata in one table. An entry is twice the place of the next state's row, plus 1 where
    the piece ended before this symbol and a new one began."""

    names: list[str]
    codes: np.ndarray
    table: np.ndarray
    starts: np.ndarray

    def pieces(self, texts: Texts) -> np.ndarray:
        """Number of pieces that each text needs in each language.

        Long texts are parsed in stretches side by side. Each starts a little earlier, within the one before: by
        its own first letter its pieces nearly always end where those of a parse from the text's start do.
        """
        texts = letters(texts)
        sizes = np.diff(texts.offsets)
        lanes = -(-sizes // LANE)
        of = np.repeat(np.arange(len(texts)), lanes)
        rank = np.arange(len(of)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        begin = texts.offsets[:-1][of] + rank * LANE
        lead = np.where(rank > 0, OVERLAP, 0)
        length = np.minimum(LANE, texts.offsets[1:][of] - begin) + lead
        order = np.argsort(-length, kind="stable")
        begin, lead, length, of, rank = (begin - lead)[order], lead[order], length[order], of[order], rank[order]
        codes = self.codes[texts.data]
        state = np.repeat(self.starts[:, None], len(of), 1)
        ended = np.repeat((rank == 0).astype(np.int32)[None], len(state), 0)
        active = np.searchsorted(-length, -np.arange(LANE + OVERLAP), "left")
        for step in range(int(length[0]) if len(length) else 0):
            n = active[step]
            entry = self.table[state[:, :n] + codes[begin[:n] + step]]
            ended[:, :n] += entry & (lead[:n] <= step)
            state[:, :n] = entry >> 1
        return np.stack([np.bincount(of, row, len(texts)) for row in ended], 1)

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The best language's index for each text, and how far it is ahead of the second, 0 to 1."""
        needed = [self.pieces(part) for part in slices(pc.utf8_lower(pc.fill_null(column, "")))]
        costs = np.concatenate(needed) if needed else np.zeros((0, len(self.names)))
        best = costs.argmin(1)
        ranked = np.sort(costs, 1)
        return best, (1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if len(self.names) > 1 else np.ones(len(best)))


def build(samples: dict[str, list[str]]) -> Model:
    """Build the model from sample texts of each language; ties go to the first name in order."""
    names = sorted(samples)
    cleaned = {}
    for name in names:
        parts = [letters(part).data.tobytes() for part in slices(pa.array([" ".join(samples[name]).lower()]))]
        cleaned[name] = b"".join(parts)
    used = sorted(set(b"".join(cleaned.values())))
    # Code 0 stands for all bytes that no sample has: there every piece ends.
    codes = np.zeros(256, np.int32)
    codes[used] = np.arange(1, len(used) + 1)
    width, base, tables, starts = len(used) + 1, 0, [], []
    for name in names:
        moves = suffix_automaton(cleaned[name])
        begin = np.zeros(width, np.int64)
        for symbol, to in moves[0].items():
            begin[codes[symbol]] = to
        table = np.repeat((((begin + base) * width) * 2 + 1)[None], len(moves), 0)
        for at, row in enumerate(moves):
            table[at, codes[list(row)]] = [(to + base) * width * 2 for to in row.values()]
        tables.append(table.ravel())
        starts.append(base * width)
        base += len(moves)
    dtype = np.int32 if base * width * 2 < 2**31 else np.int64
    table = np.concatenate(tables).astype(dtype) if tables else np.zeros(0, np.int32)
    return Model(names, codes, table, np.array(starts, dtype))


def learn(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Learn from `docs` (text, lang): from `texts_per_language` different whole texts of each language, chosen by a hash.

    Texts of over 4,000 characters are chosen last, since an automaton has up to two states for each of them.
    Rows with a null text or language teach nothing. A language with only short texts needs many pieces for any
    text, so it is rarely the answer.
    """
    usable = docs.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("h"),
                                                                      (F.length("text") > LONG_TEXT).alias("long"))
    by_hash = Window.partitionBy("lang").orderBy("long", "h")
    chosen = (usable.select("lang", "h", "long").distinct().withColumn("rank", F.row_number().over(by_hash))
              .where(F.col("rank") <= texts_per_language).select("lang", "h"))
    rows = usable.join(F.broadcast(chosen), ["lang", "h"]).dropDuplicates(["lang", "h"]).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: r.h):
        samples.setdefault(row.lang, []).append(row.text)
    return build(samples)


def language(text: str | Column, model: Model, docs: DataFrame) -> Column:
    """A struct of `lang`, the likeliest language of a text, and `score`, its lead from 0 to 1.

    A null text, one without any letter, and every text if the model knows no language, are `und`
    with score 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for column in batches:
            known = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            names, scores = np.full(len(column), UNKNOWN, object), np.zeros(len(column))
            if model.names:
                best, lead = model.predict(column)
                names[known] = np.array(model.names, object)[best[known]]
                scores[known] = np.clip(lead[known], 0, 1)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])
    return F.arrow_udf(identify, "struct<lang:string,score:double>")(text)
