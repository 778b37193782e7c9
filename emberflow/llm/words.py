"""Word boundaries and 64-bit word hashes of a whole column of texts at once, with numpy.

A word is a run of characters other than the space and U+0009 to U+000D. Texts are
handled as UTF-8 bytes; a null text has no words. Every function here works on one slice
of an Arrow batch, so memory stays bounded by the slice and its longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240501)).integers(1, 2**63, 256, np.uint64)
_VALUES = np.where(_WHITE, np.uint64(0), _BYTE_VALUES)
_LOWER_VALUES = _VALUES[_LOWER]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    out = values.astype(np.uint64)
    out ^= out >> np.uint64(30)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


@dataclass
class Texts:
    """The UTF-8 bytes of some texts laid end to end; text i is `data[offsets[i]:offsets[i + 1]]`."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about `size` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield Texts(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


@dataclass
class Words:
    """Words of some texts in order. `offsets[i]` is the index of the first word of text i."""

    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray
    hash: np.ndarray

    def text_index(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


_powers = np.ones(1, np.uint64)


def _power_table(longest: int) -> np.ndarray:
    global _powers
    if len(_powers) < longest:
        steps = np.full(max(64, 2 * longest), _MULTIPLIER, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def hash_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """64-bit hashes of runs of bytes that follow one another without gap or overlap, in order."""
    length = end - start
    if not len(length):
        return np.zeros(0, np.uint64)
    rank = np.arange(start[0], end[-1], dtype=np.int32) - np.repeat(start.astype(np.int32), length)
    values = table[data[start[0] : end[-1]]]
    values *= _power_table(int(length.max()))[rank]
    return mix(np.add.reduceat(values, start - start[0]))


def words(texts: Texts, lower: bool = True) -> Words:
    """Find and hash all words; with `lower`, A to Z count as a to z."""
    inside = np.zeros(len(texts.data) + 2, np.int8)
    inside[1:-1] = ~_WHITE[texts.data]
    begins = inside[1:-1] > inside[:-2]
    ends = inside[1:-1] > inside[2:]
    bounds = texts.offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(texts.data))]
    begins[bounds] = inside[bounds + 1] > 0
    ends[bounds - 1] = inside[bounds] > 0
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    offsets = np.searchsorted(start, texts.offsets)
    if not len(start):
        return Words(start, end, offsets, np.zeros(0, np.uint64))
    # White space has the value 0, so a word's run may reach up to the next word.
    table = _LOWER_VALUES if lower else _VALUES
    until = np.append(start[1:], end[-1])
    return Words(start, end, offsets, hash_runs(texts.data, start, until, table))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words, and for each text the index of its first one.

    A text of fewer words has one shingle, of all its words; a text without words has none.
    """
    counts = np.diff(found.offsets)
    many = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(many)))
    at = np.arange(offsets[-1]) + np.repeat(found.offsets[:-1] - offsets[:-1], many)
    last = np.repeat(found.offsets[1:], many)
    out = np.zeros(len(at), np.uint64)
    for step in range(size):
        inside = at + step < last
        value = found.hash[np.minimum(at + step, len(found.hash) - 1)] if len(found.hash) else out
        out = np.where(inside, mix(out * np.uint64(_MULTIPLIER) + value), out)
    return out, offsets
