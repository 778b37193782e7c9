"""Corpora as flat files of token ids with 64-bit document offsets.

The texts are encoded in order of document id. Each task writes one pair of files: `ids`, all
token ids as unsigned integers of one width, and `offsets`, where each document begins, with
the end of the last one. It appends some megabytes of text at a time, so its memory does not grow
with its share of the corpus. A manifest gives every pair its place in the whole corpus: the number
of ids before it is a prefix sum over the pairs. Readers map the files into memory.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberflow.llm.storage import array_files, map_array, shared_folder
from emberflow.llm.words import slices
from emberflow.session import ship_package

MANIFEST = "part int, name string, docs long, ids long"
WORDS_KEPT = 250_000
BYTES_AT_ONCE = 2 << 20


def drops_white_space(spec: dict) -> bool:
    """Whether a tokenizer file splits texts into matches that never hold white space.

    Such a tokenizer gives a text the ids of its words, one word after the other, so each
    distinct word needs to be encoded only once. The split pattern is tried on letters, digits
    and signs with each kind of ASCII white space between them.
    """
    split = spec.get("pre_tokenizer") or {}
    first = (split.get("pretokenizers") or [split])[0]
    normal = spec.get("normalizer") or {}
    known = {"NFC", "Lowercase", "Replace", "Sequence"}
    steps = [normal, *normal.get("normalizers", [])] if normal else []
    pattern = (first.get("pattern") or {}).get("Regex")
    if not pattern or first.get("behavior") != "Removed" or not first.get("invert"):
        return False
    probes = [f"{a}{white}{b}" for a in "a1.'_" for b in "a1.'_s" for white in (" ", "  ", *"\t\n\v\f\r")]
    return all(s["type"] in known for s in steps) and not any(
        any(c.isspace() for c in match[0]) for probe in probes for match in regex.finditer(pattern, probe))


class Encoder:
    """Encodes Arrow columns of texts; remembers the ids of words where words stand alone."""

    def __init__(self, spec: str, end_id: int) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.dtype = np.uint16 if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32
        self.end_id = end_id
        parsed = json.loads(spec)
        self.by_word = drops_white_space(parsed)
        suffix = parsed["model"].get("end_of_word_suffix")
        self.ends_match = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.ends_match[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        """Start with the end marker as the only known word, at index 0."""
        self.known: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.lengths = np.ones(1, np.int64)
        self.ids = np.array([self.end_id], self.dtype)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, each text closed by the end id, and the number of ids of each."""
        column = pc.fill_null(column, "")
        if self.by_word:
            return self._encode_words(column)
        found = self.tokenizer.encode_batch_fast(column.to_pylist(), add_special_tokens=False)
        counts = np.array([len(x.ids) + 1 for x in found], np.int64)
        flat = [np.array([*x.ids, self.end_id], self.dtype) for x in found]
        return (np.concatenate(flat) if flat else self.ids[:0]), counts

    def _encode_words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.ascii_split_whitespace(column)
        per_text = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = split.flatten().dictionary_encode()
        of_word = self._look_up(coded.dictionary.to_pylist())
        ends = np.cumsum(per_text + 1) - 1
        sequence = np.zeros(int(per_text.sum()) + len(column), np.int64)
        inner = np.ones(len(sequence), bool)
        inner[ends] = False
        sequence[inner] = of_word[coded.indices.to_numpy()] if len(coded) else 0
        lengths = self.lengths[sequence]
        after = np.cumsum(lengths)
        at = np.repeat(self.starts[sequence] - (after - lengths), lengths) + np.arange(after[-1] if len(after) else 0)
        totals = after[ends]
        return self.ids[at], np.diff(totals, prepend=0)

    def _look_up(self, words: list[str]) -> np.ndarray:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > WORDS_KEPT:
            self.forget()
            new = list(words)
        if new:
            # Words of letters alone, first, are one match of the split pattern each.
            new.sort(key=str.isalpha, reverse=True)
            found = [self._encode_new(new[at : at + 1000]) for at in range(0, len(new), 1000)]
            added = np.concatenate([lengths for lengths, _ in found])
            self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(added) - added))
            self.lengths = np.concatenate((self.lengths, added))
            self.ids = np.concatenate((self.ids, *(ids for _, ids in found)))
            first = len(self.known) + 1
            self.known.update(zip(new, range(first, first + len(new)), strict=True))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and the ids of all.

        Written as one text, words are encoded faster than as a list. Where the vocabulary marks the end
        of a match, and there are as many ends as words of letters, the ends tell the words apart.
        """
        if words[-1].isalpha():
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, self.dtype)
            ends = np.flatnonzero(self.ends_match[ids])
            if len(ends) == len(words):
                return np.diff(ends, prepend=-1), ids
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        return np.bincount(np.array(found.word_ids, np.int64), minlength=len(words)), np.array(found.ids, self.dtype)


_encoders: dict[tuple[int, int], Encoder] = {}


def _encoder(spec: str, end_id: int) -> Encoder:
    """One encoder for all tasks that run in this Python process."""
    key = (zlib.crc32(spec.encode()), end_id)
    if key not in _encoders:
        _encoders[key] = Encoder(spec, end_id)
    return _encoders[key]


def _write(batches: Iterator[pa.RecordBatch], spec, end_id: int, folder: str) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    encoder = _encoder(spec.value, end_id)
    docs = ids = 0
    with array_files(folder, "ids", "offsets", "docs") as (name, files):
        files["offsets"].write(np.zeros(1, "<i8").data)
        for batch in batches:
            files["docs"].write(batch.column(0).to_numpy(zero_copy_only=False).astype("<i8").data)
            for part in slices(batch.column(1), BYTES_AT_ONCE):
                found, counts = encoder.encode(batch.column(1).slice(part.first, len(part)))
                files["ids"].write(found.data)
                files["offsets"].write((ids + np.cumsum(counts)).astype("<i8").data)
                docs, ids = docs + len(counts), ids + len(found)
    if docs:
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "name": [name], "docs": [docs], "ids": [ids]})


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Encode all texts in order of id and write them as flat files; return the manifest.

    `tokenizer` is the path of a `tokenizers` file, read here on the driver. A null or empty text
    becomes the end id alone. Documents with equal ids stand next to each other, by text. An empty
    table gives an empty manifest. Columns: folder, name and width in bytes of each pair of files,
    its number of docs and ids, and `start`, the number of ids in all pairs before it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    width = Encoder(spec, end_id).dtype().itemsize
    folder = shared_folder(spark, "tokens")
    ordered = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    write = partial(_write, spec=spark.sparkContext.broadcast(spec), end_id=end_id, folder=folder)
    parts = ordered.mapInArrow(write, MANIFEST).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(F.lit(folder).alias("folder"), "name", F.lit(width).alias("width"), "docs", "ids",
                        F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_pylist():
            ids = map_array(pair["folder"], pair["name"], "ids", f"<u{pair['width']}")
            offsets = map_array(pair["folder"], pair["name"], "offsets", "<i8")
            docs = map_array(pair["folder"], pair["name"], "docs", "<i8")
            sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": np.asarray(docs), "start": pair["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets), "ids_crc32": pa.array(sums, pa.int64())})


def token_index(manifest: DataFrame) -> DataFrame:
    """Read token files back: for each document its place, length and the CRC-32 of its ids.

    The CRC covers the ids as little-endian unsigned 32-bit integers, whatever width the files have.
    """
    return (manifest.repartition("name")
            .mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def read_tokens(manifest: DataFrame) -> DataFrame:
    """Read token files back as one row per document with its ids as an array."""
    def read(batches):
        for batch in batches:
            for pair in batch.to_pylist():
                ids = map_array(pair["folder"], pair["name"], "ids", f"<u{pair['width']}")
                offsets = map_array(pair["folder"], pair["name"], "offsets", "<i8")
                docs = map_array(pair["folder"], pair["name"], "docs", "<i8")
                for at in range(0, len(docs), 1000):
                    cut = offsets[at : at + 1001]
                    lists = pa.ListArray.from_arrays(pa.array(cut - cut[0], pa.int32()),
                                                     pa.array(ids[cut[0] : cut[-1]].astype(np.int32)))
                    yield pa.RecordBatch.from_arrays([pa.array(docs[at : at + 1000]), lists], ["doc_id", "ids"])
    return manifest.mapInArrow(read, "doc_id long, ids array<int>")
