"""Find credentials in texts: fixed patterns, and character Markov models for random strings.

Two first-order Markov models of characters are trained from labelled samples: one from random
strings such as keys and passwords, one from ordinary words and identifiers. A string whose
log-likelihood ratio between them is high enough is reported. Positions count code points.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.session import checkpoint_root, ship_package

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_STRING = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
# Quick tests of a whole column: a text without any of these has no match and no string to judge.
_MAYBE = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|[A-Za-z0-9+/_-]{16}"""

BACKOFF = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
_CODE = np.zeros(128, np.int64)
_CODE[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))

_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_STRING_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("text", pa.string()), ("secret", pa.bool_())])
FOUND = ("struct<assign:array<struct<start:int,end:int>>,access:array<struct<start:int,end:int>>,"
         "hex:array<struct<start:int,end:int>>,"
         "strings:array<struct<start:int,end:int,text:string,secret:boolean>>>")


def base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Matches of the fixed patterns per kind, each in order and not overlapping others of its kind."""
    return {
        "assign": [m.span() for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12],
        "access": [m.span() for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18],
        "hex": [m.span() for m in _HEX.finditer(text)],
    }


def key_like_strings(text: str, known: list[tuple[int, int]]) -> list[tuple[int, int, str, bool]]:
    """Runs of 16 or more characters that keys are made of, and whether a known span covers part of each."""
    return [(*m.span(), m[0], any(a < m.end() and m.start() < b for a, b in known)) for m in _STRING.finditer(text)]


def _scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        texts = pc.fill_null(texts, "")
        rows = {kind: [[]] * len(texts) for kind in (*BASE_KINDS, "strings")}
        maybe = pc.indices_nonzero(pc.match_substring_regex(texts, _MAYBE))
        for at, text in zip(maybe.to_pylist(), texts.take(maybe).to_pylist(), strict=True):
            found = base_spans(text)
            for kind, spans in found.items():
                rows[kind][at] = [{"start": a, "end": b} for a, b in spans]
            strings = key_like_strings(text, [s for spans in found.values() for s in spans])
            rows["strings"][at] = [dict(zip(("start", "end", "text", "secret"), s, strict=True)) for s in strings]
        types = [_SPAN, _SPAN, _SPAN, _STRING_TYPE]
        yield pa.StructArray.from_arrays([pa.array(v, pa.list_(t)) for v, t in zip(rows.values(), types, strict=True)],
                                         list(rows))


def log_ratios(samples: DataFrame) -> np.ndarray:
    """Train both models: the log-likelihood ratio of each pair of successive characters.

    `samples` has `text`, made of `ALPHABET`, and `secret`, true for random strings. All samples are
    counted by Spark; what reaches the driver is one count for each label and pair of characters.
    A character after another is also as likely as it is anywhere, with the weight of `BACKOFF` pairs,
    so that pairs without samples are judged by their characters.
    """
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("text") - 1), lambda i: F.substring("text", i, F.lit(2))))
    counts = np.zeros((2, len(ALPHABET), len(ALPHABET)))
    usable = samples.where((F.length("text") > 1) & F.col("secret").isNotNull())
    for secret, (a, b), n in usable.select("secret", pair.alias("pair")).groupBy("secret", "pair").count().collect():
        counts[int(secret), _CODE[ord(a)], _CODE[ord(b)]] += n
    single = (counts.sum(1, keepdims=True) + 1) / (counts.sum((1, 2), keepdims=True) + len(ALPHABET))
    chances = np.log((counts + BACKOFF * single) / (counts.sum(2, keepdims=True) + BACKOFF))
    return chances[1] - chances[0]


def score_strings(texts: pa.Array, ratios: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each whole string: above 0, random is likelier than ordinary."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    codes = _CODE[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    sums = np.concatenate(([0.0, 0.0], np.cumsum(ratios[codes[:-1], codes[1:]])))
    offsets = offsets - offsets[0]
    return sums[offsets[1:]] - sums[offsets[:-1] + 1]


def _judge(ratios: np.ndarray, least: float):
    def judge(strings: pa.Array) -> pa.Array:
        flat = strings.flatten()
        keep = (score_strings(flat.field("text"), ratios) >= least) & ~flat.field("secret").to_numpy(zero_copy_only=False)
        counts = pc.fill_null(pc.list_value_length(strings), 0).to_numpy(zero_copy_only=False)
        of = np.repeat(np.arange(len(strings)), counts)[keep]
        offsets = np.concatenate(([0], np.cumsum(np.bincount(of, minlength=len(strings)))))
        kept = flat.filter(pa.array(keep))
        spans = pa.StructArray.from_arrays([kept.field("start"), kept.field("end")], ["start", "end"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)
    return judge


def joined_spans(*kinds: str) -> Column:
    """The spans of some kinds as `kind:start:end`, by start and then by kind, separated by commas."""
    def tagged(kind: str) -> Column:
        rank = KINDS.index(kind)
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                    s["end"].alias("end"), F.lit(kind).alias("kind")))
    ordered = F.array_sort(F.concat(*map(tagged, kinds)))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, text_column: str = "text", least_ratio: float = 10.0) -> DataFrame:
    """Add the spans of each kind (`assign`, `access`, `hex`, `random`) to the rows of `docs`.

    The labelled samples come from the texts themselves: strings inside fixed-pattern matches are
    random, other strings of letters alone are ordinary. Strings with digits that no pattern covers
    have no label. A string outside all patterns is `random` if its log-likelihood ratio is at least
    `least_ratio`. Null and empty texts have no spans. The text column is dropped; a column of
    `docs` named as a kind is replaced.
    """
    checkpoint_root(docs.sparkSession)
    ship_package(docs.sparkSession)
    scan = F.arrow_udf(_scan, FOUND)
    others = [c for c in docs.columns if c not in (*KINDS, text_column)]
    # The texts are read once; what follows works on the spans and strings found.
    found = docs.select(F.struct(*others).alias("row"), scan(F.col(text_column)).alias("found")).checkpoint()
    strings = found.select(F.explode("found.strings").alias("s")).select("s.*")
    label = F.when(F.col("secret"), True).when(~F.col("text").rlike("[0-9]"), False)
    ratios = log_ratios(strings.select("text", label.alias("secret")))
    judge = F.arrow_udf(_judge(ratios, least_ratio), "array<struct<start:int,end:int>>")
    return found.select("row.*", *[F.col(f"found.{k}").alias(k) for k in BASE_KINDS],
                        judge(F.col("found.strings")).alias("random"))
