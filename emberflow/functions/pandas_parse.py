"""The sensor-line parser for Python tasks (Arrow batches), with the same rules as the column expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa

_INT64_MIN, _INT64_MAX = -(2 ** 63), 2 ** 63 - 1


@dataclass
class LineRules:
    """Compiled patterns, built once per task."""

    trailing: re.Pattern
    edges: re.Pattern
    whole: re.Pattern
    decimal: re.Pattern

    @staticmethod
    def compile() -> "LineRules":
        return LineRules(
            trailing=re.compile(r",+\Z"),
            edges=re.compile(r"\A[\x00-\x20]+|[\x00-\x20]+\Z"),
            whole=re.compile(r"[+-]?[0-9]+"),
            decimal=re.compile(r"(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)"),
        )


def _parse_one(value, rules: LineRules):
    if value is None:
        return None
    fields = [] if value and not rules.trailing.sub("", value) else rules.trailing.sub("", value).split(",")
    if len(fields) < 3:
        return None
    t2 = rules.edges.sub("", fields[1])
    t3 = rules.edges.sub("", fields[2])
    if not rules.whole.fullmatch(t2) or not rules.decimal.fullmatch(t3):
        return None
    if len(t2.lstrip("+-0")) > 19:
        return None
    ts = int(t2)
    if not _INT64_MIN <= ts <= _INT64_MAX:
        return None
    return fields[0], ts, float(t3)


def parse_lines(batch: pa.RecordBatch, rules: LineRules) -> pa.RecordBatch:
    """Valid lines of a batch as ``partition, offset, id, ts, temp``; invalid lines are left out."""
    parsed = [_parse_one(v, rules) for v in batch.column("value").to_pylist()]
    keep = pa.array([p is not None for p in parsed], type=pa.bool_())
    good = [p for p in parsed if p is not None]
    return pa.RecordBatch.from_arrays([
        batch.column("partition").filter(keep).cast(pa.int32()),
        batch.column("offset").filter(keep).cast(pa.int64()),
        pa.array([g[0] for g in good], type=pa.string()),
        pa.array([g[1] for g in good], type=pa.int64()),
        pa.array([g[2] for g in good], type=pa.float64(), from_pandas=False),
    ], names=["partition", "offset", "id", "ts", "temp"])
