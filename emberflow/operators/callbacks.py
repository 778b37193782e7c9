"""User callbacks where no column expression does the job: per-task resources and keyed folds.

These run Python over Arrow batches (``mapInArrow``/``applyInPandas``), never row by row
through the JVM boundary, and only after the input has been projected to the needed columns.
"""

from __future__ import annotations

from typing import Any, Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def rich_map(df: DataFrame, fn: Callable[[pa.RecordBatch, Any], pa.RecordBatch], schema: T.StructType | str,
             setup: Callable[[], Any] | None = None, teardown: Callable[[Any], None] | None = None) -> DataFrame:
    """Map Arrow record batches with a resource opened once per task and closed after the last.

    ``setup()`` runs before the task's first batch, ``fn(batch, resource)`` on every batch and
    ``teardown(resource)`` after the last one, also when a batch fails. Batches stay in Arrow,
    so types such as NaN doubles pass through exactly.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resource = setup() if setup else None
        try:
            for batch in batches:
                yield fn(batch, resource)
        finally:
            if teardown:
                teardown(resource)

    return df.mapInArrow(run, schema)


def running_reduce(df: DataFrame, key: str, order: str, reduce: Callable[[dict, dict], dict],
                   schema: T.StructType | str) -> DataFrame:
    """Any keyed fold: emit ``acc = reduce(acc, row)`` for every row of a key, in ``order``.

    For folds that are not sums, maxima or minima (those use the skew-safe running scan). The
    whole key is one group here, so use it for keys of bounded size.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = pdf.sort_values(order).to_dict("records")
        out, acc = [], None
        for row in rows:
            acc = dict(row) if acc is None else reduce(acc, row)
            out.append(acc)
        return pd.DataFrame(out)

    return df.groupBy(key).applyInPandas(run, schema)
