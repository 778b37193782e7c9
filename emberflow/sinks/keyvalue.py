"""Redis hashes and search-engine documents, written per partition through a client factory.

The client libraries are not part of this package: callers pass a factory that opens a client
on the executor. Writes are pipelined per partition; a hash field or a document with an id is
overwritten, so repeating a batch is safe, while documents without an id are appended.
"""

from __future__ import annotations

import json
from typing import Any, Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_hash(fields: DataFrame, client_factory: Callable[[], Any], name: str, batch: int = 500) -> None:
    """``HSET name field value`` for every row of ``fields (field, value)``, pipelined."""
    def run(rows: Iterable) -> None:
        client = client_factory()
        try:
            pipe = client.pipeline()
            n = 0
            for r in rows:
                pipe.hset(name, r["field"], r["value"])
                n += 1
                if n % batch == 0:
                    pipe.execute()
            pipe.execute()
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    fields.select("field", "value").foreachPartition(run)


def documents(df: DataFrame, columns: list[str], id_col: str | None = None) -> DataFrame:
    """Documents as JSON text, with an optional document id column ``_id``.

    A null stays in the document as null. JSON has no NaN, so a NaN is null too.
    """
    numbers = {name for name, kind in df.dtypes if kind in ("double", "float")}
    fields = [F.when(~F.isnan(c), F.col(c)).alias(c) if c in numbers else F.col(c) for c in columns]
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    cols = [doc.alias("doc")] + ([F.col(id_col).alias("_id")] if id_col else [])
    return df.select(*cols)


def bulk_index(docs: DataFrame, client_factory: Callable[[], Any], index: str, batch: int = 500) -> None:
    """Send documents in bulk requests: ``index`` actions (upserts) with an id, appends without."""
    has_id = "_id" in docs.columns

    def run(rows: Iterable) -> None:
        client = client_factory()
        try:
            actions: list[dict] = []
            for r in rows:
                action = {"_index": index, "_source": json.loads(r["doc"])}
                if has_id:
                    action["_id"] = r["_id"]
                actions.append(action)
                if len(actions) >= batch:
                    client.bulk(actions)
                    actions = []
            if actions:
                client.bulk(actions)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    docs.foreachPartition(run)
