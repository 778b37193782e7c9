"""Stateful processors for ``groupBy(key).transformWithStateInPandas``.

State lives in the state store (RocksDB) and is restored from the checkpoint after a restart.
Inside a micro-batch a key's rows are sorted by the order column first, because the shuffle
does not keep arrival order; across micro-batches, batch order is arrival order.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle


def _rows(rows: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = list(rows)
    pdf = pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]
    return pdf.sort_values(order, kind="stable").reset_index(drop=True)


class RunningCount(StatefulProcessor):
    """Numbers each key's rows 1, 2, 3, ... across micro-batches (column ``name``)."""

    def __init__(self, order: list[str], columns: list[str], name: str = "ct"):
        self.order, self.columns, self.name = order, columns, name

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n LONG")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows, self.order)
        start = self.count.get()[0] if self.count.exists() else 0
        pdf[self.name] = range(start + 1, start + 1 + len(pdf))
        self.count.update((start + len(pdf),))
        yield pdf[[*self.columns, self.name]]

    def close(self) -> None:
        pass


class FirstSeen(StatefulProcessor):
    """Passes each key's first row in ``order`` of the first micro-batch that has the key."""

    def __init__(self, order: list[str]):
        self.order = order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "seen BOOLEAN")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if self.seen.exists():
            return
        first = None
        for frame in rows:
            part = frame if first is None else pd.concat([first, frame])
            first = part.sort_values(self.order).head(1)
        self.seen.update((True,))
        yield first

    def close(self) -> None:
        pass


class DelayedNotice(StatefulProcessor):
    """Emit each row's id at once and a notice ``delay`` later; equal timers of a key fire once.

    The timer service counts whole milliseconds, so notices carry the due time truncated to
    the millisecond; registering an existing timer again is a no-op, which makes equal timers
    fire once.
    """

    def __init__(self, delay_ms: int = 5000):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows, ["seq"])
        for due in sorted(set((pdf["arrived_us"] // 1000 + self.delay_ms).tolist())):
            self.handle.registerTimer(int(due))
        yield pd.DataFrame({"id": [key[0]] * len(pdf), "kind": ["id"] * len(pdf),
                            "at_us": pdf["arrived_us"].astype("int64").to_numpy()})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due_us = expiredTimerInfo.getExpiryTimeInMs() * 1000
        yield pd.DataFrame({"id": [key[0]], "kind": ["notice"], "at_us": [due_us]})

    def close(self) -> None:
        pass
