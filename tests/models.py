"""Straightforward Python models of order-dependent operators, for comparison on small inputs."""

from __future__ import annotations

from collections import defaultdict


def no_drop_alerts(rows, delay):
    """rows: (seq, key, now, temp) -> sorted list of (key, due), processing rows one at a time."""
    by_key = defaultdict(list)
    for seq, key, now, temp in rows:
        by_key[key].append((seq, now, temp))
    out = []
    for key, items in by_key.items():
        items.sort()
        last, due = None, None
        for _, now, temp in items:
            if due is not None and due <= now:
                out.append((key, due))
                due = None
            if due is None:
                due = now + delay
            elif temp < last:
                due = now + delay
            last = temp
        if due is not None:
            out.append((key, due))
    return sorted(out)


def running(rows, fold):
    """rows: (seq, key, value) -> {seq: fold over the key's values up to and including it}."""
    by_key = defaultdict(list)
    for seq, key, value in rows:
        by_key[key].append((seq, value))
    out = {}
    for items in by_key.values():
        acc = None
        for seq, value in sorted(items):
            acc = value if acc is None else fold(acc, value)
            out[seq] = acc
    return out
