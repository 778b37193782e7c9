"""Running aggregates per key in an explicit order, safe for keys that hold much of the data.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one task, so a key
holding a third of a 100 TB input would run in a single task, and an unkeyed scan (the global
watermark) always would. Instead the order column is cut into contiguous ranges ("chunks") of
about ``rows_per_chunk`` rows of the whole input:

1. rows are windowed per ``(key, chunk)``: one shuffle, every task bounded by the chunk size;
2. each ``(key, chunk)`` is summarised by a partial aggregate (map-side combine, tiny output);
3. an exclusive prefix over those summaries per key gives what came before each chunk;
   that table has at most one row per key and chunk;
4. the prefix is joined back on ``(key, chunk)``. The big side is already hash partitioned on
   exactly those columns by step 1, so only the small side moves; adaptive execution turns it
   into a broadcast when its measured size allows.

Supported aggregates form monoids: ``sum``, ``max`` and ``min`` (of numbers or of structs, which
compare field by field). Everything else is expressed through them: a running count is the sum
of ones, the previous row is the ``max`` of ``struct(order, value)`` over earlier rows, the first
row the ``min`` of it, and "the row with the highest temp, earliest winning" is the ``max`` of
``struct(temp, -seq, ...)``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberflow.session import checkpoint_root

DEFAULT_ROWS_PER_CHUNK = 1_000_000
# An unkeyed scan (the global watermark) has no keys to spread over tasks, so it is cut finer.
GLOBAL_ROWS_PER_CHUNK = 100_000

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


# Where the order column is cut first: at even shares of the rows, and close to both ends, where outliers lie.
_SHARES = [1e-4, *(i / 64 for i in range(1, 64)), 1 - 1e-4]


@dataclass(frozen=True)
class Chunking:
    """Contiguous ranges of an integral order column with about the same number of rows each.

    The column's range is cut at quantiles, and each piece into ranges of equal width: ``chunk = first + (value - lo) // width``.
    ``later`` holds (lo, width, first) of all pieces but the first one. The chunk never decreases along the
    column, so equal values share a chunk.
    """

    lo: int
    width: int
    count: int
    later: tuple[tuple[int, int, int], ...] = ()

    @staticmethod
    def single() -> "Chunking":
        return Chunking(0, 1 << 62, 1)

    @staticmethod
    def statistics(df: DataFrame, column: str, weight: Column | None = None) -> tuple:
        """Lowest and highest value, number of rows and quantiles of a column: one aggregate job.

        ``weight`` estimates how many scanned rows each input row becomes (for instance the
        tokens of a line), so the chunks can be sized without computing those rows.
        """
        size = F.count(F.lit(1)) if weight is None else F.sum(weight).cast("long")
        return tuple(df.agg(F.min(column), F.max(column), size, F.percentile_approx(column, _SHARES)).first())

    @staticmethod
    def measure(df: DataFrame, column: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                weight: Column | None = None) -> "Chunking":
        """Size the chunks from the column's own values."""
        return Chunking.from_statistics(Chunking.statistics(df, column, weight), rows_per_chunk)

    @staticmethod
    def from_statistics(statistics: tuple, rows_per_chunk: int) -> "Chunking":
        """Chunks of about ``rows_per_chunk`` rows. Any statistics give correct results; they only balance the chunks."""
        lo, hi, n, quantiles = statistics
        if lo is None or not n:
            return Chunking.single()
        pieces, start, share_before, first = [], int(lo), 0.0, 0
        for share, last in zip([*_SHARES, 1.0], [*quantiles, hi], strict=True):
            rows = (share - share_before) * n
            if last >= start and (rows >= rows_per_chunk or last == hi):
                parts = max(1, round(rows / rows_per_chunk))
                pieces.append((start, max(1, -(-(int(last) - start + 1) // parts)), first))
                start, share_before, first = int(last) + 1, share, first + parts
        return Chunking(pieces[0][0], pieces[0][1], first, tuple(pieces[1:]))

    def column(self, order_col: str) -> Column:
        value = F.col(order_col)

        def chunk(pieces: list[tuple[int, int, int]]) -> Column:
            if len(pieces) > 1:
                half = len(pieces) // 2
                return F.when(value < pieces[half][0], chunk(pieces[:half])).otherwise(chunk(pieces[half:]))
            lo, width, first = pieces[0]
            return F.floor((value - F.lit(lo)) / F.lit(width)).cast("long") + first

        return chunk([(self.lo, self.width, 0), *self.later])


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column ``name`` = ``kind`` of ``value`` over the frame."""

    name: str
    kind: str
    value: Column


def _combine(kind: str, carry: Column, inner: Column) -> Column:
    if kind == "sum":
        return F.when(carry.isNull() & inner.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0)))
    if kind == "max":
        return F.greatest(carry, inner)
    return F.least(carry, inner)


def keyed_scan(df: DataFrame, keys: Iterable[str], order: Iterable[str],
               specs: Iterable[Running], chunking: Chunking, inclusive: bool = True,
               descending: bool = False) -> DataFrame:
    """Add running aggregates per key, in ``order``, to every row of ``df``.

    ``inclusive`` frames run from the key's first row to the current row; otherwise they stop
    just before it. ``order`` names columns that form a total order within a key; the chunks
    are cut on the first, which must be integral and never null. ``descending`` runs the scan
    from the last row backwards, which gives suffix aggregates such as "the next row".
    Key columns must not be null.
    """
    keys = list(keys)
    order = list(order)
    specs = list(specs)
    sort = [F.col(o).desc() if descending else F.col(o).asc() for o in order]
    upper = Window.currentRow if inclusive else -1
    # The rows feed both the chunk windows and the chunk summaries; a reliable checkpoint in
    # the shared checkpoint folder keeps the upstream work (scan, deduplication, earlier
    # scans) from running twice and survives the loss of executors.
    checkpoint_root(df.sparkSession)
    base = df.withColumn("_chunk", chunking.column(order[0])).checkpoint(eager=True)
    window = (Window.partitionBy(*keys, "_chunk").orderBy(*sort)
              .rowsBetween(Window.unboundedPreceding, upper))
    windowed = base.select("*", *[_AGG[s.kind](s.value).over(window).alias(f"_in_{s.name}") for s in specs])

    totals = base.groupBy(*keys, "_chunk").agg(
        *[_AGG[s.kind](s.value).alias(f"_tot_{s.name}") for s in specs])
    chunk_sort = F.col("_chunk").desc() if descending else F.col("_chunk").asc()
    before = (Window.partitionBy(*keys).orderBy(chunk_sort) if keys else Window.orderBy(chunk_sort))
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, "_chunk", *[
        _AGG[s.kind](F.col(f"_tot_{s.name}")).over(before).alias(f"_carry_{s.name}") for s in specs])
    joined = windowed.join(carry, on=[*keys, "_chunk"], how="left")
    out = joined.select(*[c for c in windowed.columns if not c.startswith("_in_") and c != "_chunk"],
                        *[_combine(s.kind, F.col(f"_carry_{s.name}"), F.col(f"_in_{s.name}")).alias(s.name)
                          for s in specs])
    return out
