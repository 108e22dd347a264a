"""Order-dependent scans that stay parallel when one key holds most rows.

Running totals, running maxima ("stream time") and "the previous row of the
same key" are prefix computations over an arrival order.  A plain window
``partitionBy(key).orderBy(order)`` sends every row of a key to one task, so
a hot key (a shared walk-in account, a hot symbol, a whole topic partition)
would serialise the job.

These scans split each key's rows into *chunks* of the order (a time slice or
an offset range) and run in three steps:

1. per (key, chunk): an aggregate of the chunk (partial aggregation map-side);
2. per key: an exclusive prefix over the chunk aggregates, a small table whose
   size is bounded by the number of chunks, not by the rows;
3. per (key, chunk): the running value inside the chunk, combined with the
   chunk's prefix by a join on (key, chunk).

Rows are shuffled once, by (key, chunk); a hot key spreads over as many tasks
as it has chunks.  ``chunk`` must be non-decreasing along ``order`` within a
key (e.g. ``floor(record_time / 60 s)`` for an order that starts with
``record_time``, or ``offset div 1_000_000`` with the partition for an
offset order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

KEY = "_scan_key"
CHUNK = "_scan_chunk"

_AGGREGATE = {"sum": F.sum, "max": F.max, "min": F.min}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_chunk(ts: str | Column, seconds: int = 60) -> Column:
    """Chunk number of a timestamp: its epoch-aligned slice of ``seconds``."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(seconds * 1_000_000))


def offset_chunk(offset: str | Column = "offset", partition: str | Column = "partition",
                 rows: int = 1_000_000) -> Column:
    """Chunk of an arrival order by (partition, offset): ``rows`` offsets each."""
    return F.struct(_col(partition).alias("p"), F.floor(_col(offset) / F.lit(rows)).alias("c"))


def _with_key(df: DataFrame, by: Sequence[str | Column], chunk: Column) -> DataFrame:
    # A struct key is never null even when its parts are, and struct equality
    # treats equal null parts as equal, so null key parts form their own group.
    key = F.struct(*[_col(c) for c in by]) if by else F.lit(0)
    return df.withColumn(KEY, key).withColumn(CHUNK, chunk)


def running_aggregates(df: DataFrame, by: Sequence[str | Column], order: Sequence[str | Column],
                       chunk: Column, aggregates: dict[str, tuple],
                       inclusive: bool = True, keep_input: bool = True) -> DataFrame:
    """Add running aggregates per key along ``order``.

    ``aggregates`` maps an output name to ``(kind, expression)`` with kind
    ``sum``, ``max``, ``min`` or ``last`` (the expression's value on the
    latest row; use a struct to tell "no row" from a null value).  With
    ``inclusive`` the current row counts; otherwise only earlier rows do
    (null when there are none).  A third tuple element overrides
    ``inclusive`` for one aggregate.  Sums of an empty prefix are 0.
    Pass ``keep_input=False`` where the caller already keeps ``df`` and frees
    it, as micro-batches do.
    """
    columns = df.columns
    specs = {name: (spec[0], spec[1], spec[2] if len(spec) > 2 else inclusive)
             for name, spec in aggregates.items()}
    # The keyed rows feed both the chunk totals and the in-chunk windows;
    # keep them (memory, spilling to disk) so the input is computed once.
    keyed = _with_key(df, by, chunk)
    if keep_input:
        keyed = keyed.persist(StorageLevel.MEMORY_AND_DISK)
    order_cols = [_col(c) for c in order]
    order_struct = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])

    def chunk_total(kind: str, expr: Column) -> Column:
        return F.max_by(expr, order_struct) if kind == "last" else _AGGREGATE[kind](expr)

    def prefix_of(kind: str, col: Column, frame) -> Column:
        return F.last(col).over(frame) if kind == "last" else _AGGREGATE[kind](col).over(frame)

    totals = keyed.groupBy(KEY, CHUNK).agg(
        *[chunk_total(kind, expr).alias(f"_t_{name}") for name, (kind, expr, _) in specs.items()])
    earlier_chunks = Window.partitionBy(KEY).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        KEY, CHUNK,
        *[prefix_of(kind, F.col(f"_t_{name}"), earlier_chunks).alias(f"_p_{name}")
          for name, (kind, _, _) in specs.items()])
    within = Window.partitionBy(KEY, CHUNK).orderBy(*order_cols)
    up_to_row = within.rowsBetween(Window.unboundedPreceding, 0)
    before_row = within.rowsBetween(Window.unboundedPreceding, -1)
    rows = keyed.select(
        "*", *[prefix_of(kind, expr, up_to_row if incl else before_row).alias(f"_l_{name}")
               for name, (kind, expr, incl) in specs.items()])
    joined = rows.join(prefix, [KEY, CHUNK], "inner")
    out = []
    for name, (kind, _, _) in specs.items():
        p, local = F.col(f"_p_{name}"), F.col(f"_l_{name}")
        if kind == "sum":
            value = F.coalesce(p, F.lit(0)) + F.coalesce(local, F.lit(0))
        elif kind == "max":
            value = F.greatest(p, local)
        elif kind == "min":
            value = F.least(p, local)
        else:
            value = F.coalesce(local, p)
        out.append(value.alias(name))
    return joined.select(*columns, *out)


def previous_row(df: DataFrame, by: Sequence[str | Column], order: Sequence[str | Column],
                 chunk: Column, columns: Sequence[str], name: str = "previous",
                 keep_input: bool = True) -> DataFrame:
    """Add ``name``: a struct of ``columns`` from the key's previous row, or null.

    Inside a chunk the previous row comes from the rows before it; for a
    chunk's first row it is the last row of the key's nearest earlier chunk.
    """
    value = F.struct(*[F.col(c) for c in columns])
    return running_aggregates(df, by, order, chunk, {name: ("last", value)}, inclusive=False,
                              keep_input=keep_input)
