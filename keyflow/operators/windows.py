"""Epoch-aligned time windows over a timestamp column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _micros(seconds: float) -> int:
    return int(seconds * 1_000_000)


def window_start(ts: Column, size_seconds: float) -> Column:
    """Start of the half-open tumbling window [start, start + size) holding ``ts``."""
    size = _micros(size_seconds)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(size)) * F.lit(size))


def hopping_starts(ts: Column, size_seconds: float, slide_seconds: float) -> Column:
    """Array of the starts of every hopping window [s, s + size) that holds ``ts``.

    Windows start at every multiple of ``slide`` since the epoch, so a time
    lies in ``size / slide`` windows.
    """
    slide = _micros(slide_seconds)
    count = int(round(size_seconds / slide_seconds))
    last = F.floor(F.unix_micros(ts) / F.lit(slide)) * F.lit(slide)
    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)),
                       lambda i: F.timestamp_micros(last - i * F.lit(slide)))


def plus_seconds(ts: Column, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(_micros(seconds)))
