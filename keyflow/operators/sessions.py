"""Activity sessions: runs of events whose gaps do not exceed a quiet period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import previous_row, running_aggregates, time_chunk


def session_numbers(df: DataFrame, by: Sequence[str], time: str, gap_seconds: float,
                    tie_breakers: Sequence[str], chunk_seconds: int = 60,
                    name: str = "session_no") -> DataFrame:
    """Number each row's session within its key.

    Rows of a key are ordered by ``time`` (``tie_breakers`` make the order
    total).  A session starts at a key's first row and wherever the gap to the
    previous row exceeds ``gap_seconds``; a gap of exactly ``gap_seconds``
    stays in the session.  Both steps are chunked scans, so one busy key is
    spread over many tasks.
    """
    order = [time, *tie_breakers]
    chunk = time_chunk(time, chunk_seconds)
    with_prev = previous_row(df, by, order, chunk, [time], name="_prev")
    gap_us = F.unix_micros(F.col(time)) - F.unix_micros(F.col("_prev")[time])
    flagged = with_prev.withColumn(
        "_starts", F.when(F.col("_prev").isNull() | (gap_us > F.lit(int(gap_seconds * 1e6))), 1)
        .otherwise(0)).drop("_prev")
    numbered = running_aggregates(flagged, by, order, time_chunk(time, chunk_seconds),
                                  {name: ("sum", F.col("_starts"))})
    return numbered.drop("_starts")


def sessions(df: DataFrame, by: Sequence[str], time: str, gap_seconds: float,
             tie_breakers: Sequence[str], chunk_seconds: int = 60) -> DataFrame:
    """One row per session: key, ``session_start``, ``session_end`` (first and
    last event time) and ``event_count``."""
    numbered = session_numbers(df, by, time, gap_seconds, tie_breakers, chunk_seconds)
    return numbered.groupBy(*by, "session_no").agg(
        F.min(time).alias("session_start"), F.max(time).alias("session_end"),
        F.count(F.lit(1)).alias("event_count")).drop("session_no")


def session_changelog(df: DataFrame, by: Sequence[str], time: str, gap_seconds: float,
                      arrival: Sequence[str], chunk_seconds: int = 60) -> DataFrame:
    """Session updates as events arrive: removals of merged sessions, then the new one.

    Events are taken in ``arrival`` order.  An event joins every current
    session of its key that it lies within ``gap_seconds`` of; those sessions
    are removed (``op = -1``, with their old bounds and count) and the merged
    session is emitted (``op = +1``).  Every session seen along the way lies
    inside one final session, so final sessions are replayed independently:
    rows are shuffled by (key, final session), sorted, and each task streams
    through its sessions holding one session's state at a time.
    """
    import pandas as pd

    gap_us = int(gap_seconds * 1_000_000)
    numbered = session_numbers(df, by, time, gap_seconds, arrival, chunk_seconds)
    group = [*by, "session_no"]
    rows = (numbered.select(*group, *arrival, F.unix_micros(F.col(time)).alias("_t"))
            .repartition(*group).sortWithinPartitions(*group, *arrival))
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema = (", ".join(f"{c} {fields[c]}" for c in [*arrival, *by])
              + ", op int, session_start timestamp, session_end timestamp, event_count bigint")
    columns = [*arrival, *by, "op", "session_start", "session_end", "event_count"]

    def replay(batches):
        current, live = None, []
        for pdf in batches:
            out = []
            keys = pdf[group].itertuples(index=False, name=None)
            values = pdf[[*arrival, "_t"]].itertuples(index=False, name=None)
            for key, value in zip(keys, values):
                if key != current:
                    current, live = key, []
                position, t = list(value[:-1]), int(value[-1])
                start, end, count, kept = t, t, 1, []
                for s in live:
                    if s[0] - gap_us <= t <= s[1] + gap_us:
                        out.append(position + list(key[:-1]) + [-1, s[0], s[1], s[2]])
                        start, end, count = min(start, s[0]), max(end, s[1]), count + s[2]
                    else:
                        kept.append(s)
                live = kept + [[start, end, count]]
                out.append(position + list(key[:-1]) + [1, start, end, count])
            frame = pd.DataFrame(out, columns=columns)
            for c in ("session_start", "session_end"):
                frame[c] = pd.to_datetime(frame[c], unit="us")
            yield frame

    return rows.mapInPandas(replay, schema)
