"""As-of join: each row with the latest row of another feed at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import running_aggregates, time_chunk


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str, right_time: str,
              arrival: Sequence[str], name: str = "found", chunk_seconds: int = 60) -> DataFrame:
    """Add ``name``: a struct of the columns of ``right`` other than ``by``, or null.

    Both feeds are merged in time order and the latest right row is carried
    forward; at equal times right rows come first.  Of right rows with equal
    ``right_time`` the last in ``arrival`` order counts.  The scan is cut into
    time slices, so a key with most of the rows spreads over many tasks and its
    last row reaches later slices through the small table of slice results.
    Rows with a null key or time on the right match nothing.
    """
    order = [right_time, *arrival]
    columns = [*order, *[c for c in right.columns if c not in (*by, *order)]]
    candidates = right.where(F.col(right_time).isNotNull()).select(
        *by, F.col(right_time).alias("_time"), F.struct(*columns).alias("_right"))
    rows = left.select(*by, F.col(left_time).alias("_time"), F.struct(*left.columns).alias("_left"))
    merged = rows.unionByName(candidates, allowMissingColumns=True)
    # The latest right row is the largest struct, since its order columns come first.
    carried = running_aggregates(merged, by, ["_time", F.col("_left").isNotNull()], time_chunk("_time", chunk_seconds),
                                 {name: ("max", F.col("_right"))})
    return carried.where(F.col("_left").isNotNull()).select("_left.*", name)
