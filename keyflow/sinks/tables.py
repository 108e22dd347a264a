"""Table and file sinks that stay correct when a job is re-run or a batch replayed.

* :func:`append_new_positions` adds only rows whose record position is not in
  the table yet, so re-processing the same input adds nothing.
* :func:`upsert_snapshot` writes a new version of a keyed table: the previous
  version's rows that were not updated plus the updates.
* :func:`write_records` and :func:`write_lines` overwrite one run's (or one
  micro-batch's) folder, so a retry replaces rather than duplicates it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

POSITION = ("partition", "offset")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_new_positions(df: DataFrame, path: str, position: Sequence[str] = POSITION) -> None:
    """Append the rows of ``df`` whose position the table at ``path`` lacks."""
    rows = df.dropDuplicates(list(position))
    existing = read_if_exists(df.sparkSession, path)
    if existing is not None:
        rows = rows.join(existing.select(*position), list(position), "left_anti")
    rows.write.mode("append").parquet(path)


def upsert_snapshot(updates: DataFrame, path: str, key: Sequence[str], version: int) -> str:
    """Write version ``version`` of a keyed table: version - 1 upserted with ``updates``.

    Readers take the newest complete version; writing the same version
    again (a replayed batch) produces the same rows.
    """
    target = f"{path}/v={version}"
    previous = read_if_exists(updates.sparkSession, f"{path}/v={version - 1}") if version > 0 else None
    merged = updates
    if previous is not None:
        merged = previous.join(updates.select(*key), list(key), "left_anti").unionByName(updates)
    merged.write.mode("overwrite").parquet(target)
    return target


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest version written by :func:`upsert_snapshot`."""
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max("v")).first()[0]
    return versions.where(F.col("v") == newest).drop("v")


def write_records(records: DataFrame, path: str) -> None:
    """Topic records (``topic, key, value, ...``) as Parquet, one folder per topic."""
    records.write.mode("overwrite").partitionBy("topic").parquet(path)


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Printed lines as a text sink, one line per row."""
    lines.select(column).write.mode("overwrite").text(path)
