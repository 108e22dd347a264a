"""Top-N rankings per group, final and as a change feed."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          rank: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order`` and number them from 1.

    Spark plans this as a per-group limit before the shuffle, so a group
    never ships more than ``n`` rows per task.
    """
    ranked = df.withColumn(rank, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank) <= F.lit(n))


def dense_chunk_numbers(positions: DataFrame, chunk: Column) -> DataFrame:
    """Map each chunk value to a dense number 0, 1, 2, ... in chunk order.

    The table has one row per chunk, so its single ordered pass stays small
    however large the stream is.
    """
    chunks = positions.select(chunk.alias("_chunk")).distinct()
    return chunks.withColumn("chunk_no", F.dense_rank().over(Window.orderBy("_chunk")) - 1)


def ranked_membership_changelog(
        changes: DataFrame, group: str, member: str, value: str,
        chunk: Column, n: int, render: Callable[[str, list[tuple[str, int]]], str],
        output_schema: str) -> DataFrame:
    """Top ``n`` members of a group after every membership change.

    ``changes`` holds ``partition, offset, op, <group>, <member>, <value>``:
    op -1 removes the member from the group, op +1 adds it (or replaces its
    value), positioned at (partition, offset).  Members rank by value
    descending, ties to the earlier position of their last addition.  A
    member belongs to at most one group at a time: its latest change is an
    addition to that group, or a bare removal when it left every group.

    The stream is cut into chunks of positions.  A chunk of a group starts from
    the group's members as of the chunk start and replays the chunk's changes
    in order.  Rows reach a task sorted and are read batch by batch, so its
    memory is bounded by the members of one group and not by their changes.
    """
    # The changes feed four branches below; keep them rather than recompute.
    changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
    numbers = dense_chunk_numbers(changes, chunk)
    numbered = changes.withColumn("_chunk", chunk).join(numbers, "_chunk").drop("_chunk")
    # A member's final state holds up to the last chunk its group changes in.
    group_last = numbered.groupBy(group).agg(F.max("chunk_no").alias("_last"))

    # Each member's state after its last change in a chunk holds from the
    # next chunk up to and including the chunk of its next change.
    in_group = F.when(F.col("op") > 0, F.col(group))
    member_chunks = (numbered.groupBy(member, "chunk_no")
                     .agg(F.max_by(F.struct(in_group.alias(group), value, "partition", "offset"),
                                   F.struct("partition", "offset", "op")).alias("_s")))
    following = Window.partitionBy(member).orderBy("chunk_no")
    spans = (member_chunks
             .withColumn("_next", F.lead("chunk_no").over(following))
             .where(F.col("_s")[group].isNotNull())
             .join(group_last, F.col("_s")[group] == group_last[group], "left")
             .drop(group)
             .withColumn("_until", F.coalesce(F.col("_next"), F.col("_last"))))
    snapshot = spans.where(F.col("_until") > F.col("chunk_no")).select(
        F.col("_s")[group].alias(group),
        F.explode(F.sequence(F.col("chunk_no") + 1, F.col("_until"))).alias("chunk_no"),
        F.col(member), F.col("_s")[value].alias(value),
        F.col("_s")["partition"].alias("partition"), F.col("_s")["offset"].alias("offset"),
        F.lit(None).cast("int").alias("op"), F.lit(0).alias("_kind"))
    needed = numbered.select(group, "chunk_no").distinct()
    snapshot = snapshot.join(needed, [group, "chunk_no"], "left_semi")
    replay = numbered.select(group, "chunk_no", member, value, "partition", "offset", "op",
                             F.lit(1).alias("_kind"))
    work = snapshot.unionByName(replay)

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, entries, current = None, [], {}
        for pdf in batches:
            rows = []
            for name, chunk_no, kind, m, v, p, o, op in zip(*(pdf[c] for c in columns)):
                if (name, chunk_no) != place:
                    place, entries, current = (name, chunk_no), None, {}
                if kind == 0:
                    current[m] = (-int(v), int(p), int(o), m)
                    continue
                if entries is None:
                    entries = sorted(current.values())
                old = current.pop(m, None)
                if old is not None:
                    del entries[bisect_left(entries, old)]
                if op > 0:
                    entry = (-int(v), int(p), int(o), m)
                    current[m] = entry
                    insort(entries, entry)
                top = [(e[3], -e[0]) for e in entries[:n]]
                rows.append((int(p), int(o), int(op), name, render(name, top)))
            yield pd.DataFrame(rows, columns=["partition", "offset", "op", group, "text"])

    columns = [group, "chunk_no", "_kind", member, value, "partition", "offset", "op"]
    ordered = work.repartition(group, "chunk_no").sortWithinPartitions(group, "chunk_no", "_kind", "partition", "offset", "op")
    return ordered.select(*columns).mapInPandas(replay, output_schema)
