"""Pack tokenised documents into training sequences of a fixed length.

Only documents longer than a sequence are cut.  Which pieces share a sequence
follows from their lengths alone, so the driver packs the counts per length, at
most one per possible length, and tasks look up the place of their pieces by
length and running number.  No token passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.binpacking import Pattern, pack
from keyflow.llm.storage import stored, table
from keyflow.llm.tokens import in_groups, text_encoder, tokenizer_file

SEQUENCE = 1024
END = 2
PIECES = ("doc_id long, piece int, start long, length long, ids binary, task int, number long")


def pieces(documents: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end: int = END) -> DataFrame:
    """Each document's ids and an end id, cut from its end into pieces of ``sequence`` ids.

    So a cut document's first piece may be shorter.  ``ids`` are little-endian
    unsigned 32-bit integers.  ``number`` counts the pieces of equal length
    within ``task``; store the result before using it.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = text_encoder(definition.value), TaskContext.get().partitionId()
        seen, last = np.zeros(sequence + 1, np.int64), np.uint32(end).tobytes()
        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for group in in_groups(texts):
                rows = []
                for name, ids in zip(names[group], encode(texts[group]), strict=True):
                    ids += last
                    count = len(ids) // 4
                    starts = [0, *range(count % sequence or sequence, count, sequence)]
                    for k, (a, b) in enumerate(zip(starts, [*starts[1:], count], strict=True)):
                        rows.append((name, k, a, b - a, ids[4 * a:4 * b], task, int(seen[b - a])))
                        seen[b - a] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()), strict=True)],
                    ["doc_id", "piece", "start", "length", "ids", "task", "number"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def slots(patterns: list[Pattern]) -> tuple[np.ndarray, ...]:
    """Where the pieces of each length go: ``length, first number, first sequence, offset`` by length and number."""
    rows, sequence, taken = [], 0, {}
    for items, times in patterns:
        offset = 0
        for length in items:
            rows.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + times
            offset += length
        sequence += times
    return tuple(np.array(sorted(rows) or np.zeros((0, 4)), np.int64).T)


def packed(cut: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored :func:`pieces`, whatever columns of them are left."""
    per_task = cut.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    counts = np.zeros(sequence + 1, np.int64)
    for length, number in per_task.groupBy("length").agg(F.sum("pieces")).collect():
        counts[length] = number
    places = cut.sparkSession.sparkContext.broadcast(slots(pack(counts, sequence)))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    # Stored, the counts have a known size, and token ids need no shuffle while they are small.
    numbered = (cut.join(stored(before, "piece-counts"), ["length", "task"]).withColumn("number", F.col("number") + F.col("before"))
                .drop("before", "task"))
    length_at, number_at = numbered.columns.index("length"), numbered.columns.index("number")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, numbers, sequences, offsets = places.value
        begin = np.searchsorted(lengths, np.arange(sequence + 2))
        for batch in batches:
            length, number = (batch.column(k).to_numpy() for k in (length_at, number_at))
            at = np.zeros(len(length), np.int64)
            for value in np.unique(length):
                own, low = length == value, begin[value]
                at[own] = low + np.searchsorted(numbers[low:begin[value + 1]], number[own], "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequences[at] + number - numbers[at]), pa.array(offsets[at])],
                [*batch.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"{name} {kind}" for name, kind in numbered.dtypes)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long").drop("number")


def packed_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Every piece of every document: its token ids and their place in a sequence.

    The pieces of one ``sequence_id`` in order of ``offset`` are the sequence;
    ``ids`` are little-endian unsigned 32-bit integers.  Null and empty texts are
    one piece that holds the end id.  Rows that share an id are packed each for
    itself.
    """
    return packed(stored(pieces(documents, tokenizer), "pieces")).select(
        "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


def document_packing(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; ``ids_crc32`` is the checksum of a piece's ids."""
    cut = stored(pieces(table(spark, tables, "documents"), tokenizer_file()), "pieces")
    return packed(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
