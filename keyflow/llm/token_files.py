"""Token ids of a corpus as word-aligned binary blocks, and their reader.

Documents are written in ascending id order.  A row of the Parquet files is one
block of whole documents: their ids, where each one's tokens end in the block,
and the tokens in Simple-8b words.  Blocks are numbered through within ``part``,
and parts follow the document order, so readers can start anywhere.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.simple8b import decode, encode
from keyflow.llm.storage import shared_folder, table
from keyflow.llm.tokens import in_groups, text_encoder, tokenizer_file

END = 0
BLOCKS = "part int, block int, doc_ids array<long>, ends array<long>, words binary, escapes binary"


def token_blocks(documents: DataFrame, tokenizer: str, end: int = END) -> DataFrame:
    """Blocks of all documents in id order, nulls first; a null text has the end id only."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = text_encoder(definition.value), TaskContext.get().partitionId(), 0
        last = np.uint32(end).tobytes()
        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for group in in_groups(texts):
                found = [x + last for x in encoder(texts[group])]
                ends = np.cumsum([len(x) // 4 for x in found])
                words, escapes = encode(np.frombuffer(b"".join(found), "<u4").astype(np.uint64))
                row = [part, block, names[group], ends.tolist(), words.astype("<u8").tobytes(), escapes.astype("<u8").tobytes()]
                kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)],
                                                 ["part", "block", "doc_ids", "ends", "words", "escapes"])
                block += 1

    return (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id").mapInArrow(write, BLOCKS))


def write_tokens(documents: DataFrame, tokenizer: str, path: str) -> None:
    token_blocks(documents, tokenizer).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``part, block, number, doc_id, ids`` of every document; ids are little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["escapes"], "<u8")).astype("<u4")
                bounds, count = [0, *row["ends"]], len(row["ends"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * count, pa.int32()), pa.array([row["block"]] * count, pa.int32()),
                     pa.array(range(count), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary())],
                    ["part", "block", "number", "doc_id", "ids"])

    return spark.read.schema(BLOCKS).parquet(path).mapInArrow(
        read, "part int, block int, number int, doc_id long, ids binary")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place in the id stream: ``start``, ``n_tokens`` and the checksum of its ids."""
    documents = read_tokens(spark, path).select("part", "block", "number", "doc_id",
                                                (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                                F.crc32("ids").alias("ids_crc32"))
    blocks = spark.read.schema(BLOCKS).parquet(path).select(
        "part", "block", F.element_at("ends", -1).alias("size"))
    parts = blocks.groupBy("part").agg(F.sum("size").alias("size"))
    earlier_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    part_starts = parts.select("part", F.coalesce(F.sum("size").over(earlier_parts), F.lit(0)).alias("part_start"))
    block_starts = blocks.join(part_starts, "part").select(
        "part", "block", (F.col("part_start") + F.coalesce(F.sum("size").over(earlier_blocks), F.lit(0))).alias("first"))
    earlier = Window.partitionBy("part", "block").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return documents.join(block_starts, ["part", "block"]).select(
        "doc_id", (F.col("first") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).alias("start"),
        "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the tokens of all documents to files and index what the files hold."""
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(table(spark, tables, "documents"), tokenizer_file(), path)
    return token_index(spark, path)
