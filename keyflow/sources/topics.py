"""Topic logs as DataFrames.

A topic log is a table of records in the envelope layout a stream source
delivers: ``key binary, value binary, topic string, partition int,
offset bigint, timestamp timestamp, timestampType int``.  The same layout is
read from Parquet files (batch or file stream) or straight from Kafka.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_SCHEMA = ("key binary, value binary, topic string, partition int, "
                   "offset bigint, timestamp timestamp, timestampType int")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic log stored as Parquet files, as a batch DataFrame."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of topic-log Parquet files as a stream.

    New files dropped into the folder become new micro-batches; the schema is
    fixed so nothing is inferred at start-up.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     stream: bool = True, starting_offsets: str = "earliest") -> DataFrame:
    """Read a Kafka topic into the envelope layout.

    Needs the Spark Kafka connector on the classpath.  The connector already
    yields the envelope columns, so the result plugs into the same decoders as
    the file readers.
    """
    reader = spark.readStream if stream else spark.read
    df = (reader.format("kafka")
          .option("kafka.bootstrap.servers", bootstrap_servers)
          .option("subscribe", topic)
          .option("startingOffsets", starting_offsets)
          .load())
    return df.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def utf8_text(binary: Column) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD; null stays null."""
    return F.make_valid_utf8(binary.cast("string"))


def distinct_records(feed: DataFrame, time_column: str = "timestamp",
                     watermark: str | None = None, filtered: Sequence[str] = ()) -> DataFrame:
    """One row per record position.

    Rows that share ``(partition, offset)`` are identical replays of one
    record, removed with a shuffle that spreads evenly whatever the keys look
    like.  Later filters on the ``filtered`` columns run before that shuffle.
    On a stream the seen positions are kept for good, so a partition may lag
    behind the others by any time.  Jobs with a window give a ``watermark``
    on ``time_column`` instead, which bounds that state and drops later rows.
    """
    if feed.isStreaming and watermark:
        return (feed.withWatermark(time_column, watermark)
                .dropDuplicatesWithinWatermark(["partition", "offset"]))
    return feed.dropDuplicates(["partition", "offset", *([] if feed.isStreaming else filtered)])
