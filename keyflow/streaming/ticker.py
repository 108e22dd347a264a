"""Streaming ticker: the latest-quote table kept by upsert, and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.plans import ticker
from keyflow.sinks.tables import upsert_snapshot
from keyflow.sources import decode
from keyflow.sources.topics import read_topic_stream
from keyflow.streaming.runner import start_distinct


def ticker_batch_handler(table: str, changes: str, quarantine: str):
    """Upsert each micro-batch's latest quote per symbol; log every accepted quote.

    The change feed holds what each quote replaces, the first of a batch from
    the table's previous version.  All three outputs have one folder per batch
    id, so a replayed batch replaces its own rows.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        quotes = decode.valid(batch).select(*decode.QUOTE_COLUMNS)
        decode.quarantine(batch).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        known = quotes
        if batch_id:
            previous = batch.sparkSession.read.parquet(f"{table}/v={batch_id - 1}").select(*decode.QUOTE_COLUMNS)
            known = previous.unionByName(quotes)
        feed = ticker.latest_quote_changelog(known, keep_input=False)
        if batch_id:
            feed = feed.join(previous.select("partition", "offset"), ["partition", "offset"], "left_anti")
        feed.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")
        upsert_snapshot(ticker.latest_quotes(known), table, ["symbol"], batch_id)
    return handle


def start_ticker_job(spark: SparkSession, source: str, output: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Quotes topic to ``output/latest`` (versioned), ``output/changes`` and ``output/quarantine``."""
    feed = read_topic_stream(spark, source, max_files_per_trigger)
    decoded = decode.decode_quotes(feed, event_time=None)
    handler = ticker_batch_handler(f"{output}/latest", f"{output}/changes",
                                   f"{output}/quarantine")
    return start_distinct(decoded, handler, checkpoint, available_now)


def latest_quote_table(spark: SparkSession, output: str) -> DataFrame:
    versions = spark.read.parquet(f"{output}/latest")
    newest = versions.agg(F.max("v")).first()[0]
    return versions.where(F.col("v") == newest).drop("v")
