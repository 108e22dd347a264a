"""Streaming text job: upper-cased lines to a text sink, null values quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.plans import uppercase
from keyflow.sources import decode
from keyflow.sources.topics import read_topic_stream
from keyflow.streaming.runner import start_distinct


def start_uppercase_job(spark: SparkSession, source: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        on_error: str = "quarantine"):
    """Lines as text in ``output/lines``, and with their positions in ``output/records``.

    Rejected positions go to ``output/quarantine``, or stop the job with
    ``on_error="fail"``.  Every micro-batch has its own folders, which it
    replaces when it is run again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = uppercase.output_lines(uppercase.uppercase_lines(decode.valid(batch, on_error)))
        lines.select("line").write.mode("overwrite").text(f"{output}/lines/batch={batch_id}")
        lines.write.mode("overwrite").parquet(f"{output}/records/batch={batch_id}")
        decode.quarantine(batch).write.mode("overwrite").parquet(f"{output}/quarantine/batch={batch_id}")

    feed = read_topic_stream(spark, source, max_files_per_trigger)
    return start_distinct(decode.decode_text(feed, event_time=None), handle, checkpoint, available_now)


def published_lines(spark: SparkSession, output: str) -> DataFrame:
    """``partition, offset, line`` of every line that the job printed."""
    return spark.read.parquet(f"{output}/records").drop("batch")
