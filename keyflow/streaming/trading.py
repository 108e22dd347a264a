"""Streaming trading outputs: final window counts and the top-five lists.

Event time is the envelope record time.  Each job reads a folder of
topic-log files (or any stream in the envelope layout), keeps its state in
the checkpoint, and resumes from it after a stop.

A window is emitted once the watermark has passed it.  Windows that are still
open when a job stops are read from its state and never written to its output,
so they are neither missing from a result nor emitted twice after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.plans import trading
from keyflow.sources import decode
from keyflow.sources.topics import read_topic_stream
from keyflow.streaming.runner import read_files, start_distinct, start_to_files, state_rows

# A watermark drops rows that are late by exactly its delay; these may still count.
WINDOW_LATENESS = "60001 milliseconds"
SESSION_LATENESS = "900001 milliseconds"


def trade_stream(spark: SparkSession, source: str, lateness: str | None,
                 max_files_per_trigger: int | None = None, on_error: str = "quarantine") -> DataFrame:
    """Valid trades from a folder of trade-log files, watermarked on record time if lateness is bounded."""
    feed = read_topic_stream(spark, source, max_files_per_trigger)
    return decode.valid(decode.decode_trades(feed, lateness), on_error)


def window_counts(trades: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Final trade counts per (account, symbol) and time window, emitted once
    the watermark passes the window's end."""
    window = F.window("record_time", size, slide) if slide else F.window("record_time", size)
    counts = trades.groupBy(*trading.ACCOUNT_KEY, window.alias("w")).agg(
        F.count(F.lit(1)).alias("trade_count"))
    return counts.select(*trading.ACCOUNT_KEY, F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "trade_count")


def session_counts(trades: DataFrame, gap: str = "20 seconds") -> DataFrame:
    """Final sessions per (account, symbol), bounded by first and last trade."""
    counts = trades.groupBy(*trading.ACCOUNT_KEY, F.session_window("record_time", gap)).agg(
        F.min("record_time").alias("session_start"), F.max("record_time").alias("session_end"),
        F.count(F.lit(1)).alias("trade_count"))
    return counts.select(*trading.ACCOUNT_KEY, "session_start", "session_end", "trade_count")


def start_tumbling_counts(spark, source, output, checkpoint, lateness=WINDOW_LATENESS,
                          max_files_per_trigger=None, available_now=True, on_error="quarantine"):
    trades = trade_stream(spark, source, lateness, max_files_per_trigger, on_error)
    return start_to_files(window_counts(trades, "60 seconds"), output, checkpoint, available_now)


def start_hopping_counts(spark, source, output, checkpoint, lateness=WINDOW_LATENESS,
                         max_files_per_trigger=None, available_now=True, on_error="quarantine"):
    trades = trade_stream(spark, source, lateness, max_files_per_trigger, on_error)
    return start_to_files(window_counts(trades, "60 seconds", "10 seconds"), output, checkpoint,
                          available_now)


def start_session_counts(spark, source, output, checkpoint, lateness=SESSION_LATENESS,
                         max_files_per_trigger=None, available_now=True, on_error="quarantine"):
    trades = trade_stream(spark, source, lateness, max_files_per_trigger, on_error)
    return start_to_files(session_counts(trades), output, checkpoint, available_now)


def all_windows(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """Emitted windows of a stopped tumbling or hopping count, and those still open."""
    held = state_rows(spark, checkpoint, "stateStoreSave").select(
        "key.customer_id", "key.symbol", F.col("key.window.start").alias("window_start"),
        F.col("key.window.end").alias("window_end"), F.col("value.count").alias("trade_count"))
    return read_files(spark, output).unionByName(held)


def all_sessions(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """Emitted sessions of a stopped session count, and those still open."""
    held = state_rows(spark, checkpoint, "sessionWindowStateStoreSave").select(
        "value.customer_id", "value.symbol", F.col("value.min").alias("session_start"),
        F.col("value.max").alias("session_end"), F.col("value.count").alias("trade_count"))
    return read_files(spark, output).unionByName(held)


# Top five symbols per industry -------------------------------------------

STATE_COLUMNS = ["symbol", "industry", "shares", "last_partition", "last_offset"]


def _symbol_state(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame | None:
    """The totals before this batch; a missing version stops the query."""
    return spark.read.parquet(f"{state_dir}/v={batch_id - 1}") if batch_id else None


def merge_symbol_totals(previous: DataFrame | None, trades: DataFrame) -> DataFrame:
    """Symbol totals after adding a batch of trades to the previous totals.

    The industry follows the latest trade by (partition, offset), whichever
    side it is on, so the result does not depend on how trades were batched.
    """
    batch = trading.share_volume(trades).select(*STATE_COLUMNS)
    if previous is None:
        return batch
    old, new = previous.alias("o"), batch.alias("n")
    newer = (F.col("n.symbol").isNotNull()
             & (F.col("o.symbol").isNull()
                | (F.struct("n.last_partition", "n.last_offset")
                   > F.struct("o.last_partition", "o.last_offset"))))

    def pick(c):
        return F.when(newer, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
    return old.join(new, "symbol", "full_outer").select(
        F.coalesce("n.symbol", "o.symbol").alias("symbol"), pick("industry"),
        (F.coalesce(F.col("o.shares"), F.lit(0)) + F.coalesce(F.col("n.shares"), F.lit(0)))
        .alias("shares"), pick("last_partition"), pick("last_offset"))


def industry_texts(totals: DataFrame, industries: DataFrame, n: int = trading.TOP_N) -> DataFrame:
    """Top-``n`` text of each listed industry from the symbol totals; ``[]`` if empty."""
    ranked = trading.top_symbols(totals.withColumn("last_partition", F.col("last_partition"))
                                 .select(*STATE_COLUMNS), n)
    lists = ranked.groupBy("industry").agg(F.sort_array(F.collect_list(F.struct(
        "rank", trading.share_volume_text(F.col("symbol"), F.col("industry"), F.col("shares"))
        .alias("text")))).alias("_items"))
    text = F.concat(F.lit("["), F.array_join(F.transform(
        F.coalesce(F.col("_items"), F.array().cast("array<struct<rank:int,text:string>>")),
        lambda i: i["text"]), ", "), F.lit("]"))
    return industries.join(lists, "industry", "left").select("industry", text.alias("text"))


def top_symbols_batch_handler(state_dir: str, output: str, on_error: str = "quarantine"):
    """foreachBatch handler keeping symbol totals as a versioned table.

    Version ``v=N`` is written from ``v=N-1`` and batch N only, so a replayed
    batch rewrites the same version and the same output folder.  The state is
    one row per symbol, so each batch re-ranks only a small table.  Updates
    are emitted for every industry a symbol of the batch left or entered.
    Rejected records go to ``output/quarantine``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decode.quarantine(batch).write.mode("overwrite").parquet(f"{output}/quarantine/batch={batch_id}")
        trades = decode.valid(batch, on_error).where(F.col("symbol").isNotNull())
        previous = _symbol_state(spark, state_dir, batch_id)
        totals = merge_symbol_totals(previous, trades)
        totals.write.mode("overwrite").parquet(f"{state_dir}/v={batch_id}")
        totals = spark.read.parquet(f"{state_dir}/v={batch_id}")
        touched = trades.where(F.col("industry").isNotNull()).select("industry")
        if previous is not None:
            moved = previous.join(trades.select("symbol").distinct(), "symbol", "left_semi")
            touched = touched.unionByName(moved.where(F.col("industry").isNotNull())
                                          .select("industry"))
        texts = industry_texts(totals, touched.distinct())
        (texts.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .parquet(f"{output}/topn-list/batch={batch_id}"))
    return handle


def start_top_symbols(spark, source, output, checkpoint, max_files_per_trigger=None,
                      available_now=True, on_error="quarantine"):
    """Maintain the top-five text per industry on the trade stream.

    Late trades count fully: there is no window.  State and emitted updates
    live below ``checkpoint`` and ``output``.
    """
    trades = decode.decode_trades(read_topic_stream(spark, source, max_files_per_trigger), event_time=None)
    handler = top_symbols_batch_handler(f"{checkpoint}/symbol_totals", output, on_error)
    return start_distinct(trades, handler, checkpoint, available_now)


def start_arrivals(spark, source, output, checkpoint, max_files_per_trigger=None, available_now=True, on_error="quarantine"):
    """Count the valid trades of every symbol as they arrive, however late they are.

    Each micro-batch has its own folder, which a repeated batch writes again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = decode.valid(batch, on_error).groupBy("symbol").agg(F.count(F.lit(1)).alias("trades"))
        counts.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    trades = decode.decode_trades(read_topic_stream(spark, source, max_files_per_trigger), event_time=None)
    return start_distinct(trades, handle, checkpoint, available_now)


def start_windowed_counts(spark, source, output, checkpoint, max_files_per_trigger=None, available_now=True,
                          on_error="quarantine"):
    """Session, tumbling and hopping counts, and the arrivals that tell what they dropped (:func:`dropped_trades`)."""
    starts = {"session": start_session_counts, "tumbling": start_tumbling_counts, "hopping": start_hopping_counts,
              "arrivals": start_arrivals}
    return [start(spark, source, f"{output}/{name}", f"{checkpoint}/{name}", available_now=available_now,
                  max_files_per_trigger=max_files_per_trigger, on_error=on_error) for name, start in starts.items()]


def start_trading_job(spark, source, output, checkpoint, max_files_per_trigger=None, available_now=True,
                      on_error="quarantine"):
    """The whole trading job: the top-five lists and all three windowed counts.

    Each output is a query with its own folder below ``output`` and ``checkpoint``.
    """
    top = start_top_symbols(spark, source, f"{output}/top-symbols", f"{checkpoint}/top-symbols", max_files_per_trigger,
                            available_now, on_error)
    return [top, *start_windowed_counts(spark, source, output, checkpoint, max_files_per_trigger, available_now, on_error)]


def latest_top_symbols(spark: SparkSession, output: str) -> DataFrame:
    """The last text the job emitted per industry: the topn-list topic compacted."""
    updates = spark.read.parquet(f"{output}/topn-list")
    last = updates.groupBy("industry").agg(F.max_by("text", "batch_id").alias("text"))
    return last.select("industry", "text")


def windowed_counts(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """The session, tumbling and hopping counts of a stopped job, told apart by ``output``."""
    place = lambda name: (spark, f"{output}/{name}", f"{checkpoint}/{name}")
    sessions = all_sessions(*place("session")).withColumnsRenamed({"session_start": "window_start", "session_end": "window_end"})
    counts = {"session": sessions, "tumbling": all_windows(*place("tumbling")), "hopping": all_windows(*place("hopping"))}
    named = [rows.withColumn("output", F.lit(name)) for name, rows in counts.items()]
    return named[0].unionByName(named[1]).unionByName(named[2])


def trading_results(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """All results of a stopped trading job in one table, told apart by ``output``."""
    lists = latest_top_symbols(spark, f"{output}/top-symbols").withColumn("output", F.lit("topn-list"))
    return lists.unionByName(windowed_counts(spark, output, checkpoint), allowMissingColumns=True).select(
        "output", "industry", "text", "customer_id", "symbol", "window_start", "window_end", "trade_count")


def dropped_trades(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """How many trades of each symbol the windowed counts of a stopped job hold, and how many came too late for them.

    ``expected`` counts a trade once for every window it lies in.
    """
    windows = {"session": 1, "tumbling": 1, "hopping": trading.HOPPING_SECONDS // trading.HOPPING_SLIDE_SECONDS}
    arrived = read_files(spark, f"{output}/arrivals").groupBy("symbol").agg(F.sum("trades").alias("trades"))
    expected = arrived.select("symbol", F.lit(0).cast("long").alias("counted"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("output"), (F.col("trades") * n).alias("expected")) for name, n in windows.items()])))
    counted = windowed_counts(spark, output, checkpoint).select(
        "output", "symbol", F.col("trade_count").alias("counted"), F.lit(0).cast("long").alias("expected"))
    return expected.unionByName(counted).groupBy("output", "symbol").agg(
        F.sum("expected").alias("expected"), F.sum("counted").alias("counted")).withColumn(
        "dropped", F.col("expected") - F.col("counted"))
