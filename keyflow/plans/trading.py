"""Trading job: share volume per symbol, top five symbols per industry, and
windowed trade counts per (account, symbol).

Every output starts from :func:`valid_trades`.  Arrival order for trades is
``(partition, offset)``; the trading windows use the envelope record time,
never the payload time.  Functions taking a DataFrame compose with
``DataFrame.transform``; functions taking ``(spark, tables)`` read the
``trade_feed`` topic log in folder ``tables``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from keyflow.operators.scan import offset_chunk, running_aggregates
from keyflow.operators.sessions import session_changelog, sessions
from keyflow.operators.topn import ranked_membership_changelog, top_n
from keyflow.operators.windows import hopping_starts, plus_seconds, window_start
from keyflow.plans.tables import TRADES, topic
from keyflow.session import use_utc
from keyflow.sources import decode

ARRIVAL = ["partition", "offset"]
ACCOUNT_KEY = ["customer_id", "symbol"]

# Job constants: top-N size, window sizes, session gap, allowed lateness.
TOP_N = 5
TUMBLING_SECONDS = 60
HOPPING_SECONDS = 60
HOPPING_SLIDE_SECONDS = 10
SESSION_GAP_SECONDS = 20
WINDOW_LATENESS_SECONDS = 60
SESSION_LATENESS_SECONDS = 15 * 60
# Offsets per scan chunk: the most rows of one key a single scan task handles.
CHUNK_ROWS = 1_000_000


def shared(df: DataFrame) -> DataFrame:
    """Persist a batch input that several outputs of one plan read (memory, spilling to disk)."""
    return df if df.isStreaming else df.persist(StorageLevel.MEMORY_AND_DISK)


def decoded_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded records with their rejection reasons.

    Plans that read their input more than once persist the (pruned) rows at
    the point where they branch, so payloads are parsed once per query.
    """
    use_utc(spark)
    return decode.decode_trades(topic(spark, tables, TRADES))


def valid_trades(spark: SparkSession, tables: str, on_error: str = "quarantine") -> DataFrame:
    """Decoded, validated trades: the input of every trading output."""
    return decode.valid(decoded_trades(spark, tables), on_error)


def trade_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    return decode.quarantine(decoded_trades(spark, tables))


def _chunk(rows: int) -> Column:
    return offset_chunk("offset", "partition", rows)


# Share volume and industries ------------------------------------------------

def share_volume(trades: DataFrame) -> DataFrame:
    """All-time shares per symbol (64-bit), trade count, and the industry and
    position of its last-arriving trade."""
    last = F.max_by(F.struct("industry", "partition", "offset"), F.struct("partition", "offset"))
    totals = trades.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.sum(F.col("shares").cast("long")).alias("shares"),
        F.count(F.lit(1)).alias("trades"), last.alias("_last"))
    return totals.select(
        "symbol", F.col("_last.industry").alias("industry"), "shares", "trades",
        F.col("_last.partition").alias("last_partition"),
        F.col("_last.offset").alias("last_offset"))


def share_volume_changelog(trades: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The symbol's row after each trade: its industry and running share total."""
    rows = trades.where(F.col("symbol").isNotNull()).select(
        *ARRIVAL, "symbol", "industry", F.col("shares").cast("long").alias("_shares"))
    running = running_aggregates(rows, ["symbol"], ARRIVAL, _chunk(chunk_rows),
                                 {"shares": ("sum", F.col("_shares"))})
    return running.select(*ARRIVAL, "symbol", "industry", "shares")


def industry_regroup_changes(trades: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Retractions (op -1) and additions (op +1) of symbol totals per industry.

    Each trade retracts the symbol's previous row from its previous industry
    and adds the new row to the current one, skipping null industries.  One
    scan yields both the running total and the previous trade's industry; the
    previous total is the running total minus this trade's shares.
    """
    rows = trades.where(F.col("symbol").isNotNull()).select(
        *ARRIVAL, "symbol", "industry", F.col("shares").cast("long").alias("_shares"))
    scanned = running_aggregates(
        rows, ["symbol"], ARRIVAL, _chunk(chunk_rows),
        {"shares": ("sum", F.col("_shares")),
         "_old": ("last", F.struct(F.col("industry").alias("industry")), False)})
    change = "struct<op:int, industry:string, shares:bigint>"
    retract = F.when(F.col("_old").isNotNull() & F.col("_old.industry").isNotNull(),
                     F.struct(F.lit(-1).alias("op"), F.col("_old.industry").alias("industry"),
                              (F.col("shares") - F.col("_shares")).alias("shares"))).cast(change)
    add = F.when(F.col("industry").isNotNull(),
                 F.struct(F.lit(1).alias("op"), F.col("industry").alias("industry"),
                          F.col("shares").alias("shares"))).cast(change)
    exploded = scanned.select(*ARRIVAL, "symbol", F.explode(
        F.filter(F.array(retract, add), lambda c: c.isNotNull())).alias("_c"))
    return exploded.select(*ARRIVAL, F.col("_c.op").alias("op"),
                           F.col("_c.industry").alias("industry"), "symbol",
                           F.col("_c.shares").alias("shares"))


def industry_volume_totals(volumes: DataFrame) -> DataFrame:
    """Per current industry: how many symbols it holds and their total shares."""
    return volumes.where(F.col("industry").isNotNull()).groupBy("industry").agg(
        F.count(F.lit(1)).alias("symbols"), F.sum("shares").alias("shares"))


def top_symbols(volumes: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` largest symbols per industry by total shares, ranked from 1.

    Ties go to the symbol whose last trade arrived earlier.
    """
    ranked = top_n(volumes.where(F.col("industry").isNotNull()), ["industry"],
                   [F.col("shares").desc(), F.col("last_partition"), F.col("last_offset")], n)
    return ranked.select("industry", F.col("rank").cast("int").alias("rank"), "symbol", "shares")


def share_volume_text(symbol: Column, industry: Column, shares: Column) -> Column:
    """``ShareVolume(symbol=S, industry=I, shares=N)``, nulls written ``null``."""
    return F.format_string("ShareVolume(symbol=%s, industry=%s, shares=%s)",
                           symbol, industry, shares.cast("string"))


def render_share_volumes(industry: str, top: list[tuple[str, int]]) -> str:
    """Python twin of the ranked-list text, for the change-feed replay."""
    def text(value):
        return "null" if value is None else str(value)
    items = [f"ShareVolume(symbol={text(s)}, industry={text(industry)}, shares={v})"
             for s, v in top]
    return "[" + ", ".join(items) + "]"


def top_symbols_text(trades: DataFrame, n: int = TOP_N) -> DataFrame:
    """Final text of each industry's top list; ``[]`` for an industry now empty.

    Industries are those any symbol ever traded under.
    """
    trades = shared(trades)
    ranked = top_symbols(share_volume(trades), n)
    lists = ranked.groupBy("industry").agg(F.sort_array(F.collect_list(F.struct(
        "rank", share_volume_text(F.col("symbol"), F.col("industry"), F.col("shares"))
        .alias("text")))).alias("_items"))
    industries = (trades.where(F.col("symbol").isNotNull() & F.col("industry").isNotNull())
                  .select("industry").distinct())
    joined = industries.join(lists, "industry", "left")
    text = F.concat(F.lit("["), F.array_join(F.transform(
        F.coalesce(F.col("_items"), F.array().cast("array<struct<rank:int,text:string>>")),
        lambda i: i["text"]), ", "), F.lit("]"))
    return joined.select("industry", text.alias("text"))


def top_symbols_changelog(trades: DataFrame, n: int = TOP_N,
                          chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The industry's top-``n`` text after every retraction and addition."""
    changes = industry_regroup_changes(trades, chunk_rows)
    return ranked_membership_changelog(
        changes, group="industry", member="symbol", value="shares",
        chunk=_chunk(chunk_rows), n=n, render=render_share_volumes,
        output_schema="partition int, offset bigint, op int, industry string, text string")


# Windowed counts ---------------------------------------------------------

def tumbling_counts(trades: DataFrame, size_seconds: int = TUMBLING_SECONDS) -> DataFrame:
    """Trades per (account, symbol) in epoch-aligned windows of record time."""
    start = window_start(F.col("record_time"), size_seconds)
    counts = trades.groupBy(*ACCOUNT_KEY, start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("trade_count"))
    return counts.select(*ACCOUNT_KEY, "window_start",
                         plus_seconds(F.col("window_start"), size_seconds).alias("window_end"),
                         "trade_count")


def hopping_counts(trades: DataFrame, size_seconds: int = HOPPING_SECONDS,
                   slide_seconds: int = HOPPING_SLIDE_SECONDS) -> DataFrame:
    """Trades per (account, symbol) in windows of ``size`` starting every ``slide``.

    Trades are first counted per slide-long slot (partial aggregation keeps
    hot keys cheap); each slot count then feeds the ``size / slide`` windows
    that contain it.
    """
    slots = trades.groupBy(*ACCOUNT_KEY, window_start(F.col("record_time"), slide_seconds)
                           .alias("_slot")).agg(F.count(F.lit(1)).alias("_n"))
    spread = slots.select(*ACCOUNT_KEY, "_n", F.explode(
        hopping_starts(F.col("_slot"), size_seconds, slide_seconds)).alias("window_start"))
    counts = spread.groupBy(*ACCOUNT_KEY, "window_start").agg(F.sum("_n").alias("trade_count"))
    return counts.select(*ACCOUNT_KEY, "window_start",
                         plus_seconds(F.col("window_start"), size_seconds).alias("window_end"),
                         "trade_count")


def session_counts(trades: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Trades per (account, symbol) session; sessions break after more than
    ``gap_seconds`` of quiet and span first to last record time."""
    rows = trades.select(*ACCOUNT_KEY, "record_time", *ARRIVAL)
    found = sessions(rows, ACCOUNT_KEY, "record_time", gap_seconds, ARRIVAL)
    return found.select(*ACCOUNT_KEY, "session_start", "session_end",
                        F.col("event_count").alias("trade_count"))


def session_count_updates(trades: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Change feed of the session counts, one trade at a time in arrival order.

    A trade removes (``op = -1``) each session it merges with and emits the
    merged session (``op = +1``) with its bounds and count; a trade that
    starts a new session only emits it.  Applying the feed in order leaves
    exactly the sessions of :func:`session_counts`.
    """
    rows = trades.select(*ACCOUNT_KEY, "record_time", *ARRIVAL)
    feed = session_changelog(rows, ACCOUNT_KEY, "record_time", gap_seconds, ARRIVAL)
    return feed.select(*ARRIVAL, *ACCOUNT_KEY, "op", "session_start", "session_end",
                       F.col("event_count").alias("trade_count"))


def _count_updates(windows: DataFrame, size_seconds: int) -> DataFrame:
    """Number each window's trades; a group is one account's trades in one symbol within a window."""
    group = Window.partitionBy(*ACCOUNT_KEY, "window_start").orderBy(*ARRIVAL)
    counted = windows.withColumn("trade_count", F.row_number().over(group))
    return counted.select(*ARRIVAL, *ACCOUNT_KEY, "window_start",
                          plus_seconds(F.col("window_start"), size_seconds).alias("window_end"),
                          F.col("trade_count").cast("long").alias("trade_count"))


def tumbling_count_updates(trades: DataFrame, size_seconds: int = TUMBLING_SECONDS) -> DataFrame:
    """Per trade, in arrival order: the updated count of its tumbling window."""
    windows = trades.select(*ARRIVAL, *ACCOUNT_KEY, window_start(
        F.col("record_time"), size_seconds).alias("window_start"))
    return _count_updates(windows, size_seconds)


def hopping_count_updates(trades: DataFrame, size_seconds: int = HOPPING_SECONDS,
                          slide_seconds: int = HOPPING_SLIDE_SECONDS) -> DataFrame:
    """Per trade, in arrival order: the updated counts of its hopping windows."""
    windows = trades.select(*ARRIVAL, *ACCOUNT_KEY, F.explode(hopping_starts(
        F.col("record_time"), size_seconds, slide_seconds)).alias("window_start"))
    return _count_updates(windows, size_seconds)


def windowed_key_text(customer: Column, symbol: Column, start: Column, end: Column) -> Column:
    """``[StockTransactionKey(customerId=C, symbol=S)@START/END]`` with epoch-ms bounds."""
    return F.format_string("[StockTransactionKey(customerId=%s, symbol=%s)@%s/%s]",
                           customer, symbol, F.unix_millis(start).cast("string"),
                           F.unix_millis(end).cast("string"))


def windowed_count_lines(trades: DataFrame) -> DataFrame:
    """The tumbling and hopping count updates as labelled print lines."""
    trades = shared(trades)

    def lines(updates: DataFrame, kind: str) -> DataFrame:
        label = f"transaction-counts ({kind} window)"
        line = F.format_string("[%s]: %s, %s", F.lit(label), windowed_key_text(
            F.col("customer_id"), F.col("symbol"), F.col("window_start"), F.col("window_end")),
            F.col("trade_count").cast("string"))
        return updates.select(F.lit(kind).alias("window_type"), *ARRIVAL, "window_start",
                              line.alias("line"))
    return (lines(tumbling_count_updates(trades), "tumbling")
            .unionByName(lines(hopping_count_updates(trades), "hopping")))


def session_count_lines(trades: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The session count updates as labelled print lines, a removed session with the count ``null``.

    A session that starts and ends at the trade's own time keeps its key, so its
    new count replaces the old one without a removal.
    """
    times = trades.select(*ARRIVAL, "record_time")
    updates = session_count_updates(trades, gap_seconds).join(times, ARRIVAL)
    removed, at = F.col("op") < 0, F.col("record_time")
    line = F.format_string("[%s]: %s, %s", F.lit("transaction-counts (session window)"), windowed_key_text(
        F.col("customer_id"), F.col("symbol"), F.col("session_start"), F.col("session_end")),
        F.when(~removed, F.col("trade_count").cast("string")))
    return updates.where(~(removed & (F.col("session_start") == at) & (F.col("session_end") == at))).select(
        *ARRIVAL, removed.alias("removed"), "session_start", "session_end", line.alias("line"))


def late_trades(trades: DataFrame, window_lateness: int = WINDOW_LATENESS_SECONDS,
                session_lateness: int = SESSION_LATENESS_SECONDS,
                chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Trades whose record time lags their partition's stream time, and by how much.

    Stream time is the largest record time among the partition's earlier
    trades: a running maximum over one whole topic partition, computed as a
    chunked scan.
    """
    rows = trades.select(*ARRIVAL, *ACCOUNT_KEY, "record_time")
    scanned = running_aggregates(rows, ["partition"], ["offset"],
                                 F.floor(F.col("offset") / F.lit(chunk_rows)),
                                 {"stream_time": ("max", F.col("record_time"))}, inclusive=False)
    lag_us = F.unix_micros(F.col("stream_time")) - F.unix_micros(F.col("record_time"))
    return scanned.where(lag_us > 0).select(
        *ARRIVAL, *ACCOUNT_KEY, "record_time", "stream_time",
        F.floor(lag_us / F.lit(1000)).cast("long").alias("lateness_ms"),
        (lag_us > F.lit(window_lateness * 1_000_000)).alias("beyond_window"),
        (lag_us > F.lit(session_lateness * 1_000_000)).alias("beyond_session"))


def symbol_minute_volume(trades: DataFrame, size_seconds: int = TUMBLING_SECONDS) -> DataFrame:
    """Per symbol and minute of record time: trades, shares, notional and VWAP."""
    start = window_start(F.col("record_time"), size_seconds)
    bars = trades.where(F.col("symbol").isNotNull()).groupBy(
        "symbol", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum(F.col("shares").cast("long")).alias("shares"),
        F.sum(F.col("shares") * F.col("price")).alias("notional"))
    vwap = F.when(F.col("shares") != 0, F.col("notional") / F.col("shares"))
    return bars.select("symbol", "window_start",
                       plus_seconds(F.col("window_start"), size_seconds).alias("window_end"),
                       "trades", "shares", "notional", vwap.alias("vwap"))


# Entry points over a data set folder ----------------------------------------

def share_volume_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return share_volume(valid_trades(spark, tables))


def share_volume_changelog_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return share_volume_changelog(valid_trades(spark, tables))


def industry_regroup_changes_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return industry_regroup_changes(valid_trades(spark, tables))


def industry_volume_totals_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return industry_volume_totals(share_volume(valid_trades(spark, tables)))


def top_symbols_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return top_symbols(share_volume(valid_trades(spark, tables)))


def top_symbols_text_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return top_symbols_text(valid_trades(spark, tables))


def top_symbols_changelog_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return top_symbols_changelog(valid_trades(spark, tables))


def tumbling_counts_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return tumbling_counts(valid_trades(spark, tables))


def hopping_counts_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return hopping_counts(valid_trades(spark, tables))


def session_counts_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return session_counts(valid_trades(spark, tables))


def session_count_updates_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return session_count_updates(valid_trades(spark, tables))


def tumbling_count_updates_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return tumbling_count_updates(valid_trades(spark, tables))


def hopping_count_updates_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return hopping_count_updates(valid_trades(spark, tables))


def windowed_count_lines_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return windowed_count_lines(valid_trades(spark, tables))


def session_count_lines_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return session_count_lines(valid_trades(spark, tables))


def late_trades_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return late_trades(valid_trades(spark, tables))


def symbol_minute_volume_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return symbol_minute_volume(valid_trades(spark, tables))


def trading_records(trades: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Everything the trading job emits: the topn-list topic and the count prints.

    Columns: ``output`` (topic or print label), the trade's ``partition`` and
    ``offset``, and the record's ``key`` and ``value`` as text.
    """
    trades = shared(trades)
    topn = top_symbols_changelog(trades, chunk_rows=chunk_rows).select(
        F.lit("topn-list").alias("output"), *ARRIVAL, F.col("industry").alias("key"),
        F.col("text").alias("value"))

    def prints(updates: DataFrame, kind: str) -> DataFrame:
        key = windowed_key_text(F.col("customer_id"), F.col("symbol"), F.col("window_start"),
                                F.col("window_end"))
        return updates.select(F.lit(f"transaction-counts ({kind} window)").alias("output"),
                              *ARRIVAL, key.alias("key"),
                              F.col("trade_count").cast("string").alias("value"))
    sessions_kept = session_count_updates(trades).where("op > 0").select(
        *ARRIVAL, *ACCOUNT_KEY, F.col("session_start").alias("window_start"), F.col("session_end").alias("window_end"), "trade_count")
    return (topn.unionByName(prints(sessions_kept, "session"))
            .unionByName(prints(tumbling_count_updates(trades), "tumbling"))
            .unionByName(prints(hopping_count_updates(trades), "hopping")))


def trading_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every record the trading job publishes or prints."""
    return trading_records(valid_trades(spark, tables))
