"""Ticker job: latest quote per symbol and the change feed of that table.

Arrival order for quotes is ``(record_time, partition, offset)``; the last
arrival wins whatever its quote time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import java_date_text, java_double_text, labelled_line
from keyflow.operators.scan import previous_row, time_chunk
from keyflow.operators.windows import plus_seconds, window_start
from keyflow.plans.tables import QUOTES, topic
from keyflow.session import use_utc
from keyflow.sources import decode

ARRIVAL = ["record_time", "partition", "offset"]
SCAN_CHUNK_SECONDS = 60
BAR_SECONDS = 60


def decoded_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded records with their rejection reasons.

    Plans that read their input more than once persist the (pruned) rows at
    the point where they branch, so payloads are parsed once per query.
    """
    use_utc(spark)
    return decode.decode_quotes(topic(spark, tables, QUOTES))


def valid_quotes(spark: SparkSession, tables: str, on_error: str = "quarantine") -> DataFrame:
    """Decoded, validated quotes; a null symbol is kept here."""
    return decode.valid(decoded_quotes(spark, tables), on_error)


def quote_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    return decode.quarantine(decoded_quotes(spark, tables))


def keyed_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes re-keyed by symbol; null symbols are dropped."""
    return quotes.where(F.col("symbol").isNotNull())


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """The latest-quote table: per symbol, the quote that arrived last.

    An upsert by arrival order, so it is an aggregate with map-side partial
    results: a hot symbol costs one row per task before the shuffle.
    """
    last = F.max_by(F.struct("price", "quote_time", *ARRIVAL), F.struct(*ARRIVAL))
    table = keyed_quotes(quotes).groupBy("symbol").agg(last.alias("_q"))
    return table.select("symbol", "_q.price", "_q.quote_time", "_q.record_time",
                        "_q.partition", "_q.offset")


def latest_quote_changelog(quotes: DataFrame, chunk_seconds: int = SCAN_CHUNK_SECONDS,
                           keep_input: bool = True) -> DataFrame:
    """Every accepted quote with the price and time it replaces in the table."""
    rows = keyed_quotes(quotes).select(*ARRIVAL, "symbol", "price", "quote_time")
    with_prev = previous_row(rows, ["symbol"], ARRIVAL, time_chunk("record_time", chunk_seconds),
                             ["price", "quote_time"], name="_prev", keep_input=keep_input)
    previous_time = F.col("_prev.quote_time")
    out_of_order = F.coalesce(F.col("quote_time") < previous_time, F.lit(False))
    return with_prev.select(
        "partition", "offset", "symbol", "price", "quote_time",
        F.col("_prev.price").alias("previous_price"), previous_time.alias("previous_quote_time"),
        out_of_order.alias("out_of_order"))


def stock_quote_text(symbol, ts, price):
    """``StockQuote(symbol=S, timestamp=T, price=P)`` as the JVM prints it."""
    return F.format_string("StockQuote(symbol=%s, timestamp=%s, price=%s)",
                           symbol, java_date_text(ts), java_double_text(price))


def quote_print_lines(changelog: DataFrame, labels=("quotes", "latest-quotes")) -> DataFrame:
    """Both printed feeds: each accepted quote under each label."""
    value = stock_quote_text(F.col("symbol"), F.col("quote_time"), F.col("price"))
    per_label = changelog.select("partition", "offset", "symbol", value.alias("_value"),
                                 F.explode(F.array(*[F.lit(x) for x in labels])).alias("label"))
    return per_label.select("label", "partition", "offset",
                            labelled_line(F.col("label"), F.col("symbol"), F.col("_value"))
                            .alias("line"))


def quote_minute_bars(quotes: DataFrame, size_seconds: int = BAR_SECONDS) -> DataFrame:
    """Open, high, low, close and count per symbol and minute of quote time.

    Open and close follow quote time, ties broken by arrival.
    """
    order = F.struct("quote_time", *ARRIVAL)
    bars = (keyed_quotes(quotes).where(F.col("quote_time").isNotNull())
            .groupBy("symbol", window_start(F.col("quote_time"), size_seconds).alias("window_start"))
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", order).alias("close"),
                 F.count(F.lit(1)).alias("quotes")))
    return bars.select("symbol", "window_start",
                       plus_seconds(F.col("window_start"), size_seconds).alias("window_end"),
                       "open", "high", "low", "close", "quotes")


# Entry points over a data set folder ----------------------------------------

def ticker_job(spark: SparkSession, tables: str) -> DataFrame:
    """The latest-quote table after the whole quotes topic."""
    return latest_quotes(valid_quotes(spark, tables))


def latest_quote_changelog_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return latest_quote_changelog(valid_quotes(spark, tables))


def quote_print_lines_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return quote_print_lines(latest_quote_changelog(valid_quotes(spark, tables)))


def quote_minute_bars_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return quote_minute_bars(valid_quotes(spark, tables))
