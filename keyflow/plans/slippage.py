"""Trades against the market: what each trade cost compared with the quote in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.asof_join import asof_join
from keyflow.plans.ticker import valid_quotes
from keyflow.plans.trading import valid_trades

ARRIVAL = ["record_time", "partition", "offset"]


def trade_slippage(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every trade in a symbol with the quote in force at its record time.

    The quote in force is the newest by quote time, even if it arrived later
    than the trade.  ``slippage`` is what the trade cost beyond it, null without
    a quote.
    """
    bought = trades.where(F.col("symbol").isNotNull()).select(
        "partition", "offset", "customer_id", "symbol", "record_time", "shares", "price")
    offers = quotes.where(F.col("symbol").isNotNull()).select("symbol", "quote_time", *ARRIVAL, "price")
    priced = asof_join(bought, offers, ["symbol"], "record_time", "quote_time", ARRIVAL, "_quote")
    return priced.select(
        *bought.columns, F.col("_quote.partition").alias("quote_partition"), F.col("_quote.offset").alias("quote_offset"),
        F.col("_quote.quote_time").alias("quote_time"), F.col("_quote.price").alias("quote_price"),
        ((F.col("price") - F.col("_quote.price")) * F.col("shares")).alias("slippage"))


def trade_slippage_from_topics(spark: SparkSession, tables: str) -> DataFrame:
    return trade_slippage(valid_trades(spark, tables), valid_quotes(spark, tables))
