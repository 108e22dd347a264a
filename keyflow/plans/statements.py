"""Account statements: what each trading account holds and what that is worth, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.plans.retail import utc_day
from keyflow.plans.ticker import ARRIVAL as QUOTE_ARRIVAL
from keyflow.plans.ticker import valid_quotes
from keyflow.plans.trading import ACCOUNT_KEY, valid_trades


def daily_holdings(trades: DataFrame) -> DataFrame:
    """``customer_id, symbol, day, shares``: the sum of all trades up to each trading day.

    Trades are added up per day before anything is ordered.  Trading days are
    numbered, and each sum is repeated until the day before the next change.
    """
    changes = trades.where(F.col("customer_id").isNotNull() & F.col("symbol").isNotNull()).groupBy(
        *ACCOUNT_KEY, utc_day(F.col("record_time")).alias("day")).agg(F.sum(F.col("shares").cast("long")).alias("shares"))
    # One row per calendar day on which anyone traded.
    days = changes.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day")))
    last = days.agg(F.max("number").alias("last"))
    by_day = Window.partitionBy(*ACCOUNT_KEY).orderBy("number")
    held = changes.join(days, "day").join(F.broadcast(last)).select(
        *ACCOUNT_KEY, F.sum("shares").over(by_day).alias("shares"), "number",
        F.coalesce(F.lead("number").over(by_day) - 1, F.col("last")).alias("until"))
    return held.select(*ACCOUNT_KEY, "shares", F.explode(F.sequence("number", "until")).alias("number")).join(
        days, "number").select(*ACCOUNT_KEY, "day", "shares")


def closing_prices(quotes: DataFrame, days: DataFrame) -> DataFrame:
    """For each ``symbol, day`` of ``days``, the price of the newest quote before the day's end.

    Of quotes with equal quote time the one that arrived last counts.
    """
    newest = quotes.where(F.col("symbol").isNotNull() & F.col("quote_time").isNotNull()).groupBy(
        "symbol", utc_day(F.col("quote_time")).alias("day")).agg(
        F.max_by("price", F.struct("quote_time", *QUOTE_ARRIVAL)).alias("price"))
    marked = days.withColumn("wanted", F.lit(True)).join(newest, ["symbol", "day"], "full_outer")
    so_far = Window.partitionBy("symbol").orderBy("day")
    return marked.withColumn("price", F.last("price", ignorenulls=True).over(so_far)).where("wanted").drop("wanted")


def daily_account_statements(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per account and trading day since its first trade: symbols held, those without a quote, and the worth of the others."""
    holdings = daily_holdings(trades)
    prices = closing_prices(quotes, holdings.select("symbol", "day").distinct())
    open_position = F.col("shares") != 0
    return holdings.join(prices, ["symbol", "day"], "left").groupBy("customer_id", "day").agg(
        F.count_if(open_position).alias("holdings"),
        F.count_if(open_position & F.col("price").isNull()).alias("unpriced"),
        F.coalesce(F.sum(F.when(open_position, F.col("shares") * F.col("price"))), F.lit(0.0)).alias("market_value"))


def daily_account_statements_from_topics(spark: SparkSession, tables: str) -> DataFrame:
    return daily_account_statements(valid_trades(spark, tables), valid_quotes(spark, tables))
