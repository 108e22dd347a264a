"""Locating the topic logs and shared tables of a data set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.sources.topics import read_topic

PURCHASES = "purchase_feed"
TRADES = "trade_feed"
QUOTES = "quote_feed"
TEXT = "text_feed"


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def topic(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A topic log of the data set in folder ``tables``."""
    return read_topic(spark, table_path(tables, name))


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))
