"""Compare a Spark DataFrame with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["purchase_feed", "trade_feed", "quote_feed", "text_feed", "documents"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_plain(v) for v in row) for row in cur.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    exprs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(field.dataType, T.DateType):
            c = c.cast("string")
        elif isinstance(field.dataType, T.BinaryType):
            c = F.hex(c)
        elif isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
            c = F.to_json(c)
        exprs.append(c.alias(field.name))
    rows = df.select(*exprs).collect()
    return df.columns, [tuple(_plain(v) for v in row) for row in rows]


def _plain(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return calendar.timegm(value.timetuple()) * 1_000_000 + value.microsecond
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex().upper()
    if isinstance(value, list):
        return json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    if isinstance(value, str) and value.startswith("[") and value.endswith("]"):
        try:
            return json.dumps(json.loads(value), ensure_ascii=False, separators=(",", ":"))
        except ValueError:
            return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        # Sums in another order differ in their last digits, which must not decide a tie in the ninth.
        return float(f"{float(f'{value:.13g}'):.9g}")
    if hasattr(value, "is_integer") and not isinstance(value, (int, bool)):
        return float(f"{float(value):.9g}")
    return value


def assert_same_rows(df: DataFrame, sql: str, tables_dir: str) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_count, d_count = Counter(s_rows), Counter(d_rows)
    only_spark = list((s_count - d_count).elements())[:5]
    only_sql = list((d_count - s_count).elements())[:5]
    assert not only_spark and not only_sql, (
        f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark {only_spark}; only in SQL {only_sql}")
    return len(s_rows)
