"""Render values as the JVM prints them in labelled output lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# java.util.Date.toString() layout (English names), rendered in the session zone.
JAVA_DATE_PATTERN = "EEE MMM dd HH:mm:ss zzz yyyy"


def java_double_text(value: Column) -> Column:
    """A double as Java's ``Double.toString`` writes it (5.0, 12.75, 1.0E7)."""
    return value.cast("string")


def java_date_text(ts: Column) -> Column:
    """An instant as ``java.util.Date.toString()`` writes it, e.g.
    ``Mon Feb 02 14:30:35 UTC 2026``; the session zone must be UTC."""
    return F.date_format(ts, JAVA_DATE_PATTERN)


def labelled_line(label: str | Column, key: Column, value: Column) -> Column:
    """``[label]: key, value`` with nulls written ``null``."""
    label_col = F.lit(label) if isinstance(label, str) else label
    return F.format_string("[%s]: %s, %s", label_col, key, value)
