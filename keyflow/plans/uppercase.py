"""Text job: upper-case every line of a text topic, keeping its key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import labelled_line
from keyflow.plans.tables import TEXT, table, topic
from keyflow.session import use_utc
from keyflow.sources import decode

OUTPUT_LABEL = "output"


def decoded_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded records with their rejection reasons.

    Plans that read their input more than once persist the (pruned) rows at
    the point where they branch, so payloads are parsed once per query.
    """
    use_utc(spark)
    return decode.decode_text(topic(spark, tables, TEXT))


def upper_text(text):
    """Full Unicode upper-casing (root locale): 'ß' becomes 'SS', 'ﬁ' 'FI',
    dotless and dotted i both 'I', final sigma 'Σ'; uncased characters stay."""
    return F.upper(text)


def uppercase_lines(lines: DataFrame) -> DataFrame:
    """Upper-cased values under their original keys."""
    return lines.select("partition", "offset", "key", upper_text(F.col("value")).alias("value"))


def uppercase_job(spark: SparkSession, tables: str, on_error: str = "quarantine") -> DataFrame:
    """Upper-cased lines of the text topic; null values go to the quarantine."""
    return uppercase_lines(decode.valid(decoded_lines(spark, tables), on_error))


def text_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    return decode.quarantine(decoded_lines(spark, tables))


def output_lines(upper: DataFrame, label: str = OUTPUT_LABEL) -> DataFrame:
    """The printed feed: ``[output]: KEY, VALUE`` per record."""
    return upper.select("partition", "offset",
                        labelled_line(label, F.col("key"), F.col("value")).alias("line"))


def uppercase_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The same upper-casing over the documents table, keyed by ``doc_id``."""
    docs = table(spark, tables, "documents")
    return docs.where(F.col("text").isNotNull()).select(
        "doc_id", upper_text(F.col("text")).alias("text_upper"))
