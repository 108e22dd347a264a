"""Turn raw documents into packed training sequences, one stage after another.

Each stage takes ``(spark, documents, tables)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import mixing, packing, personal_data, quality, simhash
from keyflow.llm.storage import shared_folder, table
from keyflow.llm.tokens import tokenizer_file


def keep_quality(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules or the likelihood ratio reject."""
    return quality.kept_documents(documents, quality.fit(documents, table(spark, tables, "labels")))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.distinct_documents(documents)


def redact_personal_data(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Replace personal data in the texts and count their characters again."""
    model = personal_data.fit(personal_data.example_texts(spark))
    return personal_data.redacted_documents(documents, model).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of words."""
    return mixing.mixed_documents(documents)


def pack_sequences(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Place all documents' tokens in sequences of a fixed length."""
    return packing.packed_documents(documents, tokenizer_file())


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``sf_dir``; returns the last one's result."""
    documents, folder = table(spark, sf_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, documents, sf_dir).write.parquet(f"{folder}/{name}")
        documents = spark.read.parquet(f"{folder}/{name}")
    return documents
