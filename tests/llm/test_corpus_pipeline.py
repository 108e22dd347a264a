"""All stages of the corpus pipeline over a small table."""

import random

import pytest
from pyspark.sql import functions as F


def test_pipeline_over_invented_documents(spark, tmp_path, make_documents):
    """Invented English-like texts, one of them twice and one with an invented address to redact."""
    pipeline = pytest.importorskip("corpus_pipeline")
    draw = random.Random(5)
    words = "the of and to in is that for it as was with be by on not he his but at are this have from or had an".split()
    texts = [" ".join(draw.choice(words) + draw.choice(["", "", "ly", "ing"]) for _ in range(120)) for _ in range(50)]
    texts += [texts[0], texts[1] + " write to someone@example.org today"]
    make_documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, k % 2, 0) for k in range(1, 50)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    documents, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in pipeline.STAGES[1:4]:
        documents = stage(spark, documents, str(tmp_path))
        kept[name] = documents.collect()
        assert documents.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id for r in kept["near_duplicates"]} >= set(range(1, 51)) and 51 not in {r.doc_id for r in kept["near_duplicates"]}
    assert not any("someone@example.org" in r.text for r in kept["personal_data"])
    packed = pipeline.run(spark, str(tmp_path))
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("size"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.count() and full.where("size > 1024 OR size != end").isEmpty()
