"""Keep or reject documents by rules and a trusted-versus-raw likelihood ratio.

Word and word-pair hashes fall into a fixed number of features.  One
multinomial is counted from trusted documents, one from the whole corpus.  A
document's score is the mean log ratio of the two over its features; documents
below a threshold, and those that fail the repetition and length rules, are
rejected.  The threshold is the same for every document: the value that best
separates trusted from distrusted labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.storage import table
from keyflow.llm.words import MIX_1, SPACED, Words, find_words, mixed, per_row, run_bounds, span_hashes, text_groups

FEATURES = 1 << 16
#: At most this many labelled documents of each label are used to fit; the ids are broadcast.
SAMPLE = 100_000
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

RULE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class QualityModel(NamedTuple):
    """Log ratio of each feature and the least score of a kept document."""

    ratios: np.ndarray
    threshold: float


def repeated_words(words: Words, rows: int) -> np.ndarray:
    """Words per row that lie in 8-word windows found twice or more in that row."""
    n = len(words.row) - WINDOW + 1
    if n <= 0:
        return np.zeros(rows, np.int64)
    keys = words.row[:n].astype(np.uint64) * MIX_1
    for k in range(WINDOW):
        keys = mixed(keys + words.hash[k:n + k])
    whole = np.flatnonzero(words.row[:n] == words.row[WINDOW - 1:])
    _, which, counts = np.unique(keys[whole], return_inverse=True, return_counts=True)
    again = whole[counts[which] > 1]
    cover = np.zeros(len(words.row) + 1, np.int64)
    cover[again] += 1
    cover[again + WINDOW] -= 1
    return np.bincount(words.row[np.cumsum(cover[:-1]) > 0], minlength=rows)


def repeated_lines(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Lines per row that hold a word and equal an earlier line of the row."""
    rows = len(bounds) - 1
    start, end = run_bounds(data != 10, bounds)
    row = np.searchsorted(bounds, start, "right") - 1
    filled = per_row(SPACED[data], np.append(start, len(data)))[:len(start)] > 0
    start, end, row = start[filled], end[filled], row[filled]
    keys = mixed(span_hashes(data, start, end) + row.astype(np.uint64) * MIX_1)
    _, first = np.unique(keys, return_index=True)
    return np.bincount(row, minlength=rows) - np.bincount(row[first], minlength=rows)


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words and neighbouring word pairs, and their rows."""
    pairs = np.flatnonzero(words.row[:-1] == words.row[1:])
    both = np.concatenate([words.hash, mixed(words.hash[pairs] * MIX_1 + words.hash[pairs + 1])])
    return (both >> np.uint64(48)).astype(np.int64), np.concatenate([words.row, words.row[pairs]])


def measured(texts: pa.Array, model: QualityModel) -> dict[str, np.ndarray]:
    """The rule figures, ``score`` and ``kept`` of each text."""
    parts: list[dict[str, np.ndarray]] = []
    for _, data, bounds in text_groups(texts):
        rows, words = len(bounds) - 1, find_words(data, bounds)
        found, row = features(words)
        inside = SPACED[data]
        part = {
            "n_words": np.bincount(words.row, minlength=rows),
            "word_chars": per_row(inside & ((data & 0xC0) != 0x80), bounds),
            "n_symbols": per_row(SYMBOLS[data], bounds),
            "n_dup_lines": repeated_lines(data, bounds),
            "n_repeat_words": repeated_words(words, rows),
            "score": np.bincount(row, model.ratios[found], rows) / np.maximum(np.bincount(row, minlength=rows), 1),
        }
        part["base_failed"] = ((part["n_words"] < MIN_WORDS)
                               | (100 * part["n_repeat_words"] > MAX_REPEAT_PERCENT * part["n_words"]))
        part["kept"] = ~part["base_failed"] & (part["score"] >= model.threshold)
        parts.append(part)
    names = [*RULE_COLUMNS, "score", "base_failed", "kept"]
    return {k: np.concatenate([p[k] for p in parts]) if parts else np.zeros(0) for k in names}


def labelled_sample(labels: DataFrame, size: int = SAMPLE) -> DataFrame:
    """``doc_id, trusted`` of at most ``size`` documents of either label, by id hash.

    Ids with null or contradicting labels are left out.
    """
    clean = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
             .agg(F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = high")
             .select("doc_id", (F.col("low") == 1).alias("trusted")))
    sides = [clean.where(side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
             for side in (F.col("trusted"), ~F.col("trusted"))]
    return sides[0].unionByName(sides[1])


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per feature with its uses in all and in trusted documents of this task."""
    raw, trusted = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, np.int64)
    for batch in batches:
        chosen = np.asarray(batch.column(1).fill_null(False).to_numpy(zero_copy_only=False), bool)
        for first, data, bounds in text_groups(batch.column(0)):
            found, row = features(find_words(data, bounds))
            raw += np.bincount(found, minlength=FEATURES)
            trusted += np.bincount(found[chosen[first + row]], minlength=FEATURES)
    seen = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(trusted[seen])],
                                     ["feature", "raw", "trusted"])


def fit(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Count both multinomials and choose the threshold.

    The raw counts cover every document; trusted documents and the threshold
    come from :func:`labelled_sample`.  Without labelled documents of both
    kinds every ratio is kept and the threshold is minus infinity, so only the
    rules reject.
    """
    spark = documents.sparkSession
    sample = F.broadcast(labelled_sample(labels))
    texts = documents.select("doc_id", "text")
    counts = np.zeros((2, FEATURES))
    flagged = texts.join(sample, "doc_id", "left").select("text", "trusted")
    totals = (flagged.mapInArrow(count_features, "feature long, raw long, trusted long")
              .groupBy("feature").agg(F.sum("raw"), F.sum("trusted")).toPandas())
    counts[:, totals.iloc[:, 0].to_numpy(int)] = totals.iloc[:, 1:].to_numpy(float).T
    share = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * FEATURES)
    open_model = QualityModel(np.log(share[1] / share[0]), -np.inf)
    shared = spark.sparkContext.broadcast(tuple(open_model))

    def sample_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measured(batch.column(0), QualityModel(*shared.value))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(found["score"], pa.float64()), pa.array(found["kept"], pa.bool_())],
                ["trusted", "score", "kept"])

    scores = (texts.join(sample, "doc_id").select("text", "trusted")
              .mapInArrow(sample_scores, "trusted boolean, score double, kept boolean")
              .where("kept").select("trusted", "score").toPandas())
    return QualityModel(open_model.ratios, best_threshold(scores["score"].to_numpy(float),
                                                          scores["trusted"].to_numpy(bool)))


def best_threshold(scores: np.ndarray, trusted: np.ndarray) -> float:
    """Midpoint of the cut with the least sum of both error rates; the lowest such cut on a tie."""
    if trusted.all() or not trusted.any():
        return -np.inf
    order = np.argsort(scores, kind="stable")
    scores, trusted = scores[order], trusted[order]
    lost = np.concatenate([[0], np.cumsum(trusted)]) / trusted.sum()
    caught = np.concatenate([[0], np.cumsum(~trusted)]) / (~trusted).sum()
    allowed = np.concatenate([[True], np.diff(scores) > 0, [True]])
    cut = int(np.argmax(np.where(allowed, caught - lost, -np.inf)))
    if cut == 0:
        return -np.inf
    return float(scores[cut - 1:cut + 1].mean()) if cut < len(scores) else np.inf


def judged(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, the rule figures, ``base_failed``, ``score`` and ``kept`` of every row."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))
    names = [*RULE_COLUMNS, "base_failed", "kept", "score"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measured(batch.column(1), QualityModel(*shared.value))
            columns = [pa.array(found[k].astype({"base_failed": bool, "kept": bool, "score": float}.get(k, np.int64)))
                       for k in names]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *names])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, base_failed boolean, kept boolean, score double")


def kept_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The rows that the model keeps, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))
    at = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(measured(batch.column(at), QualityModel(*shared.value))["kept"].astype(bool)))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality figures and verdict of every document; null texts count as empty and are rejected."""
    documents = table(spark, tables, "documents")
    return judged(documents, fit(documents, table(spark, tables, "labels")))
