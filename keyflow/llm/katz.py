"""Score texts with a Katz back-off model of word pairs.

A pair seen in training has its Good-Turing discounted count over its first
word's count.  Any other pair has the second word's own probability times the
first word's back-off weight, which makes the probabilities after each word sum
to one.  Single words back off to one unknown word in the same way.

Texts are kept in slices of some megabytes, with each distinct word and pair
once.  Slices send these to partitions by hash, where all counts of one word or
pair meet, and get the totals back in the order in which they asked.  So counts
are stored by partition, no word is common enough to fill one, and no table of
the vocabulary is held in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.storage import stored, table
from keyflow.llm.words import LOWER, MIX_1, find_words, mixed, text_groups

SLICE_BYTES = 16 << 20
#: Counts above this one are not discounted.
RELIABLE = 5
#: Added to the count of every history, so that back-off always has some probability.
RESERVE = 0.5
#: Stands for the end of a text, and as history for its beginning.
END = np.uint64(1)

SLICES = "slice long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, words binary, tokens binary"
ANSWERS = "slice long, bucket int, body binary, stats array<long>"


class Counts(NamedTuple):
    """Uses of all, number of different ones, and how many occur 1, 2, ... times."""

    total: int
    different: int
    times: np.ndarray

    def discounts(self) -> np.ndarray:
        """Factor for counts of 0 to ``RELIABLE``.

        Good-Turing estimates are renormalised so that the mass they free is
        that of the pairs seen once.  Where a small corpus has no usable
        estimate, half a count is taken off.
        """
        r = np.arange(1, RELIABLE + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            beyond = (RELIABLE + 1) * self.times[RELIABLE] / self.times[0]
            factor = ((r + 1) * self.times[1:] / self.times[:-1] / r - beyond) / (1 - beyond)
        return np.concatenate([[0.0], np.where((factor > 0) & (factor < 1), factor, (r - 0.5) / r)])


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= RELIABLE, factors[np.minimum(counts, RELIABLE)], 1.0)


def packed(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values).tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def unpacked(body: bytes, count: int, kind: type = np.int64) -> np.ndarray:
    if not count:
        return np.zeros(0, kind)
    return np.frombuffer(pa.decompress(body, count * np.dtype(kind).itemsize, codec="zstd", asbytes=True), kind)


def slices(documents: DataFrame) -> DataFrame:
    """Texts as numbers of the slice's distinct words; ``documents`` has ``doc_id, text, held_out``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, data, bounds in text_groups(batch.column(1), SLICE_BYTES):
                found, rows = find_words(LOWER[data], bounds), len(bounds) - 1
                sizes = np.bincount(found.row, minlength=rows)
                words, tokens = np.unique(np.insert(found.hash, np.cumsum(sizes), END), return_inverse=True)
                row = [number, batch.column(0)[first:first + rows].to_pylist(),
                       batch.column(2)[first:first + rows].to_pylist(), (sizes + 1).tolist(),
                       words.tobytes(), packed(tokens.astype("<u4").view(np.uint8).reshape(-1, 4).T.ravel())]
                kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)],
                                                 ["slice", "doc_ids", "held_out", "sizes", "words", "tokens"])
                number += 1

    return documents.mapInArrow(cut, SLICES)


class Slice(NamedTuple):
    """A slice's distinct words and its tokens with their texts and whether they train."""

    words: np.ndarray
    tokens: np.ndarray
    text: np.ndarray
    trains: np.ndarray


def opened(row: dict) -> Slice:
    sizes = np.array(row["sizes"])
    planes = unpacked(row["tokens"], 4 * int(sizes.sum()), np.uint8).reshape(4, -1)
    text = np.repeat(np.arange(len(sizes)), sizes)
    return Slice(np.frombuffer(row["words"], np.uint64), np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64),
                 text, ~np.array(row["held_out"], bool)[text])


class Pairs(NamedTuple):
    """Distinct neighbouring words of a slice by hash, and each token's pair."""

    hash: np.ndarray
    first: np.ndarray
    second: np.ndarray
    of_token: np.ndarray


def pairs(part: Slice) -> Pairs:
    before = np.concatenate([[np.searchsorted(part.words, END)], part.tokens[:-1]])
    codes, which = np.unique(before * len(part.words) + part.tokens, return_inverse=True)
    first, second = np.divmod(codes, len(part.words))
    keys = mixed(part.words[first] * MIX_1 + part.words[second])
    order = np.argsort(keys)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return Pairs(keys[order], first[order], second[order], place[which])


def by_bucket(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The part of the sorted ``keys`` that each partition counts."""
    bounds = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    for bucket, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if high > low:
            yield bucket, slice(low, high)


def six_bytes(keys: np.ndarray, bits: int) -> bytes:
    """The 48 bits of each key below those that choose its partition."""
    return (keys << np.uint64(bits)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def totals(parts: DataFrame, keys_of: Callable[[Slice], tuple[np.ndarray, np.ndarray]], bits: int, name: str) -> DataFrame:
    """Answer each slice with the training uses of its keys in all slices, doubled.

    ``keys_of`` gives a slice's sorted keys and which of them each token uses.
    One is added in exactly one of the slices that hold a key, so that sums over
    different keys can be taken.  Rows without a slice hold counts of counts.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = opened(row)
                keys, which = keys_of(part)
                uses = np.bincount(which[part.trains], minlength=len(keys))
                sent = [(bucket, row["slice"], six_bytes(keys[own], bits), packed(uses[own])) for bucket, own in by_bucket(keys, bits)]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
                    zip(*sent, strict=True), (pa.int32(), pa.int64(), pa.binary(), pa.binary()), strict=True)],
                    ["bucket", "slice", "keys", "uses"])

    def count(rows: pa.Table) -> pa.Table:
        bodies = rows["keys"].to_pylist()
        ends = np.cumsum([len(x) // 6 for x in bodies])
        wide = np.zeros((int(ends[-1]), 8), np.uint8)
        wide[:, 2:] = np.frombuffer(b"".join(bodies), np.uint8).reshape(-1, 6)
        _, first, which = np.unique(wide.view(">u8").ravel().astype(np.uint64), return_index=True, return_inverse=True)
        uses = np.concatenate([unpacked(x.as_py(), len(k) // 6) for x, k in zip(rows["uses"], bodies, strict=True)])
        counted = np.zeros(len(first), np.int64)
        np.add.at(counted, which, uses)
        answer = 2 * counted[which]
        answer[first] += 1
        times = np.bincount(np.minimum(counted, RELIABLE + 2), minlength=RELIABLE + 3)[1:RELIABLE + 2]
        names = rows["slice"].to_pylist()
        return pa.table({
            "slice": pa.array([*names, None], pa.int64()), "bucket": pa.array([rows["bucket"][0].as_py()] * (len(names) + 1), pa.int32()),
            "body": pa.array([*(packed(x) for x in np.split(answer, ends[:-1])), None], pa.binary()),
            "stats": pa.array([*([len(x) // 6] for x in bodies), [int(counted.sum()), int((counted > 0).sum()), *times.tolist()]],
                              pa.list_(pa.int64()))})

    asked = parts.mapInArrow(ask, "bucket int, slice long, keys binary, uses binary")
    return stored(asked.groupBy("bucket").applyInArrow(count, ANSWERS), name)


def corpus_counts(answers: DataFrame) -> Counts:
    """The counts of counts of all partitions together."""
    found = answers.where("slice is null").select([F.sum(F.col("stats")[k]) for k in range(RELIABLE + 3)]).first()
    values = [int(x or 0) for x in found]
    return Counts(values[0], values[1], np.array(values[2:], float))


def in_order(answers: list[dict], kind: type = np.int64, width: int = 1) -> np.ndarray:
    """A slice's answers joined in the order of its keys."""
    parts = [unpacked(x["body"], width * x["stats"][0], kind) for x in sorted(answers, key=lambda x: x["bucket"])]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


SCORED = ("slice long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, known array<long>, base array<double>, "
          "score array<double>, keys binary, sums binary, waiting binary, counts binary, open_texts binary, open_keys binary")


def first_scores(parts: DataFrame, word_answers: DataFrame, pair_answers: DataFrame, words: Counts, both: Counts) -> DataFrame:
    """Scores of each slice's texts but for back-off weights, and what these need.

    ``keys`` are words that open a pair counted here or that back off here;
    ``sums`` have the discounted counts and word probabilities of the pairs
    counted here; ``open_texts`` and ``open_keys`` list the weights to add.
    """
    word_factors, pair_factors = words.discounts(), both.discounts()
    size = words.total + RESERVE
    counts = np.arange(1, RELIABLE + 1)
    unknown = (RESERVE + float((words.times[:-1] * counts * (1 - word_factors[1:])).sum())) / size

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        part, texts = opened(row), len(row["sizes"])
        found = pairs(part)
        answers = right.to_pylist()
        count = in_order([x for x in answers if not x["pairs"]]) >> 1
        pair_count, own = np.divmod(in_order([x for x in answers if x["pairs"]]), 2)
        chance = np.where(count > 0, discounted(count, word_factors) / size, unknown)
        star, history = discounted(pair_count, pair_factors), count[found.first]
        seen = pair_count > 0
        logs = np.log10(np.where(seen, star / (history + RESERVE), chance[found.second]))
        base = np.log10((count + 0.5) / (words.total + 0.5 * (words.different + 1)))
        own = (own > 0) & seen
        sums = np.stack([np.bincount(found.first[own], x[own], len(count)) for x in (star, chance[found.second])])
        open_pairs = ~seen & (history > 0)
        tokens = np.flatnonzero(open_pairs[found.of_token])
        waits = np.zeros(len(count), bool)
        waits[found.first[open_pairs]] = True
        needed = np.flatnonzero(waits | (sums[0] > 0))
        place = np.cumsum(waits) - 1
        add = lambda values: np.bincount(part.text, values, texts).tolist()
        out = row | {
            "known": np.bincount(part.text, count[part.tokens] > 0, texts).astype(int).tolist(), "base": add(base[part.tokens]),
            "score": add(logs[found.of_token]), "keys": part.words[needed].tobytes(), "sums": sums[:, needed].tobytes(),
            "waiting": waits[needed].tobytes(), "counts": count[waits].tobytes(),
            "open_texts": part.text[tokens].astype(np.uint32).tobytes(),
            "open_keys": place[found.first[found.of_token[tokens]]].astype(np.uint32).tobytes()}
        return pa.Table.from_pylist([{k: v for k, v in out.items() if k not in ("words", "tokens")}])

    asked = [x.where("slice is not null").withColumn("pairs", F.lit(k)) for k, x in enumerate((word_answers, pair_answers))]
    return stored(parts.groupBy("slice").cogroup(asked[0].unionByName(asked[1]).groupBy("slice")).applyInArrow(score, SCORED),
                  "first-scores")


def back_off_sums(scored: DataFrame, bits: int) -> DataFrame:
    """Answer each slice with both sums over all pairs that each waiting word opens."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.frombuffer(row["keys"], np.uint64)
                sums, waits = np.frombuffer(row["sums"]).reshape(2, -1), np.frombuffer(row["waiting"], bool)
                sent = [(bucket, row["slice"], six_bytes(keys[own], bits), packed(sums[:, own]), waits[own].tobytes())
                        for bucket, own in by_bucket(keys, bits)]
                if sent:
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*sent, strict=True), (
                        pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()), strict=True)],
                        ["bucket", "slice", "keys", "sums", "waiting"])

    def add(rows: pa.Table) -> pa.Table:
        bodies, waits = rows["keys"].to_pylist(), [np.frombuffer(x.as_py(), bool) for x in rows["waiting"]]
        ends = np.cumsum([len(x) for x in waits])
        wide = np.zeros((int(ends[-1]), 8), np.uint8)
        wide[:, 2:] = np.frombuffer(b"".join(bodies), np.uint8).reshape(-1, 6)
        _, which = np.unique(wide.view(">u8").ravel().astype(np.uint64), return_inverse=True)
        sums = np.concatenate([unpacked(x.as_py(), 2 * len(w), np.float64).reshape(2, -1) for x, w in zip(rows["sums"], waits, strict=True)], axis=1)
        whole = np.stack([np.bincount(which, x)[which] for x in sums], axis=1)
        found = [x[w] for x, w in zip(np.split(whole, ends[:-1]), waits, strict=True)]
        return pa.table({"slice": rows["slice"], "bucket": rows["bucket"],
                         "body": pa.array([packed(x) for x in found], pa.binary()),
                         "stats": pa.array([[len(x)] for x in found], pa.list_(pa.int64()))})

    asked = scored.select("slice", "keys", "sums", "waiting").mapInArrow(
        ask, "bucket int, slice long, keys binary, sums binary, waiting binary")
    return asked.groupBy("bucket").applyInArrow(add, ANSWERS)


def text_scores(documents: DataFrame) -> DataFrame:
    """Score every row of ``doc_id, text, held_out`` with a model of those not held out.

    Null texts count as empty, which have an end only.  Scores are log10
    probabilities; ``base_score`` is that of single words with half a count
    added.  With nothing to learn from, every token has probability one.
    """
    parts = stored(slices(documents.select(F.col("doc_id").cast("long"), "text", "held_out")), "text-slices")
    bits = max(1, (parts.count() - 1).bit_length())
    word_answers = totals(parts, lambda part: (part.words, part.tokens), bits, "word-counts")
    pair_answers = totals(parts, lambda part: (lambda x: (x.hash, x.of_token))(pairs(part)), bits, "pair-counts")
    words, both = corpus_counts(word_answers), corpus_counts(pair_answers)
    scored = first_scores(parts, word_answers, pair_answers, words, both)

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        sums = in_order(right.to_pylist(), np.float64, 2).reshape(-1, 2)
        history = np.frombuffer(row["counts"], np.int64) + RESERVE
        weights = np.log10((history - sums[:, 0]) / history / (1 - sums[:, 1]))
        texts, keys = (np.frombuffer(row[k], np.uint32) for k in ("open_texts", "open_keys"))
        score = np.array(row["score"]) + np.bincount(texts, weights[keys], len(row["sizes"]))
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()),
                         "n_tokens": pa.array(row["sizes"], pa.int64()), "n_known": pa.array(row["known"], pa.int64()),
                         "base_score": pa.array(row["base"], pa.float64()), "score": score})

    rest = scored.drop("keys", "sums", "waiting")
    return (rest.groupBy("slice").cogroup(back_off_sums(scored, bits).groupBy("slice"))
            .applyInArrow(finish, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
            .withColumn("train_tokens", F.lit(words.total).cast("long"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with a model of four fifths of them, chosen by a checksum of the id."""
    documents = table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return text_scores(documents.select("doc_id", "text", held_out.alias("held_out")))
