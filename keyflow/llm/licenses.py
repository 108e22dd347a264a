"""Find licence notices by their rarest words, the words' positions and key phrases.

The words of all known notices are counted over the corpus.  An index leads from
the rarest words of each notice to their places in it.  Every such word in a
text says where the notice would start; where several different words agree, the
text around them is compared with the notice, whose key phrases must all stand
there.  Some phrases count wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.storage import table
from keyflow.llm.words import ALPHANUMERIC, LOWER, Words, find_words, text_groups, text_hash

#: Phrases that give their label at every place.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

GPL_HEADER = ("this program is free software you can redistribute it and or modify it under the terms of the gnu {kind}general public license "
              "as published by the free software foundation either version {version} of the license or at your option any later version")

#: Licence notices as projects print them: label, notice, mandatory key phrases (all of them must be there).
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", ("permission is hereby granted free of charge",)),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies", ("for any purpose with or without fee", "is hereby granted")),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", ("apache license version 2",)),
    ("gpl-2", GPL_HEADER.format(kind="", version="2"), ("gnu general public license", "version 2 of the license")),
    ("gpl-2", "this work is licensed under the gnu general public license version 2", ("gnu general public license version 2",)),
    ("gpl-3", GPL_HEADER.format(kind="", version="3"), ("gnu general public license", "version 3 of the license")),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    ("lgpl", GPL_HEADER.format(kind="lesser ", version="3"), ("gnu lesser general public license",)),
    ("lgpl", "this library is free software licensed under the gnu lesser general public license", ("gnu lesser general public license",)),
    ("agpl-3", GPL_HEADER.format(kind="affero ", version="3"), ("gnu affero general public license",)),
    ("agpl-3", "licensed under the gnu affero general public license version 3", ("gnu affero general public license",)),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    ("bsd", "use of this source code is governed by a bsd style license that can be found in the license file", ("bsd style license",)),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    ("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", ("creative commons attribution noncommercial",)),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", ("creative commons attribution sharealike",)),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", ("creative commons attribution 4 0",)),
    ("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
]

#: Rarest different words by which each notice is found, and how many of them must agree on its start.
RARE_WORDS = 10
AGREEING = 3
#: Words by which the starts may differ.
SHIFT = 4
#: Share of a notice's pairs of neighbouring words that must stand in the text.
COVERED = 0.5


class NoticeIndex(NamedTuple):
    """Known word hashes in order, where each one's places begin, and the places: notice and word number."""

    words: np.ndarray
    begin: np.ndarray
    notice: np.ndarray
    place: np.ndarray


def notice_index(documents_with: dict[str, int]) -> NoticeIndex:
    """Places of every notice's rarest words; ``documents_with`` tells in how many documents a word stands.

    Among equally rare words those of fewer notices come first, then longer ones.
    """
    notices = [text.split() for _, text, _ in NOTICES]
    shared = {word: sum(word in words for words in notices) for words in notices for word in words}
    rarity = lambda word: (documents_with.get(word, 0), shared[word], -len(word), word)
    found = [(text_hash(word), k, at) for k, words in enumerate(notices) for rare in [sorted(set(words), key=rarity)[:RARE_WORDS]]
             for at, word in enumerate(words) if word in rare]
    word, notice, place = (np.array(x) for x in zip(*sorted(found), strict=True))
    words, begin = np.unique(word, return_index=True)
    return NoticeIndex(words.astype(np.uint64), np.append(begin, len(word)), notice, place)


def notice_word_counts(documents: DataFrame) -> dict[str, int]:
    """In how many documents each word of the notices stands, over all documents.

    Every task sends one row per notice word, whatever it read.
    """
    names = sorted({word for _, text, _ in NOTICES for word in text.split()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = np.array([text_hash(word) for word in names], np.uint64)
        order = np.argsort(hashes)
        total = np.zeros(len(names), np.int64)
        for batch in batches:
            for _, data, bounds in text_groups(batch.column(0)):
                words = find_words(LOWER[data], bounds, ALPHANUMERIC)
                at = np.minimum(np.searchsorted(hashes[order], words.hash), len(names) - 1)
                known = hashes[order][at] == words.hash
                once = np.unique(words.row[known] * len(names) + order[at[known]])
                total += np.bincount(once % len(names), minlength=len(names))
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(total)], ["word", "documents"])

    counted = documents.select("text").mapInArrow(count, "word string, documents long")
    return {r.word: r.documents for r in counted.groupBy("word").agg(F.sum("documents").alias("documents")).collect()}


def phrase_starts(words: Words, phrase: str) -> np.ndarray:
    """Positions of words that begin ``phrase`` within one text."""
    hashes = [text_hash(x) for x in phrase.split()]
    at = np.flatnonzero(words.hash[:len(words.hash) - len(hashes) + 1] == hashes[0]) if len(words.hash) >= len(hashes) else np.zeros(0, int)
    for k, value in enumerate(hashes[1:], 1):
        at = at[words.hash[at + k] == value]
    return at[words.row[at] == words.row[at + len(hashes) - 1]]


def candidates(words: Words, first: np.ndarray, index: NoticeIndex) -> Iterator[tuple[int, int, int]]:
    """``(row, notice, start)`` where rare words agree; ``start`` counts all words of the group."""
    known = np.minimum(np.searchsorted(index.words, words.hash), len(index.words) - 1)
    hits = np.flatnonzero(index.words[known] == words.hash)
    if not len(hits):
        return
    word = known[hits]
    size = index.begin[word + 1] - index.begin[word]
    at = np.repeat(index.begin[word] - (np.cumsum(size) - size), size) + np.arange(size.sum())
    hits, word = np.repeat(hits, size), np.repeat(word, size)
    start = hits - index.place[at]
    # Starts within one window agree; windows overlap so that no agreement is split.
    for shift in (0, SHIFT):
        window = (start - first[words.row[hits]] + 100 * SHIFT + shift) // (2 * SHIFT)
        votes = np.unique(np.stack([words.row[hits], index.notice[at], window, word]), axis=1)
        groups, count = np.unique(votes[:3], axis=1, return_counts=True)
        for r, notice, w in groups.T[count >= AGREEING].tolist():
            yield r, notice, first[r] + w * 2 * SHIFT - 100 * SHIFT - shift


def pairs(hashes: np.ndarray) -> np.ndarray:
    """One value for each pair of neighbouring words."""
    return hashes[:-1] * np.uint64(3) + hashes[1:]


def scan(texts: pa.Array, index: NoticeIndex) -> list[tuple]:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score`` of each text."""
    rows = []
    notice_pairs = [pairs(np.array([text_hash(word) for word in text.split()], np.uint64)) for _, text, _ in NOTICES]
    for _, data, bounds in text_groups(texts):
        words = find_words(LOWER[data], bounds, ALPHANUMERIC)
        count = np.bincount(words.row, minlength=len(bounds) - 1)
        first = np.cumsum(count) - count
        places: dict[int, list[int]] = {}
        base: dict[int, set[str]] = {}
        for phrase, label in PHRASES.items():
            for at in phrase_starts(words, phrase).tolist():
                places.setdefault(int(words.row[at]), []).append(at)
                base.setdefault(int(words.row[at]), set()).add(label)
        labels = {row: set(found) for row, found in base.items()}
        score = {row: 1.0 for row in base}
        keyed: dict[str, np.ndarray] = {}
        for row, notice, start in candidates(words, first, index):
            label, _, phrases = NOTICES[notice]
            low = max(start - 2 * SHIFT, first[row])
            high = min(start + len(notice_pairs[notice]) + 1 + 4 * SHIFT, first[row] + count[row])
            for phrase in phrases:
                if phrase not in keyed:
                    keyed[phrase] = phrase_starts(words, phrase)
            if all(np.searchsorted(keyed[p], low) < np.searchsorted(keyed[p], high) for p in phrases):
                share = float(np.isin(notice_pairs[notice], pairs(words.hash[low:high])).mean())
                if share >= COVERED:
                    labels.setdefault(row, set()).add(label)
                    score[row] = max(score.get(row, 0.0), share)
        for row in range(len(bounds) - 1):
            at = places.get(row)
            rows.append((int(count[row]), len(at or ()), int(min(at) - first[row]) if at else None,
                         int(max(at) - first[row]) if at else None, ",".join(sorted(base.get(row, ()))),
                         ",".join(sorted(labels.get(row, ()))), score.get(row, 0.0)))
    return rows


def found_licenses(documents: DataFrame) -> DataFrame:
    """Licence phrases and notices of every row; a null text counts as empty.

    Reads the documents once right away, to count the notices' words.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    documents_with = notice_word_counts(documents)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = notice_index(documents_with)
        for batch in batches:
            columns = list(zip(*scan(batch.column(1), index), strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True))], ["doc_id", *names])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences named in every document."""
    return found_licenses(table(spark, tables, "documents"))
