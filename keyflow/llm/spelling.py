"""Group spelling variants: words one letter apart, each led to its most frequent neighbour.

One inserted or deleted letter changes a word's letter counts by one, a replaced
letter by two.  So the near words of a word lie in a small ball around its vector
of letter counts.  Words of one length are the points of a K-d tree; words of
that length and of the next search it, and boxes out of reach are pruned.  What
is left is compared letter by letter.

The top of each tree is grown from a bounded sample of words and only says how
they are dealt to tasks; every word is in one of its leaves and looks into all
leaves within reach.  A task grows the rest of the tree from its own words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.storage import stored

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A form must be at least this many times as frequent as its variant.
RATIO = 5
#: Distinct words a task counts before it passes them on.
HELD = 1 << 20
#: Words the tops of the trees are grown from, words in a leaf there, and of the sample at least.
SAMPLE = 1 << 19
LEAF_WORDS = 4096
LEAF_SAMPLE = 64
#: Words in a leaf within a task, and words that search at a time.
SMALL_LEAF = 16
BLOCK = 4096
#: Letters with equal last five bits share a count, which never puts words further apart.
KINDS = 32
#: Lower-case forms of A to Z only; accented capitals stay.
LOWER = {x: x + 32 for x in range(65, 91)}
FOUND = "word string, near long, best string, best_n long"


class Tree(NamedTuple):
    """Nodes of a K-d tree: the bounds of their boxes, and the first of their two children or -1."""

    low: np.ndarray
    high: np.ndarray
    child: np.ndarray


def word_counts(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` of all words that are long and frequent enough, lower-cased from A to Z only.

    A word is a longest run of Latin letters.  Each task adds up its words
    before the shuffle.  Null texts have no words.
    """
    run = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for texts in batches:
            for text in texts.column(0):
                for word, n in Counter(run.findall(text.as_py() or "")).items():
                    counts[word.lower() if word.isascii() else word.translate(LOWER)] += n
                if len(counts) > HELD:
                    yield batch(counts)
                    counts.clear()
        yield batch(counts)

    words = documents.select("text").mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def spelled(words: list[str]) -> np.ndarray:
    """Words of one length as a matrix of Latin-1 codes."""
    return np.array([x.encode("latin-1") for x in words]).view(np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    rows = len(letters)
    cells = (np.arange(rows)[:, None] * KINDS + (letters & (KINDS - 1))).ravel()
    return np.bincount(cells, minlength=rows * KINDS).reshape(rows, KINDS).astype(np.int32)


def grow(points: np.ndarray, leaf: int, tight: bool) -> tuple[Tree, np.ndarray]:
    """A tree over ``points`` with leaves of up to ``leaf`` of them, and each point's leaf.

    Boxes cut at the median of their widest count.  ``tight`` boxes end at their
    points; others share all space among them, so that any vector has a leaf.
    """
    most = np.iinfo(np.int32).max
    low, high, child = [np.zeros(KINDS, np.int32)], [np.full(KINDS, most, np.int32)], [-1]
    home, work = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
    while work:
        node, own = work.pop()
        home[own] = node
        if not len(own):
            continue
        least, largest = points[own].min(axis=0), points[own].max(axis=0)
        if tight:
            low[node], high[node] = least, largest
        if len(own) <= leaf or (least == largest).all():
            continue
        axis = int(points[own].var(axis=0).argmax())
        cut = min(int(np.median(points[own, axis])), int(largest[axis]) - 1)
        child[node] = len(child)
        left_high, right_low = high[node].copy(), low[node].copy()
        left_high[axis], right_low[axis] = cut, cut + 1
        low += [low[node].copy(), right_low]
        high += [left_high, high[node].copy()]
        below = points[own, axis] <= cut
        work += [(len(child), own[below]), (len(child) + 1, own[~below])]
        child += [-1, -1]
    return Tree(np.array(low), np.array(high), np.array(child)), home


def reached(tree: Tree, points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(point, leaf, distance)`` of every leaf whose box is within ``radius`` of a point."""
    point, node, found = np.arange(len(points)), np.zeros(len(points), np.int64), []
    while len(point):
        at = points[point]
        away = (np.maximum(tree.low[node] - at, 0) + np.maximum(at - tree.high[node], 0)).sum(axis=1)
        near = away <= radius
        point, node, away = point[near], node[near], away[near]
        inner = tree.child[node] >= 0
        found.append((point[~inner], node[~inner], away[~inner]))
        point, node = np.tile(point[inner], 2), tree.child[node[inner]]
        node = np.concatenate([node, node + 1])
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (point, node, node)


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of equal length differ in one letter, or longer ones have one letter more."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= short.shape[1]


def near_pairs(home: np.ndarray, other: np.ndarray, same: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``home`` and ``other`` that are one edit apart; of ``same`` words each pair once."""
    points = letter_counts(home)
    tree, leaf = grow(points, SMALL_LEAF, tight=True)
    order = np.argsort(leaf, kind="stable")
    begin = np.searchsorted(leaf[order], np.arange(len(tree.child) + 1))
    for at in range(0, len(other), BLOCK):
        letters = other[at:at + BLOCK]
        which, node, _ = reached(tree, letter_counts(letters), 2 if home.shape[1] == other.shape[1] else 1)
        size = begin[node + 1] - begin[node]
        j = np.repeat(which, size)
        i = order[np.repeat(begin[node] - (np.cumsum(size) - size), size) + np.arange(size.sum())]
        if same:
            i, j = i[i < j + at], j[i < j + at]
        good = one_edit(home[i], letters[j])
        yield i[good], j[good] + at


def leaf_neighbours(rows: pa.Table) -> pa.Table:
    """Near words within a leaf, and between it and the words that look into it, summed up by word."""
    words, counts, role = rows["word"].to_pylist(), rows["n"].to_numpy(), rows["role"].to_numpy()
    place = {kind: np.flatnonzero(role == kind) for kind in range(3)}
    letters = {kind: spelled([words[k] for k in own]) for kind, own in place.items() if len(own)}
    left, right = [], []
    for kind in letters if 0 in letters else ():
        for i, j in near_pairs(letters[0], letters[kind], same=kind == 0):
            left += [place[0][i], place[kind][j]]
            right += [place[kind][j], place[0][i]]
    left, right = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (left, right))
    order = sorted(set(right.tolist()), key=lambda k: (-counts[k], words[k]))
    rank = np.zeros(len(words), np.int64)
    rank[order] = np.arange(len(order))
    best = np.full(len(words), len(order))
    np.minimum.at(best, left, rank[right])
    near, own = np.bincount(left, minlength=len(words)), np.unique(left)
    forms = [order[k] for k in best[own]]
    return pa.table({"word": pa.array([words[k] for k in own], pa.string()), "near": near[own],
                     "best": pa.array([words[k] for k in forms], pa.string()), "best_n": counts[forms].astype(np.int64)})


def neighbours(words: DataFrame, leaf_words: int = LEAF_WORDS, sample: int = SAMPLE) -> DataFrame:
    """``word, near, best, best_n``: number of near words and the most frequent one, of stored ``word, n``."""
    total = words.count()
    parts = -(-total // sample) or 1
    by_length: dict[int, list[str]] = {}
    for row in words.where(F.pmod(F.xxhash64("word"), F.lit(parts)) == 0).select("word").toLocalIterator():
        by_length.setdefault(len(row.word), []).append(row.word)
    leaf = max(leaf_words // parts, min(LEAF_SAMPLE, leaf_words))
    tops = {size: grow(letter_counts(spelled(own)), leaf, tight=False)[0] for size, own in by_length.items()}
    whole = grow(np.zeros((0, KINDS), np.int32), leaf, tight=False)[0]
    trees = words.sparkSession.sparkContext.broadcast(tops)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(x) for x in batch.column(0).to_pylist()])
            for size in np.unique(lengths).tolist():
                for rows in np.array_split(own := np.flatnonzero(lengths == size), -(-len(own) // BLOCK)):
                    part = batch.take(pa.array(rows))
                    points = letter_counts(spelled(part.column(0).to_pylist()))
                    at, node, away = reached(trees.value.get(size, whole), points, 2)
                    home = np.zeros(len(points), np.int64)
                    home[at[away == 0]] = node[away == 0]
                    # Two leaves within reach of each other meet once, in the one with the larger number.
                    later = node >= home[at]
                    longer, short_node, _ = reached(trees.value.get(size - 1, whole), points, 1)
                    which = np.concatenate([at[later], longer])
                    role = np.concatenate([(away > 0)[later].astype(np.int32), np.full(len(longer), 2, np.int32)])
                    dealt = part.take(pa.array(which))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.where(role == 2, size - 1, size).astype(np.int32)),
                         pa.array(np.concatenate([node[later], short_node]).astype(np.int32)), pa.array(role), *dealt.columns],
                        ["letters", "leaf", "role", "word", "n"])

    dealt = words.select("word", "n").mapInArrow(deal, "letters int, leaf int, role int, word string, n long")
    found = dealt.groupBy("letters", "leaf").applyInArrow(leaf_neighbours, FOUND)
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best"))
    return found.groupBy("word").agg(F.sum("near").alias("near"), best.alias("first")).select(
        "word", "near", "first.best", (-F.col("first.less")).alias("best_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that following ``word, form`` leads to.  Forms must not go in circles."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.select("word", "root").join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")


def spelling_variants(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      ratio: int = RATIO, leaf_words: int = LEAF_WORDS) -> DataFrame:
    """Every word of ``text`` with its form, its root and the number of its near words.

    The form is the most frequent near word, the first in code-point order among
    equals, if it is ``ratio`` times as frequent; forms therefore never go in
    circles.  A word without one is its own root.  Texts without long words, and
    a table without rows, give no words; columns other than ``text`` play no part.
    """
    words = stored(word_counts(documents, least_letters, least_count), "words")
    near = words.join(neighbours(words, leaf_words), "word", "left")
    is_form = F.col("best_n") >= ratio * F.col("n")
    near = stored(near.select("word", "n", F.coalesce("near", F.lit(0)).cast("long").alias("n_near"),
                              F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n")),
                  "near-words")
    return near.join(roots(near.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
