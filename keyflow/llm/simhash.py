"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint bit is set when it is set in more than half of the document's
shingle hashes.  Distinct fingerprints form a binary trie, which is joined with
itself: pairs of nodes are followed from the root, the bits in which their
paths differ are counted, and a pair is dropped once it exceeds the limit.

The top of the trie, cut where a node holds few enough fingerprints, is small
and is followed on the driver from counts alone.  Every surviving pair of its
leaves is one independent group of fingerprints that a task follows to the end.
A group reports a spanning forest of its links and not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.components import local_roots
from keyflow.llm.storage import stored, table
from keyflow.operators.components import components

SHINGLE = 3
MAX_BITS = 2
SEED = 42
BITS = 64
#: The trie is cut into leaves of at most this many fingerprints, or this part of all, if more.
LEAF_SIZE = 2048
LEAF_PART = 256
#: Prefixes are counted this many bits at a time.
STEP = 12
#: Shingles are hashed, and pairs of nodes followed, in blocks of this many.
BLOCK = 1 << 17


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's lower-cased word shingles; zero without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    size = min(shingle, len(words))
    count = len(words) - size + 1
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, count, BLOCK):
        spans = zip(*[words[at + k:min(at + BLOCK, count) + k] for k in range(size)], strict=True)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, spans), repeat(SEED)), "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<u8")[0])


def text_prints(texts: pa.Array, shingle: int = SHINGLE) -> pa.Array:
    """The fingerprints' 64 bits as longs."""
    found = np.fromiter((fingerprint(x.as_py(), shingle) for x in texts.cast(pa.binary())), np.uint64, len(texts))
    return pa.array(found.view(np.int64))


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, print`` (the fingerprint's 64 bits as a long) of every row; null texts give zero."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), text_prints(batch.column(1), shingle)], ["doc_id", "print"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, print long")


def trie_leaves(prints: DataFrame, leaf_size: int = LEAF_SIZE) -> list[tuple[int, int]]:
    """The top of the trie as ``(depth, prefix)`` of its leaves, in order.

    Prefixes are counted some bits deeper at a time, and only below nodes that
    are still too large, so the driver sees a bounded number of counts however
    many fingerprints there are.
    """
    limit = max(leaf_size, prints.count() // LEAF_PART)
    leaves, large = [], None
    for depth in range(STEP, BITS + STEP, STEP):
        depth = min(depth, BITS)
        prefix = F.shiftrightunsigned("print", BITS - depth)
        rows = prints
        if large is not None:
            above = F.shiftrightunsigned("print", BITS - last)
            rows = prints.where(above.isin([x - (1 << 64) if last == BITS and x >> 63 else x for x in large]))
        counts = {r[0] % (1 << 64): r[1] for r in rows.groupBy(prefix.alias("p")).count().collect()}
        shallow = [(0, 0)] if large is None else [(last, x) for x in large]
        large = []
        while shallow:
            at, node = shallow.pop()
            below = {x: n for x, n in counts.items() if x >> (depth - at) == node} if at < depth else {}
            size = sum(below.values()) if at < depth else counts.get(node, 0)
            if not size:
                continue
            if size <= limit or at == BITS:
                leaves.append((at, node))
            elif at == depth:
                large.append(node)
            else:
                shallow += [(at + 1, 2 * node), (at + 1, 2 * node + 1)]
        last = depth
        if not large:
            break
    return sorted(leaves, key=lambda leaf: leaf[1] << (BITS - leaf[0]))


def leaf_pairs(leaves: list[tuple[int, int]], max_bits: int) -> list[tuple[int, int]]:
    """Pairs of leaves (by number, a leaf with itself included) that may hold linked fingerprints."""
    at_depth: dict[tuple[int, int], int] = {leaf: k for k, leaf in enumerate(leaves)}
    inner = {(d, p >> (depth - d)) for depth, p in leaves for d in range(depth)}

    def children(node: tuple[int, int]) -> list[tuple[int, tuple[int, int]]]:
        depth, prefix = node
        return [(bit, child) for bit in (0, 1) if (child := (depth + 1, 2 * prefix + bit)) in inner or child in at_depth]

    pairs, open_pairs = [], [((0, 0), (0, 0), 0)]
    while open_pairs:
        left, right, bits = open_pairs.pop()
        if left in at_depth and right in at_depth:
            pairs.append((at_depth[left], at_depth[right]))
            continue
        # A leaf stands for both values of the bits below it.
        for x, a in [(None, left)] if left in at_depth else children(left):
            for y, b in [(None, right)] if right in at_depth else children(right):
                differ = bits + (x is not None and y is not None and x != y)
                if differ <= max_bits and (left != right or a <= b):
                    open_pairs.append((a, b, differ))
    return pairs


def linked(left: np.ndarray, right: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in two sorted arrays of distinct 64-bit values that differ in few bits.

    Follows both tries together, level by level: a node is a range of its
    array.  Pairs of small nodes are compared value by value.
    """
    work = [(BITS - 1, *(np.array([x]) for x in (0, len(left), 0, len(right), 0)))]
    while work:
        bit, a0, a1, b0, b1, bits = work.pop()
        if len(a0) > BLOCK:
            half = len(a0) // 2
            work += [(bit, *(x[part] for x in (a0, a1, b0, b1, bits))) for part in (slice(half), slice(half, None))]
            continue
        few = (a1 - a0) * (b1 - b0) <= 8
        if bit < 0:
            few[:] = True
        size = ((a1 - a0) * (b1 - b0))[few]
        which = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size)
        width = (b1 - b0)[few][which]
        i, j = a0[few][which] + place // width, b0[few][which] + place % width
        near = np.bitwise_count(left[i] ^ right[j]) <= max_bits
        if near.any():
            yield i[near], j[near]
        a0, a1, b0, b1, bits = (x[~few] for x in (a0, a1, b0, b1, bits))
        if not len(a0):
            continue
        mid = []
        for values, low, high in ((left, a0, a1), (right, b0, b1)):
            ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
            mid.append(high - (ones[high] - ones[low]))
        below = [np.concatenate(x) for x in zip(
            (a0, mid[0], b0, mid[1], bits), (mid[0], a1, mid[1], b1, bits),
            (a0, mid[0], mid[1], b1, bits + 1), (mid[0], a1, b0, mid[1], bits + 1), strict=True)]
        open_pairs = (below[1] > below[0]) & (below[3] > below[2]) & (below[4] <= max_bits)
        if open_pairs.any():
            work.append((bit - 1, *(x[open_pairs] for x in below)))


def group_links(values: np.ndarray, first_leaf: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between the two leaves of a group, or within its only leaf."""
    order = np.argsort(values)
    values, first_leaf = values[order], first_leaf[order]
    sides = (np.flatnonzero(first_leaf), np.flatnonzero(~first_leaf))
    sides = (sides[0], sides[1] if len(sides[1]) else sides[0])
    roots = np.arange(len(values))
    for i, j in linked(values[sides[0]], values[sides[1]], max_bits):
        roots = local_roots(len(values), np.concatenate([np.arange(len(values)), sides[0][i]]),
                            np.concatenate([roots, sides[1][j]]))
    other = np.flatnonzero(roots != np.arange(len(values)))
    return values[other], values[roots[other]]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, leaf_size: int = LEAF_SIZE) -> DataFrame:
    """Links ``a, b`` that connect all distinct values of ``print`` within ``max_bits`` of each other."""
    leaves = trie_leaves(prints, leaf_size)
    pairs = leaf_pairs(leaves, max_bits)
    starts = np.array([prefix << (BITS - depth) for depth, prefix in leaves], np.uint64)
    ends = np.array(pairs or np.zeros((0, 2)), np.int64)
    single = ends[:, 0] == ends[:, 1]
    leaf = np.concatenate([ends[:, 0], ends[~single, 1]])
    group = np.concatenate([np.arange(len(ends)), np.flatnonzero(~single)])
    first = np.concatenate([np.ones(len(ends), bool), np.zeros((~single).sum(), bool)])
    order = np.argsort(leaf, kind="stable")
    begin = np.searchsorted(leaf[order], np.arange(len(leaves) + 1))
    routes = prints.sparkSession.sparkContext.broadcast((starts, begin, group[order], first[order]))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, begin, group, first = routes.value
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            leaf = np.searchsorted(starts, values.view(np.uint64), "right") - 1
            size = begin[leaf + 1] - begin[leaf]
            at = np.repeat(begin[leaf] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            yield pa.RecordBatch.from_arrays([pa.array(group[at]), pa.array(first[at]), pa.array(np.repeat(values, size))],
                                             ["group", "first", "print"])

    def follow(rows: pa.Table) -> pa.Table:
        values = rows["print"].to_numpy().view(np.uint64)
        a, b = group_links(values, rows["first"].to_numpy().astype(bool), max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (prints.select("print").mapInArrow(route, "group long, first boolean, print long")
            .groupBy("group").applyInArrow(follow, "a long, b long"))


def rooted_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """``print, first_id, root``: each distinct fingerprint, its smallest id and its group of near duplicates."""
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(near_links(distinct, max_bits))
    return (distinct.join(roots, F.col("print") == F.col("node"), "left")
            .select("print", "first_id", F.coalesce("root", "print").alias("root")))


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``documents``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included.  Texts without words, null ones too, share the fingerprint zero.
    Rows with equal ids keep their own fingerprints; a null id never names a
    component that holds another id.
    """
    prints = stored(fingerprints(documents, shingle), "fingerprints")
    rooted = rooted_prints(prints, max_bits)
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(named, "root").select("print", "component_id")
    return (prints.join(classes, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def distinct_documents(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, all its columns kept.

    Null ids come last.  Rows are told apart by a number of their own, so rows
    that share an id, or have none, all stay unless their texts are near
    duplicates.  The documents are stored once with their fingerprints; only the
    numbers of the rows to drop are looked up, which are few in most corpora.
    """

    @F.arrow_udf("long")
    def print_of(texts: pa.Array) -> pa.Array:
        return text_prints(texts, shingle)

    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    marked = stored(documents.select(whole.alias("document"), print_of("text").alias("print"),
                                     F.monotonically_increasing_id().alias("row")), "marked-documents")
    name = F.col("document.doc_id")
    first = F.min(F.struct(name.isNull().alias("unnamed"), name.alias("name"), "row")).alias("first")
    firsts = stored(marked.groupBy("print").agg(first), "distinct-fingerprints")
    roots = components(near_links(firsts, max_bits))
    leaders = (firsts.join(roots, F.col("print") == F.col("node"), "left")
               .groupBy(F.coalesce("root", "print").alias("group")).agg(F.min("first").alias("first")).select("first.row"))
    dropped = stored(marked.select("row").join(leaders, "row", "left_anti"), "dropped-rows")
    return marked.join(dropped, "row", "left_anti").select("document.*")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, tables, "documents"))
