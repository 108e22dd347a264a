"""Near-duplicate embeddings by Euclidean hashing and exact cosine checks.

Normalised vectors are projected on random directions, shifted and cut into
cells of equal width.  Vectors that share all cells of one hash table, and the
label, are compared exactly.  At cosine 0.98 a table finds a pair with
probability 0.32, so all tables together miss fewer than one in a thousand such
pairs, and fewer of closer ones.

Equal vectors are one class that counts its members.  A pair is counted in the
first table in which it meets, so link counts add up without listing pairs.
Large buckets are split into parts, and each pair of parts is a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.components import local_roots
from keyflow.llm.storage import stored, table
from keyflow.operators.components import components

TABLES = 20
PROJECTIONS = 10
WIDTH = 1.5
SEED = 5
MIN_COSINE = 0.98
#: Parts of a bucket hold about this many vectors.
PART = 2048
#: Rows of a similarity matrix computed at once.
ROWS = 256


def usable(embedding: str = "embedding") -> F.Column:
    """True for vectors of finite components that are not all zero."""
    broken = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(embedding, lambda x: x != 0), F.lit(False))


def cells(vectors: np.ndarray, tables: int = TABLES, projections: int = PROJECTIONS, width: float = WIDTH) -> np.ndarray:
    """One 64-bit number per vector and table, equal for vectors in the same cells."""
    random = np.random.default_rng(SEED)
    directions = random.standard_normal((vectors.shape[1], tables * projections))
    shifts = random.uniform(0, width, tables * projections)
    factors = random.integers(1, 1 << 62, (tables, projections)) | 1
    at = np.floor((vectors @ directions + shifts) / width).astype(np.int64).reshape(-1, tables, projections)
    return (at * factors).sum(axis=2)


def buckets(classes: DataFrame) -> DataFrame:
    """A row per class and table: ``label, cell, class, members, signature, vector``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, name, members, embedding = batch.columns
            sizes = embedding.value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                plain = embedding.take(pa.array(own)).flatten().to_numpy().astype(np.float64).reshape(-1, size)
                largest = np.abs(plain).max(axis=1, keepdims=True)
                vectors = plain / largest
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                signature = cells(vectors)
                repeat = lambda column: column.take(pa.array(np.repeat(own, TABLES)))
                number = np.tile(np.arange(TABLES), len(own))
                yield pa.RecordBatch.from_arrays(
                    [repeat(label), pa.array(number, pa.int32()), pa.array(signature.ravel()),
                     pa.array(np.full(len(number), size), pa.int32()), repeat(name), repeat(members),
                     pa.array([x.tobytes() for x in signature for _ in range(TABLES)], pa.binary()),
                     pa.array([x.tobytes() for x in vectors for _ in range(TABLES)], pa.binary())],
                    ["label", "table", "cell", "size", "class", "members", "signature", "vector"])

    return classes.mapInArrow(place, "label int, table int, cell long, size int, class long, members long, "
                                     "signature binary, vector binary")


def compared(rows: pa.Table) -> pa.Table:
    """Links within a group: each class's number of linked vectors, and a spanning forest."""
    number = rows["table"][0].as_py()
    name, members = rows["class"].to_numpy(), rows["members"].to_numpy()
    matrix = lambda column, kind: np.frombuffer(b"".join(rows[column].to_pylist()), kind).reshape(len(name), -1)
    vectors, earlier = matrix("vector", np.float64), matrix("signature", np.int64)[:, :number]
    part, low, high = (rows[c].to_numpy() for c in ("part", "low", "high"))
    left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
    links, roots = np.zeros(len(name), np.int64), np.arange(len(name))
    for at in range(0, len(left), ROWS):
        own = left[at:at + ROWS]
        i, j = np.nonzero(vectors[own] @ vectors[right].T >= MIN_COSINE)
        i, j = own[i], right[j]
        keep = (i < j) if low[0] == high[0] else np.ones(len(i), bool)
        i, j = i[keep], j[keep]
        for k in range(number):
            new = earlier[i, k] != earlier[j, k]
            i, j = i[new], j[new]
        np.add.at(links, i, members[j])
        np.add.at(links, j, members[i])
        roots = local_roots(len(name), np.concatenate([np.arange(len(name)), i]), np.concatenate([roots, j]))
    found = np.flatnonzero(links)
    return pa.table({"class": name[found], "root": name[roots[found]], "links": links[found]})


def linked_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row.

    Only rows with equal labels are compared.  Rows without a label, and vectors
    that are null, zero or not finite throughout, link with nothing.
    """
    rows = embeddings.select("vec_id", F.col("label").cast("int").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    able = usable() & F.col("label").isNotNull()
    classes = stored(rows.where(able).groupBy("label", "embedding").agg(F.min("vec_id").alias("class"), F.count("*").alias("members"))
                     .select("label", "class", "members", "embedding"), "vector-classes")
    key = ["label", "table", "cell", "size"]
    placed = buckets(classes)
    shared = placed.groupBy(*key).agg(F.count("*").alias("held")).where("held > 1")
    parts = F.ceil(F.col("held") / PART).cast("int")
    split = (placed.join(shared, key).withColumn("part", F.pmod(F.xxhash64("class"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("held", "other"))
    found = stored(split.groupBy(*key, "low", "high").applyInArrow(compared, "class long, root long, links long"), "vector-links")
    totals = found.groupBy("class").agg(F.sum("links").alias("links"))
    roots = components(found.select("class", "root"))
    named = (classes.join(totals, "class", "left").join(roots, F.col("class") == F.col("node"), "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("n_links"),
                     F.coalesce("root", "class").alias("component_id")))
    linked = rows.where(able).join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~able).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return linked_vectors(table(spark, tables, "embeddings"))
