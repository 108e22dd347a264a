"""Merkle manifest of a table: one root digest, and for every row the proof that leads to it.

Rows of one group, in order, are the leaves of a tree; every two neighbouring
nodes become one node until a single node is left, the group's subroot.  The
subroots, in the order of their groups, are the leaves of a last tree.

The digits of a leaf's rank say where it hangs.  A block holds the leaves that
differ only in their last digits, so its size is bounded whatever the group's
size.  Within a block the digits are grouped away one after another, and each
node takes its children along as nested structs.  A block's top node is a leaf
of the next tier.  On the way down, a block receives its own path as one more
row of its group and hands it to its leaves by unfolding the nested structs, so
no proof is looked up by a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.storage import stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Binary digits of a rank within a block: a block has up to 1024 leaves.
DIGITS = 10
STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after another, as lower-case hex digits."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and its text; null as ``-``."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts])


def ranked(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``rank`` (from 0) within ``tree`` and ``size``, the leaves of that tree.

    Rows are sorted by range, so a tree that holds most rows spreads over many
    tasks; each task's first rank follows from the counts of the tasks before.
    """
    rows = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("at", F.monotonically_increasing_id())
                  .withColumn("part", F.spark_partition_id()), "manifest-leaves")
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("tree").alias("part_tree"), F.col("part").alias("part_number"),
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("size"))
    same = (F.col("part") == F.col("part_number")) & F.col("tree").eqNullSafe(F.col("part_tree"))
    return rows.join(parts, same).select("tree", (F.col("at") + F.col("shift")).alias("rank"), "size", "hash", "row")


def blocks(nodes: DataFrame, digits: int) -> DataFrame:
    """Blocks of ``nodes`` as ``tree, block, size, hash, below``.

    ``hash`` is the block's top node and ``below`` its nested children.  A level
    exists only while its tree has more than one node, so a single leaf is its
    own top.  All levels reuse the one shuffle by block.
    """
    names = [f"d{k}" for k in range(digits)]
    rows = nodes.select("tree", F.shiftright("rank", digits).alias("block"), "size",
                        *[F.shiftright("rank", k).bitwiseAND(1).cast("int").alias(f"d{k}") for k in range(digits)],
                        "hash", F.col("row").alias("below")).repartition("tree", "block")
    for k, digit in enumerate(names):
        rows = rows.groupBy("tree", "block", "size", *names[k + 1:]).agg(
            F.sort_array(F.collect_list(F.struct(F.col(digit).alias("digit"), "hash", "below"))).alias("below"))
        hashes = F.concat(F.element_at("below", 1)["hash"], F.coalesce(F.get("below", F.lit(1))["hash"], F.lit("")))
        joined = F.when(F.col("size") > 2 ** k, F.sha2(hashes, 256)).otherwise(F.element_at("below", 1)["hash"])
        rows = rows.withColumn("hash", joined)
    return rows


def unfolded(below: Column, size: Column, path: Column, digits: int) -> Column:
    """An array of all leaves below a block, each with its number in the block and the path to the tree's root."""

    def down(children: Column, level: int, number: Column, steps: list[Column]) -> Column:
        def child(node: Column) -> Column:
            before = F.when(node["digit"] == 1, F.element_at(children, 1)["hash"]).otherwise("")
            after = F.when(node["digit"] == 0, F.get(children, F.lit(1))["hash"])
            step = F.when(size > 2 ** level, F.struct(before.alias("before"), F.coalesce(after, F.lit("")).alias("after")))
            own, at = [step, *steps], number + node["digit"] * 2 ** level
            if level:
                return down(node["below"], level - 1, at, own)
            return F.struct(at.alias("number"), node["below"].alias("row"), node["hash"].alias("hash"),
                            F.concat(F.array_compact(F.array(*own)), path).alias("path"))

        found = F.transform(children, child)
        return F.flatten(found) if level else found

    return down(below, digits - 1, F.lit(0).cast("long"), [])


def proofs(leaves: DataFrame, order: Sequence[str], digits: int = DIGITS, over_trees: bool = True) -> DataFrame:
    """``tree, row, hash, subroot, path, root`` of every leaf.

    ``leaves`` has ``tree``, ``hash``, a struct ``row`` that is passed through
    and the columns of ``order``.  ``path`` lists what stands before and after
    the running digest at every level, from the leaf to the root over all trees,
    or only to its tree's subroot.
    """
    nodes, tiers = ranked(leaves, order), []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while not tiers or largest > 1:
        tiers.append(stored(blocks(nodes, digits), "manifest-blocks"))
        nodes = tiers[-1].select("tree", F.col("block").alias("rank"), (F.shiftright(F.col("size") - 1, digits) + 1).alias("size"),
                                 "hash", F.lit(None).cast("int").alias("row"))
        largest = (largest - 1 >> digits) + 1 if largest else 0
    paths = nodes.select("tree", F.col("rank").alias("block"), F.col("hash").alias("subroot"),
                         F.array().cast(STEPS).alias("path"), F.lit(None).cast("string").alias("root"))
    if over_trees:
        # The last tree has one leaf for each group.
        tops = nodes.select(F.lit(0).alias("tree"), "hash", F.struct("tree").alias("row"), F.col("tree").alias("group"))
        last = proofs(tops, ["group"], digits, over_trees=False)
        paths = last.select("row.tree", F.lit(0).cast("long").alias("block"), F.col("hash").alias("subroot"), "path",
                            F.col("subroot").alias("root"))
    for tier in reversed(tiers):
        own = tier.select("tree", "block", "size", "below")
        held = own.unionByName(paths, allowMissingColumns=True).groupBy("tree", "block").agg(
            *[F.first(c, ignorenulls=True).alias(c) for c in ("size", "below", "subroot", "path", "root")])
        rows = held.select("tree", "block", "subroot", "root", F.explode(
            unfolded(F.col("below"), F.col("size"), F.col("path"), digits)).alias("leaf"))
        paths = rows.select("tree", (F.col("block") * 2 ** digits + F.col("leaf.number")).alias("block"),
                            "subroot", "leaf.path", "root", "leaf.row", "leaf.hash")
        if tier is not tiers[0]:
            paths = paths.drop("row", "hash")
    return paths.drop("block")


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along ``path``."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def manifest(documents: DataFrame, columns: Sequence[str] = COLUMNS, tree: str = "lang", order: str = "doc_id",
             changed: dict[str, Column] | None = None) -> DataFrame:
    """``order`` column, ``leaf, subroot, root, path`` of every row, and ``changed_leaf``.

    ``changed`` gives other values for some columns: ``changed_leaf`` is the
    digest that the row would have with them, for checks against the manifest.
    A null tree or order value comes first.  Rows with equal order values are
    ordered by their digest, so equal rows are exchangeable and reruns agree.
    Columns that are not named have no part in it; an empty table gives no rows.
    """
    changed = changed or {}
    leaf = leaf_digest([F.col(f"`{c}`") for c in columns])
    other = [changed.get(c, F.col(f"`{c}`")) for c in columns]
    altered = reduce(lambda a, b: a | b, [~value.eqNullSafe(F.col(f"`{c}`")) for c, value in changed.items()], F.lit(False))
    rows = documents.select(
        F.col(f"`{tree}`").alias("tree"), leaf.alias("hash"), F.col(f"`{order}`").alias("place"),
        F.struct(F.col(f"`{order}`").alias("name"), F.when(altered, leaf_digest(other)).alias("changed")).alias("row"))
    return proofs(rows, ["place", "hash"]).select(
        F.col("row.name").alias(order), F.col("hash").alias("leaf"), "subroot", "root", "path",
        F.coalesce("row.changed", "hash").alias("changed_leaf"))


def verified_manifest(documents: DataFrame, changed: dict[str, Column] | None = None, **how: object) -> DataFrame:
    """The :func:`manifest` with digests of the proofs, and whether each row with its ``changed`` values still leads to the root."""
    rows = manifest(documents, changed=changed, **how)
    root = folded(F.col("changed_leaf"), F.col("path"))
    return rows.select(rows.columns[0], "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                       root.alias("folded_root"), root.eqNullSafe(F.col("root")).alias("verified"))
