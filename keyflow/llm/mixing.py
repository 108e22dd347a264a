"""Mix document sources to target weights by repeating or dropping documents.

A source's target is its share of all words, bounded by a largest repetition
rate; what a bounded source cannot take is shared again among the others by
weight.  Each document is taken ``floor(rate)`` times and once more with the
remaining probability, decided by a hash of its id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.storage import stored, table

MAX_RATE = 3
WEIGHTS = (1, 2, 3)
SEED = 17
WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_rate: int = MAX_RATE) -> DataFrame:
    """``source, source_size, target, rate`` from the columns ``source, size``.

    Sources in code-point order, null last, take ``weights`` in turn.  Sorted
    by the level at which they reach their bound, a source is bounded when the
    words left at its turn, shared by weight, give it more than its bound.
    The windows run over one row per source.
    """
    everything = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    turn = (F.row_number().over(everything) - 1) % len(weights)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
               .withColumn("bound", F.col("source_size") * max_rate)
               .withColumn("level", F.col("bound") / F.col("weight")))
    by_level = Window.orderBy("level", F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    filled = (sources
              .withColumn("words", F.sum("source_size").over(whole))
              .withColumn("share_left", (F.col("words") - F.coalesce(F.sum("bound").over(before), F.lit(0)))
                          / F.sum("weight").over(after))
              .withColumn("bounded", F.col("share_left") > F.col("level")))
    level = F.min(F.when(~F.col("bounded"), F.struct("level", "share_left"))).over(whole)["share_left"]
    target = F.when(F.col("bounded"), F.col("bound").cast("double")).otherwise(level * F.col("weight"))
    return (filled.withColumn("target", target)
            .select("source", "source_size", "target",
                    F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate")))


def copies(rate: Column, identity: Column, seed: int = SEED) -> Column:
    """``floor(rate)``, plus one when the hash of ``identity`` falls below the fraction."""
    draw = F.pmod(F.xxhash64(F.lit(seed), identity), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def with_copies(documents: DataFrame) -> DataFrame:
    """``row`` (a struct of the document's columns), its size, source figures and ``copies``.

    Rows that share an id get equal draws; a null id draws like any other value.
    """
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                            F.col("source"), word_count(F.col("text")).alias("size"))
    targets = source_targets(documents.select("source", word_count(F.col("text")).alias("size")))
    # Stored, the table of sources has a known size, and documents need no shuffle while it is small.
    named = stored(targets.withColumnRenamed("source", "target_source"), "source-targets")
    return (rows.join(named, F.col("source").eqNullSafe(F.col("target_source")), "left")
            .withColumn("copies", copies(F.col("rate"), F.col("row.doc_id"))))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: each document's row as often as it is taken, with its columns."""
    taken = with_copies(documents).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix takes; null texts have no words."""
    documents = table(spark, tables, "documents").select("doc_id", "text", "source")
    return with_copies(documents).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))
