"""Connected components of a link table, by alternating star contractions.

Each round points every node's larger neighbours at its smallest neighbour
and then joins its smaller neighbours to the smallest of them.  Minima are
aggregated before the shuffle, so a node with very many links does not gather
them in one task.  Links never pass through the driver; it sees two numbers a
round to notice that nothing changes any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import checkpoint_root


def large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.where("b > a").join(least, "a")
            .select(F.least("a", "low").alias("a"), "b").distinct())


def small_star(links: DataFrame) -> DataFrame:
    """With ``a < b``: link the smaller neighbours of ``b``, and ``b``, to the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("low"))
    joined = links.join(least, "b")
    return (joined.select(F.col("low").alias("a"), F.col("a").alias("b")).where("a < b")
            .unionAll(least.select(F.col("low").alias("a"), "b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` of every linked node that is not its component's smallest node.

    ``links`` has two columns of one orderable type; direction and repeated
    links do not matter, and links with a null end or to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    first, second = links.columns
    stars = (links.where(F.col(first) != F.col(second))
             .select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b")).distinct().checkpoint())
    state = None
    while True:
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return stars.select(F.col("b").alias("node"), F.col("a").alias("root"))
        state = now
        stars = small_star(large_star(stars)).checkpoint()
