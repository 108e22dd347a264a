"""Retail reports over all tills: sales by day, department and area, items bought
together, and reward accounts that share payment cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.components import components
from keyflow.plans.retail import bounded, customer_reward_balances, shared, utc_day, valid_purchases, wide
from keyflow.plans.tables import PURCHASES, topic
from keyflow.session import use_utc
from keyflow.sources import decode

DIMENSIONS = ["day", "department", "zip_code"]
BASKET = ["customer_id", "day"]
# Items of one basket that a task pairs with as many others of it.
BLOCK_ITEMS = 1_000


def ignoring_case(text: Column) -> Column:
    """``text`` with each character replaced by the lower case of its upper case.

    Characters whose upper case is several characters keep their own, and of a
    lower case of several characters the first counts, so lengths never change.
    """
    def folded(char: Column) -> Column:
        upper = F.when(F.length(F.upper(char)) == 1, F.upper(char)).otherwise(char)
        return F.substring(F.lower(upper), 1, 1)
    # Most texts are ASCII, as many bytes as characters, and need no look at each one.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.array_join(F.transform(F.split(text, ""), folded), ""))


def retail_sales_report(purchases: DataFrame) -> DataFrame:
    """Purchases, units, revenue and distinct customers for every subset of the dimensions.

    ``grouped_by`` names the dimensions of a row; those summed over are null.
    Purchases are added up per customer first, so a customer is one row of a
    group and counting customers needs no list of them.
    """
    sums = {"purchases": "sum(purchases)", "units": "sum(units)", "revenue": "sum(revenue)"}
    added = [F.expr(expression).alias(name) for name, expression in sums.items()]
    per_customer = purchases.groupBy(
        utc_day(F.col("purchase_time")).alias("day"), "department", "zip_code", "customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(F.col("quantity").cast("long")).alias("units"),
        F.sum(F.col("price") * F.col("quantity")).alias("revenue")).withColumn("department", ignoring_case(F.col("department")))
    subsets = [[c for i, c in enumerate(DIMENSIONS) if mask >> i & 1] for mask in range(2 ** len(DIMENSIONS))]
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS])
    customers = per_customer.groupingSets(
        [[F.col(c) for c in ["customer_id", *subset]] for subset in subsets], "customer_id", *DIMENSIONS).agg(
        names.alias("grouped_by"), *added)
    return customers.groupBy("grouped_by", *DIMENSIONS).agg(*added, F.count("customer_id").alias("customers"))


def item_affinities(purchases: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Pairs of items that share baskets, and how much more often than by chance.

    A basket is what one customer bought on one day.  Items are paired by digest,
    since their names may be long.  The items of a large basket are dealt into
    blocks of about ``block_items``, and each pair of blocks is a task's work of
    its own, so the shared walk-in account does not end up in one task.
    """
    # Baskets, their sizes and the items' own counts all start from these rows.
    bought = shared(purchases.where(F.col("item_purchased").isNotNull()).select(
        "customer_id", utc_day(F.col("purchase_time")).alias("day"), F.col("item_purchased").alias("item")).distinct())
    items = bought.groupBy("item").agg(F.count(F.lit(1)).alias("baskets")).withColumn("id", F.md5("item"))
    sizes = bought.groupBy(*BASKET).agg(F.count(F.lit(1)).alias("size"))
    blocks = F.ceil(F.col("size") / F.lit(block_items)).cast("int")
    dealt = bought.select(*BASKET, F.md5("item").alias("id")).join(sizes.where("size > 1"), BASKET).select(
        *BASKET, "id", F.pmod(F.hash("id"), blocks).alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    first = dealt.select(*BASKET, F.col("own").alias("row"), F.col("other").alias("column"), F.col("id").alias("first"))
    second = dealt.select(*BASKET, F.col("other").alias("row"), F.col("own").alias("column"), F.col("id").alias("second"))
    together = first.join(second, [*BASKET, "row", "column"]).where("first < second").groupBy("first", "second").agg(
        F.count(F.lit(1)).alias("baskets_both"))
    named = together.join(items.select(F.col("id").alias("first"), F.struct("item", "baskets").alias("x")), "first").join(
        items.select(F.col("id").alias("second"), F.struct("item", "baskets").alias("y")), "second")
    a, b = F.least("x", "y"), F.greatest("x", "y")
    pairs = named.select(a["item"].alias("item_a"), b["item"].alias("item_b"), "baskets_both",
                         a["baskets"].alias("baskets_a"), b["baskets"].alias("baskets_b"))
    # One row, so this join adds a column and no rows.
    total = sizes.agg(F.count(F.lit(1)).cast("double").alias("total"))
    return pairs.join(F.broadcast(total)).withColumn("lift", F.col("baskets_both") * F.col("total") / (
        F.col("baskets_a").cast("double") * F.col("baskets_b"))).drop("total")


def linked_reward_accounts(card_use: DataFrame) -> DataFrame:
    """Accounts that paid with the same cards, directly or through other accounts.

    ``card_use`` are valid rows of :func:`keyflow.sources.decode.decode_card_use`.
    Accounts of one card are linked to the smallest of them, so a card used by
    very many accounts gives as many links and not their square.
    """
    users = card_use.select(decode.CARD_DIGEST, "customer_id").distinct()
    smallest = users.groupBy(decode.CARD_DIGEST).agg(F.min("customer_id").alias("smallest"))
    links = users.join(smallest, decode.CARD_DIGEST).where("customer_id != smallest").select("smallest", "customer_id")
    found = components(links)
    members = found.unionByName(found.select(F.col("root").alias("node"), "root").distinct()).select(
        F.col("node").alias("customer_id"), F.col("root").alias("group_id"))
    accounts = members.join(customer_reward_balances(card_use).select("customer_id", "total_points"), "customer_id")
    groups = accounts.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_size"), bounded(F.sum(wide("total_points"))).alias("group_points"))
    return accounts.join(groups, "group_id").select("customer_id", "group_id", "group_size", "total_points", "group_points")


def retail_sales_report_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return retail_sales_report(valid_purchases(spark, tables))


def item_affinities_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return item_affinities(valid_purchases(spark, tables))


def linked_reward_accounts_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return linked_reward_accounts(decode.valid(decode.decode_card_use(topic(spark, tables, PURCHASES))))
