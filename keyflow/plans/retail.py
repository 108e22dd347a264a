"""Retail job: till purchases to material purchases, patterns, rewards,
department streams, correlated coffee-and-electronics pairs and an audit feed.

Every output starts from :func:`valid_purchases`, the decoded, validated and
card-masked purchases.  Arrival order is ``(record_time, partition, offset)``.
Functions taking a DataFrame compose with ``DataFrame.transform``; functions
taking ``(spark, tables)`` read the ``purchase_feed`` topic log in folder
``tables``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from keyflow.functions.keys import epoch_millis, long_key_bytes, text_key_bytes
from keyflow.functions.text import java_date_text, java_double_text, labelled_line
from keyflow.operators.interval_join import interval_join
from keyflow.operators.routing import branch_of
from keyflow.operators.scan import running_aggregates, time_chunk
from keyflow.plans.tables import PURCHASES, topic
from keyflow.session import use_utc
from keyflow.sinks.records import PURCHASE_JSON_FIELDS, json_value, purchase_json
from keyflow.sources import decode

ARRIVAL = ["record_time", "partition", "offset"]
MASKED_FIELDS = ["customer_id", "first_name", "last_name", "credit_card_number", "department",
                 "employee_id", "item_purchased", "quantity", "price", "purchase_time", "zip_code"]

# Job constants: the material-purchase price floor, the branch departments, the
# employee under review, and the join window with its allowed lateness.
MATERIAL_PRICE_FLOOR = 5.00
BRANCHES = ("coffee", "electronics")
FLAGGED_EMPLOYEE = "123456"
JOIN_WINDOW_SECONDS = 20 * 60
JOIN_GRACE_SECONDS = 60
SCAN_CHUNK_SECONDS = 60
LONG_MAX = 2 ** 63 - 1


def shared(df: DataFrame) -> DataFrame:
    """Persist a batch input that several outputs of one plan read (memory, spilling to disk)."""
    return df if df.isStreaming else df.persist(StorageLevel.MEMORY_AND_DISK)


def decoded_purchases(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded records with their rejection reasons.

    Plans that read their input more than once persist the (pruned) rows at
    the point where they branch, so payloads are parsed once per query.
    """
    use_utc(spark)
    return decode.decode_purchases(topic(spark, tables, PURCHASES))


def valid_purchases(spark: SparkSession, tables: str, on_error: str = "quarantine") -> DataFrame:
    """Decoded, validated, card-masked purchases: the input of every retail output."""
    return decode.valid(decoded_purchases(spark, tables), on_error)


def purchase_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected purchase records: position, record time and reason only."""
    return decode.quarantine(decoded_purchases(spark, tables))


def material_purchases(purchases: DataFrame, price_floor: float = MATERIAL_PRICE_FLOOR) -> DataFrame:
    """Purchases with unit price strictly above ``price_floor``, keyed by purchase time.

    ``time_key`` is the purchase time in epoch milliseconds and
    ``time_key_bytes`` its 8-byte big-endian form, the record key on the wire.
    """
    time_key = epoch_millis(F.col("purchase_time"))
    return purchases.where(F.col("price") > F.lit(price_floor)).select(
        "partition", "offset", time_key.alias("time_key"),
        long_key_bytes(time_key).alias("time_key_bytes"), *MASKED_FIELDS)


def purchase_patterns(purchases: DataFrame) -> DataFrame:
    """Zip code, item, time and unit price of every purchase, under the source key."""
    return purchases.select(
        "partition", "offset", "source_key", "zip_code",
        F.col("item_purchased").alias("item"), F.col("purchase_time").alias("date"),
        F.col("price").alias("amount"))


def reward_points(purchases: DataFrame) -> DataFrame:
    """Per purchase: ``purchase_total = price * quantity`` and its points, truncated toward zero.

    Points and their totals stay at the bounds of 64-bit integers where they would exceed them.
    """
    total = F.col("price") * F.col("quantity")
    return purchases.withColumn("purchase_total", total).withColumn(
        "purchase_points", F.when(F.abs("purchase_total") < 2.0 ** 63, F.col("purchase_total")).cast("long")).withColumn(
        "purchase_points", F.coalesce("purchase_points", F.when(F.col("purchase_total") > 0, LONG_MAX).otherwise(-LONG_MAX - 1)))


def wide(points) -> Column:
    """Points as a type whose sums cannot overflow."""
    return F.col(points).cast("decimal(28,0)")


def bounded(total) -> Column:
    """A wide sum as a 64-bit integer, at its bounds if beyond them."""
    return F.least(F.greatest(total, F.lit(-LONG_MAX - 1).cast("decimal(28,0)")), F.lit(LONG_MAX).cast("decimal(28,0)")).cast("long")


def reward_totals(purchases: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """``customer_id, points`` of all purchases and of the totals ``before``, in a type that cannot overflow."""
    points = reward_points(purchases).select("customer_id", wide("purchase_points").alias("points"))
    points = points if before is None else points.unionByName(before)
    return points.groupBy("customer_id").agg(F.sum("points").cast("decimal(28,0)").alias("points"))


def running_rewards(purchases: DataFrame, chunk_seconds: int = SCAN_CHUNK_SECONDS,
                    before: DataFrame | None = None, keep_input: bool = True) -> DataFrame:
    """Points per purchase and the customer's running total in arrival order.

    The running total is a chunked prefix sum, so the shared walk-in account
    is spread over one task per time slice instead of one task overall.  Totals
    ``before`` these purchases (see :func:`reward_totals`) enter the sum as one
    more row in front of a customer's first purchase.  With them ``purchases``
    are a micro-batch that its caller keeps in memory and frees.  Pass
    ``keep_input=False`` where the caller keeps ``purchases`` anyway.
    """
    points = reward_points(purchases).select(
        *ARRIVAL, "customer_id", "purchase_total", wide("purchase_points").alias("purchase_points"))
    if before is not None:
        first = F.timestamp_seconds(F.lit(-62_135_596_800)).alias("record_time")
        earlier = before.join(points.select("customer_id").distinct(), "customer_id", "left_semi").select(
            first, F.lit(-1).alias("partition"), F.lit(-1).cast("long").alias("offset"), "customer_id",
            F.lit(None).cast("double").alias("purchase_total"), F.col("points").alias("purchase_points"))
        points = points.unionByName(earlier)
    totals = running_aggregates(
        points, ["customer_id"], ARRIVAL, time_chunk("record_time", chunk_seconds),
        {"total_points": ("sum", F.col("purchase_points"))}, keep_input=keep_input and before is None)
    if before is not None:
        totals = totals.where("partition >= 0")
    return totals.withColumn("purchase_points", F.col("purchase_points").cast("long")).select("partition", "offset", "customer_id", "purchase_total",
                         "purchase_points", bounded(F.col("total_points")).alias("total_points"))


def customer_reward_balances(purchases: DataFrame, bound: bool = True) -> DataFrame:
    """Current balance per customer: total points, purchases and last record time.

    Plain partial aggregation: every task pre-sums its share of a hot
    customer before the shuffle.  Totals that more points will be added to are
    left unbounded with ``bound=False``.
    """
    total = F.sum(wide("purchase_points"))
    return reward_points(purchases).groupBy("customer_id").agg(
        (bounded(total) if bound else total.cast("decimal(28,0)")).alias("total_points"),
        F.count(F.lit(1)).alias("purchase_count"),
        F.max("record_time").alias("last_record_time"))


def branch_rows(purchases: DataFrame, branches=BRANCHES) -> DataFrame:
    """Purchases of the branch departments with a ``branch`` column; all columns kept.

    Departments are compared ignoring case as Java does, without trimming;
    other departments are dropped.
    """
    labelled = purchases.withColumn("branch", branch_of(F.col("department"), branches))
    return labelled.where(F.col("branch").isNotNull())


def department_branches(purchases: DataFrame, branches=BRANCHES) -> DataFrame:
    """The coffee and electronics streams, re-keyed by ``customer_id``."""
    return branch_rows(purchases, branches).select("branch", "partition", "offset", *MASKED_FIELDS)


def correlated_purchases(branches: DataFrame, window_seconds: int = JOIN_WINDOW_SECONDS,
                         bucket_seconds: int | None = None, before: DataFrame | None = None,
                         keep_input: bool = True) -> DataFrame:
    """Coffee and electronics purchases of one customer at most ``window_seconds`` apart.

    Every matching pair is one row; ``first_*`` is always the coffee side.
    ``bucket_seconds`` (default: the window) sets the join's time buckets:
    narrower buckets split a busy shared account into more, smaller tasks
    at the cost of more copies of the electronics side.  Rows ``before`` these
    are partners too, but not of each other.  With them ``branches`` are a
    micro-batch that its caller keeps in memory and frees.  Pass
    ``keep_input=False`` where the caller keeps the purchases anyway.
    """
    if before is not None:
        branches = branches.withColumn("is_new", F.lit(True)).unionByName(before.withColumn("is_new", F.lit(False)))
    elif keep_input and not branches.isStreaming:
        branches = branches.persist(StorageLevel.MEMORY_AND_DISK)

    def side(name: str, prefix: str) -> DataFrame:
        rows = branches.where(F.col("branch") == F.lit(name))
        return rows.select(
            "customer_id", F.col("partition").alias(f"{prefix}_partition"),
            F.col("offset").alias(f"{prefix}_offset"),
            F.col("item_purchased").alias(f"{prefix}_item"),
            (F.col("price") * F.col("quantity")).alias(f"{prefix}_amount"),
            F.col("purchase_time").alias(f"{prefix}_time"),
            *([] if before is None else [F.col("is_new").alias(f"{prefix}_new")]))

    pairs = interval_join(side("coffee", "left"), side("electronics", "right"),
                          ["customer_id"], "left_time", "right_time", window_seconds,
                          bucket_seconds)
    if before is not None:
        pairs = pairs.where(F.col("left_new") | F.col("right_new"))
    return pairs.select(
        "customer_id", "left_partition", "left_offset", "right_partition", "right_offset",
        F.array("left_item", "right_item").alias("items_purchased"),
        (F.col("left_amount") + F.col("right_amount")).alias("total_amount"),
        F.col("left_time").alias("first_purchase_time"),
        F.col("right_time").alias("second_purchase_time"))


def correlated_customer_summary(branches: DataFrame, window_seconds: int = JOIN_WINDOW_SECONDS) -> DataFrame:
    """Per customer with pairs: pair count, their total worth, earliest and latest coffee time.

    Describes the pairs of :func:`correlated_purchases` without building them.
    Each purchase counts as often as it has partners in the other branch, and
    partners are the difference of two running counts over time.  A customer's
    purchases are added up per instant first and then split by time, so one
    task's share is bounded by the instants in three windows and not by rows.
    """
    reach = window_seconds * 1_000_000
    first, second = BRANCHES
    instants = branches.where(F.col("customer_id").isNotNull() & F.col("purchase_time").isNotNull()).groupBy(
        "customer_id", "purchase_time", "branch").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(F.col("price") * F.col("quantity")).alias("amount"))
    # Every instant is counted in its own slice of time and in both neighbours.
    slices = instants.withColumn("micros", F.unix_micros("purchase_time")).withColumn(
        "shift", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).withColumn(
        "slice", F.floor(F.col("micros") / F.lit(reach)) + F.col("shift"))
    by_time = Window.partitionBy("customer_id", "slice").orderBy("micros")

    def partners(branch: str) -> Column:
        purchases = F.when(F.col("branch") == F.lit(branch), F.col("purchases")).otherwise(0)
        until = F.sum(purchases).over(by_time.rangeBetween(Window.unboundedPreceding, reach))
        before = F.sum(purchases).over(by_time.rangeBetween(Window.unboundedPreceding, -reach - 1))
        return until - F.coalesce(before, F.lit(0))

    is_first = F.col("branch") == F.lit(first)
    paired = slices.withColumn("partners", F.when(is_first, partners(second)).otherwise(partners(first))).where(
        (F.col("shift") == 0) & (F.col("partners") > 0))
    first_time = F.when(is_first, F.col("purchase_time"))
    return paired.groupBy("customer_id").agg(
        F.sum(F.when(is_first, F.col("purchases") * F.col("partners"))).alias("pairs"),
        F.sum(F.col("amount") * F.col("partners")).alias("total_amount"),
        F.min(first_time).alias("first_pair_time"), F.max(first_time).alias("last_pair_time"))


def flagged_employee_audit(purchases: DataFrame, employee_id: str = FLAGGED_EMPLOYEE) -> DataFrame:
    """Purchases rung up by the employee under review (exact id), cards masked."""
    return purchases.where(F.col("employee_id") == F.lit(employee_id)).select(
        "partition", "offset", "record_time", *MASKED_FIELDS)


def utc_day(ts):
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def zip_item_daily_patterns(patterns: DataFrame) -> DataFrame:
    """Purchases, summed and largest unit price per zip code, item and UTC day."""
    return patterns.groupBy("zip_code", "item", utc_day(F.col("date")).alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount_sum"),
        F.max("amount").alias("amount_max"))


def late_purchases(purchases: DataFrame, window_seconds: int = JOIN_WINDOW_SECONDS,
                   grace_seconds: int = JOIN_GRACE_SECONDS,
                   chunk_seconds: int = SCAN_CHUNK_SECONDS) -> DataFrame:
    """Branch purchases older than the join's stream time by more than window + grace.

    Stream time is the largest purchase time among all earlier branch rows in
    arrival order: a global running maximum, computed as a chunked scan so no
    single task sees the whole stream.
    """
    limit_us = (window_seconds + grace_seconds) * 1_000_000
    rows = branch_rows(purchases).select(*ARRIVAL, "branch", "customer_id", "purchase_time")
    scanned = running_aggregates(rows, [], ARRIVAL, time_chunk("record_time", chunk_seconds),
                                 {"stream_time": ("max", F.col("purchase_time"))},
                                 inclusive=False)
    lag_us = F.unix_micros(F.col("stream_time")) - F.unix_micros(F.col("purchase_time"))
    return scanned.where(lag_us > F.lit(limit_us)).select(
        "partition", "offset", "branch", "customer_id", "purchase_time", "stream_time",
        F.floor(lag_us / F.lit(1000)).cast("long").alias("lateness_ms"))


# Topic records -------------------------------------------------------------

def purchase_topic_records(purchases: DataFrame) -> DataFrame:
    """Records for the material-purchases, coffee and electronics topics.

    A purchase goes to none, one or two of them; all are found in one pass.
    """
    def record(topic: Column, key: Column) -> Column:
        return F.struct(topic.alias("topic"), key.alias("key"))

    branch = branch_of(F.col("department"), BRANCHES)
    topics = F.array_compact(F.array(
        F.when(F.col("price") > F.lit(MATERIAL_PRICE_FLOOR), record(
            F.lit("material-purchases"), long_key_bytes(epoch_millis(F.col("purchase_time"))))),
        F.when(branch.isNotNull(), record(branch, text_key_bytes(F.col("customer_id"))))))
    return purchases.withColumn("_record", F.explode_outer(topics)).where(F.col("_record").isNotNull()).select(
        F.col("_record.topic").alias("topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), F.col("_record.key").alias("key"), purchase_json().alias("value"))


def pattern_records(patterns: DataFrame) -> DataFrame:
    """Records for the patterns topic, under the source key."""
    return patterns.select(
        F.lit("patterns").alias("topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), text_key_bytes(F.col("source_key")).alias("key"),
        json_value([("zipCode", "zip_code"), ("item", "item"), ("date", "date"),
                    ("amount", "amount")]).alias("value"))


def reward_record() -> Column:
    """Key and value published for a purchase's rewards, as one struct."""
    return F.struct(
        text_key_bytes(F.col("customer_id")).alias("key"),
        json_value([("customerId", "customer_id"), ("purchaseTotal", "purchase_total"),
                    ("purchasePoints", "purchase_points"),
                    ("totalPoints", "total_points")]).alias("value"))


def reward_records(rewards: DataFrame) -> DataFrame:
    """Records for the rewards topic, keyed by customer."""
    return rewards.withColumn("_record", reward_record()).select(
        F.lit("rewards").alias("topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), "_record.key", "_record.value")


def correlated_purchase_record() -> Column:
    """Key and value published for a pair, as one struct."""
    return F.struct(
        text_key_bytes(F.col("customer_id")).alias("key"),
        json_value([("customerId", "customer_id"), ("itemsPurchased", "items_purchased"),
                    ("totalAmount", "total_amount"),
                    ("firstPurchaseTime", "first_purchase_time"),
                    ("secondPurchaseTime", "second_purchase_time")]).alias("value"))


def correlated_purchase_records(pairs: DataFrame) -> DataFrame:
    """Records for the correlated-purchases topic, keyed by customer."""
    return pairs.withColumn("_record", correlated_purchase_record()).select(
        F.lit("correlated-purchases").alias("topic"), "left_partition", "left_offset",
        "right_partition", "right_offset", "_record.key", "_record.value")


def retail_records(purchases: DataFrame) -> DataFrame:
    """Everything the retail job publishes, as (topic, source position, paired position, key, value).

    A correlated pair has the coffee purchase's position as its source and the
    electronics purchase's as paired position, which is null in other topics.
    """
    purchases = shared(purchases)
    pairs = correlated_purchases(department_branches(purchases))
    pair_records = correlated_purchase_records(pairs).select(
        "topic", F.col("left_partition").alias("source_partition"),
        F.col("left_offset").alias("source_offset"), F.col("right_partition").alias("paired_partition"),
        F.col("right_offset").alias("paired_offset"), "key", "value")
    return (pair_records
            .unionByName(purchase_topic_records(purchases), allowMissingColumns=True)
            .unionByName(pattern_records(purchase_patterns(purchases)), allowMissingColumns=True)
            .unionByName(reward_records(running_rewards(purchases)), allowMissingColumns=True)
            .select("topic", "source_partition", "source_offset", "paired_partition", "paired_offset", "key", "value"))


def object_text(name: str, fields: list[tuple[str, str]]) -> Column:
    """``NAME(field=value, ...)`` as the JVM prints an object; nulls read ``null``."""
    return F.concat(F.lit(f"{name}("), F.concat_ws(", ", *[
        F.concat(F.lit(f"{wire}="), F.coalesce(value, F.lit("null"))) for wire, value in fields]), F.lit(")"))


def retail_print_lines(purchases: DataFrame) -> DataFrame:
    """The six printed feeds: ``[TOPIC]: KEY, VALUE`` for every record the job publishes.

    Positions are those of :func:`retail_records`.
    """
    purchases = shared(purchases)
    text = lambda column: F.col(column).cast("string")
    date = lambda column: java_date_text(F.col(column))
    purchase = object_text("Purchase", [
        (wire, date(c) if c == "purchase_time" else java_double_text(F.col(c)) if c == "price" else text(c))
        for wire, c in PURCHASE_JSON_FIELDS])

    def lines(rows: DataFrame, topic: Column, key: Column, value: Column, side: str = "") -> DataFrame:
        paired = [F.col(c) if side else F.lit(None).cast(kind) for c, kind in (("right_partition", "int"), ("right_offset", "long"))]
        return rows.select(topic.alias("topic"), F.col(f"{side}partition").alias("source_partition"),
                           F.col(f"{side}offset").alias("source_offset"), paired[0].alias("paired_partition"),
                           paired[1].alias("paired_offset"), labelled_line(topic, key, value).alias("line"))

    material = purchases.where(F.col("price") > F.lit(MATERIAL_PRICE_FLOOR))
    items = F.concat(F.lit("["), F.array_join("items_purchased", ", ", "null"), F.lit("]"))
    return (lines(material, F.lit("material-purchases"), epoch_millis(F.col("purchase_time")).cast("string"), purchase)
            .unionByName(lines(branch_rows(purchases), F.col("branch"), F.col("customer_id"), purchase))
            .unionByName(lines(purchase_patterns(purchases), F.lit("patterns"), F.col("source_key"), object_text("PurchasePattern", [
                ("zipCode", text("zip_code")), ("item", text("item")), ("date", date("date")),
                ("amount", java_double_text(F.col("amount")))])))
            .unionByName(lines(running_rewards(purchases, keep_input=False), F.lit("rewards"), F.col("customer_id"), object_text("Rewards", [
                ("customerId", text("customer_id")), ("purchaseTotal", java_double_text(F.col("purchase_total"))),
                ("purchasePoints", text("purchase_points")), ("totalPoints", text("total_points"))])))
            .unionByName(lines(correlated_purchases(department_branches(purchases), keep_input=False), F.lit("correlated-purchases"),
                               F.col("customer_id"), object_text("CorrelatedPurchase", [
                                   ("customerId", text("customer_id")), ("itemsPurchased", items),
                                   ("totalAmount", java_double_text(F.col("total_amount"))),
                                   ("firstPurchaseTime", date("first_purchase_time")),
                                   ("secondPurchaseTime", date("second_purchase_time"))]), "left_")))


def reward_corrections(purchases: DataFrame, feed: DataFrame) -> DataFrame:
    """Points that customers got more than once for a purchase record that was sent again.

    Records at different positions whose values in ``feed`` are equal byte for
    byte are one purchase.  Values are compared by a 256-bit digest, counted
    before the shuffle.  Customers without such repeats are left out.
    """
    digests = feed.where(F.col("value").isNotNull()).select("partition", "offset", F.sha2("value", 256).alias("digest")).distinct()
    points = reward_points(purchases).select("partition", "offset", "customer_id", "purchase_points")
    sent = points.join(digests, ["partition", "offset"]).groupBy("digest", "customer_id", "purchase_points").agg(
        (F.count("*") - 1).alias("again"))
    return sent.groupBy("customer_id").agg(
        F.sum("again").alias("repeats"), F.sum(wide("purchase_points") * F.col("again")).alias("extra"),
        F.sum(wide("purchase_points") * (F.col("again") + 1)).alias("total")).where("repeats > 0").select(
        "customer_id", "repeats", bounded(F.col("extra").cast("decimal(28,0)")).alias("repeated_points"),
        bounded((F.col("total") - F.col("extra")).cast("decimal(28,0)")).alias("corrected_points"))


# Entry points over a data set folder ----------------------------------------

def material_purchases_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return material_purchases(valid_purchases(spark, tables))


def purchase_patterns_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return purchase_patterns(valid_purchases(spark, tables))


def running_rewards_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return running_rewards(valid_purchases(spark, tables))


def department_branches_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return department_branches(valid_purchases(spark, tables))


def correlated_purchases_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return correlated_purchases(department_branches(valid_purchases(spark, tables)))


def flagged_employee_audit_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return flagged_employee_audit(valid_purchases(spark, tables))


def customer_reward_balances_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return customer_reward_balances(valid_purchases(spark, tables))


def purchase_topic_records_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return purchase_topic_records(valid_purchases(spark, tables))


def pattern_records_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return pattern_records(purchase_patterns(valid_purchases(spark, tables)))


def reward_records_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return reward_records(running_rewards(valid_purchases(spark, tables)))


def correlated_purchase_records_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return correlated_purchase_records(correlated_purchases_from_topic(spark, tables))


def correlated_customer_summary_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return correlated_customer_summary(department_branches(valid_purchases(spark, tables)))


def zip_item_daily_patterns_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return zip_item_daily_patterns(purchase_patterns(valid_purchases(spark, tables)))


def late_purchases_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return late_purchases(valid_purchases(spark, tables))


def reward_corrections_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return reward_corrections(valid_purchases(spark, tables), topic(spark, tables, PURCHASES))


def retail_print_lines_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    return retail_print_lines(valid_purchases(spark, tables))


def retail_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every record the retail job publishes to its six topics."""
    return retail_records(valid_purchases(spark, tables))


def run_retail_job(spark: SparkSession, tables: str, output: str) -> dict[str, str]:
    """Run the whole retail job over a topic log and write every output.

    Topics go to ``output/topics`` (one folder per topic), the audit feed and
    the quarantine to tables appended by position (re-runs add nothing), and
    the reward balances to a versioned table kept by upsert.
    """
    from keyflow.sinks.tables import append_new_positions, upsert_snapshot, write_records

    purchases = shared(valid_purchases(spark, tables))
    paths = {"topics": f"{output}/topics", "audit": f"{output}/audit",
             "quarantine": f"{output}/quarantine", "balances": f"{output}/balances"}
    write_records(retail_records(purchases), paths["topics"])
    append_new_positions(flagged_employee_audit(purchases), paths["audit"])
    append_new_positions(purchase_quarantine(spark, tables), paths["quarantine"])
    upsert_snapshot(customer_reward_balances(purchases), paths["balances"], ["customer_id"], 0)
    return paths
