"""Operator semantics on small hand-built tables (all values made up)."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import T0
from keyflow.operators.masking import mask_card
from keyflow.operators.scan import previous_row, running_aggregates
from keyflow.plans import retail, trading


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_mask_card(spark):
    df = spark.createDataFrame([("1-2-3-4-5",), ("9000-1111-2222-0001",), ("1234",), (None,)], "c string")
    assert [r.m for r in df.select(mask_card(F.col("c")).alias("m")).collect()] == [
        "xxxx-xxxx-xxxx-4", "xxxx-xxxx-xxxx-0001", None, None]


def test_correlated_purchase_values(spark):
    rows = [("coffee", 0, 0, "C1", "latte", 2, 5.25, at(0)),
            ("electronics", 0, 1, "C1", "cable", 1, 10.0, at(-1200))]
    branches = spark.createDataFrame(
        rows, "branch string, partition int, offset bigint, customer_id string, "
              "item_purchased string, quantity int, price double, purchase_time timestamp")
    [pair] = retail.correlated_purchases(branches).collect()
    assert retail.correlated_purchases(branches, bucket_seconds=300).collect() == [pair]
    assert pair.items_purchased == ["latte", "cable"]
    assert pair.total_amount == 20.5
    assert (pair.first_purchase_time, pair.second_purchase_time) == (at(0), at(-1200))


def test_running_rewards_example(spark):
    rows = [(0, i, at(i), "C1", p, q) for i, (p, q) in enumerate([(1.99, 1), (1.99, 1), (0.29, 100), (-2.90, 1)])]
    rows.append((0, 9, at(1), " C1", 3.0, 1))
    purchases = spark.createDataFrame(
        rows, "partition int, offset bigint, record_time timestamp, customer_id string, "
              "price double, quantity int")
    got = retail.running_rewards(purchases, chunk_seconds=2).orderBy("offset").collect()
    assert [(r.purchase_points, r.total_points) for r in got] == [(1, 1), (1, 2), (28, 30), (-2, 28), (3, 3)]


def test_scan_matches_plain_windows(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice(["x", None]), i, rnd.randint(-5, 9))
            for i in range(400)]
    df = spark.createDataFrame(rows, "k1 string, k2 string, o long, v int")
    chunk = F.floor(F.col("o") / 9)
    got = running_aggregates(df, ["k1", "k2"], ["o"], chunk, {
        "s": ("sum", F.col("v")), "m": ("max", F.col("v")),
        "before": ("max", F.col("v"), False)})
    got = previous_row(got, ["k1", "k2"], ["o"], chunk, ["v"], name="prev")
    w = Window.partitionBy("k1", "k2").orderBy("o")
    ref = df.select("o", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                    F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("m"),
                    F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                    F.lag(F.struct("v")).over(w).alias("prev"))
    def key(r):
        return (r.o, r.s, r.m, r.before, r.prev)
    assert sorted(map(key, got.collect())) == sorted(map(key, ref.collect()))


def trades_frame(spark, rows):
    """rows: (offset, customer, symbol, industry, shares, seconds)."""
    data = [(0, o, at(s), c, sym, ind, sh, 1.0) for o, c, sym, ind, sh, s in rows]
    return spark.createDataFrame(
        data, "partition int, offset bigint, record_time timestamp, customer_id string, "
              "symbol string, industry string, shares int, price double")


def test_tumbling_and_hopping_windows(spark):
    t = trades_frame(spark, [(0, "C", "S", "I", 1, 0), (1, "C", "S", "I", 1, 59.999),
                             (2, "C", "S", "I", 1, 60), (3, None, "S", "I", 1, 0)])
    tumbling = {(r.customer_id, r.window_start, r.trade_count)
                for r in trading.tumbling_counts(t).collect()}
    base = at(0) - dt.timedelta(seconds=at(0).timestamp() % 60)
    assert (("C", base, 2) in tumbling and ("C", base + dt.timedelta(seconds=60), 1) in tumbling
            and (None, base, 1) in tumbling)
    single = trades_frame(spark, [(0, "C", "S", "I", 1, 120)])
    starts = sorted(r.window_start for r in trading.hopping_counts(single).collect())
    assert len(starts) == 6 and starts[-1] == at(120) - dt.timedelta(seconds=at(120).timestamp() % 10)
    assert sum(r.trade_count for r in trading.hopping_counts(t).collect()) == 6 * 4


def test_sessions(spark):
    t = trades_frame(spark, [(0, "C", "S", "I", 1, 0), (1, "C", "S", "I", 1, 20),
                             (2, "C", "S", "I", 1, 40.001), (3, "D", "S", "I", 1, 0),
                             (4, "D", "S", "I", 1, 40), (5, "D", "S", "I", 1, 20)])
    got = sorted((r.customer_id, r.session_start, r.session_end, r.trade_count)
                 for r in trading.session_counts(t).collect())
    assert got == [("C", at(0), at(20), 2), ("C", at(40.001), at(40.001), 1),
                   ("D", at(0), at(40), 3)]


def test_top_symbols_exact_refill(spark):
    rows = [(i, "A0", s, "tech", sh, i) for i, (s, sh) in
            enumerate([("A", 60), ("B", 50), ("C", 40), ("D", 30), ("E", 20), ("F", 20)])]
    t = trades_frame(spark, rows)
    ranked = [r.symbol for r in trading.top_symbols(trading.share_volume(t)).orderBy("rank").collect()]
    assert ranked == ["A", "B", "C", "D", "E"]
    t2 = trades_frame(spark, rows + [(6, "A0", "F", "tech", 25, 6), (7, "A0", "A", "tech", -55, 7)])
    ranked = [r.symbol for r in trading.top_symbols(trading.share_volume(t2)).orderBy("rank").collect()]
    assert ranked == ["B", "F", "C", "D", "E"]


def test_industry_move_empties_old_industry(spark):
    t = trades_frame(spark, [(0, "X", "A", "tech", 10, 0), (1, "X", "A", "energy", 5, 1)])
    text = {r.industry: r.text for r in trading.top_symbols_text(t).collect()}
    assert text == {"tech": "[]",
                    "energy": "[ShareVolume(symbol=A, industry=energy, shares=15)]"}
    feed = trading.top_symbols_changelog(t, chunk_rows=1).orderBy("offset", "op").collect()
    assert [(r.offset, r.op, r.industry, r.text) for r in feed] == [
        (0, 1, "tech", "[ShareVolume(symbol=A, industry=tech, shares=10)]"),
        (1, -1, "tech", "[]"),
        (1, 1, "energy", "[ShareVolume(symbol=A, industry=energy, shares=15)]")]


def test_session_change_feed(spark):
    t = trades_frame(spark, [(0, "D", "S", "I", 1, 0), (1, "D", "S", "I", 1, 40),
                             (2, "D", "S", "I", 1, 20), (3, "D", "S", "I", 1, 100)])
    feed = trading.session_count_updates(t).orderBy("offset", "op").collect()
    assert [(r.offset, r.op, r.session_start, r.session_end, r.trade_count) for r in feed] == [
        (0, 1, at(0), at(0), 1), (1, 1, at(40), at(40), 1),
        (2, -1, at(0), at(0), 1), (2, -1, at(40), at(40), 1), (2, 1, at(0), at(40), 3),
        (3, 1, at(100), at(100), 1)]
