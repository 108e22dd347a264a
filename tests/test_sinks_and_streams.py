"""Idempotent sinks and small streaming runs over made-up topic files."""

import json
import os

from pyspark.sql import functions as F

from helpers import T0, envelope
from keyflow.sinks.tables import append_new_positions, latest_snapshot, upsert_snapshot
from keyflow.streaming import ticker as sticker
from keyflow.streaming import trading as strading
from keyflow.streaming import uppercase as supper


def test_append_by_position_is_idempotent(spark, tmp_path):
    rows = spark.createDataFrame([(0, 1, "a"), (0, 2, "b")], "partition int, offset bigint, v string")
    path = str(tmp_path / "audit")
    append_new_positions(rows, path)
    append_new_positions(rows, path)
    append_new_positions(rows.union(spark.createDataFrame([(0, 3, "c")], rows.schema)), path)
    assert sorted(r.offset for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_upsert_snapshot(spark, tmp_path):
    path = str(tmp_path / "balances")
    first = spark.createDataFrame([("A", 1), ("B", 2)], "k string, n long")
    upsert_snapshot(first, path, ["k"], 0)
    upsert_snapshot(spark.createDataFrame([("B", 5), ("C", 1)], first.schema), path, ["k"], 1)
    upsert_snapshot(spark.createDataFrame([("B", 5), ("C", 1)], first.schema), path, ["k"], 1)
    assert sorted(map(tuple, latest_snapshot(spark, path).collect())) == [("A", 1), ("B", 5), ("C", 1)]


def feed_files(spark, folder, batches, topic):
    for records in batches:
        envelope(spark, records, topic).coalesce(1).write.mode("append").parquet(folder)


def test_streaming_ticker_keeps_last_arrival(spark, tmp_path):
    # Made-up quotes: a late quote (older stamp) arriving last still wins.
    source, out, chk = (str(tmp_path / d) for d in ("src", "out", "chk"))
    feed_files(spark, source, [
        [(0, '{"symbol":"ZAB","timestamp":"2024-01-01T12:05:00.000Z","price":10}', "ZAB", 0)],
        [(1, '{"symbol":"ZAB","timestamp":"2024-01-01T12:00:00.000Z","price":9}', "ZAB", 5),
         (2, '{bad', None, 6), (3, '{"symbol":null,"price":1}', None, 7)]], "quotes")
    q = sticker.start_ticker_job(spark, source, out, chk, max_files_per_trigger=1)
    q.awaitTermination()
    table = sticker.latest_quote_table(spark, out).collect()
    assert [(r.symbol, r.price) for r in table] == [("ZAB", 9.0)]
    changes = spark.read.parquet(os.path.join(out, "changes")).orderBy("offset").collect()
    assert [(r.offset, r.price, r.previous_price, r.out_of_order) for r in changes] == [(0, 10.0, None, False), (1, 9.0, 10.0, True)]
    assert [r.offset for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()] == [2]


def test_streaming_uppercase_restart(spark, tmp_path):
    # Made-up text lines.
    source, out, chk = (str(tmp_path / d) for d in ("src", "out", "chk"))
    feed_files(spark, source, [[(0, "straße", "a", 0), (1, None, "b", 1)]], "src-topic")
    supper.start_uppercase_job(spark, source, out, chk).awaitTermination()
    feed_files(spark, source, [[(2, "ﬁsh ς", None, 2)]], "src-topic")
    supper.start_uppercase_job(spark, source, out, chk).awaitTermination()
    lines = sorted(r.value for r in spark.read.text(os.path.join(out, "lines")).collect())
    assert lines == ["[output]: a, STRASSE", "[output]: null, FISH Σ"]


def test_streaming_tumbling_drops_only_late_rows(spark, tmp_path):
    # Made-up trades, one micro-batch each: 600, 900, 901, 602 s, then a far-future row.
    source, out, chk = (str(tmp_path / d) for d in ("src", "out", "chk"))
    trade = '{"customerId":"C","symbol":"S","industry":"I","shares":1,"price":1.0}'
    feed_files(spark, source, [[(i, trade, None, s)] for i, s in
                               enumerate([600, 900, 901, 602, 100000])], "transactions")
    strading.start_tumbling_counts(spark, source, out, chk, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(out).orderBy("window_start").collect()
    assert [r.trade_count for r in got] == [1, 2]
    assert sum(r.trade_count for r in got) == 3


def test_open_windows_are_read_and_not_emitted_twice(spark, tmp_path):
    # Made-up trades at 0, 5 and 100 s, then one at 110 s after a restart; the copy of a position counts once.
    source, out, chk = (str(tmp_path / d) for d in ("src", "out", "chk"))
    trade = '{"customerId":"C","symbol":"S","industry":"I","shares":1,"price":1.0}'
    results = []
    for batch in ([(0, trade, None, 0), (1, trade, None, 5), (2, trade, None, 100)], [(2, trade, None, 100), (3, trade, None, 110), (4, "{bad", None, 111)]):
        feed_files(spark, source, [batch], "transactions")
        for query in strading.start_trading_job(spark, source, out, chk):
            query.awaitTermination()
        rows = strading.trading_results(spark, out, chk).collect()
        start = lambda r: int((r.window_start - T0).total_seconds())
        results.append({kind: sorted((start(r), r.trade_count) for r in rows if r.output == kind) for kind in ("session", "tumbling")})
        assert len([r for r in rows if r.output == "hopping"]) == len({r.window_start for r in rows if r.output == "hopping"})
    assert results == [{"session": [(0, 2), (100, 1)], "tumbling": [(0, 2), (60, 1)]},
                       {"session": [(0, 2), (100, 2)], "tumbling": [(0, 2), (60, 2)]}]
    assert [r.text for r in rows if r.output == "topn-list"] == ["[ShareVolume(symbol=S, industry=I, shares=4)]"]


def purchase_json(offset, customer, department, employee, minutes, price=6.0):
    # Made-up purchase with an invented card number.
    stamp = f"2024-01-01T12:{minutes:02d}:00.000Z"
    return (f'{{"customerId":"{customer}","firstName":"F","lastName":"L",'
            f'"creditCardNumber":"9000-1111-2222-{offset:04d}","department":"{department}",'
            f'"employeeId":"{employee}","itemPurchased":"item{offset}","quantity":1,'
            f'"price":{price},"purchaseTime":"{stamp}","zipCode":"00001"}}')


PURCHASES = [
    (0, purchase_json(0, "C1", "coffee", "123456", 0), "till", 0),
    (1, purchase_json(1, "C1", "Electronics", "1", 10), "till", 60),
    (2, purchase_json(2, "C2", "books", "123456", 11, price=2.5), None, 120),
    (3, "{bad", "till", 180),
]


def test_batch_retail_job_writes_every_output(spark, tmp_path):
    from keyflow.plans import retail
    tables = tmp_path / "tables"
    envelope(spark, PURCHASES).write.parquet(str(tables / "purchase_feed.parquet"))
    paths = retail.run_retail_job(spark, str(tables), str(tmp_path / "out"))
    retail.run_retail_job(spark, str(tables), str(tmp_path / "out"))
    topics = {r.topic for r in spark.read.parquet(paths["topics"]).collect()}
    assert topics == {"material-purchases", "patterns", "rewards", "coffee", "electronics",
                      "correlated-purchases"}
    assert sorted(r.offset for r in spark.read.parquet(paths["audit"]).collect()) == [0, 2]
    assert [r.offset for r in spark.read.parquet(paths["quarantine"]).collect()] == [3]
