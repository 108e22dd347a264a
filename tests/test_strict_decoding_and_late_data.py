"""Strict decoding, and streams that read one partition long after another."""

import datetime as dt

import pytest

from helpers import envelope
from keyflow.plans import retail, trading
from keyflow.sources import decode
from keyflow.streaming import trading as strading

HOURS = 3600


def purchase(customer, price="1", extra="", department="coffee"):
    # Made-up purchase with an invented card number.
    return (f'{{"customerId":"{customer}","creditCardNumber":"9000-1111-2222-3333","department":"{department}",'
            f'"employeeId":"1","itemPurchased":"latte","quantity":1,"price":{price},'
            f'"purchaseTime":"2024-01-01T12:00:00.000Z"{extra}}}')


@pytest.mark.parametrize("value, valid", [
    (purchase("C"), True), (purchase("C") + " ", True), (purchase("C", extra=',"notes":["a]","b"]'), True),
    (purchase("C") + " junk", False), (purchase("C") + "}", False), (purchase("C") * 2, False),
    (purchase("C") + "," + purchase("D"), False), (purchase("C") + "] junk", False), ("[" + purchase("C") + "]", False),
    (purchase("C", '"5.5"'), True), (purchase("C", '"5.5d"'), False), (purchase("C", '"NaN"'), False),
    (purchase("C", "2", ',"price":3'), True)])
def test_payload_is_one_json_object(spark, value, valid):
    decoded = decode.decode_purchases(envelope(spark, [(0, value, None, 0)]))
    rows = decode.valid(decoded).collect()
    assert len(rows) == valid and decode.quarantine(decoded).count() == 1 - valid
    if '"price":3' in value:
        assert rows[0].price == 3.0


def test_huge_price_keeps_points_at_the_integer_bound(spark):
    values = [purchase("C", "1e30"), purchase("C", "7"), purchase("D", "-2.9")]
    purchases = decode.valid(decode.decode_purchases(envelope(spark, [(k, v, None, k) for k, v in enumerate(values)])))
    rows = retail.running_rewards(purchases).orderBy("offset").collect()
    assert [(r.purchase_points, r.total_points) for r in rows] == [(2**63 - 1, 2**63 - 1), (7, 2**63 - 1), (-2, -2)]


def test_filters_run_before_copies_are_removed(spark):
    purchases = decode.valid(decode.decode_purchases(envelope(spark, [(0, purchase("C"), None, 0)])))
    plan = retail.flagged_employee_audit(purchases)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("123456")


def test_points_for_records_sent_again(spark):
    # Ten points sent three times, once as a copy of the same position, beside five points.
    values = [(0, purchase("C", "10"), "a", 0), (1, purchase("C", "5"), "a", 1), (2, purchase("C", "10"), None, 9),
              (3, purchase("C", "10"), None, 9), (3, purchase("C", "10"), None, 9), (4, purchase("D", "10"), None, 9)]
    feed = envelope(spark, values)
    rows = retail.reward_corrections(decode.valid(decode.decode_purchases(feed)), feed).collect()
    assert [tuple(r) for r in rows] == [("C", 2, 20, 15)]


def written(spark, folder, batches):
    for records in batches:
        envelope(spark, records).coalesce(1).write.mode("append").parquet(folder)


def trade(symbol, industry="energy"):
    return f'{{"customerId":"C","symbol":"{symbol}","industry":"{industry}","shares":1,"price":1.0}}'


def test_late_symbols_and_trades_late_by_exactly_the_limit_count(spark, tmp_path):
    source = str(tmp_path / "trades")
    written(spark, source, [[(0, trade("ZA"), None, 10 * HOURS)], [(1, trade("ZA"), None, 10 * HOURS + 1)],
                            [(2, trade("ZA"), None, 10 * HOURS - 59)], [(0, trade("ZB"), None, 0, 1)],
                            [(3, trade("END"), None, 90 * HOURS)]])
    for query in strading.start_trading_job(spark, source, str(tmp_path / "out"), str(tmp_path / "chk"), max_files_per_trigger=1):
        query.awaitTermination()
    texts = {r.industry: r.text for r in strading.latest_top_symbols(spark, str(tmp_path / "out" / "top-symbols")).collect()}
    assert "symbol=ZA, industry=energy, shares=3" in texts["energy"] and "symbol=ZB" in texts["energy"]
    start = dt.datetime(2024, 1, 1, 22, 0)
    tumbling = {r.window_start: r.trade_count for r in spark.read.parquet(str(tmp_path / "out" / "tumbling")).collect()}
    assert tumbling == {start: 2, start - dt.timedelta(minutes=1): 1}
    assert spark.read.parquet(str(tmp_path / "out" / "hopping")).count() > 0
    assert spark.read.parquet(str(tmp_path / "out" / "session")).count() == 2


def test_trading_job_lists_every_output(spark):
    feed = envelope(spark, [(0, trade("ZA"), None, 0), (1, trade("ZA"), None, 20), (2, trade("ZB"), None, 61)])
    rows = trading.trading_records(decode.valid(decode.decode_trades(feed))).collect()
    counts = {}
    for r in rows:
        counts.setdefault(r.output, []).append(r.value)
    assert {k: len(v) for k, v in counts.items()} == {
        "topn-list": 4, "transaction-counts (session window)": 3, "transaction-counts (tumbling window)": 3,
        "transaction-counts (hopping window)": 18}
    assert sorted(counts["transaction-counts (session window)"]) == ["1", "1", "2"]
