"""Printed lines and the price comparison, on rows made up for the tests."""

from helpers import envelope
from keyflow.plans import retail, slippage, trading
from keyflow.sources import decode


def test_session_lines_remove_merged_sessions(spark):
    trade = '{"customerId":"C","symbol":null,"industry":"I","shares":1,"price":1.0}'
    trades = decode.valid(decode.decode_trades(envelope(spark, [(0, trade, None, 0), (1, trade, None, 0), (2, trade, None, 40), (3, trade, None, 20)])))
    rows = trading.session_count_lines(trades).orderBy("offset", "removed", "session_start").collect()
    start = 1704110400000
    line = lambda a, b, n: (f"[transaction-counts (session window)]: [StockTransactionKey(customerId=C, symbol=null)"
                            f"@{start + a * 1000}/{start + b * 1000}], {n}")
    assert [(r.offset, r.removed, r.line) for r in rows] == [
        (0, False, line(0, 0, 1)), (1, False, line(0, 0, 2)), (2, False, line(40, 40, 1)),
        (3, False, line(0, 40, 4)), (3, True, line(0, 0, "null")), (3, True, line(40, 40, "null"))]


def test_slippage_uses_the_quote_in_force(spark):
    quote = '{"symbol":"S","timestamp":"2024-01-01T12:0%d:00.000Z","price":%s}'
    trade = '{"customerId":"C","symbol":"%s","industry":"I","shares":100,"price":10.5}'
    quotes = decode.valid(decode.decode_quotes(envelope(spark, [(0, quote % (5, 9), None, 1), (1, quote % (5, 11), None, 2), (2, quote % (0, 10), None, 900)])))
    trades = decode.valid(decode.decode_trades(envelope(spark, [(0, trade % "S", None, 240), (1, trade % "S", None, 300), (2, trade % "S", None, -1), (3, trade % "T", None, 9)])))
    rows = slippage.trade_slippage(trades, quotes).orderBy("offset").collect()
    assert [(r.quote_offset, r.slippage) for r in rows] == [(2, 50.0), (1, -50.0), (None, None), (None, None)]


def test_retail_lines(spark):
    purchase = ('{"customerId":"L7","firstName":"Zoë","creditCardNumber":"9000-1111-2222-%s","department":"%s","employeeId":"1",'
                '"itemPurchased":"%s","quantity":2,"price":5.25,"purchaseTime":"2026-02-02T14:30:35.000Z","zipCode":"00001"}')
    feed = envelope(spark, [(0, purchase % ("0001", "coffee", "mug"), "till", 0), (1, purchase % ("0002", "Electronics", "tv"), None, 1)])
    rows = retail.retail_print_lines(decode.valid(decode.decode_purchases(feed))).collect()
    lines = {(r.topic, r.source_offset): r.line for r in rows}
    assert len(rows) == len(lines) == 9
    assert lines["rewards", 1] == "[rewards]: L7, Rewards(customerId=L7, purchaseTotal=10.5, purchasePoints=10, totalPoints=20)"
    assert lines["patterns", 1] == ("[patterns]: null, PurchasePattern(zipCode=00001, item=tv, date=Mon Feb 02 14:30:35 UTC 2026, amount=5.25)")
    assert lines["coffee", 0] == (
        "[coffee]: L7, Purchase(customerId=L7, firstName=Zoë, lastName=null, creditCardNumber=xxxx-xxxx-xxxx-0001, department=coffee, "
        "employeeId=1, itemPurchased=mug, quantity=2, price=5.25, purchaseTime=Mon Feb 02 14:30:35 UTC 2026, zipCode=00001)")
    assert lines["correlated-purchases", 0].startswith(
        "[correlated-purchases]: L7, CorrelatedPurchase(customerId=L7, itemsPurchased=[mug, tv], totalAmount=21.0, firstPurchaseTime=Mon")


def test_retail_lines_keep_their_purchases_once(spark):
    purchase = ('{"customerId":"","creditCardNumber":"9000-1111-2222-0001","department":"%s","employeeId":"1",'
                '"price":%s,"quantity":1,"purchaseTime":"2026-02-02T14:30:35.000Z"}')
    coffee, tv = (0, purchase % ("COFFEE", 6), None, 0), (1, purchase % ("electronics", 5), None, 1)
    kept = lambda: set(spark.sparkContext._jsc.getPersistentRDDs().keySet())
    before = kept()
    rows = retail.retail_print_lines(decode.valid(decode.decode_purchases(envelope(spark, [coffee, tv, coffee])))).collect()
    assert len(kept() - before) == 1
    assert sorted((r.topic, r.source_offset, r.paired_offset) for r in rows if r.topic != "patterns") == [
        ("coffee", 0, None), ("correlated-purchases", 0, 1), ("electronics", 1, None), ("material-purchases", 0, None),
        ("rewards", 0, None), ("rewards", 1, None)]
    assert {r.line.partition("totalPoints=")[2] for r in rows if r.topic == "rewards"} == {"6)", "11)"}


def test_card_groups_end_at_the_end_of_the_text(spark):
    from pyspark.sql import functions as F

    from keyflow.operators.masking import mask_card
    rows = spark.createDataFrame([("1-2-3-4-\n",), ("1-2-3-4--",)], "card string")
    assert [r[0] for r in rows.select(mask_card(F.col("card"))).collect()] == ["xxxx-xxxx-xxxx-4"] * 2
