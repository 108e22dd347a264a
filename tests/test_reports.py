"""Sales reports, linked accounts and account statements, on rows made up for the tests."""

import datetime as dt
import json

from helpers import envelope
from keyflow.plans import sales, statements
from keyflow.sources import decode
from keyflow.streaming import trading as streams


def purchase(customer, item="mug", card="9000-1111-2222-0001", department="coffee", quantity=1, price=2.0, day=2, area="00001"):
    return json.dumps({"customerId": customer, "creditCardNumber": card, "department": department, "employeeId": "1", "itemPurchased": item,
                       "quantity": quantity, "price": price, "purchaseTime": f"2026-02-0{day}T14:30:35.000Z", "zipCode": area})


def feed(spark, values):
    return envelope(spark, [(i, value, None, i) for i, value in enumerate(values)])


def test_every_subtotal_is_reported_and_departments_ignore_case(spark):
    rows = [purchase("A", department="ELECTRONİCS", quantity=2), purchase("A", department="electronics"),
            purchase("B", department="Straße ", area=None), purchase("B", department="electronics", quantity=-1, day=3)]
    report = sales.retail_sales_report(decode.valid(decode.decode_purchases(feed(spark, rows)))).collect()
    found = {(r.grouped_by, r.day, r.department, r.zip_code): (r.purchases, r.units, r.revenue, r.customers) for r in report}
    assert len(found) == len(report) == 1 + 2 + 2 + 2 + 3 + 3 + 2 + 3
    assert found["", None, None, None] == (4, 3, 6.0, 2)
    assert found["department", None, "electronics", None] == (3, 2, 4.0, 2)
    assert found["department,zip_code", None, "straße ", None] == (1, 1, 2.0, 1)
    assert found["day", dt.date(2026, 2, 3), None, None] == (1, -1, -2.0, 1)


def test_items_bought_together(spark):
    baskets = {"A": ["latte", "cable"], "B": ["latte", "cable", "latte"], "C": ["latte"], "D": ["atlas"]}
    rows = [purchase(customer, item) for customer, items in baskets.items() for item in items]
    purchases = decode.valid(decode.decode_purchases(feed(spark, rows)))
    for block_items in (1, 1000):
        assert [tuple(r) for r in sales.item_affinities(purchases, block_items).collect()] == [("cable", "latte", 2, 2, 3, 2 * 4 / (2 * 3))]


def test_basket_items_are_found_once_and_unknown_customers_share_no_basket(spark):
    noon = dt.datetime(2026, 2, 2, 12)
    rows = [("A", noon, "a"), ("A", noon, "b"), ("A", noon, "b"), ("A", noon, None), ("B", noon, "c"), (None, noon, "a"), (None, noon, "b"), ("C", None, "a")]
    pairs = sales.item_affinities(spark.createDataFrame(rows, "customer_id string, purchase_time timestamp, item_purchased string"))
    assert [tuple(r) for r in pairs.collect()] == [("a", "b", 1, 3, 2, 1 * 4 / (3 * 2))]
    leaves = pairs._jdf.queryExecution().withCachedData().collectLeaves()
    assert {leaves.apply(i).nodeName() for i in range(leaves.size())} == {"InMemoryRelation"}


def test_accounts_are_linked_over_several_cards(spark):
    uses = [("D", "1-1-1-1"), ("B", "1-1-1-1-"), ("B", "2-2-2-2"), ("A", "2-2-2-2"), ("A", "2-2-2-2"), (" A", "3-3-3-3"), ("E", "3-3-3-3-3"), ("F", "4-4-4-4")]
    rows = [purchase(customer, card=card, price=10.0) for customer, card in uses]
    linked = sales.linked_reward_accounts(decode.valid(decode.decode_card_use(feed(spark, rows))))
    assert sorted(map(tuple, linked.collect())) == [("A", "A", 3, 20, 50), ("B", "A", 3, 20, 50), ("D", "A", 3, 10, 50)]


def test_statements_carry_holdings_and_prices_forward(spark):
    day = 86_400
    trade = '{"customerId":"%s","symbol":"%s","industry":"I","shares":%d,"price":1.0}'
    quote = '{"symbol":"S","timestamp":"2024-01-0%dT12:00:00.000Z","price":%s}'
    trades = envelope(spark, [(0, trade % ("C", "S", 10), None, 0), (1, trade % ("C", "T", 5), None, 1), (2, trade % ("D", "S", 1), None, 3 * day),
                              (3, trade % ("C", "S", -10), None, 4 * day)])
    quotes = feed(spark, [quote % (3, 4.0), quote % (1, 2.0), quote % (1, 3.0)])
    result = statements.daily_account_statements(decode.valid(decode.decode_trades(trades)), decode.valid(decode.decode_quotes(quotes)))
    date = lambda n: dt.date(2024, 1, n)
    assert sorted(map(tuple, result.collect())) == [
        ("C", date(1), 2, 1, 30.0), ("C", date(4), 2, 1, 40.0), ("C", date(5), 1, 1, 0.0), ("D", date(4), 1, 0, 4.0), ("D", date(5), 1, 0, 4.0)]


def test_trades_too_late_for_the_windows_are_counted_across_a_restart(spark, tmp_path):
    hours, trade = 3600, '{"customerId":"C","symbol":%s,"industry":"I","shares":1,"price":1.0}'
    folders = [str(tmp_path / name) for name in ("trades", "out", "checkpoint")]
    arriving = [[(0, trade % '"ZA"', None, 10 * hours)], [(1, trade % '"ZA"', None, 10 * hours + 1)],
                [(0, trade % '"ZB"', None, 0, 1), (1, trade % "null", None, 10 * hours, 1), (1, trade % "null", None, 10 * hours, 1)]]
    for records in arriving:
        envelope(spark, records).coalesce(1).write.mode("append").parquet(folders[0])
        for query in streams.start_windowed_counts(spark, *folders, max_files_per_trigger=1):
            query.awaitTermination()
    found = {(r.output, r.symbol): (r.expected, r.counted, r.dropped) for r in streams.dropped_trades(spark, *folders[1:]).collect()}
    assert found == {(output, symbol): (n * per_trade, counted * per_trade, (n - counted) * per_trade)
                     for output, per_trade in (("session", 1), ("tumbling", 1), ("hopping", 6))
                     for symbol, n, counted in (("ZA", 2, 2), ("ZB", 1, 0), (None, 1, 1))}
