"""Decoding and validation rules on hand-built records (all values made up)."""

import json

from helpers import envelope
from keyflow.sources import decode


def purchase(**overrides):
    base = {"customerId": "C1", "firstName": "Ann", "lastName": "Straße",
            "creditCardNumber": "9000-1111-2222-0001", "department": "coffee",
            "employeeId": "123456", "itemPurchased": "latte", "quantity": 2, "price": 5.25,
            "purchaseTime": "2024-01-01T12:00:00.000+0000", "zipCode": "00001"}
    base.update(overrides)
    return json.dumps({k: v for k, v in base.items() if v is not Ellipsis}, ensure_ascii=False)


def decoded(spark, values):
    feed = envelope(spark, [(i, v, f"k{i}", i) for i, v in enumerate(values)])
    rows = decode.decode_purchases(feed).orderBy("offset").collect()
    return rows


def test_valid_purchase_is_typed_and_masked(spark):
    [row] = decoded(spark, [purchase()])
    assert row.reason is None
    assert row.credit_card_number == "xxxx-xxxx-xxxx-0001"
    assert (row.quantity, row.price, row.customer_id, row.last_name) == (2, 5.25, "C1", "Straße")
    assert row.source_key == "k0"


def test_numbers_quoted_missing_and_unknown_fields(spark):
    rows = decoded(spark, [
        purchase(quantity="2", price="5.5"),
        purchase(quantity=..., price=None, loyaltyTier="gold"),
        purchase(quantity=2.0),
    ])
    assert [(r.reason, r.quantity, r.price) for r in rows] == [
        (None, 2, 5.5), (None, 0, 0.0), (None, 2, 5.25)]


def test_date_zones(spark):
    rows = decoded(spark, [
        purchase(purchaseTime="2024-01-01T12:00:00.000Z"),
        purchase(purchaseTime="2024-01-01T08:00:00.000-0400"),
        purchase(purchaseTime="2024-01-01T14:00:00.000+02:00"),
    ])
    assert all(r.reason is None for r in rows)
    assert len({r.purchase_time for r in rows}) == 1


def test_rejections(spark):
    values = [
        None, "{bad", "null", "[1, 2]", '{"customerId": "C1"',
        purchase(purchaseTime="01/01/2024 12:00"), purchase(purchaseTime=...),
        purchase(customerId=None), purchase(department=None), purchase(employeeId=...),
        purchase(creditCardNumber=None), purchase(creditCardNumber="9123"),
        purchase(creditCardNumber=""), purchase(creditCardNumber="1-2-3-"),
        purchase(creditCardNumber="9000 1111 2222 0001"),
        purchase(quantity=2.5), purchase(quantity="two"), purchase(price="NaN"),
        '{"customerId":"C1","price":NaN}',
    ]
    rows = decoded(spark, values)
    assert [r.offset for r in rows if r.reason is None] == []
    assert all(r.credit_card_number is None or r.credit_card_number.startswith("xxxx")
               for r in rows)


def test_card_groups(spark):
    rows = decoded(spark, [purchase(creditCardNumber="1-2-3-4-5"),
                           purchase(creditCardNumber="1-2-3-4--")])
    assert [r.credit_card_number for r in rows] == ["xxxx-xxxx-xxxx-4", "xxxx-xxxx-xxxx-4"]


def test_replays_collapse_and_retries_stay(spark):
    feed = envelope(spark, [(0, purchase(), "k", 0), (0, purchase(), "k", 0),
                            (1, purchase(), "k", 5)])
    rows = decode.valid(decode.decode_purchases(feed)).collect()
    assert sorted(r.offset for r in rows) == [0, 1]


def test_quarantine_and_valid_cover_each_position_once(spark):
    feed = envelope(spark, [(0, purchase(), None, 0), (1, None, None, 1), (1, None, None, 1),
                            (2, "{bad", None, 2)])
    d = decode.decode_purchases(feed)
    valid = {r.offset for r in decode.valid(d).collect()}
    bad = [r.offset for r in decode.quarantine(d).collect()]
    assert valid == {0} and sorted(bad) == [1, 2]
    assert set(decode.quarantine(d).columns) == {"partition", "offset", "record_time", "reason"}


def test_fail_mode_stops_on_bad_record(spark):
    feed = envelope(spark, [(0, purchase(), None, 0), (1, "{bad", None, 1)])
    try:
        decode.valid(decode.decode_purchases(feed), on_error="fail").collect()
    except Exception as err:
        assert "offset 1" in str(err)
    else:
        raise AssertionError("a bad record must stop the job in fail mode")


def test_trades_and_quotes(spark):
    trades = envelope(spark, [
        (0, '{"customerId":null,"symbol":"ZAB","shares":"10","price":1.5}', None, 0),
        (1, '{"symbol":"ZAB","shares":1.5}', None, 1),
        (2, '{"symbol":"ZAB","timestamp":"2024-01-01"}', None, 2),
        (3, '{"symbol":"ZAB","shares":2000000000}', None, 3),
    ])
    rows = decode.decode_trades(trades).orderBy("offset").collect()
    assert [r.reason is None for r in rows] == [True, False, False, True]
    assert (rows[0].shares, rows[0].customer_id, rows[0].trade_time) == (10, None, None)
    quotes = envelope(spark, [(0, '{"symbol":"ZAB","bid":1.0}', None, 0),
                              (1, '{"symbol":null,"price":"2.5"}', None, 1),
                              (2, '{"symbol":"ZAB","price":"abc"}', None, 2)], "quotes")
    q = decode.decode_quotes(quotes).orderBy("offset").collect()
    assert [(r.reason is None, r.price) for r in q][:2] == [(True, 0.0), (True, 2.5)]
    assert q[2].reason is not None
