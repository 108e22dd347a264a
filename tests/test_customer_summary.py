"""The pairs of a customer, summed up without building them."""

import datetime as dt

from keyflow.plans import retail

NOON = dt.datetime(2026, 2, 2, 12)
COLUMNS = "customer_id string, branch string, price double, quantity int, purchase_time timestamp"


def after(minutes, **more):
    return NOON + dt.timedelta(minutes=minutes, **more)


def test_pairs_at_the_limit_count_and_beyond_it_do_not(spark):
    rows = [("A", "coffee", 2.0, 1, NOON), ("A", "coffee", 3.0, 2, NOON), ("A", "coffee", 1.0, 1, after(40)),
            ("A", "electronics", 100.0, 1, after(20)), ("A", "electronics", 50.0, 1, after(-20)),
            ("A", "electronics", 7.0, 1, after(-20, milliseconds=-1)),
            ("B", "coffee", 2.0, 1, NOON), ("B", "electronics", 9.0, 1, after(20, milliseconds=1)),
            ("C", "coffee", 2.0, 1, NOON), ("C", "coffee", 2.0, 1, NOON),
            (None, "coffee", 2.0, 1, NOON), (None, "electronics", 2.0, 1, NOON)]
    found = retail.correlated_customer_summary(spark.createDataFrame(rows, COLUMNS)).collect()
    # A: both coffees at noon pair with 100 and 50, the one at 12:40 with 100.
    assert [tuple(r) for r in found] == [("A", 5, 2 * (2 + 6) + 1 + 3 * 100 + 2 * 50, NOON, after(40))]


def test_no_purchases(spark):
    assert retail.correlated_customer_summary(spark.createDataFrame([], COLUMNS)).collect() == []
