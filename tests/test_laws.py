"""Laws that hold whatever the data: sums, disjointness, masking, partitioning."""

import re

import pytest

from compare import data_dir
from keyflow.plans import retail, trading

CARD = re.compile(r"\d{4}-\d{4}-\d{4}-\d{4}")


@pytest.fixture(scope="module")
def trades(spark):
    return trading.valid_trades(spark, data_dir("odd"))


def test_window_counts_sum_to_trades(spark, trades):
    n = trades.count()
    assert trading.tumbling_counts(trades).agg({"trade_count": "sum"}).first()[0] == n
    assert trading.hopping_counts(trades).agg({"trade_count": "sum"}).first()[0] == 6 * n
    assert trading.session_counts(trades).agg({"trade_count": "sum"}).first()[0] == n


def test_minute_volume_sums_to_share_volume(spark, trades):
    bars = {r[0]: r[1] for r in trading.symbol_minute_volume(trades)
            .groupBy("symbol").agg({"shares": "sum"}).collect()}
    assert bars == {r.symbol: r.shares for r in trading.share_volume(trades).collect()}


def test_regroup_law(spark, trades):
    """Per (industry, symbol) the signed sum is the symbol's total in its current industry."""
    changes = trading.industry_regroup_changes(trades).collect()
    net = {}
    for c in changes:
        net[(c.industry, c.symbol)] = net.get((c.industry, c.symbol), 0) + c.op * c.shares
    volume = {r.symbol: r for r in trading.share_volume(trades).collect()}
    for (industry, symbol), value in net.items():
        current = volume[symbol]
        assert value == (current.shares if current.industry == industry else 0)


def test_branches_disjoint_and_cards_masked(spark):
    purchases = retail.valid_purchases(spark, data_dir("odd"))
    branches = retail.department_branches(purchases)
    assert branches.count() == branches.select("partition", "offset").distinct().count()
    for out in (retail.retail_records(purchases), retail.flagged_employee_audit(purchases)):
        for row in out.collect():
            assert not any(isinstance(v, str) and CARD.search(v) for v in row)


def test_results_do_not_depend_on_partitioning(spark):
    tables = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.catalog.clearCache()
        purchases = retail.valid_purchases(spark, tables)
        results.append((sorted(map(tuple, retail.running_rewards(purchases).collect())),
                        sorted(map(tuple, retail.late_purchases(purchases).collect()))))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.catalog.clearCache()
    assert results[0] == results[1]
