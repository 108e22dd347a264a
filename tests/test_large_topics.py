"""What keeps jobs in proportion to their topic: records decoded once, work spread, memory bounded."""

from helpers import envelope
from keyflow.plans import retail, sales, trading
from keyflow.sources import decode


def optimized(rows):
    return rows._jdf.queryExecution().optimizedPlan().toString()


def test_a_price_filter_parses_no_record_again(spark):
    purchases = decode.valid(decode.decode_purchases(envelope(spark, [(0, "{}", None, 0)])))
    assert optimized(retail.material_purchases(purchases)).count("parse") == optimized(purchases).count("parse")


def test_decoding_stays_within_methods_that_the_jvm_compiles(spark):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    decode.decode_trades(envelope(spark, [(0, "{}", None, 0)]))
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_top_lists_are_replayed_batch_by_batch(spark):
    trade = '{"customerId":"C","symbol":"ZA","industry":"energy","shares":1,"price":1.0}'
    trades = decode.valid(decode.decode_trades(envelope(spark, [(0, trade, None, 0)])))
    plan = optimized(trading.top_symbols_changelog(trades))
    assert "MapInPandas" in plan and "FlatMapGroupsInPandas" not in plan


def test_plain_departments_are_folded_as_a_whole(spark):
    rows = spark.createDataFrame([("CoFFee",), ("ELECTRONİCS",), ("",), (None,)], "d string")
    folded = rows.select(sales.ignoring_case(rows.d).alias("d"))
    assert [r.d for r in folded.collect()] == ["coffee", "electronics", "", None]
    assert "octet_length" in optimized(folded)
