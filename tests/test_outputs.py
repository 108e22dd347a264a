"""Published records, printed lines and text outputs checked against brute force."""

import json
import math

import pytest

from compare import data_dir
from keyflow.plans import retail, ticker, trading, uppercase


def java_double(x: float) -> str:
    """Java's Double.toString: plain between 1e-3 and 1e7, else d.dddE<n>."""
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        text = repr(x)
        return text if "." in text else text + ".0"
    mantissa, exponent = f"{x:e}".split("e")
    digits = repr(x).replace("-", "").replace(".", "").split("e")[0].lstrip("0").rstrip("0") or "0"
    lead = ("-" if x < 0 else "") + digits[0] + "." + (digits[1:] or "0")
    return f"{lead}E{int(math.floor(math.log10(abs(x))))}"


@pytest.fixture(scope="module")
def purchases(spark):
    return retail.valid_purchases(spark, data_dir("sf0.01"))


def test_purchase_records_parse_back(spark, purchases):
    records = {(r.topic, r.source_offset): r for r in retail.purchase_topic_records(purchases).collect()}
    material = retail.material_purchases(purchases).collect()
    branches = retail.department_branches(purchases).collect()
    assert len(records) == len(material) + len(branches)
    for m in material[:200]:
        rec = records[("material-purchases", m.offset)]
        assert rec.key == m.time_key.to_bytes(8, "big", signed=True)
        value = json.loads(rec.value)
        assert value["creditCardNumber"] == m.credit_card_number
        assert value["quantity"] == m.quantity and value["price"] == m.price
        assert value["purchaseTime"].endswith("+0000")
    for b in branches[:200]:
        rec = records[(b.branch, b.offset)]
        assert rec.key == b.customer_id.encode() and json.loads(rec.value)["customerId"] == b.customer_id


def test_reward_and_pair_records(spark, purchases):
    rewards = {r.offset: r for r in retail.running_rewards(purchases).collect()}
    for rec in retail.reward_records(retail.running_rewards(purchases)).collect():
        value, row = json.loads(rec.value), rewards[rec.source_offset]
        assert (value["totalPoints"], value["purchasePoints"]) == (row.total_points, row.purchase_points)
        assert isinstance(value["totalPoints"], int)
    pairs = retail.correlated_purchases(retail.department_branches(purchases))
    for rec in retail.correlated_purchase_records(pairs).limit(200).collect():
        value = json.loads(rec.value)
        assert len(value["itemsPurchased"]) == 2 and rec.key == value["customerId"].encode()


def test_pattern_records_keep_null_keys(spark, purchases):
    recs = retail.pattern_records(retail.purchase_patterns(purchases)).collect()
    keys = {r.source_key for r in purchases.select("source_key").collect()}
    assert None in keys and any(r.key is None for r in recs)
    assert all(set(json.loads(r.value)) <= {"zipCode", "item", "date", "amount"} for r in recs)


def test_quote_print_lines(spark):
    quotes = ticker.valid_quotes(spark, data_dir("sf0.01"))
    changelog = ticker.latest_quote_changelog(quotes)
    rows = {(r.offset): r for r in changelog.collect()}
    lines = ticker.quote_print_lines(changelog).collect()
    assert len(lines) == 2 * len(rows)
    for line in lines[:400]:
        q = rows[line.offset]
        stamp = "null" if q.quote_time is None else q.quote_time.strftime("%a %b %d %H:%M:%S UTC %Y")
        expected = (f"[{line.label}]: {q.symbol}, StockQuote(symbol={q.symbol}, "
                    f"timestamp={stamp}, price={java_double(q.price)})")
        assert line.line == expected


def test_uppercase_matches_full_unicode_mapping(spark):
    tables = data_dir("sf0.01")
    lines = uppercase.decoded_lines(spark, tables).where("reason is null").collect()
    upper = {r.offset: r for r in uppercase.uppercase_job(spark, tables).collect()}
    assert len(upper) == len(lines)
    for line in lines:
        assert upper[line.offset].value == line.value.upper()
        assert upper[line.offset].key == line.key
    docs = uppercase.uppercase_documents(spark, tables).collect()
    assert all(d.text_upper == d.text_upper.upper() for d in docs)
    assert "ß" not in "".join(d.text_upper for d in docs)


def replay_top_symbols(changes):
    """Straight replay of the change feed, one change at a time."""
    members, out = {}, []
    for r in sorted(changes, key=lambda r: (r.partition, r.offset, r.op)):
        group = members.setdefault(r.industry, {})
        group.pop(r.symbol, None)
        if r.op > 0:
            group[r.symbol] = (-r.shares, r.partition, r.offset)
        top = sorted(group.items(), key=lambda kv: kv[1])[:5]
        text = "[" + ", ".join(f"ShareVolume(symbol={s}, industry={r.industry}, shares={-v[0]})"
                               for s, v in top) + "]"
        out.append((r.partition, r.offset, r.op, r.industry, text))
    return out


@pytest.mark.parametrize("chunk_rows", [1_000_000, 500, 37])
def test_top_symbols_changelog_matches_replay(spark, chunk_rows):
    trades = trading.valid_trades(spark, data_dir("sf0.01"))
    changes = trading.industry_regroup_changes(trades, chunk_rows).collect()
    got = sorted(tuple(r) for r in trading.top_symbols_changelog(trades, chunk_rows=chunk_rows).collect())
    assert got == sorted(replay_top_symbols(changes))
    final = {}
    for row in sorted(got):
        final[row[3]] = row[4]
    assert final == {r.industry: r.text for r in trading.top_symbols_text(trades).collect()}


@pytest.mark.parametrize("chunk_rows", [250, 13])
def test_small_chunks_give_same_scans(spark, chunk_rows):
    trades = trading.valid_trades(spark, data_dir("odd"))
    for build in (trading.share_volume_changelog, trading.late_trades):
        big = sorted(map(tuple, build(trades).collect()))
        small = sorted(map(tuple, build(trades, chunk_rows=chunk_rows).collect()))
        assert big == small
    purchases = retail.valid_purchases(spark, data_dir("odd"))
    for build in (retail.running_rewards, retail.late_purchases):
        assert (sorted(map(tuple, build(purchases).collect()))
                == sorted(map(tuple, build(purchases, chunk_seconds=7).collect())))


def test_session_change_feed_folds_to_sessions(spark):
    trades = trading.valid_trades(spark, data_dir("odd"))
    live = {}
    feed = trading.session_count_updates(trades).collect()
    for r in sorted(feed, key=lambda r: (r.partition, r.offset, r.op)):
        key = (r.customer_id, r.symbol, r.session_start, r.session_end, r.trade_count)
        if r.op < 0:
            live[key] -= 1
        else:
            live[key] = live.get(key, 0) + 1
    final = {k for k, n in live.items() if n > 0}
    assert final == set(map(tuple, trading.session_counts(trades).collect()))
    assert sum(1 for r in feed if r.op > 0) == trades.count()
