"""Property tests: random small inputs against brute-force Python results."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import T0
from keyflow.operators.sessions import sessions

keys = st.sampled_from(["a", "b", None])
times = st.integers(min_value=0, max_value=400)
events = st.lists(st.tuples(keys, times), min_size=1, max_size=40)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@settings(max_examples=8, deadline=None)
@given(rows=events, gap=st.integers(min_value=1, max_value=30),
       chunk=st.integers(min_value=1, max_value=120))
def test_sessions_equal_sorted_scan(spark, rows, gap, chunk):
    df = spark.createDataFrame([(k, i, at(t)) for i, (k, t) in enumerate(rows)],
                               "k string, o long, t timestamp")
    got = sorted(((r.k or ""), r.session_start, r.session_end, r.event_count)
                 for r in sessions(df, ["k"], "t", gap, ["o"], chunk_seconds=chunk).collect())
    want = []
    for key in {k for k, _ in rows}:
        ts = sorted(t for k, t in rows if k == key)
        start = prev = ts[0]
        count = 0
        for t in ts:
            if t - prev > gap:
                want.append((key or "", at(start), at(prev), count))
                start, count = t, 0
            prev, count = t, count + 1
        want.append((key or "", at(start), at(prev), count))
    assert got == sorted(want)
