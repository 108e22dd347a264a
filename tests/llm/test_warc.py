"""Archives written and read back, and the merge of sorted runs."""

import gzip
import hashlib
import random

from pyspark.sql import functions as F

from keyflow.llm import warc

PAGE = "page_id long, url string, html string, original string, digest long, seen timestamp"


def pages(spark):
    """Invented pages: equal long and short payloads, odd URLs, nulls and clashing columns."""
    long = "é" * 600
    rows = [(1, "http://a.example.org/x", long), (2, "http://b.example.org/", long), (9, "http://a.example.org/x", long),
            (3, "http://a.example.org/x y\r\nWARC-Type: z", "short"), (4, None, "short"), (5, "", None), (6, "http://[bad", ""),
            (None, "http://c.example.org/", long), (7, "https://u@A.example.org:80/p?q=1#top", "x" * 999), (8, "z", "x" * 999),
            (10, "z", "\r\n\r\nHTTP/1.1\r\n\r\n" * 200)]
    return spark.createDataFrame([(*r, "clash", 0, None) for r in rows], PAGE)


def test_index_equals_the_pages(spark):
    rows = pages(spark).collect()
    found = warc.capture_index(pages(spark), F.col("seen"), archive_bytes=500).collect()
    assert len(found) == len(rows)
    by_id = {r.page_id: r for r in found}
    for row in rows:
        payload = (row.html or "").encode()
        same = [x.page_id for x in rows if x.html == row.html and x.page_id is not None] if len(payload) >= 1000 else [row.page_id]
        got = by_id[row.page_id]
        assert (got.payload_bytes, got.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got.record_type, got.refers_to) == (("response", None) if max(same) == row.page_id else ("revisit", max(same)))
    keys = [warc.place(tuple(r)) for r in found]
    assert keys == sorted(keys)
    with gzip.open(found[0].archive.removeprefix("file:")) as archive:
        assert archive.readline() == b"WARC/1.1\r\n"


def test_no_pages(spark):
    assert warc.capture_index(pages(spark).where("false")).count() == 0


def test_url_keys():
    assert warc.url_key("https://u@A.example.org:80/p?q=1#top") == "org,example,a:80)/p?q=1"
    assert warc.url_key("http://example.org") == "org,example)/"


def test_merge_equals_a_sort():
    draw = random.Random(3)
    for runs in (1, 2, 3, 7, 16):
        parts = [sorted((draw.randrange(9), draw.randrange(3)) for _ in range(draw.randrange(1, 20))) for _ in range(runs)]
        keys, starts = sum(parts, []), [sum(map(len, parts[:k])) for k in range(runs)]
        order = warc.merge_order(keys, starts)
        assert order == sorted(range(len(keys)), key=keys.__getitem__)
