"""Small input builders shared by the tests."""

import datetime as dt

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def envelope(spark, records, topic="transactions"):
    """A topic log from (offset, value, key, seconds after T0[, partition]) tuples.

    Values and keys are text (encoded as UTF-8) or None.
    """
    rows = []
    for rec in records:
        offset, value, key, seconds = rec[:4]
        partition = rec[4] if len(rec) > 4 else 0
        rows.append((None if key is None else key.encode(),
                     None if value is None else value.encode(), topic, partition, offset,
                     T0 + dt.timedelta(seconds=seconds), 1))
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")
