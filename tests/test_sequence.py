"""Order-dependent operators against plain Python over the same rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tableprep.operators.sequence import number_and_next


def test_number_and_next_matches_sorting_per_key(spark):
    # Made-up change rows: one hot key over many days, ties on the timestamp, NULL timestamps.
    rnd = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 else rnd.randint(2, 40)
        when = None if rnd.random() < 0.03 else base + dt.timedelta(hours=rnd.randint(0, 24 * 30))
        rows.append((key, when, i))
    df = spark.createDataFrame(rows, "k long, ts timestamp, seq long")
    out = number_and_next(df, ["k"], F.to_date("ts"), ["ts", "seq"], "ts", "n", "nxt").collect()
    got = {r.seq: (r.n, r.nxt) for r in out}
    expected = {}
    by_key = {}
    for k, ts, seq in rows:
        by_key.setdefault(k, []).append((ts, seq))
    for k, items in by_key.items():
        items.sort(key=lambda x: (x[0] is not None, x[0] or base, x[1]))
        for pos, (ts, seq) in enumerate(items):
            nxt = items[pos + 1][0] if pos + 1 < len(items) else None
            expected[seq] = (pos + 1, nxt)
    assert got == expected
