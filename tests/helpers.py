"""Small price tables built in the tests."""

from __future__ import annotations

import datetime as dt

from marketstats.sources.schemas import PRICE_SCHEMA

LOADED = dt.datetime(2020, 1, 1, 0, 0, 0)


def prices(spark, rows):
    """rows of (date 'yyyy-mm-dd', open, close, volume, ticker), optionally loaded_at and high/low."""
    out = []
    for r in rows:
        date, o, c, v, t = r[:5]
        loaded = r[5] if len(r) > 5 else LOADED
        hi = r[6] if len(r) > 6 else None
        lo = r[7] if len(r) > 7 else None
        out.append((dt.date.fromisoformat(date), o, hi, lo, c, v, t, loaded))
    return spark.createDataFrame(out, PRICE_SCHEMA)


# Two made-up tickers across a year boundary, with hand-computed answers in the tests.
TWO_TICKERS = [
    ("2015-12-30", 10.00, 11.00, 100, "AAA"),
    ("2015-12-31", 11.00, 10.45, 200, "AAA"),
    ("2016-01-04", 10.00, 10.25, 301, "AAA"),
    ("2016-01-05", 12.00, 12.00, 400, "AAA"),
    ("2015-12-31", 50.00, 49.00, 1000, "BBB"),
    ("2016-01-04", 40.00, 40.50, 2001, "BBB"),
    ("2016-01-05", 30.00, 29.00, 3000, "BBB"),
]


def ramp(n: int = 40):
    """One ticker, n bars on increasing dates with gaps; bar i has open = close = i, volume 100 i."""
    start = dt.date(2015, 1, 1)
    return [
        ((start + dt.timedelta(days=2 * i + i % 2)).isoformat(), float(i), float(i), 100 * i, "RMP")
        for i in range(1, n + 1)
    ]
