"""Approximate answers checked against exact ones within their stated error."""

import math
from collections import Counter, defaultdict

import pytest

from marketstats.plans import analytics, tape
from marketstats.plans.inputs import returns_sql
from tests.compare import duck

RETURNS_SQL = returns_sql()


def within_rank(values, q, v):
    """v is a value of the group whose rank is within 1% of n from the q-quantile rank."""
    s = sorted(values)
    n = len(s)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return any(x == v for x in s[lo - 1:hi])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_return_quantiles(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    _, rows = duck(d, f"WITH {RETURNS_SQL} SELECT ticker, return FROM returns WHERE return IS NOT NULL")
    groups = defaultdict(list)
    for t, r in rows:
        groups[t].append(r)
    got = analytics.approx_return_quantiles(spark, d).collect()
    assert {r.ticker for r in got} == set(groups)
    for r in got:
        vals = groups[r.ticker]
        assert r.n == len(vals)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert within_rank(vals, q, v)


def test_daily_median(spark, data_root):
    d = f"{data_root}/sf0.01"
    _, rows = duck(d, f"WITH {RETURNS_SQL} SELECT date, return FROM returns WHERE return IS NOT NULL")
    groups = defaultdict(list)
    for t, r in rows:
        groups[t].append(r)
    got = analytics.approx_daily_median_return(spark, d).collect()
    assert len(got) == len(groups)
    for r in got:
        assert r.n == len(groups[r.date]) and within_rank(groups[r.date], 0.5, r.median)


def test_trade_size_quantiles(spark, data_root):
    d = f"{data_root}/sf0.01"
    _, rows = duck(d, f"WITH {tape.CLEAN_TRADES_SQL} SELECT ticker, size FROM clean")
    groups = defaultdict(list)
    for t, s in rows:
        groups[t].append(s)
    got = tape.approx_trade_size_quantiles(spark, d).collect()
    assert len(got) == len(groups)
    for r in got:
        assert r.n == len(groups[r.ticker])
        assert within_rank(groups[r.ticker], 0.5, r.p50) and within_rank(groups[r.ticker], 0.99, r.p99)


def test_distinct_tickers_per_day(spark, data_root):
    d = f"{data_root}/sf0.01"
    _, rows = duck(d, "SELECT CAST(timezone('UTC', ts) AS DATE), COUNT(*), COUNT(DISTINCT ticker) "
                      "FROM trades GROUP BY 1")
    want = {r[0]: (r[1], r[2]) for r in rows}
    got = tape.approx_distinct_tickers_per_day(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        messages, tickers = want[r.date]
        assert r.messages == messages and abs(r.tickers - tickers) <= 0.05 * tickers


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    _, rows = duck(d, "SELECT ticker FROM trades")
    counts = Counter(r[0] for r in rows)
    n = len(rows)
    got = {r.ticker: r["count"] for r in tape.approx_heavy_hitters(spark, d).collect()}
    for t, c in counts.items():
        if c >= 0.01 * n:
            assert t in got
        if c < 0.005 * n:
            assert t not in got
    for t, c in got.items():
        assert abs(c - counts[t]) <= 0.005 * n
