"""Adjusted history against a plain per-ticker loop, and small cases worked out by hand."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from marketstats.operators import adjusted
from marketstats.plans import adjusted as jobs, ingest, open_price_model
from marketstats.plans.market_report import RETURNS_TABLE_SQL
from tests.compare import duck
from tests.helpers import prices

ACTIONS = "ticker string, ex_date date, split_ratio double, dividend double"


def day(text):
    return dt.date.fromisoformat(text)


def by_hand(data_dir):
    """{(ticker, date): (close, volume, previous close, base, splits)} by one loop per ticker."""
    bars, actions = defaultdict(list), defaultdict(list)
    names, rows = duck(data_dir, ingest.CURATED_BARS_SQL)
    for r in rows:
        r = dict(zip(names, r))
        bars[r["ticker"]].append((r["date"], r["close"], r["volume"]))
    for ticker, ex_date, ratio, dividend in duck(
        data_dir, "SELECT ticker, ex_date, split_ratio, dividend FROM corporate_actions"
    )[1]:
        actions[ticker].append((ex_date, 1 if ratio is None else ratio, dividend or 0))
    out = {}
    for ticker, history in bars.items():
        before = None
        for date, close, volume in sorted(history):
            base, splits = None, 1.0
            if before:
                base = before[1]
                for ex_date, ratio, dividend in sorted(actions[ticker]):
                    if before[0] < ex_date <= date and ratio > 0 and (base - dividend) / ratio > 0:
                        base, splits = (base - dividend) / ratio, splits * ratio
            out[ticker, date] = (close, volume, before and before[1], base, splits)
            before = (date, close)
    return out


def adjusted_by_hand(based):
    """{(ticker, date): (adjusted close, adjusted volume)}, latest bar first."""
    out, factor, splits = {}, defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)
    for (ticker, date), (close, volume, previous, base, ratio) in sorted(based.items(), reverse=True):
        out[ticker, date] = (close * factor[ticker], volume * splits[ticker])
        if base is not None:
            factor[ticker] *= base / previous
            splits[ticker] *= ratio
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_adjusted_history_index_and_backtest(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    based = by_hand(data_dir)
    history = adjusted_by_hand(based)
    got = {(r.ticker, r.date): r for r in jobs.split_adjusted_returns(spark, data_dir).collect()}
    assert got.keys() == based.keys()
    for key, (close, _, _, base, _) in based.items():
        row = got[key]
        assert math.isclose(row.adj_close, history[key][0], rel_tol=1e-9)
        assert math.isclose(row.adj_volume, history[key][1], rel_tol=1e-9)
        if base is None:
            assert row.adj_return is None
        else:
            assert abs(row.adj_return - (close - base) / base * 100) <= 0.005 + 1e-9

    listed = {
        t: (e, s) for t, e, s in duck(data_dir, "SELECT ticker, exchange, shares_outstanding FROM securities")[1] if s and s > 0
    }
    days = defaultdict(list)
    for (ticker, date), (close, _, previous, base, _) in based.items():
        if ticker in listed:
            exchange, shares = listed[ticker]
            days[exchange, date].append((shares, close, previous, base))
    index = {(r.exchange, r.date): r for r in jobs.market_index(spark, data_dir).collect()}
    assert index.keys() == days.keys()
    level = defaultdict(lambda: 100.0)
    for (exchange, date), rows in sorted(days.items()):
        members = [r for r in rows if r[2] is not None]
        if members:
            level[exchange] *= sum(s * p * c / b for s, c, p, b in members) / sum(s * p for s, _, p, _ in members)
        assert index[exchange, date].members == len(members)
        assert math.isclose(index[exchange, date].level, level[exchange], rel_tol=1e-9)

    month_price = {}
    for (ticker, date), (price, _) in sorted(history.items()):
        month_price[ticker, date.year * 12 + date.month - 1] = price
    value = 100.0
    backtest = iter(jobs.momentum_backtest(spark, data_dir).orderBy("month").collect())
    for month in sorted({m for _, m in month_price}):
        choice = sorted(
            (-month_price[t, month - 1] / month_price[t, month - 13], t)
            for t in {t for t, _ in month_price}
            if (t, month - 1) in month_price and (t, month - 13) in month_price
        )
        if not choice:
            continue
        gains = [
            (month_price[t, month] / month_price[t, month - 1] - 1) * 100 if (t, month) in month_price else 0.0
            for _, t in choice
        ]
        held = gains[: -(-len(gains) // 10)]
        value *= 1 + sum(held) / len(held) / 100
        row = next(backtest)
        assert (row.month, row.eligible, row.held) == (dt.date(month // 12, month % 12 + 1, 1), len(gains), len(held))
        assert math.isclose(row.portfolio_return, sum(held) / len(held), rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(row.market_return, sum(gains) / len(gains), rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(row.portfolio_value, value, rel_tol=1e-9)
    assert next(backtest, None) is None


def test_actions_between_two_bars(spark):
    bars = prices(spark, [("2020-01-06", 10.0, 10.0, 100, "A"), ("2020-01-09", 4.0, 4.5, 300, "A")])
    actions = spark.createDataFrame(
        [
            ("A", day("2020-01-06"), 3.0, None),  # before there is a previous bar
            ("A", day("2020-01-07"), None, 1.0),
            ("A", day("2020-01-08"), 2.0, None),  # no bar on this date
            ("A", day("2020-01-09"), 0.0, None),  # no valid ratio
            ("A", day("2020-01-10"), 10.0, None),  # after the last bar
            ("B", day("2020-01-07"), 2.0, None),  # no bars at all
        ],
        ACTIONS,
    )
    first, last = adjusted.adjusted_bars(adjusted.with_base(bars, actions)).orderBy("date").collect()
    assert tuple(first) == ("A", day("2020-01-06"), 10.0, 4.5, 200.0, None)
    assert tuple(last) == ("A", day("2020-01-09"), 4.5, 4.5, 300.0, 0.0)


def test_no_bars(spark):
    based = adjusted.with_base(prices(spark, []), spark.createDataFrame([], ACTIONS))
    assert adjusted.adjusted_bars(based).count() == 0
    assert adjusted.momentum_backtest(adjusted.adjusted_bars(based)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sector_terms_of_the_formula(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    names, rows = duck(data_dir, open_price_model.MODEL_INPUT_ROWS_SQL)
    sector = {t: s or "none" for t, s in duck(data_dir, "SELECT ticker, sector FROM securities")[1]}
    counts = defaultdict(int)
    for r in rows:
        counts[sector.get(r[0], "none")] += 1
    order = sorted(counts, key=lambda s: (-counts[s], s))[:-1]
    want = {(t, d): (label, [*x, *[float(sector.get(t, "none") == s) for s in order]]) for t, d, label, x in rows}
    got = {(r.ticker, r.date): (r.label, r.features) for r in open_price_model.formula_features(spark, data_dir).collect()}
    assert got == want


def test_profile_of_the_stored_returns(spark, data_root):
    profile = {r["column"]: r for r in open_price_model.returns_profile(spark, f"{data_root}/odd").collect()}
    count, mean = duck(f"{data_root}/odd", f"SELECT COUNT(return), AVG(return) FROM ({RETURNS_TABLE_SQL}) r")[1][0]
    assert profile["return"]["count"] == count and math.isclose(profile["return"]["mean"], mean, rel_tol=1e-9)
    assert len(profile) == 8 and profile["ticker"]["mean"] is None
