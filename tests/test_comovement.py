"""Peers and factors of returns against NumPy over the whole matrix of tickers and dates."""

from collections import defaultdict

import numpy as np
import pytest

from marketstats.operators import comovement
from marketstats.plans import adjusted
from tests.compare import duck


def returns_by_ticker(spark, data_dir):
    found = defaultdict(dict)
    for row in adjusted.adjusted_returns(spark, data_dir).collect():
        found[row.ticker][row.date] = row.adj_return
    return found


def expected_peers(returns, sectors, k):
    found = {}
    for a, own in returns.items():
        scored = []
        for b, others in returns.items():
            if a == b or sectors.get(a) is None or sectors.get(a) != sectors.get(b):
                continue
            x, y = np.array([(own[d], others[d]) for d in own.keys() & others.keys()] or np.zeros((0, 2))).T
            if x.size >= 60 and x.std() > 0 and y.std() > 0:
                scored.append((-np.corrcoef(x, y)[0, 1], b, x.size))
        for position, (score, b, days) in enumerate(sorted(scored)[:k], 1):
            found[a, position] = (b, days, -score)
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("block", [512, 3])
def test_peers(spark, data_root, scale, block, monkeypatch):
    monkeypatch.setattr(comovement, "BLOCK_TICKERS", block)
    data_dir = f"{data_root}/{scale}"
    sectors = dict(duck(data_dir, "SELECT ticker, sector FROM securities")[1])
    expected = expected_peers(returns_by_ticker(spark, data_dir), sectors, 5)
    found = {(r.ticker, r.position): (r.peer, r.days, r.correlation) for r in adjusted.correlated_peers(spark, data_dir).collect()}
    assert found.keys() == expected.keys() and expected
    for key, (peer, days, correlation) in expected.items():
        assert found[key][:2] == (peer, days) and found[key][2] == pytest.approx(correlation, abs=1e-9)


def series(spark, rows):
    return spark.createDataFrame(rows, "ticker string, days array<int>, units array<bigint>")


def test_peers_need_common_days_that_vary(spark):
    days = list(range(60))
    wave = [i * i % 7 for i in days]
    rows = [("A", days, wave), ("B", days, [2 * x for x in wave]), ("C", days, [3] * 60), ("D", days[1:], wave[1:]), ("E", days, wave)]
    securities = spark.createDataFrame([(t, "x") for t in "ABCD"] + [("E", None), ("F", "x")], "ticker string, sector string")
    found = comovement.correlated_peers(series(spark, rows), securities).collect()
    assert sorted(map(tuple, found)) == [("A", 1, "B", 60, 1.0), ("B", 1, "A", 60, 1.0)]
    assert comovement.correlated_peers(series(spark, []), securities).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_factors(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    returns = returns_by_ticker(spark, data_dir)
    dates = sorted({d for own in returns.values() for d in own})
    z, names = [], []
    for ticker, own in sorted(returns.items()):
        x = np.array([own.get(d, np.nan) for d in dates])
        if np.nanstd(x) > 0:
            z.append(np.nan_to_num((x - np.nanmean(x)) / np.nanstd(x)))
            names.append(ticker)
    left, sizes, _ = np.linalg.svd(np.array(z), full_matrices=False)
    found = adjusted.return_factors(spark, data_dir).toPandas().pivot(index="ticker", columns="factor")
    assert list(found.index) == names and found["exposure"].shape[1] == 5
    assert np.allclose(found["explained"].iloc[0], (sizes**2 / (sizes**2).sum())[:5], rtol=1e-6)
    assert np.allclose(np.abs(np.sum(found["exposure"].to_numpy() * left[:, :5], axis=0)), 1, atol=1e-3)


def test_factors_of_few_or_no_returns(spark):
    found = comovement.return_factors(series(spark, [("A", [1, 2], [5, 7]), ("B", [1, 2], [7, 5]), ("C", [9], [1])])).collect()
    assert sorted((r.factor, r.ticker, round(abs(r.exposure), 6), round(r.explained, 6)) for r in found) == [
        (1, "A", 0.707107, 1.0),
        (1, "B", 0.707107, 1.0),
    ]
    assert comovement.return_factors(series(spark, [])).count() == 0
    assert comovement.return_factors(series(spark, [("C", [9, 10], [1, 1])])).count() == 0
