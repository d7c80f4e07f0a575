"""Volatility periods and loss forecasts against plain loops, and merged size sketches against exact ranks."""

import bisect
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from marketstats.operators import risk
from marketstats.plans import adjusted, tape


@pytest.fixture(scope="module")
def histories(spark, data_root):
    found = defaultdict(list)
    for row in adjusted.adjusted_returns(spark, f"{data_root}/sf0.01").orderBy("date").collect():
        found[row.ticker].append((row.date, row.adj_return))
    return found


def cost_of(values):
    return len(values) * math.log(max(float(np.var(values)), 1e-4))


def cheapest(values, least):
    """All ways to cut, compared one by one."""
    n = len(values)

    def ways(start):
        if n - start >= least or start == 0:
            yield ()
        for cut in range(start + least, n - least + 1):
            for rest in ways(cut):
                yield (cut, *rest)

    def total(cuts):
        bounds = [0, *cuts, n]
        return sum(cost_of(values[a:b]) for a, b in zip(bounds, bounds[1:])) + 2 * math.log(n) * len(cuts)

    return min(ways(0), key=lambda cuts: (round(total(cuts), 6), len(cuts), cuts))


def test_cuts_equal_a_search_of_all_ways():
    pick = random.Random(3)
    for _ in range(60):
        wide = [pick.choice([0, 5, 200, 900]) for _ in range(4)]
        units = [round(pick.gauss(0, 1) * wide[i * 4 // 16]) for i in range(pick.randint(1, 16))]
        expected = cheapest([x / 100 for x in units], 3)
        assert risk.steady_periods(np.array(units), 3) == [0, *expected]


def test_planted_changes_are_found():
    pick = np.random.default_rng(1)
    units = np.concatenate([pick.normal(0, s, 200) for s in (50, 400, 120)]).astype(np.int64)
    starts = risk.steady_periods(units)
    # The criterion may add a cut within a stretch by chance, but never misses a change this large.
    assert all(min(abs(s - change) for s in starts) <= 8 for change in (200, 400)) and len(starts) <= 5


def test_periods_cover_every_return_once(spark, data_root, histories):
    found = defaultdict(list)
    for row in adjusted.volatility_regimes(spark, f"{data_root}/sf0.01").orderBy("period").collect():
        found[row.ticker].append(row)
    assert found.keys() == histories.keys()
    for ticker, periods in found.items():
        dates, values = zip(*histories[ticker])
        assert [p.period for p in periods] == list(range(1, len(periods) + 1))
        place = 0
        for p in periods:
            own = values[place : place + p.returns]
            assert (p.first_date, p.last_date) == (dates[place], dates[place + p.returns - 1])
            if len(own) > 1:
                assert p.annualized_volatility == pytest.approx(np.std(own, ddof=1) * math.sqrt(252), abs=0.09)
            place += p.returns
        assert place == len(dates)


def test_loss_forecasts_equal_a_loop(spark, data_root, histories):
    found = {r.ticker: r for r in adjusted.value_at_risk(spark, f"{data_root}/sf0.01").collect()}
    assert found.keys() == {t for t, own in histories.items() if len(own) >= 21}
    for ticker, row in found.items():
        values = [x for _, x in histories[ticker]]
        variance, exceeded = sum(x * x for x in values[:21]) / 21, 0
        for x in values[21:]:
            exceeded += x < -2.326 * math.sqrt(variance)
            variance = 0.94 * variance + 0.06 * x * x
        assert (row.last_date, row.forecasts, row.exceeded) == (histories[ticker][-1][0], len(values) - 21, exceeded)
        assert row.next_loss == pytest.approx(2.326 * math.sqrt(variance))


def test_size_quantiles_of_weeks_come_from_daily_sketches(spark, data_root):
    sizes = defaultdict(list)
    for row in tape.clean(spark, f"{data_root}/sf0.01").selectExpr("ticker", "to_date(trunc(ts, 'week')) w", "size").collect():
        sizes[row.ticker, row.w].append(row["size"])
    found = tape.period_size_quantiles(spark, f"{data_root}/sf0.01").collect()
    assert len(found) == len(sizes)
    for row in found:
        own = sorted(sizes[row.ticker, row.week])
        assert row.n == len(own)
        for share, value in ((0.5, row.p50), (0.99, row.p99)):
            low, high = bisect.bisect_left(own, value), bisect.bisect_right(own, value)
            assert low - 1 <= (share + 0.03) * len(own) and high + 1 >= (share - 0.03) * len(own)
