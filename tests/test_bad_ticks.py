"""Bad-tick detection against a direct Python statement of the rule."""

import math
import statistics

import pytest

from marketstats.operators.bars import current_bars
from marketstats.operators.quality import bad_ticks
from tests.helpers import prices


def brute_force(rows, neighbours=2, cut=1.5):
    out = {}
    by_ticker = {}
    for r in rows:
        by_ticker.setdefault(r[4], []).append(r)
    for t, bars in by_ticker.items():
        bars.sort(key=lambda r: r[0])
        for i, (date, o, c, _, _) in enumerate(bars):
            near = [b[2] for b in bars[max(0, i - neighbours):i] + bars[i + 1:i + 1 + neighbours]]
            near = [x for x in near if x is not None and x > 0]
            ref = statistics.median(near) if near else None
            if (o is not None and o <= 0) or (c is not None and c <= 0):
                out[(t, date)] = "not_positive"
                continue
            if ref is None:
                continue
            fc = c is not None and abs(math.log10(c / ref)) >= cut
            fo = o is not None and abs(math.log10(o / ref)) >= cut
            if fc or fo:
                out[(t, date)] = "open_and_close_scaled" if fc and fo else ("close_scaled" if fc else "open_scaled")
    return out


# Made-up bars: a close and an open off by 100, a run of two bad closes, a zero open, a null
# close and a ticker with a single bar.
ROWS = [
    ("2016-01-04", 10.0, 10.1, 1, "AAA"),
    ("2016-01-05", 10.1, 1010.0, 1, "AAA"),
    ("2016-01-06", 10.2, 10.3, 1, "AAA"),
    ("2016-01-07", 0.104, 10.4, 1, "AAA"),
    ("2016-01-08", 10.4, 10.5, 1, "AAA"),
    ("2016-01-11", 10.5, None, 1, "AAA"),
    ("2016-01-12", 10.6, 10.6, 1, "AAA"),
    ("2016-01-13", None, 1070.0, 1, "AAA"),
    ("2016-01-14", 10.7, 10.7, 1, "AAA"),
    ("2016-01-04", 50.0, 50.0, 1, "BBB"),
    ("2016-01-05", 50.0, 5000.0, 1, "BBB"),
    ("2016-01-06", 5000.0, 5000.0, 1, "BBB"),
    ("2016-01-07", 0.0, 50.0, 1, "BBB"),
    ("2016-01-08", 50.0, 50.5, 1, "BBB"),
    ("2016-01-11", 51.0, 51.0, 1, "BBB"),
    ("2016-01-04", 5.0, 5.0, 1, "ONE"),
]


def test_matches_brute_force(spark):
    got = {(r.ticker, str(r.date)): r for r in bad_ticks(current_bars(prices(spark, ROWS))).collect()}
    want = brute_force(ROWS)
    assert {k: v.issue for k, v in got.items()} == want
    assert got[("AAA", "2016-01-05")].power_of_ten == 2
    assert got[("AAA", "2016-01-05")].suggested_close == pytest.approx(10.1)
    assert got[("AAA", "2016-01-07")].issue == "open_scaled"
    assert got[("AAA", "2016-01-13")].suggested_close == pytest.approx(10.7)


def test_query_matches_brute_force_on_the_feed(spark, data_root):
    from marketstats.plans import analytics
    from marketstats.plans.inputs import current_bars_sql
    from tests.compare import duck

    d = f"{data_root}/sf0.1"
    _, bars = duck(d, f"WITH {current_bars_sql(('open',))} SELECT date, open, close, 0, ticker FROM current_bars")
    want = brute_force([(str(b[0]), b[1], b[2], b[3], b[4]) for b in bars])
    got = {(r.ticker, str(r.date)): r.issue for r in analytics.bad_tick_detection(spark, d).collect()}
    assert got == want
    assert any(v == "close_scaled" for v in got.values())
