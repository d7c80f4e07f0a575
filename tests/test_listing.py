"""Listing-window checks on handmade bars and a handmade security master."""

import datetime as dt

from marketstats.operators.bars import current_bars
from marketstats.operators.quality import listing_window_violations
from tests.helpers import prices


def test_issues_in_rule_order(spark):
    # Made-up security master: one listed ticker with a delisting date, one still listed, and
    # a ticker whose case differs from the bars' ticker.
    master = spark.createDataFrame(
        [
            ("AAA", dt.date(2016, 1, 5), dt.date(2016, 1, 7)),
            ("BBB", dt.date(2015, 1, 1), None),
            ("ccc", dt.date(2015, 1, 1), None),
        ],
        "ticker string, listed_on date, delisted_on date",
    )
    bars = current_bars(prices(spark, [
        ("2016-01-04", 1.0, 1.0, 1, "AAA"),
        ("2016-01-05", 1.0, 1.0, 1, "AAA"),
        ("2016-01-07", 1.0, 1.0, 1, "AAA"),
        ("2016-01-08", 1.0, 1.0, 1, "AAA"),
        ("2016-01-08", 1.0, 1.0, 1, "BBB"),
        ("2016-01-08", 1.0, 1.0, 1, "CCC"),
    ]))
    got = sorted((r.ticker, str(r.date), r.issue) for r in listing_window_violations(bars, master).collect())
    assert got == [
        ("AAA", "2016-01-04", "before_listing"),
        ("AAA", "2016-01-08", "after_delisting"),
        ("CCC", "2016-01-08", "unknown_ticker"),
    ]
