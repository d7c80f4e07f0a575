"""Validation, quarantine and the merge laws of the curated bar table."""

import datetime as dt
import shutil

import pytest

from marketstats.operators.quality import curated_bars, good_rows, quarantined_rows
from marketstats.plans.ingest import CuratedBarTable
from tests.helpers import prices

T0, T1, T2 = (dt.datetime(2020, 1, d) for d in (1, 2, 3))

# Made-up deliveries for the test: a restatement, a bad later delivery, one row per rule and
# repeated copies.
FEED = [
    ("2016-01-04", 10.0, 11.0, 100, "AAA", T0, 12.0, 9.0),
    ("2016-01-04", 10.0, 11.5, 120, "AAA", T1, 12.0, 9.0),
    ("2016-01-04", 10.0, -1.0, 120, "AAA", T2, 12.0, 9.0),  # bad later delivery
    ("2016-01-05", None, 11.0, 100, "AAA", T0),
    ("2016-01-05", 10.0, 11.0, 100, None, T0),
    ("2016-01-06", 10.0, 11.0, None, "AAA", T0),
    ("2016-01-07", 10.0, 11.0, 100, "AAA", T0, 9.0, 12.0),
    ("2016-01-09", 10.0, 11.0, 100, "AAA", T0),
    ("2016-02-01", 0.0, 11.0, 100, "BBB", T0),
    ("2016-02-01", 5.0, 6.0, 100, "BBB", T0),
    ("2016-02-01", 5.0, 6.0, 100, "BBB", T0),
]


def test_quarantine_reasons_and_law(spark):
    feed = prices(spark, FEED)
    q = quarantined_rows(feed)
    reasons = sorted(r.reason for r in q.collect())
    assert reasons == sorted(["bad_price", "no_price", "no_ticker", "bad_volume", "bad_range", "weekend", "bad_price"])
    assert q.count() + good_rows(feed).count() == feed.count()


def test_curated_keeps_latest_good(spark):
    got = {(r.ticker, str(r.date)): r for r in curated_bars(prices(spark, FEED)).collect()}
    assert got[("AAA", "2016-01-04")].close == 11.5
    assert got[("BBB", "2016-02-01")].open == 5.0
    assert len(got) == 2


def snapshot(table):
    return sorted(tuple(r) for r in table.read().collect())


def test_merge_is_idempotent_and_order_free(spark, scratch):
    feed = prices(spark, FEED)
    a, b = feed.where("loaded_at < '2020-01-02'"), feed.where("loaded_at >= '2020-01-02'")
    whole = sorted(tuple(r) for r in curated_bars(feed).collect())

    t1 = CuratedBarTable(spark, f"{scratch}/t1", f"{scratch}/q1")
    t1.merge(a, "a")
    t1.merge(b, "b")
    t1.merge(b, "b")
    assert snapshot(t1) == whole
    assert t1.read_quarantine().count() == quarantined_rows(feed).count()

    t2 = CuratedBarTable(spark, f"{scratch}/t2")
    t2.merge(b)
    t2.merge(a)
    assert snapshot(t2) == whole


def test_a_merge_stopped_during_the_swap_loses_nothing(spark, scratch):
    feed = prices(spark, FEED)
    a, b = feed.where("loaded_at < '2020-01-02'"), feed.where("loaded_at >= '2020-01-02'")

    class Stopped(CuratedBarTable):
        def _swap_in(self, staging):
            shutil.rmtree(f"{self.path}/month=2016-01")  # the old month is gone, the new one not there yet
            raise InterruptedError

    CuratedBarTable(spark, f"{scratch}/t").merge(a)
    with pytest.raises(InterruptedError):
        Stopped(spark, f"{scratch}/t").merge(b)
    table = CuratedBarTable(spark, f"{scratch}/t")
    table.merge(prices(spark, [("2016-03-01", 1.0, 2.0, 3, "CCC")]))
    rows = {(r.ticker, str(r.date), r.close) for r in table.read().collect()}
    assert rows == {("AAA", "2016-01-04", 11.5), ("BBB", "2016-02-01", 6.0), ("CCC", "2016-03-01", 2.0)}
    table.merge(prices(spark, [("2016-01-04", 10.0, 12.0, 100, "AAA", T2)]))
    assert {r.close for r in table.read().where("ticker = 'AAA'").collect()} == {12.0}  # not swapped in again


def test_dataframe_merge_laws(spark):
    from marketstats.operators.quality import merge_bars

    feed = prices(spark, FEED)
    a, b = feed.where("loaded_at < '2020-01-02'"), feed.where("loaded_at >= '2020-01-02'")
    empty = curated_bars(feed.limit(0))
    whole = sorted(tuple(r) for r in curated_bars(feed).collect())
    once = merge_bars(merge_bars(empty, a), b)
    assert sorted(tuple(r) for r in once.collect()) == whole
    assert sorted(tuple(r) for r in merge_bars(once, b).collect()) == whole
    assert sorted(tuple(r) for r in merge_bars(merge_bars(empty, b), a).collect()) == whole
