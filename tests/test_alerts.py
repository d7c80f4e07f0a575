"""Alerts on implausible prices: compared with SQL, and the same however the feed is cut."""

import datetime as dt

import pytest

from marketstats.sources.schemas import PRICE_SCHEMA
from marketstats.sources.tables import read_prices
from marketstats.streaming.alerts import BAD_TICK_ALERTS_SQL, BadTickAlertStream, implausible_prices, with_recent_close
from marketstats.streaming.sources import feed_stream
from tests.compare import assert_same_rows
from tests.helpers import prices


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_over_a_whole_feed_match_sql(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    rows = read_prices(spark, data_dir).where("ticker IS NOT NULL").distinct()
    assert_same_rows(implausible_prices(with_recent_close(rows)), data_dir, BAD_TICK_ALERTS_SQL)


def bar(day, close, loaded, open_=10.0):
    return (f"2020-01-{day:02d}", open_, close, 100, "AAA", dt.datetime(2020, 1, loaded))


# Made-up deliveries: five closes around 10, one without a close, then two bad ones that arrive
# together, the second of them twice.
ROWS = [bar(d, c, d) for d, c in ((1, 10.0), (2, 11.0), (3, 9.0), (4, 10.5), (5, 9.5))] + [
    bar(6, None, 6),
    bar(7, 100.0, 8),
    bar(8, 1.0, 8),
    bar(8, 1.0, 8),
    bar(9, 10.0, 9, open_=60.0),
]


@pytest.mark.parametrize("cuts", [(10,), (3, 7, 10), (8, 9, 10)])
def test_batches_and_restarts_change_nothing(spark, scratch, cuts):
    job = BadTickAlertStream(spark, f"{scratch}/job")
    for start, stop in zip((0, *cuts), cuts):
        prices(spark, ROWS[start:stop]).coalesce(1).write.parquet(f"{scratch}/in/slice={stop}")
        job.run(feed_stream(spark, f"{scratch}/in/*"))
    got = sorted((r.date.day, r.field, r.price, r.recent_close) for r in job.result().collect())
    # Before the last bar: 100, 1, 9.5, 10.5 and 9, whose median is 9.5.
    assert got == [(7, "close", 100.0, 10.0), (8, "close", 1.0, 10.0), (9, "open", 60.0, 9.5)]
    assert job.result().columns == ["ticker", "date", "loaded_at", "field", "price", "recent_close"]
    assert spark.read.parquet(f"{scratch}/job/recent/0").columns == PRICE_SCHEMA.fieldNames()
