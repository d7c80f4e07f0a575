"""Trade-tape cleaning on a handmade tape, checked message by message."""

import datetime as dt

from marketstats.operators import tape
from marketstats.sources.schemas import TRADE_SCHEMA


def ts(minute, second=0.0, day=3):
    return dt.datetime(2018, 12, day, 14, minute, 0) + dt.timedelta(seconds=second)


# Made-up messages for the test: repeats, a cancel, two corrections (one tied with the
# original on reported_at), an unknown when-issued symbol and a null venue.
TAPE = [
    (1, "AAA", ts(30), 10.0, 100, "NMX", None, ts(30, 1)),
    (1, "AAA", ts(30), 10.0, 100, "NMX", None, ts(30, 1)),
    (2, "AAA", ts(31), 11.0, 50, "DKP1", "O", ts(31, 1)),
    (3, "AAA", ts(32), 12.0, 200, "NMX", None, ts(32, 1)),
    (3, "AAA", ts(32), 12.0, 200, "NMX", "C", ts(35)),
    (4, "BBB", ts(30), 20.0, 300, None, None, ts(30, 2)),
    (4, "BBB", ts(30), 21.0, 300, None, "K", ts(40)),
    (4, "BBB", ts(30), 22.0, 310, None, "K", ts(50)),
    (5, "BBB", ts(30), 19.0, 100, "XATS", None, ts(30, 3)),
    (5, "BBB", ts(30), 19.5, 120, "XATS", "K", ts(30, 3)),
    (6, "NEW.WI", ts(33), 5.0, 10, "INTL", None, ts(33, 1)),
    (7, "AAA", ts(59, day=3), 13.0, 100, "NMX", None, ts(1, day=4)),
]


def test_clean_trades(spark):
    df = spark.createDataFrame(TAPE, TRADE_SCHEMA)
    got = {r.trade_id: r for r in tape.clean_trades(df).collect()}
    assert sorted(got) == [1, 2, 4, 5, 6, 7]
    assert (got[1].price, got[1].size, got[1].corrected) == (10.0, 100, False)
    assert (got[4].price, got[4].size, got[4].corrected, got[4].venue) == (22.0, 310, True, None)
    assert (got[5].price, got[5].size) == (19.5, 120)  # the correction wins the tie
    assert got[4].first_reported_at == ts(30, 2)
    assert got[6].ticker == "NEW.WI"


def test_bars_and_reports(spark):
    df = spark.createDataFrame(TAPE, TRADE_SCHEMA)
    clean = tape.clean_trades(df)
    bars = {(r.ticker, str(r.date)): r for r in tape.trade_daily_bars(clean).collect()}
    aaa = bars[("AAA", "2018-12-03")]
    assert (aaa.open, aaa.close, aaa.high, aaa.low, aaa.volume, aaa.trades) == (10.0, 13.0, 13.0, 10.0, 250, 3)
    assert aaa.vwap == (10 * 100 + 11 * 50 + 13 * 100) / 250
    bbb = bars[("BBB", "2018-12-03")]
    assert (bbb.open, bbb.close) == (22.0, 19.5)  # same ts: smallest id opens, largest closes

    minutes = {(r.ticker, r.minute): r for r in tape.trade_minute_bars(clean).collect()}
    assert minutes[("AAA", ts(31))].volume == 50

    share = {(str(r.date), r.venue): r for r in tape.venue_share(clean).collect()}
    total = sum(r.volume for r in share.values())
    assert share[("2018-12-03", None)].volume == 310
    assert abs(sum(r.share for r in share.values()) - 1) < 1e-12 and total == 250 + 310 + 120 + 10

    late = {(r.venue, str(r.date)): r for r in tape.late_trade_report(df).collect()}
    nmx = late[("NMX", "2018-12-03")]
    assert (nmx.messages, nmx.late, nmx.next_day) == (3, 1, 1)  # the repeat counts once
