"""Streaming jobs on small handmade streams: lateness rules, restart and replay."""

import datetime as dt

from marketstats.operators import tape as ops
from marketstats.sources.schemas import TRADE_SCHEMA
from marketstats.streaming.feed import DailyMeanReturnStream, PriceUpsertStream
from marketstats.streaming.sources import feed_stream, tape_stream
from marketstats.streaming.tape import MostTradedStream, TradeDailyBarStream, TradeDedupStream, TradeMinuteBarStream
from tests.helpers import prices


def t(day, hour, minute=0, second=0):
    return dt.datetime(2018, 12, day, hour, minute, second)


def write_files(spark, folder, batches, schema=TRADE_SCHEMA):
    """Each batch becomes one file, written in order."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/slice={i:03d}")


# Made-up tape messages: trade 1 gets a correction 2 hours later and another 30 hours later;
# trade 2 is cancelled after a day boundary; trade 3 is reported after its day's grace hour.
BATCH_1 = [
    (1, "AAA", t(3, 15), 10.0, 100, "NMX", None, t(3, 15, 0, 1)),
    (2, "AAA", t(3, 23, 59), 11.0, 50, "NMX", None, t(3, 23, 59, 30)),
    (4, "BBB", t(3, 16, 30), 20.0, 10, "XATS", None, t(3, 16, 30, 5)),
]
BATCH_2 = [
    (1, "AAA", t(3, 15), 10.5, 100, "NMX", "K", t(3, 17)),
    (2, "AAA", t(3, 23, 59), 11.0, 50, "NMX", "C", t(4, 0, 30)),
    (3, "AAA", t(3, 20), 12.0, 70, "NMX", None, t(4, 2)),
]
BATCH_3 = [
    (1, "AAA", t(3, 15), 99.0, 100, "NMX", "K", t(4, 21)),
    (5, "BBB", t(4, 16), 21.0, 30, "XATS", None, t(4, 16, 0, 1)),
]


def test_dedup_ignores_messages_a_day_after_the_first(spark, scratch):
    write_files(spark, f"{scratch}/in", [BATCH_1, BATCH_2, BATCH_3])
    job = TradeDedupStream(spark, f"{scratch}/job")
    job.run(tape_stream(spark, f"{scratch}/in/*"))
    got = {r.trade_id: r for r in job.result().collect()}
    assert sorted(got) == [1, 3, 4, 5]
    assert (got[1].price, got[1].corrected) == (10.5, True)


def test_daily_bars_admit_until_an_hour_after_the_day(spark, scratch):
    write_files(spark, f"{scratch}/in", [BATCH_1, BATCH_2, BATCH_3])
    job = TradeDailyBarStream(spark, f"{scratch}/job")
    job.run(tape_stream(spark, f"{scratch}/in/*"))
    job.flush()
    bars = {(r.ticker, str(r.date)): r for r in job.result().collect()}
    # Trade 3 (reported 02:00 next day) is not admitted; trade 1's late correction is not
    # either, but its 17:00 correction is; trade 2's cancel at 00:30 is admitted.
    aaa = bars[("AAA", "2018-12-03")]
    assert (aaa.open, aaa.close, aaa.volume, aaa.trades) == (10.5, 10.5, 100, 1)
    assert bars[("BBB", "2018-12-04")].volume == 30


def test_minute_bars_admit_five_minutes_after_the_minute(spark, scratch):
    write_files(spark, f"{scratch}/in", [BATCH_1, BATCH_2, BATCH_3])
    job = TradeMinuteBarStream(spark, f"{scratch}/job")
    job.run(tape_stream(spark, f"{scratch}/in/*"))
    job.flush()
    bars = {(r.ticker, r.minute): r for r in job.result().collect()}
    # Trade 1's correction came two hours late: the minute keeps the original price.
    assert bars[("AAA", t(3, 15))].close == 10.0
    assert ("AAA", t(3, 20)) not in bars
    assert len(job.result().collect()) == len(bars)  # every minute emitted once


def test_restart_continues_without_double_counting(spark, scratch):
    write_files(spark, f"{scratch}/in", [BATCH_1])
    job = MostTradedStream(spark, f"{scratch}/job", k=5)
    job.run(tape_stream(spark, f"{scratch}/in/*"))
    first = {r.ticker: r.volume for r in job.result().collect()}
    assert first == {"AAA": 150, "BBB": 10}
    spark.createDataFrame(BATCH_2, TRADE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/slice=001")
    spark.createDataFrame(BATCH_3, TRADE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/slice=002")
    again = MostTradedStream(spark, f"{scratch}/job", k=5)
    again.run(tape_stream(spark, f"{scratch}/in/*"))
    board = [(r.position, r.ticker, r.volume) for r in again.result().collect()]
    whole = spark.createDataFrame(BATCH_1 + BATCH_2 + BATCH_3, TRADE_SCHEMA)
    live = ops.clean_trades(whole).groupBy("ticker").sum("size").collect()
    assert sorted((t, v) for _, t, v in board) == sorted((r[0], r[1]) for r in live)
    assert [p for p, _, _ in board] == [1, 2]


def test_feed_streams_replay_a_batch_without_change(spark, scratch):
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    rows1 = [("2016-01-04", 10.0, 11.0, 100, "AAA", early), ("2016-01-04", 20.0, 19.0, 100, "BBB", early)]
    rows2 = [("2016-01-04", 10.0, 12.0, 100, "AAA", late), ("2016-01-05", 0.0, 1.0, 100, "AAA", late)]
    for i, rows in enumerate((rows1, rows2)):
        prices(spark, rows).coalesce(1).write.parquet(f"{scratch}/feed/slice={i:03d}")
    daily = DailyMeanReturnStream(spark, f"{scratch}/daily")
    daily.run(feed_stream(spark, f"{scratch}/feed/*"))
    got = {str(r.date): r.daily_return for r in daily.result().collect()}
    assert got == {"2016-01-04": 7.5, "2016-01-05": None}  # (20 + -5) / 2, restated AAA

    upsert = PriceUpsertStream(spark, f"{scratch}/upsert")
    upsert.run(feed_stream(spark, f"{scratch}/feed/*"))
    before = sorted(tuple(r) for r in upsert.result().collect())
    upsert.process(prices(spark, rows2), 1)  # the last batch again, as after a restart
    assert sorted(tuple(r) for r in upsert.result().collect()) == before
    assert upsert.quarantine().count() == 1


def test_stream_time_does_not_depend_on_the_session_time_zone(spark, scratch):
    write_files(spark, f"{scratch}/in", [BATCH_1, BATCH_2, BATCH_3])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        job = TradeDailyBarStream(spark, f"{scratch}/job")
        job.run(tape_stream(spark, f"{scratch}/in/*"))
        emitted = {str(r.date) for r in job.result().collect()}
        job.flush()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    # Stream time reached 2018-12-04 21:00 UTC: only 2018-12-03 was final before the flush.
    assert emitted == {"2018-12-03"}
    assert {str(r.date) for r in job.result().collect()} == {"2018-12-03", "2018-12-04"}
