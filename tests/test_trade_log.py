"""Tape streams keep versions of trades in their log, and nothing per trade in memory."""

import os

from marketstats.streaming.sources import tape_stream
from marketstats.streaming.tape import MostTradedStream, TradeDailyBarStream, TradeDedupStream, TradeMinuteBarStream
from tests.test_streaming import BATCH_1, BATCH_2, BATCH_3, write_files


def run(spark, scratch, kind):
    write_files(spark, f"{scratch}/in", [BATCH_1, BATCH_2, BATCH_3])
    job = kind(spark, f"{scratch}/job")
    job.run(tape_stream(spark, f"{scratch}/in/*"))
    return job


def test_minute_bars_hold_no_state(spark, scratch):
    job = run(spark, scratch, TradeMinuteBarStream)
    assert not os.path.exists(f"{job.checkpoint}/state")


def test_daily_bars_hold_no_state(spark, scratch):
    job = run(spark, scratch, TradeDailyBarStream)
    assert not os.path.exists(f"{job.checkpoint}/state")


def test_deduplication_is_one_stream_without_state(spark, scratch):
    job = run(spark, scratch, TradeDedupStream)
    assert not os.path.exists(f"{job.checkpoint}/state")
    assert not os.path.exists(f"{job.checkpoint}_messages")


def test_leaderboard_holds_no_state_and_replays_a_batch(spark, scratch):
    job = run(spark, scratch, MostTradedStream)
    assert not os.path.exists(f"{job.checkpoint}/state")
    before = job.result().collect()
    job.process(spark.read.parquet(f"{scratch}/in/slice=002"), 2)  # the last batch again, as after a restart
    assert job.result().collect() == before
