"""Running VWAP: rows of a day, and how often its trades are sent."""

import datetime as dt

from marketstats.operators.tape import running_vwap
from marketstats.sources.schemas import CLEAN_TRADE_SCHEMA


def made_up_trades(spark):
    def at(day, hour, minute=0):
        return dt.datetime(2018, 12, day, hour, minute)

    trades = [
        (1, "AAA", at(3, 15), 10.0, 100),
        (2, "AAA", at(3, 15), 13.0, 50),
        (3, "AAA", at(3, 16), 20.0, 150),
        (4, "AAA", at(4, 9), 7.0, 10),
        (5, None, at(3, 15), 5.0, 1),
        (6, "", at(3, 15), 6.0, 2),
    ]
    rows = [(i, ticker, ts, price, size, "NMX", False, ts) for i, ticker, ts, price, size in trades]
    return spark.createDataFrame(rows, CLEAN_TRADE_SCHEMA)


def test_sums_run_through_the_day(spark):
    got = {r.trade_id: (r.ticker, r.running_volume, r.running_vwap) for r in running_vwap(made_up_trades(spark)).collect()}
    assert got == {
        1: ("AAA", 100, 10.0),
        2: ("AAA", 150, 11.0),
        3: ("AAA", 300, 15.5),
        4: ("AAA", 10, 7.0),
        5: (None, 1, 5.0),
        6: ("", 2, 6.0),
    }


def test_trades_are_sent_once(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = running_vwap(made_up_trades(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # One exchange for the trades; the others carry sums per minute.
    assert plan.count("Exchange hashpartitioning") == 4, plan
