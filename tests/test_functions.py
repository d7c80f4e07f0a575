"""Column helpers: exact rounded means, returns and calendar functions."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketstats.functions.calendar import is_weekend, minute_start, utc_date
from marketstats.functions.numeric import exact_mean, exact_rolling_mean
from marketstats.functions.returns import intraday_return


@pytest.mark.parametrize(
    "values, expected",
    [
        ([1.00, 1.01], 1.01),
        ([-1.00, -1.01], -1.01),
        ([0.01, -0.02], -0.01),
        ([0.02, -0.01], 0.01),
        ([0.01, 0.02, 0.04], 0.02),
        ([None, 2.5], 2.5),
        ([None], None),
    ],
)
def test_exact_mean_rounds_ties_away_from_zero(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert df.agg(exact_mean("x").alias("m")).first().m == expected


def test_exact_rolling_mean_of_prices(spark):
    # Four-decimal closes below 1.00, a null close and a rounding tie (10.005) on its own.
    rows = [(1, 0.0105), (2, 0.0106), (3, None), (4, 10.005), (5, 10.015)]
    df = spark.createDataFrame(rows, "i int, close double")
    w = Window.orderBy("i").rowsBetween(-1, 0)
    got = [r.m for r in df.select(exact_rolling_mean("close", w).alias("m")).orderBy("i").collect()]
    # 0.0105 -> 0.01; 0.01055 -> 0.01; 0.0106 -> 0.01; 10.005 -> 10.01; 10.01 -> 10.01
    assert got == [0.01, 0.01, 0.01, 10.01, 10.01]


def test_intraday_return(spark):
    df = spark.createDataFrame([(800.0, 801.0), (800.0, 799.0), (0.0, 1.0), (None, 1.0), (2.0, None)],
                               "open double, close double")
    got = [r.r for r in df.select(intraday_return().alias("r")).collect()]
    assert got == [0.13, -0.13, None, None, None]


def test_calendar_helpers_ignore_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([(dt.datetime(2018, 12, 3, 23, 59, 30, 500),)], "ts timestamp")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        r = df.select(utc_date("ts").alias("d"), F.unix_micros(minute_start("ts")).alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert r.d == dt.date(2018, 12, 3)
    assert r.m == int(dt.datetime(2018, 12, 3, 23, 59, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    days = spark.createDataFrame([(dt.date(2016, 1, d),) for d in (1, 2, 3, 4)], "date date")
    assert [r.w for r in days.select(is_weekend().alias("w")).collect()] == [False, True, True, False]


def test_exact_stddev_matches_numpy(spark):
    import numpy as np

    from marketstats.functions.numeric import exact_rolling_stddev, exact_stddev

    values = [1.25, -3.33, 0.0, 2.5, None, 10.01, -0.01]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = df.agg(exact_stddev("x").alias("s")).first().s
    assert got == pytest.approx(float(np.std([v for v in values if v is not None], ddof=1)), rel=1e-12)
    assert spark.createDataFrame([(1.0,)], "x double").agg(exact_stddev("x").alias("s")).first().s is None
    w = Window.orderBy("i").rowsBetween(-2, 0)
    rolled = [r.s for r in df.select(exact_rolling_stddev("x", w).alias("s")).orderBy("i").collect()]
    for i, s in enumerate(rolled):
        frame = [v for v in values[max(0, i - 2):i + 1] if v is not None]
        if len(frame) < 2:
            assert s is None
        else:
            assert s == pytest.approx(float(np.std(frame, ddof=1)), rel=1e-12)
