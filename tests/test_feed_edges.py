"""Feeds and tapes at their edges: extra and missing columns, ties, extremes, reruns, exact limits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketstats.operators import liquidity, quality, volatility
from marketstats.operators.bars import current_bars
from marketstats.operators.model import fit_metrics
from marketstats.plans import ingest, market_report
from marketstats.sources.schemas import PRICE_SCHEMA
from marketstats.sources.tables import read_prices
from marketstats.streaming.tape import TradeDailyBarStream, TradeMinuteBarStream

DAY = dt.date(2018, 3, 5)
NIGHT = dt.datetime(2018, 3, 6)


def feed(spark, *rows):
    """Bars of (date, open, high, low, close, volume, ticker, loaded_at)."""
    return spark.createDataFrame(list(rows), PRICE_SCHEMA)


def test_added_columns_are_kept_and_missing_ones_are_errors(spark, scratch):
    bars = feed(spark, (DAY, 10.0, 11.0, 9.0, 10.5, 100, "ABC", NIGHT))
    bars.withColumn("isin", F.lit("X1")).write.parquet(f"{scratch}/more/daily_prices.parquet")
    assert market_report.market_report(spark, f"{scratch}/more").first().isin == "X1"
    bars.withColumnRenamed("volume", "vol").write.parquet(f"{scratch}/less/daily_prices.parquet")
    with pytest.raises(ValueError, match="volume"):
        read_prices(spark, f"{scratch}/less")


def test_tied_deliveries_give_one_bar_everywhere(spark):
    prices = feed(
        spark,
        (DAY, 10.0, 11.0, 9.0, 10.0, 900, "ABC", NIGHT),
        (DAY, 20.0, 11.0, 9.0, 10.0, 100, "ABC", NIGHT),
    )
    for columns in ((), ("volume",), None):
        assert current_bars(prices, columns).first().volume == 100
    value = liquidity.ticker_traded_value(liquidity.traded_value_rows(current_bars(prices, ("volume",))))
    assert value.first().total_frequency == 1000


def test_an_extreme_return_has_a_deviation(spark):
    rows = spark.createDataFrame([("ABC", DAY, 5e9), ("ABC", DAY + dt.timedelta(1), 0.0)], "ticker string, date date, return double")
    row = volatility.yearly_return_stats(rows).first().asDict()
    assert any(isinstance(v, float) and v > 3e9 for v in row.values())


def test_text_survives_the_returns_csv(spark, scratch):
    rows = spark.createDataFrame([(None, 1.5), ("", None), ("a\nb", 2.0), (" c ", 0.0)], "t string, x double")
    back = market_report.store_returns_table(spark, rows, f"{scratch}/csv")
    assert sorted(back.collect(), key=str) == sorted(rows.collect(), key=str)


def test_ingest_replaces_the_table_of_an_earlier_run(spark, scratch):
    first = (DAY, 10.0, 11.0, 9.0, 10.0, 900, "ABC", NIGHT)
    ingest.ingest_feed(spark, feed(spark, first, first[:6] + ("XYZ", NIGHT)), scratch)
    assert ingest.ingest_feed(spark, feed(spark, first), scratch).read().count() == 1


def test_equal_labels_have_no_r2(spark):
    row = fit_metrics(spark.createDataFrame([(2.0, 3.0)], "label double, prediction double")).first()
    assert (row.rmse, row.r2) == (1.0, None)


def test_an_unchanged_redelivery_is_no_restatement(spark):
    bar = (DAY, 10.0, 11.0, 9.0, 10.0, 900, "ABC")
    later = NIGHT + dt.timedelta(1)
    assert quality.feed_restatements(feed(spark, (*bar, NIGHT), (*bar, later))).count() == 0
    changed = (*bar[:4], 12.0, *bar[5:], later)
    assert quality.feed_restatements(feed(spark, (*bar, NIGHT), changed)).count() == 1


def test_a_period_stays_open_at_its_very_limit(spark, scratch):
    def micros(*t):
        return int(dt.datetime(*t, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)

    minutes = TradeMinuteBarStream(spark, f"{scratch}/minutes")
    limit = micros(2018, 3, 5, 10, 6)  # five minutes after the minute from 10:00 ends
    assert minutes.last_final_minute(limit) < micros(2018, 3, 5, 10, 0)
    assert minutes.last_final_minute(limit + 1) == micros(2018, 3, 5, 10, 0)
    days = TradeDailyBarStream(spark, f"{scratch}/days")
    assert days.final_through(micros(2018, 3, 6, 1, 0)) < DAY
    assert days.final_through(micros(2018, 3, 6, 1, 0) + 1) == DAY


def test_halts_exceed_the_usual_gap(spark):
    days = [DAY + dt.timedelta(i) for i in range(12)]
    calendar = spark.createDataFrame([("NMX", d, "closed" if i == 4 else "open") for i, d in enumerate(days)], "exchange string, date date, status string")
    listed = spark.createDataFrame([("ABC", "NMX"), ("XYZ", "NMX")], "ticker string, exchange string")
    missing = [("ABC", days[i]) for i in (1, 3, 5, 6, 9)] + [("XYZ", days[7])]
    found = quality.halts(spark.createDataFrame(missing, "ticker string, date date"), listed, calendar)
    assert [tuple(r) for r in found.collect()] == [("ABC", days[3], days[6], 3, 1.0)]
