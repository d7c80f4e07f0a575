"""File round trips: header, types, overwrite and part files."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from marketstats.operators.bars import current_bars
from marketstats.operators.returns import daily_mean_return, with_return
from marketstats.plans.market_report import run_market_report, store_daily_series, store_returns_table
from marketstats.sources.schemas import PRICE_SCHEMA
from marketstats.sources.sinks import write_table
from marketstats.sources.tables import read_csv, read_csv_by_name
from tests.helpers import TWO_TICKERS, prices


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_returns_csv_round_trip_keeps_values_and_text(spark, scratch):
    # Made-up tickers with white space, case and non-ASCII letters.
    odd = TWO_TICKERS + [("2016-01-06", 1.2345, None, None, " ÉtÉ ", dt.datetime(2020, 1, 1, 1, 2, 3, 456789))]
    r = with_return(current_bars(prices(spark, odd)))
    path = f"{scratch}/returns"
    back = store_returns_table(spark, r, path)
    assert back.schema == r.schema
    assert rows(back) == rows(r)
    with open(sorted(glob.glob(f"{path}/*.csv"))[0], encoding="utf-8") as f:
        assert f.readline().strip() == ",".join(r.columns)
    store_returns_table(spark, r, path)
    assert spark.read.schema(r.schema).options(header=True).csv(path).count() == r.count()


def test_daily_series_single_ordered_csv(spark, scratch):
    daily = daily_mean_return(with_return(current_bars(prices(spark, TWO_TICKERS))))
    for _ in range(2):
        back = store_daily_series(spark, daily, f"{scratch}/p", f"{scratch}/c")
    files = glob.glob(f"{scratch}/c/*.csv")
    assert len(files) == 1
    with open(files[0]) as f:
        lines = f.read().splitlines()
    assert lines[0] == "date,daily_return"
    assert lines[1:] == sorted(lines[1:])
    assert rows(back) == rows(daily) == rows(spark.read.parquet(f"{scratch}/p"))


def test_parallel_write_is_several_files(spark, scratch):
    df = spark.range(1000).repartition(4)
    write_table(df, f"{scratch}/t", "parquet")
    assert len(glob.glob(f"{scratch}/t/*.parquet")) == 4


def test_csv_scan_with_schema(spark, scratch):
    p = prices(spark, TWO_TICKERS).union(prices(spark, TWO_TICKERS[:1]))
    write_table(p.repartition(3), f"{scratch}/csv", "csv", header=True)
    back = read_csv(spark, f"{scratch}/csv", PRICE_SCHEMA)
    assert rows(back) == rows(p)


def test_market_report_writes_every_output(spark, scratch):
    report = run_market_report(spark, prices(spark, TWO_TICKERS), f"{scratch}/report")
    for path in report.paths.values():
        assert os.path.isdir(path)
    assert [r.ticker for r in report.most_traded.collect()] == ["BBB", "AAA"]
    assert report.most_volatile.first().annualized_volatility == 168.43
    assert report.returns.count() == 7
    assert [r.daily_return for r in report.daily.collect()] == [10.0, -3.5, 1.88, -1.67]
    # A second run replaces every output.
    again = run_market_report(spark, prices(spark, TWO_TICKERS[:4]), f"{scratch}/report")
    assert again.returns.count() == 4 and again.most_traded.count() == 1
    assert again.profile.where(F.col("column") == "open").first()["count"] == 4


def test_ordered_parallel_write_sorts_each_file(spark, scratch):
    df = spark.range(100).select((F.col("id") * 7 % 100).alias("x")).repartition(3)
    write_table(df, f"{scratch}/o", "csv", header=True, order_by=["x"])
    files = sorted(glob.glob(f"{scratch}/o/*.csv"))
    assert len(files) == 3
    total = 0
    for path in files:
        with open(path) as f:
            values = [int(v) for v in f.read().split()[1:]]
        assert values == sorted(values)
        total += len(values)
    assert total == 100


def test_csv_fields_are_matched_by_name(spark, scratch):
    # The last ticker, made up for the test, holds a line break.
    p = prices(spark, [*TWO_TICKERS, ("2016-01-06", 1.0, 2.0, 3, "TWO\nLINES")]).withColumn("lot", F.lit(100))
    path = f"{scratch}/csv"
    write_table(p.select("lot", *reversed(PRICE_SCHEMA.names)), path, "csv", header=True)
    back = read_csv_by_name(spark, path, PRICE_SCHEMA, multi_line=True)
    assert rows(back.select(*PRICE_SCHEMA.names, F.col("lot").cast("int"))) == rows(p)
    write_table(p.drop("close"), path, "csv", header=True)
    with pytest.raises(ValueError, match="close"):
        read_csv_by_name(spark, path, PRICE_SCHEMA)
