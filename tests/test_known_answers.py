"""Hand-computed answers for small tables."""

import pytest
from pyspark.sql import functions as F

from marketstats.functions.calendar import trading_year
from marketstats.operators import liquidity, profile, volatility
from marketstats.operators import model as m
from marketstats.operators.bars import current_bars
from marketstats.operators.returns import daily_mean_return, daily_return_series, with_return
from tests.helpers import TWO_TICKERS, prices, ramp


def by_key(df, *cols):
    return {tuple(r[c] for c in ("ticker", "date")): tuple(r[c] for c in cols) for r in df.collect()}


def test_two_tickers_returns_value_and_features(spark):
    bars = current_bars(prices(spark, TWO_TICKERS))
    r = with_return(bars)
    got = sorted((x.ticker, str(x.date), x["return"]) for x in r.collect())
    assert [g[2] for g in got] == [10.0, -5.0, 2.5, 0.0, -2.0, 1.25, -3.33]

    tv = liquidity.traded_value_rows(bars).orderBy("ticker", "date")
    assert [x.frequency for x in tv.collect()] == [1100, 1567, 2053, 3003, 49000, 60770, 58009]

    f = m.price_features(bars).orderBy("ticker", "date").collect()
    assert [x.prev_open for x in f] == [0, 10, 11, 10, 0, 50, 40]
    assert [x.prev_close for x in f] == [0, 11, 10.45, 10.25, 0, 49, 40.5]
    assert [x.avg_close_price for x in f] == [11.0, 10.73, 10.57, 10.93, 49.0, 44.75, 39.5]
    assert m.model_rows(m.price_features(bars)).count() == 5


def test_two_tickers_reports(spark):
    r = with_return(current_bars(prices(spark, TWO_TICKERS)))
    daily = daily_return_series(daily_mean_return(r)).collect()
    assert [x.daily_return for x in daily] == [10.0, -3.5, 1.88, -1.67]

    top = liquidity.most_traded(liquidity.ticker_traded_value(liquidity.traded_value_rows(r))).collect()
    assert [(x.position, x.ticker, x.total_frequency) for x in top] == [(1, "BBB", 167779), (2, "AAA", 7723)]

    vol = volatility.most_volatile(volatility.yearly_return_stats(r)).collect()
    assert [tuple(x) for x in vol] == [
        (1, 2015, "AAA", 2.5, 10.61, 168.43),
        (2, 2016, "BBB", -1.04, 3.24, 51.43),
        (3, 2016, "AAA", 1.25, 1.77, 28.1),
        (4, 2015, "BBB", -2.0, None, None),
    ]


def test_profile(spark):
    p = {x.column: x for x in profile.table_profile(prices(spark, TWO_TICKERS)).collect()}
    o = p["open"]
    assert (o["count"], o["min"], o["max"]) == (7, 10.0, 50.0)
    assert o["mean"] == pytest.approx(23.285714, abs=1e-6)
    assert o["stddev"] == pytest.approx(16.680470, abs=1e-6)
    assert (p["date"].min_text, p["date"].max_text) == ("2015-12-30", "2016-01-05")
    assert (p["ticker"].min_text, p["ticker"].max_text, p["ticker"]["count"]) == ("AAA", "BBB", 7)
    assert p["high"]["count"] == 0 and p["high"]["mean"] is None


def test_ramp_frame_edges(spark):
    bars = current_bars(prices(spark, ramp()))
    tv = liquidity.traded_value_rows(bars).orderBy("date").collect()
    f = m.price_features(bars).orderBy("date").collect()
    expected = {1: (100, 1), 21: (1100, 11), 22: (1200, 11.5), 31: (2100, 16), 32: (2200, 17), 40: (3000, 25)}
    for row, (vol, close) in expected.items():
        assert tv[row - 1].avg_volume == vol
        assert f[row - 1].avg_close_price == close
    total = liquidity.ticker_traded_value(liquidity.traded_value_rows(bars)).first().total_frequency
    assert total == 1471000


def test_no_lookahead_frame_ends_before_the_bar(spark):
    bars = current_bars(prices(spark, ramp()))
    f = m.price_features(bars, include_current=False).orderBy("date").collect()
    assert f[0].avg_close_price is None
    assert f[1].avg_close_price == 1.0
    assert f[39].avg_close_price == 24.0  # bars 9..39


REGRESSION = [
    (1, 1, 1, 4.5, -0.5), (1, 1, 3, 3.5, 0.5), (1, 3, 1, 11.5, 0.5), (1, 3, 3, 8.5, -0.5),
    (3, 1, 1, 9.5, 0.5), (3, 1, 3, 6.5, -0.5), (3, 3, 1, 14.5, -0.5), (3, 3, 3, 13.5, 0.5),
]


def regression_rows(spark, rows=REGRESSION):
    data = [(f"T{i}", i, float(a), float(b), float(c), float(y)) for i, (a, b, c, y, *_) in enumerate(rows)]
    return spark.createDataFrame(data, "ticker string, date int, prev_open double, prev_close double, "
                                       "avg_close_price double, label double")


def test_regression_known_solution(spark):
    train = regression_rows(spark)
    model = m.fit_open_price_model(train)
    coefs = {r.term: r.coefficient for r in m.coefficients(spark, model).collect()}
    assert coefs == pytest.approx({"intercept": 1, "prev_open": 2, "prev_close": 3, "avg_close_price": -1}, abs=1e-9)
    metrics = m.training_metrics(spark, model).first()
    assert metrics.n_train == 8
    assert metrics.rmse == pytest.approx(0.5, abs=1e-9)
    assert metrics.r2 == pytest.approx(56 / 57, abs=1e-9)
    assert metrics.explained_variance == pytest.approx(14, abs=1e-9)
    res = {r.date: r.residual for r in m.residuals(model, train).collect()}
    assert [res[i] for i in range(8)] == pytest.approx([r[4] for r in REGRESSION], abs=1e-9)


def test_regression_without_rows_is_an_error(spark):
    with pytest.raises(ValueError):
        m.fit_open_price_model(regression_rows(spark).where("label < 0"))


def test_identical_predictors_still_predict(spark):
    rows = [(a, a, c, y, 0) for a, _, c, y, _ in REGRESSION]
    train = regression_rows(spark, rows)
    model = m.fit_open_price_model(train)
    pred = m.predictions(model, train)
    # Least-squares fitted values are unique even when the slopes are not.
    import numpy as np

    x = np.array([[1, a, c] for a, _, c, _, _ in rows], float)
    y = np.array([r[3] for r in rows])
    fitted = x @ np.linalg.lstsq(x, y, rcond=None)[0]
    got = [r.prediction for r in pred.orderBy("date").collect()]
    assert got == pytest.approx(list(fitted), abs=1e-6)


def test_edge_cases(spark):
    # Made-up bars: zero and null opens, a null close, a null volume, rounding ties and a
    # ticker with one bar.
    rows = [
        ("2016-01-04", 0.0, 10.0, 100, "ZRO"),
        ("2016-01-05", 10.0, 11.0, None, "ZRO"),
        ("2016-01-06", 10.0, None, 300, "ZRO"),
        ("2016-01-07", 10.0, 12.0, 400, "ZRO"),
        ("2016-01-08", None, 12.0, 500, "ZRO"),
        ("2016-01-04", 800.0, 801.0, 10, "HLF"),
        ("2016-01-05", 800.0, 799.0, 10, "HLF"),
        ("2016-01-11", None, 5.0, 10, "NUL"),
        ("2016-01-12", 7.0, 7.0, 10, "ONE"),
    ]
    bars = current_bars(prices(spark, rows))
    r = {(x.ticker, str(x.date)): x["return"] for x in with_return(bars).collect()}
    assert r[("ZRO", "2016-01-04")] is None
    assert r[("ZRO", "2016-01-06")] is None
    assert r[("HLF", "2016-01-04")] == 0.13
    assert r[("HLF", "2016-01-05")] == -0.13

    daily = {str(x.date): x.daily_return for x in daily_mean_return(with_return(bars)).collect()}
    assert "2016-01-11" in daily and daily["2016-01-11"] is None

    tv = {(x.ticker, str(x.date)): x for x in liquidity.traded_value_rows(bars).collect()}
    assert tv[("ZRO", "2016-01-05")].avg_volume == 100  # the null volume takes a place only
    assert tv[("ZRO", "2016-01-06")].frequency is None  # null close
    assert tv[("ZRO", "2016-01-06")].avg_volume == 200

    rows_in = {(x.ticker, str(x.date)) for x in m.model_rows(m.price_features(bars)).collect()}
    assert ("ZRO", "2016-01-05") not in rows_in  # follows a zero open
    assert ("ZRO", "2016-01-07") not in rows_in  # follows a null close
    assert ("ZRO", "2016-01-06") in rows_in
    assert not any(t == "ONE" for t, _ in rows_in)
    feats = {(x.ticker, str(x.date)): x for x in m.price_features(bars).collect()}
    assert feats[("ZRO", "2016-01-07")].avg_close_price == 11.0  # null close skipped: (10+11+12)/3


def test_unparsable_date_gives_null_year(spark):
    df = spark.createDataFrame([("2016-05-01",), ("not-a-date",)], "date string")
    assert [r.y for r in df.select(trading_year("date", "yyyy-MM-dd").alias("y")).collect()] == [2016, None]


def test_traded_value_overflow_is_an_error(spark):
    bars = current_bars(prices(spark, [("2016-01-04", 1.0, 1e300, 10, "BIG")]))
    with pytest.raises(Exception):
        liquidity.traded_value_rows(bars).collect()


def test_rank_ties_go_to_the_first_ticker(spark):
    df = spark.createDataFrame([("B", 5), ("A", 5), ("C", 9), ("D", None)], "ticker string, total_frequency long")
    got = [(r.position, r.ticker) for r in liquidity.most_traded(df, k=2).collect()]
    assert got == [(1, "C"), (2, "A")]
    got = [r.ticker for r in liquidity.most_traded(df, k=10).collect()]
    assert got == ["C", "A", "B", "D"]


def test_latest_delivery_and_tie_break(spark):
    import datetime as dt

    early, late = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    rows = [
        ("2016-01-04", 1.0, 1.0, 1, "X", early),
        ("2016-01-04", 2.0, 2.0, 2, "X", late),
        ("2016-01-04", 2.0, 2.0, 2, "X", late),
        ("2016-01-05", 3.0, None, 3, "X", late),
        ("2016-01-05", 3.0, 4.0, 3, "X", late),
        ("2016-01-06", 3.0, 4.0, 3, None, late),
    ]
    bars = current_bars(prices(spark, rows)).orderBy("date").collect()
    assert [(str(b.date), b.close) for b in bars] == [("2016-01-04", 2.0), ("2016-01-05", 4.0)]


def test_extra_columns_pass_through(spark):
    df = prices(spark, TWO_TICKERS).withColumn("note", F.lit("x"))
    r = with_return(current_bars(df))
    assert r.columns[-2:] == ["note", "return"]
    assert {x.note for x in r.collect()} == {"x"}


def test_formula_features_and_split(spark):
    bars = current_bars(prices(spark, TWO_TICKERS))
    feats = m.drop_warmup_rows(m.price_features(bars))
    assert feats.count() == 5
    assembled = m.formula_features(feats).orderBy("ticker", "date").collect()
    assert [list(r.features) for r in assembled][0] == [10.0, 11.0, 10.73]
    assert [r.label for r in assembled][0] == 11.0
    train, test = m.train_test_split(feats)
    keys = lambda df: {(r.ticker, r.date) for r in df.collect()}
    assert keys(train) | keys(test) == keys(feats) and not keys(train) & keys(test)


def test_csv_inference(spark, scratch):
    from marketstats.sources.sinks import write_table
    from marketstats.sources.tables import read_csv

    df = prices(spark, TWO_TICKERS)
    write_table(df, f"{scratch}/p", "csv")
    back = read_csv(spark, f"{scratch}/p")
    assert dict(back.dtypes)["open"] == "double" and dict(back.dtypes)["date"] == "date"
    assert back.count() == 7
