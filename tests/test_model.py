"""The model queries against a numpy least-squares fit of the same rows (taken from SQL)."""

import numpy as np
import pytest

from marketstats.operators import model as m
from marketstats.plans import open_price_model as q
from tests.compare import duck

FEATURES_NO_LOOKAHEAD = q.PRICE_FEATURES_SQL.replace(
    "ROWS BETWEEN 30 PRECEDING AND CURRENT ROW", "ROWS BETWEEN 31 PRECEDING AND 1 PRECEDING"
)


def model_frame(data_dir, features_sql=q.PRICE_FEATURES_SQL):
    split_sql = q.TRAIN_TEST_ASSIGNMENT_SQL.replace(q.PRICE_FEATURES_SQL.split("SELECT * FROM features")[0],
                                                    features_sql.split("SELECT * FROM features")[0])
    _, rows = duck(data_dir, split_sql.replace(
        "SELECT ticker, date,\n  CASE",
        "SELECT ticker, date, open, prev_open, prev_close, avg_close_price,\n  CASE"))
    return rows


def lstsq(rows):
    x = np.array([[1.0, r[3], r[4], r[5]] for r in rows])
    y = np.array([r[2] for r in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    return beta, x, y


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def exact(sf):
    rows = model_frame(sf)
    train = [r for r in rows if r[-1] == "train"]
    test = [r for r in rows if r[-1] == "test"]
    beta, x, y = lstsq(train)
    return {"rows": rows, "train": train, "test": test, "beta": beta, "x": x, "y": y}


def test_coefficients(spark, sf, exact):
    got = {r.term: r.coefficient for r in q.linear_regression_fit(spark, sf).collect()}
    want = dict(zip(("intercept", "prev_open", "prev_close", "avg_close_price"), exact["beta"]))
    for term, value in want.items():
        assert got[term] == pytest.approx(value, rel=1e-6)


def test_residuals_and_metrics(spark, sf, exact):
    beta, x, y = exact["beta"], exact["x"], exact["y"]
    fitted = x @ beta
    res = q.training_residuals(spark, sf).collect()
    assert len(res) == len(exact["train"])
    want = {(r[0], r[1]): f for r, f in zip(exact["train"], fitted)}
    for r in res:
        assert r.prediction == pytest.approx(want[(r.ticker, r.date)], rel=1e-6)
        assert r.residual == pytest.approx(r.label - r.prediction, abs=1e-9)
    assert abs(sum(r.residual for r in res)) < 1e-6 * len(res) * float(np.mean(y))

    m = q.training_metrics(spark, sf).first()
    sse = float(((y - fitted) ** 2).sum())
    assert m.n_train == len(y)
    assert m.rmse == pytest.approx(np.sqrt(sse / len(y)), rel=1e-6)
    assert m.r2 == pytest.approx(1 - sse / float(((y - y.mean()) ** 2).sum()), rel=1e-6)
    assert m.explained_variance == pytest.approx(float(((fitted - y.mean()) ** 2).sum()) / len(y), rel=1e-6)


def test_holdout(spark, sf, exact):
    beta = exact["beta"]
    test = exact["test"]
    xt = np.array([[1.0, r[3], r[4], r[5]] for r in test])
    yt = np.array([r[2] for r in test])
    pred = xt @ beta
    got = {(r.ticker, r.date): r.prediction for r in q.holdout_predictions(spark, sf).collect()}
    assert len(got) == len(test)
    for r, p in zip(test, pred):
        assert got[(r[0], r[1])] == pytest.approx(p, rel=1e-6)
    m = q.holdout_metrics(spark, sf).first()
    sse = float(((yt - pred) ** 2).sum())
    assert m.n_test == len(yt)
    assert m.rmse == pytest.approx(np.sqrt(sse / len(yt)), rel=1e-6)
    assert m.r2 == pytest.approx(1 - sse / float(((yt - yt.mean()) ** 2).sum()), rel=1e-6)

    job = q.open_price_model(spark, sf).collect()
    assert {(r.ticker, r.date) for r in job} == set(got)
    assert all(r.prediction == pytest.approx(got[(r.ticker, r.date)], rel=1e-9) for r in job)


def test_split_is_disjoint_complete_and_near_three_quarters(exact):
    rows = exact["rows"]
    assert len(exact["train"]) + len(exact["test"]) == len(rows)
    assert 0.72 < len(exact["train"]) / len(rows) < 0.78


def test_no_lookahead(spark, sf):
    rows = model_frame(sf, FEATURES_NO_LOOKAHEAD)
    train = [r for r in rows if r[-1] == "train"]
    test = [r for r in rows if r[-1] == "test"]
    beta, _, _ = lstsq(train)
    xt = np.array([[1.0, r[3], r[4], r[5]] for r in test])
    rmse = float(np.sqrt(((np.array([r[2] for r in test]) - xt @ beta) ** 2).mean()))
    got = q.open_model_no_lookahead(spark, sf).collect()
    coefs = {r.term: r.coefficient for r in got}
    for term, value in zip(("intercept", "prev_open", "prev_close", "avg_close_price"), beta):
        assert coefs[term] == pytest.approx(value, rel=1e-6)
    assert all(r.test_rmse == pytest.approx(rmse, rel=1e-6) for r in got)


def test_time_split(spark, sf, exact):
    import datetime as dt

    rows = exact["rows"]
    train = [r for r in rows if r[1] < dt.date(2018, 1, 1)]
    test = [r for r in rows if r[1] >= dt.date(2018, 1, 1)]
    beta, _, _ = lstsq(train)
    xt = np.array([[1.0, r[3], r[4], r[5]] for r in test])
    yt = np.array([r[2] for r in test])
    err = yt - xt @ beta
    got = q.open_model_time_split(spark, sf).first()
    assert (got.n_train, got.n_test) == (len(train), len(test))
    assert got.test_rmse == pytest.approx(float(np.sqrt((err**2).mean())), rel=1e-6)
    assert got.test_r2 == pytest.approx(1 - float((err**2).sum()) / float(((yt - yt.mean()) ** 2).sum()), rel=1e-6)


def test_per_ticker(spark, sf, exact):
    rows = exact["rows"]
    got = {r.ticker: r for r in q.per_ticker_open_model(spark, sf).collect()}
    tickers = sorted({r[0] for r in rows})
    for t in tickers:
        mine = [r for r in rows if r[0] == t]
        if len(mine) < 10:
            assert t not in got
            continue
        beta, x, y = lstsq(mine)
        g = got[t]
        assert g.n == len(mine)
        assert [g.intercept, g.b_prev_open, g.b_prev_close, g.b_avg_close_price] == pytest.approx(list(beta), rel=1e-6)
        assert g.rmse == pytest.approx(float(np.sqrt(((y - x @ beta) ** 2).mean())), rel=1e-6)


def test_per_ticker_collinear(spark):
    from marketstats.operators.model import per_ticker_fit

    data = [("C", i, float(i), float(i), float(2 * i), 3.0 * i + (i % 3)) for i in range(12)]
    df = spark.createDataFrame(data, "ticker string, date int, prev_open double, prev_close double, "
                                     "avg_close_price double, label double")
    r = per_ticker_fit(df).first()
    x = np.array([[1.0, d[2]] for d in data])
    y = np.array([d[5] for d in data])
    b = np.linalg.lstsq(x, y, rcond=None)[0]
    assert r.n == 12 and r.intercept is None and r.b_prev_open is None
    assert r.rmse == pytest.approx(float(np.sqrt(((y - x @ b) ** 2).mean())), rel=1e-6)


def test_saved_model_scores_like_the_fitted_one(spark, sf, exact):
    beta = exact["beta"]
    got = q.saved_model_scoring(spark, sf).collect()
    assert len(got) == len(exact["rows"])
    want = {(r[0], r[1]): (r[-1], float(np.dot([1.0, r[3], r[4], r[5]], beta))) for r in exact["rows"]}
    for r in got:
        split, p = want[(r.ticker, r.date)]
        assert r.split == split
        assert r.prediction == pytest.approx(p, rel=1e-6)


def test_formula_features_with_fewer_than_two_sectors(spark):
    schema = "ticker string, date date, open double, prev_open double, prev_close double, avg_close_price double, label double, sector string"
    row = ("AAA", None, 1.0, 2.0, 3.0, 4.0, 1.0)
    one = spark.createDataFrame([(*row, "x"), (*row, "x")], schema)
    assert [r.features for r in m.feature_arrays(one, m.SECTOR_FORMULA).collect()] == [[2.0, 3.0, 4.0]] * 2
    assert m.feature_arrays(one.limit(0), m.SECTOR_FORMULA).count() == 0
    two = one.union(spark.createDataFrame([(*row, "y")], schema))
    assert sorted(r.features for r in m.feature_arrays(two, m.SECTOR_FORMULA).collect()) == [[2, 3, 4, 0], [2, 3, 4, 1], [2, 3, 4, 1]]
