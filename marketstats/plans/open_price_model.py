"""The opening-price model job and its queries.

The job reads the stored returns table, builds lag and moving-average features, drops
warm-up and incomplete rows, splits them 75/25 by a hash of (ticker, date), fits the linear
regression on the training rows, and reports coefficients, training diagnostics, residuals
and predictions for the held-out rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstats.operators import model as m
from marketstats.operators.profile import RETURNS_COLUMNS, table_profile
from marketstats.plans import inputs
from marketstats.plans.inputs import RETURN_COLUMNS, current_bars_sql
from marketstats.plans.market_report import returns_table_store, store_returns_table
from marketstats.sources.sinks import write_table
from marketstats.sources.workspace import run_folder


def split_rows(
    spark: SparkSession, returns: DataFrame, folder: str, include_current: bool = True
) -> DataFrame:
    """Model rows with their train/test side, written once as Parquet under ``folder``.

    The fit and every diagnostic read this table, so the windows run once, and the lineage
    is cut at a columnar copy on shared storage that survives lost executors.
    """
    rows = m.with_split(m.model_rows(m.price_features(returns, include_current=include_current)))
    path = f"{folder}/model_rows"
    write_table(rows, path)
    return spark.read.parquet(path)


def train_of(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train")


def test_of(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "test")


@dataclass
class OpenPriceModel:
    model: PipelineModel
    coefficients: DataFrame
    training_metrics: DataFrame
    residuals: DataFrame
    predictions: DataFrame
    model_path: str
    profile: DataFrame


def run_open_price_model(spark: SparkSession, returns: DataFrame, out_dir: str) -> OpenPriceModel:
    """Profile the returns table, fit, diagnose and predict; the model and every output are written under ``out_dir``."""
    write_table(table_profile(returns, RETURNS_COLUMNS), f"{out_dir}/profile")
    rows = split_rows(spark, returns, out_dir)
    model = m.fit_open_price_model(train_of(rows))
    model_path = f"{out_dir}/model"
    model.write().overwrite().save(model_path)
    coefs = m.coefficients(spark, model)
    metrics = m.training_metrics(spark, model)
    write_table(coefs, f"{out_dir}/coefficients")
    write_table(metrics, f"{out_dir}/training_metrics")
    write_table(m.residuals(model, train_of(rows)), f"{out_dir}/residuals")
    held_out = m.predictions(model, test_of(rows)).select(
        "ticker", "date", "open", *m.FEATURES, "prediction"
    )
    write_table(held_out, f"{out_dir}/predictions")
    return OpenPriceModel(
        model=model,
        coefficients=spark.read.parquet(f"{out_dir}/coefficients"),
        training_metrics=spark.read.parquet(f"{out_dir}/training_metrics"),
        residuals=spark.read.parquet(f"{out_dir}/residuals"),
        predictions=spark.read.parquet(f"{out_dir}/predictions"),
        model_path=model_path,
        profile=spark.read.parquet(f"{out_dir}/profile"),
    )


def open_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole model job from the stored returns table; returns held-out predictions."""
    out = run_folder(spark, "open_price_model")
    stored = store_returns_table(spark, inputs.returns(spark, data_dir, inputs.ALL_COLUMNS), f"{out}/returns_csv")
    return run_open_price_model(spark, stored, out).predictions


# Single-step queries ---------------------------------------------------------------------


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current bar: previous open and close and the exact 31-bar average close."""
    return m.price_features(inputs.bars(spark, data_dir, inputs.RETURN_COLUMNS))


def model_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows entering the model, with label (the open) and the feature array."""
    rows = m.model_rows(m.price_features(inputs.bars(spark, data_dir, inputs.RETURN_COLUMNS)))
    return rows.select("ticker", "date", "label", F.array(*m.FEATURES).alias("features"))


def formula_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model rows under a formula that adds the ticker's sector to the price features."""
    rows = m.model_rows(m.price_features(inputs.bars(spark, data_dir, inputs.RETURN_COLUMNS)))
    path = f"{run_folder(spark, 'formula_features')}/rows"
    write_table(m.with_sector(rows, inputs.securities(spark, data_dir)), path)
    return m.feature_arrays(spark.read.parquet(path), m.SECTOR_FORMULA)


def returns_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the stored returns table, as the model job loads it."""
    return table_profile(returns_table_store(spark, data_dir), RETURNS_COLUMNS)


def train_test_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model row's side, 'train' or 'test', from the hash split."""
    rows = m.with_split(m.model_rows(m.price_features(inputs.bars(spark, data_dir, inputs.RETURN_COLUMNS))))
    return rows.select("ticker", "date", "split")


def _fitted(spark: SparkSession, data_dir: str, include_current: bool = True):
    bars = inputs.bars(spark, data_dir, inputs.RETURN_COLUMNS)
    rows = split_rows(spark, bars, run_folder(spark, "open_price_model_rows"), include_current)
    return rows, m.fit_open_price_model(train_of(rows))


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intercept and each named slope of the fit on the training rows."""
    _, model = _fitted(spark, data_dir)
    return m.coefficients(spark, model)


def training_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training row: label, prediction and residual."""
    rows, model = _fitted(spark, data_dir)
    return m.residuals(model, train_of(rows))


def training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training RMSE, R-squared and explained variance of the fit."""
    _, model = _fitted(spark, data_dir)
    return m.training_metrics(spark, model)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction for every held-out (test) row."""
    rows, model = _fitted(spark, data_dir)
    return m.predictions(model, test_of(rows)).select("ticker", "date", "label", "prediction")


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R-squared of the fit measured on the held-out rows."""
    rows, model = _fitted(spark, data_dir)
    stats = m.fit_metrics(m.predictions(model, test_of(rows)))
    return stats.select(F.col("n").alias("n_test"), "rmse", "r2")


def open_model_no_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with the moving average ending at the previous bar; coefficients and test RMSE."""
    rows, model = _fitted(spark, data_dir, include_current=False)
    test_rmse = m.fit_metrics(m.predictions(model, test_of(rows))).first()["rmse"]
    return m.coefficients(spark, model).withColumn("test_rmse", F.lit(test_rmse).cast("double"))


def open_model_time_split(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2018, 1, 1)
) -> DataFrame:
    """Trained on bars before ``cutoff``, tested on the rest."""
    rows = split_rows(
        spark, inputs.bars(spark, data_dir, inputs.RETURN_COLUMNS), run_folder(spark, "open_price_model_rows")
    )
    train = rows.where(F.col("date") < F.lit(cutoff))
    test = rows.where(F.col("date") >= F.lit(cutoff))
    model = m.fit_open_price_model(train)
    stats = m.fit_metrics(m.predictions(model, test))
    n_train = regression_n(model)
    return stats.select(
        F.lit(n_train).cast("long").alias("n_train"),
        F.col("n").alias("n_test"),
        F.col("rmse").alias("test_rmse"),
        F.col("r2").alias("test_r2"),
    )


def regression_n(model: PipelineModel) -> int:
    """Training rows of a fitted model."""
    return int(m.regression_of(model).summary.numInstances)


def per_ticker_open_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regression fitted separately per ticker (tickers with at least 10 rows)."""
    return m.per_ticker_fit(m.model_rows(m.price_features(inputs.bars(spark, data_dir, inputs.RETURN_COLUMNS))))


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted model, replacing what the folder held."""
    model.write().overwrite().save(path)
    return path


def score_saved_model(path: str, rows: DataFrame) -> DataFrame:
    """Load a saved model and score ``rows`` (model rows with their split)."""
    loaded = PipelineModel.load(path)
    return m.predictions(loaded, rows).select("ticker", "date", "split", "label", "prediction")


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, then load it back and score every model row."""
    rows, model = _fitted(spark, data_dir)
    path = save_model(model, f"{run_folder(spark, 'saved_model')}/model")
    return score_saved_model(path, rows)


# Result SQL (DuckDB over the tables registered as views) ------------------------------

_FEATURES_CTE = f"""{current_bars_sql(RETURN_COLUMNS)},
w AS (SELECT ticker, date, open, close,
        LAG(open, 1, 0) OVER (PARTITION BY ticker ORDER BY date) AS prev_open,
        LAG(close, 1, 0) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
        SUM(CAST(ROUND(close * 1000000) AS BIGINT)) OVER f AS s,
        COUNT(close) OVER f AS n
      FROM current_bars
      WINDOW f AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 30 PRECEDING AND CURRENT ROW)),
features AS (SELECT ticker, date, open, close, prev_open, prev_close,
        CASE WHEN n > 0 THEN SIGN(s) * ((2 * ABS(s) + n * 10000) // (2 * n * 10000)) / 100.0 END
          AS avg_close_price
      FROM w),
model_rows AS (SELECT * FROM features WHERE prev_open <> 0 AND open IS NOT NULL
        AND prev_close IS NOT NULL AND avg_close_price IS NOT NULL)"""

PRICE_FEATURES_SQL = f"WITH {_FEATURES_CTE} SELECT * FROM features"

MODEL_INPUT_ROWS_SQL = f"""WITH {_FEATURES_CTE}
SELECT ticker, date, open AS label, [prev_open, prev_close, avg_close_price] AS features FROM model_rows"""

TRAIN_TEST_ASSIGNMENT_SQL = f"""WITH {_FEATURES_CTE}
SELECT ticker, date,
  CASE WHEN ('0x' || substr(md5('42|' || ticker || '|' || strftime(date, '%Y-%m-%d')), 1, 8))::UBIGINT
            < 0.75 * 4294967296 THEN 'train' ELSE 'test' END AS split
FROM model_rows"""
