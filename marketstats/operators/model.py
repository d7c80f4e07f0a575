"""The opening-price model: features, model rows, split, fit, diagnostics and predictions.

open ~ prev_open + prev_close + avg_close_price, fitted by ordinary least squares with an
intercept. The fit is MLlib's normal-equation solver: one distributed pass builds the 4x4
Gram matrix and only that matrix reaches the Spark driver.

By default the moving average includes the day's own close, as the original model did;
that is look-ahead, since the close is not known at the open. ``include_current=False``
ends the average at the previous bar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from marketstats.functions.split import split_label, trains
from marketstats.operators.joins import broadcast_if_small
from marketstats.operators.windows import lag_or_zero, rolling_avg_close

FEATURES = ("prev_open", "prev_close", "avg_close_price")
TERMS = ("intercept",) + FEATURES


def price_features(bars: DataFrame, window: int = 31, include_current: bool = True) -> DataFrame:
    """Per bar: previous open and close (0 on a ticker's first bar) and the exact rolling close.

    The three windows share one partitioning and ordering, so Spark evaluates them in a
    single Window operator.
    """
    return bars.select(
        "ticker",
        "date",
        "open",
        "close",
        lag_or_zero("open").alias("prev_open"),
        lag_or_zero("close").alias("prev_close"),
        rolling_avg_close(preceding=window - 1, include_current=include_current).alias("avg_close_price"),
    )


OPEN_PRICE_FORMULA = "open ~ prev_open + prev_close + avg_close_price"


def formula_features(df: DataFrame, formula: str = OPEN_PRICE_FORMULA) -> DataFrame:
    """Apply an R-style formula: adds ``features`` (the terms in order) and ``label``."""
    return RFormula(formula=formula, featuresCol="features", labelCol="label").fit(df).transform(df)


SECTOR_FORMULA = f"{OPEN_PRICE_FORMULA} + sector"


def with_sector(rows: DataFrame, securities: DataFrame) -> DataFrame:
    """``rows`` with the ticker's sector, 'none' when it has none or is unknown."""
    sectors = securities.select("ticker", "sector")
    return rows.join(sectors, "ticker", "left").withColumn("sector", F.coalesce("sector", F.lit("none")))


def _varies(rows: DataFrame, column: str) -> bool:
    return rows.select(column).distinct().limit(2).count() > 1


def feature_arrays(rows: DataFrame, formula: str) -> DataFrame:
    """(ticker, date, label, features): a formula's terms as one array of numbers per row.

    A text column becomes one value per distinct text but the last, 1 where the row has that
    text, in descending frequency (ties by text). A text column with fewer than two distinct texts
    tells no row from another and adds nothing.
    """
    label, terms = formula.split("~")
    texts = {f.name for f in rows.schema.fields if f.dataType == StringType()}
    terms = [t for t in map(str.strip, terms.split("+")) if t not in texts or _varies(rows, t)]
    encoded = formula_features(rows.drop("label"), f"{label} ~ {' + '.join(terms)}")
    return encoded.select("ticker", "date", "label", vector_to_array("features").alias("features"))


def _usable(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c)


def model_rows(features: DataFrame) -> DataFrame:
    """Rows that enter the model: ``label`` = open and the three features present.

    A zero previous open marks a ticker's first bar, so first bars and bars after a null or
    zero open drop out. The windows were computed before this filter.
    """
    keep = _usable("open")
    for c in FEATURES:
        keep = keep & _usable(c)
    return drop_warmup_rows(features).where(keep).withColumn("label", F.col("open"))


def drop_warmup_rows(features: DataFrame) -> DataFrame:
    """Rows whose previous open is neither zero nor null: a ticker's first bar and bars after
    a zero or null open drop out (the windows were computed before)."""
    return features.where(F.col("prev_open") != 0)


def train_test_split(
    rows: DataFrame, fraction: float = 0.75, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """(train, test): a reproducible split by a hash of (seed, ticker, date)."""
    side = trains(fraction=fraction, seed=seed)
    return rows.where(side), rows.where(~side)


def with_split(rows: DataFrame) -> DataFrame:
    """Adds ``split`` = 'train' or 'test' from a hash of ticker and date (about 75% train)."""
    return rows.withColumn("split", split_label())


def open_price_pipeline() -> Pipeline:
    features = RFormula(formula=OPEN_PRICE_FORMULA, featuresCol="features", labelCol="label")
    regression = LinearRegression(
        featuresCol="features",
        labelCol="label",
        predictionCol="prediction",
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
    )
    return Pipeline(stages=[features, regression])


def fit_open_price_model(train: DataFrame) -> PipelineModel:
    """Least-squares fit on the training rows. No training rows is an error."""
    if train.isEmpty():
        raise ValueError("the opening-price model has no training rows")
    return open_price_pipeline().fit(train)


def regression_of(model: PipelineModel):
    return model.stages[-1]


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(term, coefficient): the intercept and each named slope."""
    lr = regression_of(model)
    values = [float(lr.intercept)] + [float(v) for v in lr.coefficients.toArray()]
    return spark.createDataFrame(list(zip(TERMS, values)), "term string, coefficient double")


def training_metrics(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row: n_train, rmse, r2 and explained_variance (squared price units) on training rows."""
    s = regression_of(model).summary
    row = (int(s.numInstances), float(s.rootMeanSquaredError), float(s.r2), float(s.explainedVariance))
    return spark.createDataFrame([row], "n_train bigint, rmse double, r2 double, explained_variance double")


def predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus ``prediction``; the assembled feature vector is dropped."""
    return model.transform(rows).drop("features")


def residuals(model: PipelineModel, train: DataFrame) -> DataFrame:
    """Per training row: label, prediction and residual = label - prediction."""
    scored = predictions(model, train)
    return scored.select(
        "ticker", "date", "label", "prediction", (F.col("label") - F.col("prediction")).alias("residual")
    )


def fit_metrics(scored: DataFrame) -> DataFrame:
    """One row over scored rows: n, rmse and r2 (SST around these rows' mean label).

    r2 is null when all labels are equal.
    """
    err = F.col("label") - F.col("prediction")
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.var_pop("label").alias("var"),
    )
    return stats.select(
        "n",
        F.sqrt("mse").alias("rmse"),
        (F.lit(1.0) - F.try_divide("mse", "var")).alias("r2"),
    )


# Per-group least squares ---------------------------------------------------------------

_MOMENT_PAIRS = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i:]]


def group_moments(rows: DataFrame, group: str = "ticker") -> DataFrame:
    """Per group: count, means and centred co-moments of the features and the label.

    Spark's covariance aggregates merge their running sums in a numerically stable way, so
    nearly collinear prices keep their precision.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("label").alias("m_label"), F.var_pop("label").alias("c_label")]
    aggs += [F.avg(c).alias(f"m_{c}") for c in FEATURES]
    aggs += [F.covar_pop(a, b).alias(f"c_{a}__{b}") for a, b in _MOMENT_PAIRS]
    aggs += [F.covar_pop(c, "label").alias(f"c_{c}__label") for c in FEATURES]
    return rows.groupBy(group).agg(*aggs)


GROUP_FIT_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("n", LongType()),
        StructField("intercept", DoubleType()),
        StructField("b_prev_open", DoubleType()),
        StructField("b_prev_close", DoubleType()),
        StructField("b_avg_close_price", DoubleType()),
        StructField("rmse", DoubleType()),
    ]
)

# Relative size under which a singular value of the standardized feature covariance
# counts as zero: the features are then collinear and the slopes are not unique.
COLLINEAR_TOLERANCE = 1e-9


def _group_solver(features: tuple[str, ...], columns: list[str], tolerance: float):
    """The per-batch solver for ``per_ticker_fit``.

    Built as a closure so Spark ships it to the executors by value: tasks need numpy and
    pandas, not this package.
    """

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(features)
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                d = r._asdict()
                cov = np.empty((k, k))
                for i, a in enumerate(features):
                    for j, b in enumerate(features):
                        lo, hi = (a, b) if i <= j else (b, a)
                        cov[i, j] = d[f"c_{lo}__{hi}"]
                cxy = np.array([d[f"c_{c}__label"] for c in features])
                scale = np.sqrt(np.clip(np.diag(cov), 0, None))
                unique = False
                if (scale > 0).all():
                    sv = np.linalg.svd(cov / np.outer(scale, scale), compute_uv=False)
                    unique = sv[-1] > tolerance * sv[0]
                beta, *_ = np.linalg.lstsq(cov, cxy, rcond=None)
                rmse = float(np.sqrt(max(d["c_label"] - float(beta @ cxy), 0.0)))
                if unique:
                    means = np.array([d[f"m_{c}"] for c in features])
                    coefs = [d["m_label"] - float(beta @ means), *map(float, beta)]
                else:
                    coefs = [None] * (k + 1)
                out.append((d["ticker"], int(d["n"]), *coefs, rmse))
            yield pd.DataFrame(out, columns=columns)

    return solve


def per_ticker_fit(rows: DataFrame, min_rows: int = 10) -> DataFrame:
    """Least squares per ticker, for tickers with at least ``min_rows`` model rows.

    The per-ticker moments come from one Spark aggregation; the small per-ticker systems are
    solved with numpy inside the tasks. Collinear features give null coefficients, while the
    rmse is still the least-squares value.
    """
    moments = group_moments(rows).where(F.col("n") >= min_rows)
    solver = _group_solver(FEATURES, GROUP_FIT_SCHEMA.fieldNames(), COLLINEAR_TOLERANCE)
    return moments.mapInPandas(solver, GROUP_FIT_SCHEMA)


def market_beta(returns: DataFrame, daily: DataFrame, min_pairs: int = 20) -> DataFrame:
    """Per ticker: pairs of (daily mean, own return) and the least-squares slope between them.

    ``daily`` has one row per date, so its size is bounded by the calendar; it is
    materialized and broadcast after a row-count check.
    """
    market = broadcast_if_small(daily.select("date", "daily_return"), materialize=True)
    pairs = returns.select("ticker", "date", "return").join(market, "date", "left")
    both = F.col("return").isNotNull() & F.col("daily_return").isNotNull()
    x = F.when(both, F.col("daily_return"))
    stats = pairs.groupBy("ticker").agg(
        F.count(x).alias("n"),
        F.covar_pop(x, F.when(both, F.col("return"))).alias("cov"),
        F.var_pop(x).alias("var"),
    )
    beta = F.when((F.col("n") >= min_pairs) & (F.col("var") != 0), F.col("cov") / F.col("var"))
    return stats.select("ticker", "n", beta.alias("beta"))
