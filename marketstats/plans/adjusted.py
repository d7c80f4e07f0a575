"""Jobs on price history adjusted for splits and dividends."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstats.operators import adjusted, comovement, liquidity, risk, volatility
from marketstats.operators.quality import curated_bars
from marketstats.sources.sinks import write_table
from marketstats.sources.tables import read_prices, read_table
from marketstats.sources.workspace import run_folder


@dataclass
class AdjustedReport:
    bars: DataFrame
    most_traded: DataFrame
    most_volatile: DataFrame


def run_adjusted_report(
    spark: SparkSession, bars: DataFrame, actions: DataFrame, out_dir: str, k: int = 20
) -> AdjustedReport:
    """Write the adjusted bars and both rankings on them under ``out_dir``.

    The rankings read the stored bars, so the history is adjusted once.
    """
    write_table(adjusted.adjusted_bars(adjusted.with_base(bars, actions)), f"{out_dir}/bars")
    stored = spark.read.parquet(f"{out_dir}/bars")
    values = liquidity.traded_value_rows(
        stored.select("ticker", "date", F.col("adj_close").alias("close"), F.col("adj_volume").alias("volume"))
    )
    returns = stored.select("ticker", "date", F.col("adj_return").alias("return"))
    write_table(liquidity.most_traded(liquidity.ticker_traded_value(values), k), f"{out_dir}/most_traded")
    write_table(volatility.most_volatile(volatility.yearly_return_stats(returns), k), f"{out_dir}/most_volatile")
    return AdjustedReport(
        bars=stored,
        most_traded=spark.read.parquet(f"{out_dir}/most_traded"),
        most_volatile=spark.read.parquet(f"{out_dir}/most_volatile"),
    )


def _based(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjusted.with_base(
        curated_bars(read_prices(spark, data_dir)), read_table(spark, data_dir, "corporate_actions")
    )


def split_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with adjusted close, volume and return; also stores the rankings on them."""
    bars = curated_bars(read_prices(spark, data_dir))
    actions = read_table(spark, data_dir, "corporate_actions")
    return run_adjusted_report(spark, bars, actions, run_folder(spark, "adjusted_report")).bars


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A capitalization-weighted index per listing exchange, dividends reinvested."""
    return adjusted.market_index(_based(spark, data_dir), read_table(spark, data_dir, "securities"))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns of holding the past year's greatest risers, beside the market's."""
    return adjusted.momentum_backtest(adjusted.adjusted_bars(_based(spark, data_dir)))


def adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ticker, date, adj_return) of all bars that have one."""
    bars = adjusted.adjusted_bars(_based(spark, data_dir))
    return bars.where("adj_return IS NOT NULL").select("ticker", "date", "adj_return")


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ticker, the peers in its sector whose returns move most closely with its own."""
    series = comovement.return_series(adjusted_returns(spark, data_dir))
    return comovement.correlated_peers(series, read_table(spark, data_dir, "securities"))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The few common factors behind the returns of all shares, with each share's exposure to them."""
    path = f"{run_folder(spark, 'return_factors')}/series"
    write_table(comovement.return_series(adjusted_returns(spark, data_dir)), path)
    return comovement.return_factors(spark.read.parquet(path))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each share's history cut into periods of steady volatility."""
    return risk.volatility_regimes(comovement.return_series(adjusted_returns(spark, data_dir)))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily loss each share should exceed once in 100 sessions, and how past forecasts held."""
    return risk.value_at_risk(comovement.return_series(adjusted_returns(spark, data_dir)))
