"""The market report job and its stores.

Loads the feed, adds per-bar returns, stores the returns table as CSV (the model job's
input) and the daily mean series as Parquet and as one date-ordered CSV, and ranks the most
traded tickers and the most volatile ticker-years. Every store replaces what its target held.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from marketstats.operators import liquidity, profile, volatility
from marketstats.operators.bars import current_bars
from marketstats.operators.returns import daily_mean_return, with_return
from marketstats.plans.inputs import RETURNS_SQL
from marketstats.sources.schemas import DAILY_SERIES_SCHEMA
from marketstats.sources.sinks import write_table
from marketstats.sources.tables import read_csv, read_prices
from marketstats.sources.workspace import run_folder


def store_returns_table(spark: SparkSession, returns: DataFrame, path: str) -> DataFrame:
    """Write the returns table as header CSV (replacing the target) and read it back typed."""
    write_table(returns, path, "csv", header=True)
    # Texts may hold line breaks, so each of the many files is read by one task.
    return read_csv(spark, path, returns.schema, multi_line=True)


def store_daily_series(
    spark: SparkSession, daily: DataFrame, parquet_path: str, csv_path: str
) -> DataFrame:
    """Store the daily series as Parquet and as one date-ordered header CSV; read the CSV back.

    The CSV is written from the stored Parquet, so the series is computed once.
    """
    write_table(daily, parquet_path, "parquet")
    stored = spark.read.parquet(parquet_path)
    write_table(stored, csv_path, "csv", header=True, single_file=True, order_by=["date"])
    return read_csv(spark, csv_path, DAILY_SERIES_SCHEMA)


@dataclass
class MarketReport:
    returns: DataFrame
    profile: DataFrame
    daily: DataFrame
    most_traded: DataFrame
    most_volatile: DataFrame
    paths: dict[str, str] = field(default_factory=dict)


def run_market_report(
    spark: SparkSession, prices: DataFrame, out_dir: str, k: int = 20
) -> MarketReport:
    """Run the report over ``prices`` and write every output under ``out_dir``.

    The returns table is stored as Parquet first: the feed is reduced to current bars once, and
    every other output reads only the columns it needs.
    """
    paths = {
        name: f"{out_dir}/{name}"
        for name in ("returns", "returns_csv", "profile", "daily_parquet", "daily_csv", "most_traded", "most_volatile")
    }
    write_table(with_return(current_bars(prices)), paths["returns"])
    returns = spark.read.parquet(paths["returns"])
    stored_returns = store_returns_table(spark, returns, paths["returns_csv"])
    write_table(profile.table_profile(prices), paths["profile"])
    daily = store_daily_series(spark, daily_mean_return(returns), paths["daily_parquet"], paths["daily_csv"])
    totals = liquidity.ticker_traded_value(liquidity.traded_value_rows(returns))
    write_table(liquidity.most_traded(totals, k), paths["most_traded"])
    write_table(volatility.most_volatile(volatility.yearly_return_stats(returns), k), paths["most_volatile"])
    return MarketReport(
        returns=stored_returns,
        profile=spark.read.parquet(paths["profile"]),
        daily=daily,
        most_traded=spark.read.parquet(paths["most_traded"]).orderBy("position"),
        most_volatile=spark.read.parquet(paths["most_volatile"]).orderBy("position"),
        paths=paths,
    )


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full report over the feed under ``data_dir``; returns the stored returns table."""
    report = run_market_report(spark, read_prices(spark, data_dir), run_folder(spark, "market_report"))
    return report.returns


def returns_table_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The returns table stored as header CSV and read back with its schema."""
    returns = with_return(current_bars(read_prices(spark, data_dir)))
    return store_returns_table(spark, returns, f"{run_folder(spark, 'returns_table')}/returns_csv")


def daily_returns_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mean series stored as Parquet and one date-ordered CSV, read back from the CSV."""
    daily = daily_mean_return(with_return(current_bars(read_prices(spark, data_dir))))
    out = run_folder(spark, "daily_returns")
    return store_daily_series(spark, daily, f"{out}/daily_parquet", f"{out}/daily_csv")


# Result SQL (DuckDB over the tables registered as views) ------------------------------

RETURNS_TABLE_SQL = f"WITH {RETURNS_SQL} SELECT * FROM returns"
