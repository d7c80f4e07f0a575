"""Traded value ("frequency"): close times the 21-bar average volume, and its rankings.

The name follows the original report: it is a money amount in the listing currency, not a
count of trades. Each bar's value is truncated to a long before it is summed, so totals
favour tickers with long histories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstats.functions.calendar import trading_year
from marketstats.operators.topk import top_k, top_k_per_group
from marketstats.operators.windows import rolling_avg_volume

_LONG_LIMIT = 9.223372036854775807e18


def truncate_to_long(value: Column) -> Column:
    """Truncate toward zero to a long; a value a long cannot hold is an error, never wrapped."""
    return (
        F.when(value.isNull(), F.lit(None).cast("long"))
        .when(F.abs(value) < _LONG_LIMIT, value.cast("long"))
        .otherwise(F.raise_error(F.lit("traded value does not fit a bigint")).cast("long"))
    )


def with_traded_value(bars: DataFrame, preceding: int = 20) -> DataFrame:
    """Adds avg_volume (bar and ``preceding`` bars before it) and frequency to every bar.

    A bar with a null volume still takes its place in the frame.
    """
    return bars.withColumn("avg_volume", rolling_avg_volume(preceding=preceding)).withColumn(
        "frequency", truncate_to_long(F.col("close") * F.col("avg_volume"))
    )


def traded_value_rows(bars: DataFrame, preceding: int = 20) -> DataFrame:
    """Per bar: ticker, date, close, volume, avg_volume and frequency."""
    return with_traded_value(bars.select("ticker", "date", "close", "volume"), preceding)


def ticker_traded_value(values: DataFrame) -> DataFrame:
    """(ticker, total_frequency) over each ticker's whole history; null when all are null."""
    return values.groupBy("ticker").agg(F.sum("frequency").alias("total_frequency"))


def most_traded(totals: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tickers with the greatest total traded value (nulls last, ties by ticker)."""
    order = [F.col("total_frequency").desc_nulls_last(), F.col("ticker").asc()]
    return top_k(totals.select("ticker", "total_frequency"), order, k)


def yearly_traded_value(values: DataFrame) -> DataFrame:
    """(year, ticker, total_frequency) per calendar year; frames still span year ends."""
    return values.groupBy(trading_year("date").alias("year"), "ticker").agg(
        F.sum("frequency").alias("total_frequency")
    )


def most_traded_by_year(values: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` tickers with the greatest traded value that year."""
    order = [F.col("total_frequency").desc_nulls_last(), F.col("ticker").asc()]
    ranked = top_k_per_group(yearly_traded_value(values), ["year"], order, k)
    return ranked.select("year", "position", "ticker", "total_frequency")


def exchange_traded_value(
    values: DataFrame, securities: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Total traded value per listing exchange and year, with the exchange's currency.

    Bars whose ticker is not in the security master are left out. The per-ticker subtotal
    comes first so the distinct-ticker count needs no second pass over the bars.
    """
    per_ticker = values.groupBy("ticker", trading_year("date").alias("year")).agg(
        F.sum("frequency").alias("total_frequency")
    )
    listed = per_ticker.join(securities.select("ticker", "exchange"), "ticker", "inner")
    per_exchange = listed.groupBy("exchange", "year").agg(
        F.sum("total_frequency").alias("total_frequency"),
        F.count("ticker").alias("tickers"),
    )
    return per_exchange.join(exchanges.select("exchange", "currency"), "exchange", "left").select(
        "exchange", "year", "currency", "total_frequency", "tickers"
    )
