"""Return statistics per ticker and calendar year, and their rankings.

Rounding cascades as in the original report: the mean and the deviation are rounded to two
places, and the annualized volatility scales the already rounded deviation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstats.functions.calendar import trading_year
from marketstats.functions.numeric import exact_mean, exact_rolling_stddev, exact_stddev
from marketstats.operators.topk import top_k, top_k_per_group
from marketstats.operators.windows import trailing

TRADING_DAYS = 252


def annualized(stddev: str = "stddev", trading_days: int = TRADING_DAYS):
    """round(stddev * sqrt(trading_days), 2); the same factor applies to partial years."""
    return F.round(F.col(stddev) * math.sqrt(trading_days), 2)


def yearly_return_stats(returns: DataFrame, trading_days: int = TRADING_DAYS) -> DataFrame:
    """(year, ticker, average_return, stddev, annualized_volatility).

    The deviation is the sample one from exact integer sums, null with fewer than two
    returns.
    """
    stats = returns.groupBy(trading_year("date").alias("year"), "ticker").agg(
        exact_mean("return").alias("average_return"),
        F.round(exact_stddev("return"), 2).alias("stddev"),
    )
    return stats.withColumn("annualized_volatility", annualized("stddev", trading_days))


def most_volatile(stats: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` ticker-years with the highest annualized volatility, across all years."""
    order = [
        F.col("annualized_volatility").desc_nulls_last(),
        F.col("year").asc(),
        F.col("ticker").asc(),
    ]
    cols = ["year", "ticker", "average_return", "stddev", "annualized_volatility"]
    return top_k(stats.select(*cols), order, k)


def most_volatile_by_sector(stats: DataFrame, securities: DataFrame, k: int = 5) -> DataFrame:
    """Per (sector, year), the ``k`` tickers with the highest annualized volatility."""
    joined = stats.join(securities.select("ticker", "sector"), "ticker", "inner")
    order = [F.col("annualized_volatility").desc_nulls_last(), F.col("ticker").asc()]
    ranked = top_k_per_group(joined, ["sector", "year"], order, k)
    return ranked.select("sector", "year", "position", "ticker", "annualized_volatility")


def rolling_volatility(
    returns: DataFrame, bars: int = 21, trading_days: int = TRADING_DAYS
) -> DataFrame:
    """Per bar, the rounded sample deviation of returns over the last ``bars`` bars, annualized."""
    dev = F.round(exact_rolling_stddev("return", trailing(bars)), 2)
    return (
        returns.select("ticker", "date", "return")
        .withColumn("rolling_stddev", dev)
        .withColumn("annualized_volatility", annualized("rolling_stddev", trading_days))
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Per ticker, the deepest fall of the close from its running peak, in percent.

    Bars are taken in date order; closes that are null or not positive are skipped. The
    peak is the greatest close so far (on equal closes, the latest); the trough is the bar
    where close / peak - 1 is lowest (on a tie, the earliest). ``max_drawdown`` is
    round((trough - peak) / peak * 100, 2), 0 when the close never falls below its peak.
    The running peak is a window over each ticker's own bars, so no partition outgrows one
    ticker's history.
    """
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    priced = bars.where(F.col("close") > 0).select("ticker", "date", "close")
    peak = F.max(F.struct("close", "date")).over(w)
    with_peak = priced.withColumn("peak", peak).withColumn(
        "fall", F.col("close") / F.col("peak.close") - 1
    )
    # Lowest fall first; on a tie the earliest trough wins.
    worst = F.min(F.struct("fall", "date", "close", "peak"))
    agg = with_peak.groupBy("ticker").agg(worst.alias("w"))
    return agg.select(
        "ticker",
        F.col("w.peak.date").alias("peak_date"),
        F.col("w.peak.close").alias("peak_close"),
        F.col("w.date").alias("trough_date"),
        F.col("w.close").alias("trough_close"),
        F.round(
            (F.col("w.close") - F.col("w.peak.close")) / F.col("w.peak.close") * 100, 2
        ).alias("max_drawdown"),
    )
