"""Open-to-close returns and the per-date and per-sector series built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstats.functions.numeric import exact_mean, exact_stddev
from marketstats.functions.returns import close_to_close_return, intraday_return
from marketstats.operators.windows import previous


def with_return(bars: DataFrame, name: str = "return") -> DataFrame:
    """Every column of ``bars`` plus the open-to-close return in percent (2 places)."""
    return bars.withColumn(name, intraday_return())


def daily_mean_return(returns: DataFrame) -> DataFrame:
    """(date, daily_return): exact mean of the non-null returns per date, each ticker equal.

    Dates whose returns are all null stay, with a null mean. Unordered; see
    ``daily_return_series`` for the date-ordered series.
    """
    return returns.groupBy("date").agg(exact_mean("return").alias("daily_return"))


def daily_return_series(daily: DataFrame) -> DataFrame:
    """The daily series in ascending date."""
    return daily.orderBy("date")


def market_breadth(returns: DataFrame) -> DataFrame:
    """Per date, bars that rose, fell, stayed flat or have no return."""
    r = F.col("return")
    return returns.groupBy("date").agg(
        F.count(F.when(r > 0, 1)).alias("advancing"),
        F.count(F.when(r < 0, 1)).alias("declining"),
        F.count(F.when(r == 0, 1)).alias("unchanged"),
        F.count(F.when(r.isNull(), 1)).alias("missing"),
    )


def daily_return_dispersion(returns: DataFrame) -> DataFrame:
    """Per date, the count and rounded sample deviation of the non-null returns."""
    return returns.groupBy("date").agg(
        F.count("return").alias("n"),
        F.round(exact_stddev("return"), 2).alias("dispersion"),
    )


def sector_daily_return(returns: DataFrame, securities: DataFrame) -> DataFrame:
    """Exact mean return per (sector, date) over bars whose ticker is in the security master.

    A null sector is its own group. ``tickers`` counts the bars with a non-null return.
    """
    master = securities.select("ticker", "sector")
    joined = returns.select("ticker", "date", "return").join(master, "ticker", "inner")
    return joined.groupBy("sector", "date").agg(
        exact_mean("return").alias("daily_return"),
        F.count("return").alias("tickers"),
    )


def close_to_close_returns(bars: DataFrame) -> DataFrame:
    """Per bar, the previous bar's close and the close-to-close return in percent."""
    return bars.select(
        "ticker", "date", "close", previous("close").alias("prev_close")
    ).withColumn("ctc_return", close_to_close_return())
