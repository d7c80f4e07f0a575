"""Approximate quantiles and distinct counts, and heavy hitters.

``percentile_approx`` and ``approx_count_distinct`` keep a mergeable sketch per group, so
they aggregate partially in every map task and a hot group costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstats.functions.calendar import utc_date

# percentile_approx accuracy: the rank error is at most n / ACCURACY.
ACCURACY = 10_000


def return_quantiles(returns: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per ticker: the count and approximate 5th, 50th and 95th percentile of its returns."""
    q = F.percentile_approx("return", [0.05, 0.5, 0.95], accuracy)
    stats = returns.where(F.col("return").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return stats.select("ticker", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p05", "p50", "p95"))])


def daily_median_return(returns: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per date: the count and approximate median of the non-null returns."""
    return returns.where(F.col("return").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("return", 0.5, accuracy).alias("median")
    )


def trade_size_quantiles(trades: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per ticker: live trades and the approximate median and 99th percentile trade size."""
    stats = trades.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("size", [0.5, 0.99], accuracy).alias("q")
    )
    return stats.select("ticker", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def distinct_tickers_per_day(tape: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date of ts: messages (exact) and distinct symbols (HyperLogLog++)."""
    return tape.groupBy(utc_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("ticker", rsd).alias("tickers"),
    )


def heavy_hitters(tape: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols carrying at least ``share`` of all messages, with their message counts.

    The counts are exact: a per-symbol count aggregates partially in every map task, so its
    shuffle carries one row per symbol and task however hot a symbol is. The total comes
    from a scalar subquery rather than a round trip through the Spark driver.
    """
    counts = tape.groupBy("ticker").agg(F.count(F.lit(1)).alias("count"))
    total = tape.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("count") >= total * share)


def size_sketches(trades: DataFrame) -> DataFrame:
    """(ticker, date, sketch): a mergeable KLL sketch of the trade sizes of each ticker and UTC day.

    A sketch takes a few kilobytes whatever the number of trades. Stored once, the sketches of any
    period can be merged without reading the trades again.
    """
    return trades.groupBy("ticker", utc_date("ts").alias("date")).agg(F.kll_sketch_agg_bigint("size").alias("sketch"))


def merged_quantiles(sketches: DataFrame, period: Column, name: str) -> DataFrame:
    """Per ticker and ``period`` of ``date``: the trades, approximate median and 99th percentile size.

    The rank of a returned size is within about 1.7% of the trades of the exact one's.
    """
    merged = sketches.groupBy("ticker", period.alias(name)).agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return merged.select(
        "ticker",
        name,
        F.kll_sketch_get_n_bigint("sketch").alias("n"),
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.99)).alias("p99"),
    )
