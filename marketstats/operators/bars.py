"""Current bars: one row per ticker and date out of a feed with redeliveries and restatements.

The latest delivery of a (ticker, date) is the valid one. Identical copies count once, and a
remaining tie on ``loaded_at`` goes to the greater close (null lowest), then open, volume, high,
low and any other columns. Every caller reads the columns up to volume, so all of them agree on
the current bar.

The reduction is an aggregation with a partial step in every map task, so repeated copies
of a bar collapse before the shuffle however many there are; only one row per (ticker, date)
and task crosses the network. Per-ticker windows after it shuffle the reduced bars by ticker,
and a ticker then holds at most one bar per session: no partition outgrows the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstats.functions.returns import intraday_return

KEY = ("ticker", "date")
BAR_ORDER = ("loaded_at", "close", "open", "volume", "high", "low")


def latest_per_key(
    df: DataFrame,
    key: Sequence[str] = KEY,
    order: Sequence[str] = BAR_ORDER,
) -> DataFrame:
    """Keep, per ``key``, the row greatest by ``order`` (nulls lowest), then by the other columns.

    The output keeps the input's column order.
    """
    order = [c for c in order if c in df.columns and c not in key]
    rest = [c for c in df.columns if c not in key and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    return df.groupBy(*key).agg(best).select(
        *[F.col(c) if c in key else F.col(f"_best.{c}").alias(c) for c in df.columns]
    )


def current_bars(prices: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One current bar per (ticker, date) among the rows with a ticker.

    ``columns`` names the bar columns a caller needs beyond ticker, date, loaded_at, close,
    open and volume (all of them when None). Only those are read and carried through the
    reduction.
    """
    if columns is not None:
        wanted = set(KEY) | set(BAR_ORDER[:4]) | set(columns)
        prices = prices.select(*[c for c in prices.columns if c in wanted])
    return latest_per_key(prices.where(F.col("ticker").isNotNull()))


def monthly_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and calendar month, named by the month's first day.

    Open and close are those of the month's first and last bar, ``sessions`` counts its bars.
    """
    monthly = bars.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("sessions"),
    )
    return monthly.withColumn("return", intraday_return())


def version_history(prices: DataFrame) -> DataFrame:
    """Every delivered version of each bar with the period in which it was the current one.

    Rows of one delivery time make one version, chosen as for current bars. ``valid_to`` is null
    for the latest. The bars as known at time t are the versions with valid_from <= t and
    valid_to null or > t.
    """
    delivered = latest_per_key(
        prices.select(*KEY, *BAR_ORDER).where(F.col("ticker").isNotNull()), key=(*KEY, "loaded_at")
    )
    versions = Window.partitionBy(*KEY).orderBy("loaded_at")
    return delivered.select(
        *KEY,
        F.row_number().over(versions).alias("version"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(versions).alias("valid_to"),
    )
