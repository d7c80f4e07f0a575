"""Price history adjusted for splits and dividends, and what is measured on it.

Each bar gets a ``base``: the previous bar's close as it would have stood without the splits and
dividends that took effect since. Returns, indexes and long comparisons start from it, so that a
split is no fall and a dividend no loss. A ticker has at most one bar and one action per date, so
no per-ticker window outgrows the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstats.functions.returns import percent_change


def _apply(state: Column, action: Column) -> Column:
    """One action on (base, splits): the dividend comes off first, then the split divides."""
    ratio = F.coalesce(action["split_ratio"], F.lit(1.0))
    base = F.try_divide(state["base"] - F.coalesce(action["dividend"], F.lit(0.0)), ratio)
    after = F.struct(base.alias("base"), (state["splits"] * ratio).alias("splits"))
    return F.when((ratio > 0) & (base > 0), after).otherwise(state)


def with_base(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """(ticker, date, close, volume, prev_close, base, splits) per bar.

    An action belongs to the first bar on or after its ex-date, as a bar may be missing on the
    ex-date itself. Actions with a split ratio of zero or less, or that would leave no positive
    base, are ignored. ``splits`` is the product of the ratios applied. A ticker's first bar has
    neither ``prev_close`` nor ``base``.

    Bars and actions pass one exchange by ticker together, in place of a range join.
    """
    nothing = F.lit(None)
    events = bars.select("ticker", "date", "close", "volume", nothing.alias("action")).unionByName(
        actions.select(
            "ticker",
            F.col("ex_date").alias("date"),
            nothing.alias("close"),
            nothing.alias("volume"),
            F.struct("ex_date", "split_ratio", "dividend").alias("action"),
        )
    )
    is_bar = F.col("action").isNull()
    # Latest first, and the bar of a date before its action: the last bar seen is the next one.
    back = Window.partitionBy("ticker").orderBy(F.desc("date"), is_bar.desc())
    bar_date = F.last(F.when(is_bar, F.col("date")), ignorenulls=True).over(
        back.rowsBetween(Window.unboundedPreceding, 0)
    )
    per_bar = (
        events.withColumn("bar_date", bar_date)
        .where(F.col("bar_date").isNotNull())
        .groupBy("ticker", F.col("bar_date").alias("date"))
        .agg(
            F.max("close").alias("close"),
            F.max("volume").alias("volume"),
            F.sort_array(F.collect_list("action")).alias("actions"),
        )
    )
    # Looking back in descending order is ``lead``; later windows then share this order.
    previous = F.lead("close").over(Window.partitionBy("ticker").orderBy(F.desc("date")))
    start = F.struct(F.col("prev_close").alias("base"), F.lit(1.0).alias("splits"))
    return (
        per_bar.withColumn("prev_close", previous)
        .withColumn("state", F.aggregate("actions", start, _apply))
        .select("ticker", "date", "close", "volume", "prev_close", "state.base", "state.splits")
    )


def adjusted_bars(based: DataFrame) -> DataFrame:
    """(ticker, date, close, adj_close, adj_volume, adj_return) from ``with_base``.

    Prices and volumes are put on the footing of the ticker's last bar, which stays as it is. The
    return is in percent, null on the first bar.
    """
    later = (
        Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    )
    price_factor = F.coalesce(F.product(F.col("base") / F.col("prev_close")).over(later), F.lit(1.0))
    volume_factor = F.coalesce(F.product("splits").over(later), F.lit(1.0))
    return based.select(
        "ticker",
        "date",
        "close",
        (F.col("close") * price_factor).alias("adj_close"),
        (F.col("volume") * volume_factor).alias("adj_volume"),
        percent_change("base", "close").alias("adj_return"),
    )


def market_index(based: DataFrame, securities: DataFrame) -> DataFrame:
    """(exchange, date, members, level): a capitalization-weighted index per listing exchange.

    Members of a date are the exchange's tickers with a bar on it and an earlier one, weighted by
    shares outstanding times the earlier close. Dividends are reinvested. The level starts at 100
    and stays where it is on a date without members.
    """
    listed = securities.where(F.col("shares_outstanding") > 0).select("ticker", "exchange", "shares_outstanding")
    weight = F.col("shares_outstanding") * F.col("prev_close")
    daily = (
        based.join(listed, "ticker")
        .groupBy("exchange", "date")
        .agg(
            F.count("prev_close").alias("members"),
            F.try_divide(F.sum(weight * F.col("close") / F.col("base")), F.sum(weight)).alias("growth"),
        )
    )
    so_far = Window.partitionBy("exchange").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    level = F.lit(100.0) * F.product(F.coalesce("growth", F.lit(1.0))).over(so_far)
    return daily.select("exchange", "date", "members", level.alias("level"))


def momentum_backtest(adjusted: DataFrame, lookback: int = 12, held_share: int = 10) -> DataFrame:
    """Month by month, the return of holding last year's greatest risers beside the market's.

    A ticker is eligible in a month when it has a price for the month before and for ``lookback``
    months before that; their quotient is its momentum. One in ``held_share`` of the eligible,
    rounded up, is held (ties by ticker). A ticker without a bar in the month returns 0. Only
    prices from before a month decide what it holds.
    """
    number = F.year("date") * 12 + F.month("date") - 1
    monthly = adjusted.groupBy("ticker", number.alias("number")).agg(F.max_by("adj_close", "date").alias("price"))
    traded = monthly.select("number").distinct()

    def price_at(offset: int) -> Column:
        return F.first("price").over(Window.partitionBy("ticker").orderBy("number").rangeBetween(offset, offset))

    # Each row is the month before the one in which the ticker may be held.
    eligible = (
        monthly.select(
            "ticker",
            (F.col("number") + 1).alias("number"),
            (F.col("price") / price_at(-lookback)).alias("momentum"),
            F.coalesce((price_at(1) / F.col("price") - 1) * 100, F.lit(0.0)).alias("return"),
        )
        .where(F.col("momentum").isNotNull())
        .join(traded, "number", "left_semi")
    )
    # A month holds at most one row per listed ticker.
    month = Window.partitionBy("number")
    rank = F.row_number().over(month.orderBy(F.desc("momentum"), "ticker"))
    held = F.col("rank") <= F.ceil(F.col("eligible") / held_share)
    results = (
        eligible.withColumn("rank", rank)
        .withColumn("eligible", F.count(F.lit(1)).over(month))
        .groupBy("number")
        .agg(
            F.count(F.lit(1)).alias("eligible"),
            F.count(F.when(held, 1)).alias("held"),
            F.avg(F.when(held, F.col("return"))).alias("portfolio_return"),
            F.avg("return").alias("market_return"),
        )
    )
    # One row per month is left, so a single ordered window is small whatever the input.
    so_far = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    value = F.lit(100.0) * F.product(1 + F.col("portfolio_return") / 100).over(so_far)
    first_day = F.make_date(F.floor(F.col("number") / 12).cast("int"), F.col("number") % 12 + 1, F.lit(1))
    return results.select(
        first_day.alias("month"), "eligible", "held", "portfolio_return", "market_return", value.alias("portfolio_value")
    )
