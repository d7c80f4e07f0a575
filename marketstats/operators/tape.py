"""The intraday trade tape: cleaning, bars, venue and lateness reports.

A trade is every message that carries its ``trade_id``. Cleaning reduces the messages of a
trade in one aggregation per trade_id; min and max are idempotent, so repeated identical
messages need no separate distinct pass. Bars aggregate per (ticker, period) with partial
aggregation before the shuffle, so the index tracker's tenth of all trades is pre-reduced in
every map task instead of landing whole in one reducer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstats.functions.calendar import minute_start, utc_date
from marketstats.operators.joins import broadcast_if_small
from marketstats.sources.schemas import CLEAN_TRADE_SCHEMA

CANCEL = "C"
CORRECTION = "K"
ODD_LOT = "O"


def _flag(condition: str) -> Column:
    return F.coalesce(F.col("condition") == condition, F.lit(False))


def traded_value(price: str = "price", size: str = "size") -> Column:
    """Aggregate: sum of price * size, exact.

    Prices carry at most a few decimals, so each product is an exact decimal and the sum does
    not depend on summation order; the result is returned as a double.
    """
    product = F.col(price).cast("decimal(18,6)") * F.col(size).cast("decimal(20,0)")
    return F.sum(product).cast("double")


def message_parts(tape: DataFrame) -> DataFrame:
    """Per message, what it says about its trade, in a form that ``merge_parts`` reduces."""
    is_k = _flag(CORRECTION)
    return tape.select(
        "trade_id",
        F.struct("reported_at", is_k.alias("k"), "ticker", "ts", "venue").alias("first"),
        F.struct("reported_at", is_k.alias("k"), "price", "size").alias("last"),
        _flag(CANCEL).alias("cancelled"),
        is_k.alias("corrected"),
    )


def merge_parts(parts: DataFrame, *others: Column) -> DataFrame:
    """One part per trade_id, from those of its messages or of groups of them; ``others`` are more aggregates.

    Min and max merge in any order, so parts of messages already reduced can be merged again.
    """
    return parts.groupBy("trade_id").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("cancelled").alias("cancelled"),
        F.max("corrected").alias("corrected"),
        *others,
    )


def reduced_columns() -> list[Column]:
    """The columns of a reduced trade, taken from its part."""
    return [
        F.col("trade_id"),
        F.col("first.ticker").alias("ticker"),
        F.col("first.ts").alias("ts"),
        F.col("last.price").alias("price"),
        F.col("last.size").alias("size"),
        F.col("first.venue").alias("venue"),
        F.col("corrected"),
        F.col("first.reported_at").alias("first_reported_at"),
        F.col("cancelled"),
        F.col("last.reported_at").alias("last_reported_at"),
    ]


def reduce_trades(tape: DataFrame) -> DataFrame:
    """Per trade_id: the cleaned trade plus ``cancelled`` and ``last_reported_at``."""
    return merge_parts(message_parts(tape)).select(*reduced_columns())


CLEAN_COLUMNS = tuple(CLEAN_TRADE_SCHEMA.fieldNames())


def live(trades: DataFrame) -> DataFrame:
    """Reduced trades without the cancelled ones, in the clean-trade columns."""
    return trades.where(~F.col("cancelled")).select(*CLEAN_COLUMNS)


def clean_trades(tape: DataFrame) -> DataFrame:
    """One row per live trade.

    Trades with a cancel message are dropped. Ticker, ts and venue come from the earliest
    reported message, price and size from the latest (a correction wins a tie on
    ``reported_at``). ``corrected`` tells whether a correction exists.
    """
    # The partial step of the aggregation collapses repeated messages in every map task, so
    # even a trade id carried by a large share of the tape reaches its reducer as one row per
    # task.
    return live(reduce_trades(tape))


# A long spans 2**64 values; shifting trade_id by 2**63 makes it non-negative.
_ID_SPAN = 10**20
_ID_SHIFT = 2**63


def time_then_id(ts: str = "ts", trade_id: str = "trade_id") -> Column:
    """One exact number ordered like (ts, trade_id): microseconds * 10**20 + shifted id.

    A single fixed-width decimal keeps ``min_by``/``max_by`` in Spark's hash aggregate,
    which combines map-side; an ordering struct would force a sort-based aggregate.
    """
    micros = F.unix_micros(F.col(ts)).cast("decimal(38,0)")
    ident = F.col(trade_id).cast("decimal(38,0)") + F.lit(Decimal(_ID_SHIFT))
    return (micros * F.lit(Decimal(_ID_SPAN)) + ident).cast("decimal(38,0)")


def ohlc_bars(trades: DataFrame, period: Column, name: str) -> DataFrame:
    """Open, high, low, close, volume and trade count per (ticker, period).

    Open is the price at the earliest ts (tie: smallest trade_id), close at the latest ts
    (tie: largest trade_id). ``value`` is the exact sum of price * size.
    """
    order = time_then_id()
    return trades.groupBy("ticker", period.alias(name)).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
        traded_value().alias("value"),
    )


def trade_daily_bars(trades: DataFrame) -> DataFrame:
    """Daily bars per ticker and UTC date of ts, with the volume-weighted average price."""
    bars = ohlc_bars(trades, utc_date("ts"), "date")
    return bars.select(
        "ticker", "date", "open", "high", "low", "close", "volume", "trades",
        (F.col("value") / F.col("volume")).alias("vwap"),
    )


def trade_minute_bars(trades: DataFrame) -> DataFrame:
    """One-minute bars per ticker; minutes without trades are absent."""
    bars = ohlc_bars(trades, minute_start("ts"), "minute")
    return bars.select("ticker", "minute", "open", "high", "low", "close", "volume", "trades")


def trade_traded_value(trades: DataFrame) -> DataFrame:
    """Per ticker over the whole tape: shares, trades, traded value and VWAP."""
    totals = trades.groupBy("ticker").agg(
        F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
        traded_value().alias("value"),
    )
    return totals.withColumn("vwap", F.col("value") / F.col("volume"))


def venue_share(trades: DataFrame) -> DataFrame:
    """Per UTC date and venue: shares, trades and the venue's share of that day's volume."""
    per_venue = trades.groupBy(utc_date("ts").alias("date"), "venue").agg(
        F.sum("size").alias("volume"), F.count(F.lit(1)).alias("trades")
    )
    # One row per (date, venue) reaches this window: a few dozen rows per date.
    day_total = F.sum("volume").over(Window.partitionBy("date"))
    return per_venue.withColumn("share", F.col("volume") / day_total)


def late_trade_report(tape: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Per venue and UTC date of ts: original messages, late ones and next-day ones."""
    originals = tape.where(F.col("condition").isNull() | (F.col("condition") == ODD_LOT)).dropDuplicates()
    lag_micros = F.unix_micros("reported_at") - F.unix_micros("ts")
    date = utc_date("ts")
    report = originals.groupBy("venue", date.alias("date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(lag_micros > delay_seconds * 1_000_000, 1)).alias("late"),
        F.count(F.when(utc_date("reported_at") > date, 1)).alias("next_day"),
    )
    return report.withColumn("late_share", F.col("late") / F.col("messages"))


def bar_reconciliation(trade_bars: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Trade-built daily bars beside the vendor's bars for the same ticker and date."""
    t = trade_bars.select(
        "ticker", "date",
        F.col("open").alias("trade_open"),
        F.col("close").alias("trade_close"),
        F.col("volume").alias("trade_volume"),
    )
    v = vendor_bars.select(
        "ticker", "date",
        F.col("open").alias("vendor_open"),
        F.col("close").alias("vendor_close"),
        F.col("volume").alias("vendor_volume"),
    )
    both = t.join(v, ["ticker", "date"], "inner")
    return both.select(
        "ticker", "date", "trade_open", "vendor_open", "trade_close", "vendor_close",
        "trade_volume", "vendor_volume",
        F.try_divide(F.col("trade_close") - F.col("vendor_close"), F.col("vendor_close")).alias("close_diff"),
        F.try_divide(F.col("trade_volume").cast("double"), F.col("vendor_volume")).alias("volume_ratio"),
    )


def session_vwap(trades: DataFrame, exchanges: DataFrame) -> DataFrame:
    """VWAP per ticker, exchange and UTC date over live trades executed in the exchange's session.

    The venue decides which exchange a trade belongs to; off-exchange trades and those outside
    the session hours (start included, end not) are left out.
    """
    hours = exchanges.select("exchange", _minute("session_open_utc").alias("opens"), _minute("session_close_utc").alias("closes"))
    minute = F.floor(F.pmod(F.unix_micros("ts"), F.lit(86_400_000_000)) / 60_000_000)
    totals = (
        trades.join(broadcast_if_small(hours), F.col("venue") == F.col("exchange"))
        .where((minute >= F.col("opens")) & (minute < F.col("closes")))
        .groupBy("ticker", "exchange", utc_date("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("trades"), F.sum("size").alias("volume"), traded_value().alias("value"))
    )
    return totals.withColumn("vwap", F.col("value") / F.col("volume")).drop("value")


def _minute(time: str):
    """Minute of the day of an ``HH:MM`` text."""
    return F.substring(time, 1, 2).cast("int") * 60 + F.substring(time, 4, 2).cast("int")


def running_vwap(trades: DataFrame) -> DataFrame:
    """Per live trade, the shares and VWAP of its ticker's UTC day up to and including it.

    Trades are ordered by ts, then trade_id. Sums run within each minute, and every minute starts from
    the totals of the day's earlier ones, so a much traded ticker spreads over as many tasks as it has
    minutes. ``trades`` is read twice and should be stored.
    """
    minute = F.floor(F.unix_micros("ts") / 60_000_000)
    product = F.col("price").cast("decimal(18,6)") * F.col("size").cast("decimal(20,0)")
    # A key without nulls lets the sums and the join share one exchange of the trades.
    name = F.coalesce(F.concat(F.lit("="), "ticker"), F.lit(""))
    keyed = trades.select("trade_id", name.alias("name"), "ts", "price", "size", minute.alias("minute"))
    per_minute = keyed.groupBy("name", "minute").agg(F.sum("size").alias("size"), F.sum(product).alias("value"))
    earlier = (
        Window.partitionBy("name", F.floor(F.col("minute") / 1440)).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    )
    before = per_minute.select(
        "name",
        "minute",
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("size_before"),
        F.coalesce(F.sum("value").over(earlier), F.lit(0)).alias("value_before"),
    )
    so_far = Window.partitionBy("name", "minute").orderBy("ts", "trade_id").rowsBetween(Window.unboundedPreceding, 0)
    valued = keyed.repartition("name", "minute").withColumn("value", product)
    running = valued.withColumn("size", F.sum("size").over(so_far)).withColumn("value", F.sum("value").over(so_far))
    volume = F.col("size") + F.col("size_before")
    value = F.col("value") + F.col("value_before")
    return running.join(before, ["name", "minute"]).select(
        "trade_id",
        F.when(F.col("name") != "", F.substr("name", F.lit(2))).alias("ticker"),
        "ts",
        "price",
        volume.alias("running_volume"),
        (value.cast("double") / volume).alias("running_vwap"),
    )


def trading_bursts(trades: DataFrame, pause_seconds: int = 60) -> DataFrame:
    """Stretches in which a ticker trades without a pause longer than ``pause_seconds``.

    A trade exactly that long after the one before it still belongs to the burst. Trades are first
    joined into stretches within each hour; only those meet per ticker, so a much traded ticker,
    whose stretches are long, sends few rows.
    """
    pause = pause_seconds * 1_000_000

    def begins(start: Column, end_before: Column) -> Column:
        return F.coalesce((start - end_before > pause).cast("bigint"), F.lit(1))

    hourly = Window.partitionBy("ticker", "hour").orderBy("at", "trade_id")
    at = F.unix_micros("ts")
    timed = trades.select("trade_id", "ticker", "ts", "price", "size", at.alias("at"), F.floor(at / 3_600_000_000).alias("hour"))
    order = time_then_id()
    stretches = (
        timed.withColumn("begins", begins(F.col("at"), F.lag("at").over(hourly)))
        .withColumn("stretch", F.sum("begins").over(hourly))
        .groupBy("ticker", "hour", "stretch")
        .agg(
            F.min("ts").alias("started"),
            F.max("ts").alias("ended"),
            F.count(F.lit(1)).alias("trades"),
            F.sum("size").alias("volume"),
            F.min_by("price", order).alias("open"),
            F.max_by("price", order).alias("close"),
        )
    )
    whole = Window.partitionBy("ticker").orderBy("started")
    return (
        stretches.withColumn("begins", begins(F.unix_micros("started"), F.unix_micros(F.lag("ended").over(whole))))
        .withColumn("burst", F.sum("begins").over(whole))
        .groupBy("ticker", "burst")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("trades").alias("trades"),
            F.sum("volume").alias("volume"),
            F.min_by("open", "started").alias("open"),
            F.max_by("close", "started").alias("close"),
        )
        .drop("burst")
    )
