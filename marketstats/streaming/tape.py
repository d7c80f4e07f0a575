"""Streaming jobs over the trade tape.

Every batch reduces its messages to one row per trade (first message, latest message, cancel and
correction flags) and appends these versions to a log partitioned by trade date and batch id. Where
a trade has a version already, the new one starts from it and names the batch it replaces, so a
message that arrives hours after its trade still finds it. Earlier versions are found by trade id,
for which a batch reads only the ids of the log, and only where they lie in its own range of ids.
Bars and leaderboards are then computed only from what a batch changes or finalizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marketstats.functions.calendar import minute_start, utc_date, utc_day_end
from marketstats.operators import tape as ops
from marketstats.operators.joins import broadcast_if_small
from marketstats.operators.topk import top_k
from marketstats.sources.schemas import TRADE_SCHEMA
from marketstats.streaming.sources import run_available

_PART = (
    "trade_id bigint, first struct<reported_at: timestamp, k: boolean, ticker: string, ts: timestamp, venue: string>, "
    "last struct<reported_at: timestamp, k: boolean, price: double, size: bigint>, cancelled boolean, corrected boolean"
)
LOG_SCHEMA = f"{_PART}, replaces int, trade_date date, batch int"


class TradeLog:
    """Versions of trades, partitioned by trade date (UTC date of ``date_of``) and batch."""

    def __init__(self, spark: SparkSession, path: str, date_of: str = "first.ts"):
        self.spark = spark
        self.path = path
        self.date_of = date_of

    def _read(self, folders: str = "") -> DataFrame:
        """The log, or those of its folders that match; none before the first trade."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).option("basePath", self.path).parquet(f"{self.path}{folders}")
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def append(self, parts: DataFrame, batch_id: int) -> None:
        """Merge a batch's parts and write them; a replayed batch replaces its own first attempt."""
        (
            ops.merge_parts(parts, F.max("replaces").alias("replaces"))
            .withColumn("trade_date", utc_date(self.date_of))
            .withColumn("batch", F.lit(batch_id))
            .sortWithinPartitions("trade_date", self.date_of)  # so that readers can skip pages by time
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("trade_date", "batch")
            .parquet(self.path)
        )

    def batch(self, batch_id: int) -> DataFrame:
        """The versions one batch wrote. Only its own folders are listed, one per trade date it touched."""
        return self._read(f"/trade_date=*/batch={batch_id}")

    def earlier(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """The latest version before ``batch_id`` of every trade that has one of ``messages``."""
        none = self.spark.createDataFrame([], LOG_SCHEMA)
        low, high = messages.agg(F.min("trade_id"), F.max("trade_id")).first()
        if batch_id == 0 or low is None:
            return none
        log = self._read().where((F.col("batch") < batch_id) & F.col("trade_id").between(low, high))
        found = (
            log.select("trade_id", "batch")
            .join(messages.select("trade_id"), "trade_id", "left_semi")
            .groupBy("trade_id")
            .agg(F.max("batch").alias("batch"))
        )
        # Written first: once their number is known, the few versions needed are read without a shuffle.
        path = f"{self.path}_found/batch={batch_id}"
        found.select("trade_id", F.col("batch").alias("version")).write.mode("overwrite").parquet(path)
        found = self.spark.read.schema("trade_id bigint, version int").parquet(path)
        since = found.agg(F.min("version")).first()[0]
        if since is None:
            return none
        same = (log["trade_id"] == found["trade_id"]) & (log["batch"] == found["version"])
        return log.where(F.col("batch") >= since).join(broadcast_if_small(found), same, "left_semi")

    def current(self, dates: Column | None = None) -> DataFrame:
        """The latest version of every trade, optionally only of trade dates matching ``dates``.

        ``dates`` is a Column predicate on ``trade_date``; it prunes partitions.
        """
        log = self._read()
        if dates is not None:
            log = log.where(dates)
        replaced = log.where(F.col("replaces").isNotNull()).select("trade_id", F.col("replaces").alias("batch"))
        return log.join(broadcast_if_small(replaced), ["trade_id", "batch"], "left_anti")


class StreamClock:
    """Stream time: the latest ``reported_at`` seen, in UTC microseconds, one entry per batch.

    Stream time never decreases, so the time before batch N is the entry of batch N - 1:
    each batch reads one small folder, however long the stream has run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _at(self, batch_id: int) -> int | None:
        try:
            return self.spark.read.parquet(f"{self.path}/batch={batch_id}").first()[0]
        except AnalysisException:
            return None

    def latest(self) -> int | None:
        try:
            return self.spark.read.parquet(self.path).agg(F.max("time_us")).first()[0]
        except AnalysisException:
            return None

    def advance(self, batch_id: int, batch_time_us: int | None) -> tuple:
        """Record the batch's time; returns (time before this batch, time after it)."""
        prev = self._at(batch_id - 1) if batch_id > 0 else None
        now = max([t for t in (prev, batch_time_us) if t is not None], default=None)
        self.spark.createDataFrame([(now,)], "time_us bigint").write.mode("overwrite").parquet(
            f"{self.path}/batch={batch_id}"
        )
        return prev, now


_MICROS_PER_MINUTE = 60_000_000
_EPOCH = dt.datetime(1970, 1, 1)


def _utc(micros: int) -> dt.datetime:
    return _EPOCH + dt.timedelta(microseconds=micros)


def _micros(delta: dt.timedelta) -> int:
    return int(delta.total_seconds()) * 1_000_000 + delta.microseconds


def _batch_time(updates: DataFrame) -> int | None:
    return updates.agg(F.max(F.unix_micros("last.reported_at"))).first()[0]


def _live(versions: DataFrame) -> DataFrame:
    return ops.live(versions.select(*ops.reduced_columns()))


class _TradeStream:
    """Shared plumbing: the log of trades, the clock and the foreachBatch loop."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir
        self.log = TradeLog(spark, f"{out_dir}/trades_log")
        self.clock = StreamClock(spark, f"{out_dir}/clock")
        self.checkpoint = f"{out_dir}/_checkpoint"

    def admitted(self, messages: DataFrame) -> DataFrame:
        return messages

    def counted(self, messages: DataFrame, earlier: DataFrame) -> DataFrame:
        """Those of a batch's messages that count, given the earlier versions of their trades."""
        return messages

    def process(self, messages: DataFrame, batch_id: int) -> None:
        messages = self.admitted(messages)
        earlier = self.log.earlier(messages, batch_id)
        new = ops.message_parts(self.counted(messages, earlier)).withColumn("replaces", F.lit(None).cast("int"))
        old = earlier.withColumn("replaces", F.col("batch")).select(*new.columns)
        self.log.append(new.unionByName(old), batch_id)
        # Everything after reads the written versions, so a batch is reduced only once.
        written = self.log.batch(batch_id)
        prev, now = self.clock.advance(batch_id, _batch_time(written))
        self.after_batch(written, earlier, batch_id, prev, now)

    def after_batch(self, updates: DataFrame, earlier: DataFrame, batch_id: int, prev, now) -> None:
        pass

    def run(self, messages: DataFrame) -> None:
        run_available(messages.writeStream.foreachBatch(self.process), self.checkpoint)


class TradeDailyBarStream(_TradeStream):
    """Daily bars from the tape; a message counts when reported within ``grace`` of its day's end.

    A date's bars are written once stream time passes the end of the date plus ``grace``:
    no admissible message can arrive after that. ``flush`` writes the remaining dates when
    the input is known to be complete.
    """

    def __init__(self, spark: SparkSession, out_dir: str, grace: dt.timedelta = dt.timedelta(hours=1)):
        super().__init__(spark, out_dir)
        self.grace = grace
        self.bars_path = f"{out_dir}/bars"

    def admitted(self, messages: DataFrame) -> DataFrame:
        limit = utc_day_end("ts") + F.expr(f"INTERVAL {int(self.grace.total_seconds())} SECONDS")
        return messages.where(F.col("reported_at") <= limit)

    def final_through(self, time_us: int) -> dt.date:
        """The last UTC date whose bars are final at stream time ``time_us``.

        Messages reported exactly at the limit may still follow, so it has to be past.
        """
        return _utc(time_us - 1 - _micros(self.grace)).date() - dt.timedelta(days=1)

    def _write(self, dates) -> None:
        bars = ops.trade_daily_bars(_live(self.log.current(dates)))
        (
            bars.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(self.bars_path)
        )

    def after_batch(self, updates, earlier, batch_id, prev, now) -> None:
        if now is None:
            return
        hi = self.final_through(now)
        lo = self.final_through(prev) if prev is not None else None
        d = F.col("trade_date")
        if lo is None or hi > lo:
            self._write((d > F.lit(lo)) & (d <= F.lit(hi)) if lo is not None else d <= F.lit(hi))

    def flush(self) -> None:
        """Write the bars of every date not yet final (call once the input is complete)."""
        time_us = self.clock.latest()
        self._write(F.col("trade_date") > F.lit(self.final_through(time_us)) if time_us is not None else None)

    def result(self) -> DataFrame:
        cols = ["ticker", "date", "open", "high", "low", "close", "volume", "trades", "vwap"]
        return self.spark.read.parquet(self.bars_path).select(*cols)


class TradeMinuteBarStream(_TradeStream):
    """One-minute bars; a message counts when reported within ``grace`` of its minute's end.

    Each batch emits, once, the minutes that became final in it (their end plus ``grace``
    passed); ``flush`` emits the rest when the input is complete.
    """

    def __init__(self, spark: SparkSession, out_dir: str, grace: dt.timedelta = dt.timedelta(minutes=5)):
        super().__init__(spark, out_dir)
        self.grace = grace
        self.bars_path = f"{out_dir}/minute_bars"

    def admitted(self, messages: DataFrame) -> DataFrame:
        end = minute_start("ts") + F.expr(f"INTERVAL {60 + int(self.grace.total_seconds())} SECONDS")
        return messages.where(F.col("reported_at") <= end)

    def last_final_minute(self, time_us: int) -> int:
        """Start (UTC microseconds) of the last minute that is final at stream time ``time_us``."""
        t = time_us - 1 - _micros(self.grace) - _MICROS_PER_MINUTE
        return t - t % _MICROS_PER_MINUTE

    def _emit(self, lo: int | None, hi: int | None, tag: str) -> None:
        """Write the bars of minutes starting after ``lo`` and up to ``hi`` (UTC microseconds)."""
        d = F.col("trade_date")
        dates = None
        if lo is not None:
            dates = d >= F.lit(_utc(lo).date())
        if hi is not None:
            upper = d <= F.lit(_utc(hi).date())
            dates = upper if dates is None else dates & upper
        trades = self.log.current(dates)
        # Whole minutes, so times can be compared instead: readers then skip what lies outside.
        ts = F.col("first.ts")
        if lo is not None:
            trades = trades.where(ts >= F.timestamp_micros(F.lit(lo + _MICROS_PER_MINUTE)))
        if hi is not None:
            trades = trades.where(ts < F.timestamp_micros(F.lit(hi + _MICROS_PER_MINUTE)))
        bars = ops.trade_minute_bars(_live(trades))
        bars.write.mode("overwrite").parquet(f"{self.bars_path}/emitted={tag}")

    def after_batch(self, updates, earlier, batch_id, prev, now) -> None:
        if now is None:
            return
        lo = self.last_final_minute(prev) if prev is not None else None
        hi = self.last_final_minute(now)
        if lo is None or hi > lo:
            self._emit(lo, hi, str(batch_id))

    def flush(self) -> None:
        time_us = self.clock.latest()
        self._emit(self.last_final_minute(time_us) if time_us is not None else None, None, "final")

    def result(self) -> DataFrame:
        cols = ["ticker", "minute", "open", "high", "low", "close", "volume", "trades"]
        return self.spark.read.parquet(self.bars_path).select(*cols)


class MostTradedStream(_TradeStream):
    """A running leaderboard of the ``k`` tickers with the most shares in live trades.

    Each batch turns the trades it changed into exact deltas per ticker (shares and live
    trades of the new version minus those of the trade's previous version) and adds them to
    the previous batch's totals. Versions are keyed by batch id, so a replayed batch
    computes the same totals.
    """

    def __init__(self, spark: SparkSession, out_dir: str, k: int = 20):
        super().__init__(spark, out_dir)
        self.k = k
        self.totals_path = f"{out_dir}/totals"
        self.board_path = f"{out_dir}/leaderboard"

    def _totals(self, batch_id: int) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.totals_path}/batch={batch_id}")
        except AnalysisException:
            return None

    def after_batch(self, updates, earlier, batch_id, prev, now) -> None:
        # A batch that changed no trade still writes its totals, carried forward, so the next finds them.
        def contribution(rows: DataFrame, sign: int) -> DataFrame:
            alive = ~F.col("cancelled")
            return rows.select(
                F.col("first.ticker").alias("ticker"),
                (F.when(alive, F.col("last.size")).otherwise(0) * sign).alias("volume"),
                (F.when(alive, 1).otherwise(0) * sign).alias("trades"),
            )

        deltas = contribution(updates, 1).unionByName(contribution(earlier, -1))
        before = self._totals(batch_id - 1)
        if before is not None:
            deltas = deltas.unionByName(before.select("ticker", "volume", "trades"))
        totals = deltas.groupBy("ticker").agg(
            F.sum("volume").alias("volume"), F.sum("trades").alias("trades")
        )
        totals.write.mode("overwrite").parquet(f"{self.totals_path}/batch={batch_id}")
        board = top_k(
            self._totals(batch_id).where(F.col("trades") > 0).select("ticker", "volume"),
            [F.col("volume").desc(), F.col("ticker").asc()],
            self.k,
        )
        board.write.mode("overwrite").parquet(f"{self.board_path}/batch={batch_id}")

    def result(self) -> DataFrame:
        boards = self.spark.read.parquet(self.board_path)
        last = boards.agg(F.max("batch")).first()[0]
        return boards.where(F.col("batch") == last).select("position", "ticker", "volume")


# Deduplication within a day of the first report -----------------------------------------

COUNTING_WINDOW = dt.timedelta(hours=24)


class TradeDedupStream(_TradeStream):
    """Clean live trades; a repeat, cancel or correction counts only within ``window`` of the
    trade's first report."""

    def __init__(self, spark: SparkSession, out_dir: str, window: dt.timedelta = COUNTING_WINDOW):
        super().__init__(spark, out_dir)
        self.log = TradeLog(spark, f"{out_dir}/trades_log", date_of="first.reported_at")
        self.window = window

    def counted(self, messages: DataFrame, earlier: DataFrame) -> DataFrame:
        before = earlier.select("trade_id", F.col("first.reported_at").alias("before"))
        first = F.least("before", F.min("reported_at").over(Window.partitionBy("trade_id")))
        end = first + F.expr(f"INTERVAL {int(self.window.total_seconds())} SECONDS")
        # Copies of a message go first, so that no trade has more rows than different messages.
        distinct = messages.select(*TRADE_SCHEMA.fieldNames()).dropDuplicates()
        return distinct.join(before, "trade_id", "left").withColumn("end", end).where(F.col("reported_at") <= F.col("end"))

    def result(self) -> DataFrame:
        return _live(self.log.current())
