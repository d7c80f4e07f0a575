"""Trade-tape queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstats.functions.calendar import utc_date
from marketstats.operators import sketches, tape
from marketstats.plans import inputs
from marketstats.plans.inputs import current_bars_sql
from marketstats.sources.schemas import CLEAN_TRADE_SCHEMA
from marketstats.sources.sinks import write_table
from marketstats.sources.tables import read_trades
from marketstats.sources.workspace import run_folder


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned tape: one row per live trade."""
    return tape.clean_trades(read_trades(spark, data_dir))


def ingest_tape(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Write the clean trade table to ``path`` (replacing it), partitioned by UTC trade date.

    Downstream jobs read it with partition pruning on ``trade_date``. Rebalancing on the
    partition column lets adaptive execution split a heavy day across several write tasks.
    """
    trades = tape.clean_trades(messages).withColumn("trade_date", utc_date("ts"))
    (
        trades.hint("rebalance", "trade_date")
        .write.mode("overwrite")
        .partitionBy("trade_date")
        .parquet(path)
    )
    return spark.read.parquet(path).select(*tape.CLEAN_COLUMNS)


def trade_tape_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per live trade: repeats once, cancelled trades gone, latest correction applied;
    written as the clean trade table and read back."""
    out = f"{run_folder(spark, 'trade_tape_ingest')}/clean_trades"
    return ingest_tape(spark, read_trades(spark, data_dir), out)


def trade_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV bars with VWAP per ticker and UTC date from the cleaned tape."""
    return tape.trade_daily_bars(clean(spark, data_dir))


def trade_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLCV bars per ticker from the cleaned tape."""
    return tape.trade_minute_bars(clean(spark, data_dir))


def trade_traded_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker over the whole tape: shares, trades, traded value and VWAP."""
    return tape.trade_traded_value(clean(spark, data_dir))


def venue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date and venue: shares, trades and the venue's share of the day's volume."""
    return tape.venue_share(clean(spark, data_dir))


def session_vwap_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """VWAP per ticker, exchange and date over trades in the exchange's regular session hours."""
    return tape.session_vwap(clean(spark, data_dir), inputs.exchanges(spark, data_dir))


def late_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue and UTC date: original messages, those reported late and those reported next day."""
    return tape.late_trade_report(read_trades(spark, data_dir))


def bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-built daily bars beside the vendor's current bars for the same ticker and date."""
    return tape.bar_reconciliation(
        trade_daily_bars(spark, data_dir), inputs.bars(spark, data_dir, ("open", "volume"))
    )


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, live trades and the approximate median and 99th percentile size."""
    return sketches.trade_size_quantiles(clean(spark, data_dir))


def approx_distinct_tickers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date, messages and the approximate number of distinct symbols."""
    return sketches.distinct_tickers_per_day(read_trades(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols carrying at least 1% of all tape messages, with their message counts."""
    return sketches.heavy_hitters(read_trades(spark, data_dir))


def stored_trades(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The cleaned tape, written once for a job that reads it several times."""
    path = f"{run_folder(spark, job)}/clean_trades"
    write_table(clean(spark, data_dir), path)
    return spark.read.schema(CLEAN_TRADE_SCHEMA).parquet(path)


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live trade with its ticker's volume and VWAP of the day up to that moment."""
    return tape.running_vwap(stored_trades(spark, data_dir, "running_vwap"))


def trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches in which a ticker trades without a pause of more than a minute."""
    return tape.trading_bursts(clean(spark, data_dir))


def period_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and week, approximate trade size quantiles merged from stored daily sketches."""
    path = f"{run_folder(spark, 'size_sketches')}/daily"
    write_table(sketches.size_sketches(clean(spark, data_dir)), path)
    return sketches.merged_quantiles(spark.read.parquet(path), F.trunc("date", "week"), "week")


# Result SQL (DuckDB over the tables registered as views) ------------------------------

CLEAN_TRADES_SQL = """
messages AS (SELECT DISTINCT * FROM trades),
per_trade AS (
  SELECT trade_id, COALESCE(BOOL_OR(condition = 'C'), FALSE) AS cancelled,
         COALESCE(BOOL_OR(condition = 'K'), FALSE) AS corrected, MIN(reported_at) AS first_reported_at
  FROM messages GROUP BY trade_id),
first_msg AS (
  SELECT * FROM (
    SELECT trade_id, ticker, ts, venue, row_number() OVER (PARTITION BY trade_id
      ORDER BY reported_at, COALESCE(condition = 'K', FALSE), ticker NULLS FIRST, ts NULLS FIRST,
               venue NULLS FIRST) AS rn
    FROM messages) t WHERE rn = 1),
last_msg AS (
  SELECT * FROM (
    SELECT trade_id, price, size, row_number() OVER (PARTITION BY trade_id
      ORDER BY reported_at DESC, COALESCE(condition = 'K', FALSE) DESC, price DESC NULLS LAST,
               size DESC NULLS LAST) AS rn
    FROM messages) t WHERE rn = 1),
clean AS (
  SELECT p.trade_id, f.ticker, f.ts, l.price, l.size, f.venue, p.corrected, p.first_reported_at
  FROM per_trade p JOIN first_msg f USING (trade_id) JOIN last_msg l USING (trade_id)
  WHERE NOT p.cancelled)"""

TRADE_TAPE_INGEST_SQL = f"WITH {CLEAN_TRADES_SQL} SELECT * FROM clean"

_OHLC = """first(price ORDER BY ts, trade_id) AS open, MAX(price) AS high, MIN(price) AS low,
       last(price ORDER BY ts, trade_id) AS close, SUM(size) AS volume, COUNT(*) AS trades"""

TRADE_DAILY_BARS_SQL = f"""WITH {CLEAN_TRADES_SQL}
SELECT ticker, CAST(timezone('UTC', ts) AS DATE) AS date, {_OHLC},
       SUM(price * size) / SUM(size) AS vwap
FROM clean GROUP BY 1, 2"""

TRADE_MINUTE_BARS_SQL = f"""WITH {CLEAN_TRADES_SQL}
SELECT ticker, date_trunc('minute', timezone('UTC', ts)) AS minute, {_OHLC}
FROM clean GROUP BY 1, 2"""

TRADE_TRADED_VALUE_SQL = f"""WITH {CLEAN_TRADES_SQL}
SELECT ticker, SUM(size) AS volume, COUNT(*) AS trades, SUM(price * size) AS value,
       SUM(price * size) / SUM(size) AS vwap
FROM clean GROUP BY ticker"""

VENUE_SHARE_SQL = f"""WITH {CLEAN_TRADES_SQL},
v AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS date, venue, SUM(size) AS volume, COUNT(*) AS trades
      FROM clean GROUP BY 1, 2)
SELECT *, volume / SUM(volume) OVER (PARTITION BY date) AS share FROM v"""

SESSION_VWAP_SQL = f"""WITH {CLEAN_TRADES_SQL}
SELECT ticker, exchange, CAST(timezone('UTC', ts) AS DATE) AS date, COUNT(*) AS trades, SUM(size) AS volume,
       SUM(price * size) / SUM(size) AS vwap
FROM clean JOIN exchanges ON venue = exchange
WHERE strftime(timezone('UTC', ts), '%H:%M') >= session_open_utc
  AND strftime(timezone('UTC', ts), '%H:%M') < session_close_utc
GROUP BY 1, 2, 3"""

LATE_TRADE_REPORT_SQL = """
WITH o AS (SELECT DISTINCT * FROM trades WHERE condition IS NULL OR condition = 'O')
SELECT venue, CAST(timezone('UTC', ts) AS DATE) AS date, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE epoch_us(reported_at) - epoch_us(ts) > 60000000) AS late,
       COUNT(*) FILTER (WHERE CAST(timezone('UTC', reported_at) AS DATE) > CAST(timezone('UTC', ts) AS DATE))
         AS next_day,
       COUNT(*) FILTER (WHERE epoch_us(reported_at) - epoch_us(ts) > 60000000) / COUNT(*) AS late_share
FROM o GROUP BY 1, 2"""

BAR_RECONCILIATION_SQL = f"""WITH {CLEAN_TRADES_SQL}, {current_bars_sql(("open", "volume"))},
t AS (SELECT ticker, CAST(timezone('UTC', ts) AS DATE) AS date, {_OHLC} FROM clean GROUP BY 1, 2)
SELECT t.ticker, t.date, t.open AS trade_open, b.open AS vendor_open, t.close AS trade_close,
       b.close AS vendor_close, t.volume AS trade_volume, b.volume AS vendor_volume,
       CASE WHEN b.close IS NULL OR b.close = 0 THEN NULL ELSE (t.close - b.close) / b.close END AS close_diff,
       CASE WHEN b.volume IS NULL OR b.volume = 0 THEN NULL ELSE t.volume / b.volume END AS volume_ratio
FROM t JOIN current_bars b ON t.ticker = b.ticker AND t.date = b.date"""

RUNNING_VWAP_SQL = f"""WITH {CLEAN_TRADES_SQL}
SELECT trade_id, ticker, ts, price, CAST(SUM(size) OVER day AS BIGINT) AS running_volume,
       SUM(price * size) OVER day / SUM(size) OVER day AS running_vwap
FROM clean
WINDOW day AS (PARTITION BY ticker, CAST(timezone('UTC', ts) AS DATE) ORDER BY ts, trade_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

TRADING_BURSTS_SQL = f"""WITH {CLEAN_TRADES_SQL},
gaps AS (SELECT *, epoch_us(ts) - LAG(epoch_us(ts)) OVER (PARTITION BY ticker ORDER BY ts, trade_id) AS gap FROM clean),
numbered AS (SELECT *, COUNT(*) FILTER (WHERE gap IS NULL OR gap > 60000000)
               OVER (PARTITION BY ticker ORDER BY ts, trade_id ROWS UNBOUNDED PRECEDING) AS burst FROM gaps)
SELECT ticker, MIN(ts) AS started, MAX(ts) AS ended, COUNT(*) AS trades, CAST(SUM(size) AS BIGINT) AS volume,
       first(price ORDER BY ts, trade_id) AS open, last(price ORDER BY ts, trade_id) AS close
FROM numbered GROUP BY ticker, burst"""
