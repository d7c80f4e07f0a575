"""Daily-price analytics over the current bars: returns, liquidity, volatility and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketstats.operators import bars as bar, liquidity, profile, quality, returns as ret, summary, volatility
from marketstats.operators.model import market_beta
from marketstats.operators.sketches import daily_median_return, return_quantiles
from marketstats.plans import inputs
from marketstats.plans.inputs import (
    CURRENT_BARS_SQL,
    RETURN_SQL,
    VALUE_COLUMNS,
    current_bars_sql,
    returns_sql,
    sql_exact_mean,
    sql_round,
)
from marketstats.sources.tables import read_prices


def price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of every feed column, every delivered row counted."""
    return profile.table_profile(read_prices(spark, data_dir))


def earliest_prices(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The first ``k`` current bars by date, then ticker."""
    return profile.earliest_prices(inputs.bars(spark, data_dir), k)


def price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row with its open-to-close return (repeats kept)."""
    return ret.with_return(read_prices(spark, data_dir))


def daily_mean_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean return across tickers per date, in date order."""
    return ret.daily_return_series(ret.daily_mean_return(inputs.returns(spark, data_dir)))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, how many current bars rose, fell, stayed flat or have no return."""
    return ret.market_breadth(inputs.returns(spark, data_dir))


def daily_return_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the count and rounded sample deviation of the returns across tickers."""
    return ret.daily_return_dispersion(inputs.returns(spark, data_dir))


def sector_daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean return per (sector, date) over bars of tickers in the security master."""
    return ret.sector_daily_return(inputs.returns(spark, data_dir), inputs.securities(spark, data_dir))


def close_to_close_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current bar, the previous close and the return from it, overnight move included."""
    return ret.close_to_close_returns(inputs.bars(spark, data_dir, columns=()))


def traded_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current bar, the 21-bar average volume and the traded value (close x that average)."""
    return liquidity.traded_value_rows(inputs.bars(spark, data_dir, inputs.VALUE_COLUMNS))


def ticker_traded_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total traded value per ticker over its whole history."""
    return liquidity.ticker_traded_value(traded_value_rows(spark, data_dir))


def most_traded(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k tickers with the greatest total traded value, numbered from 1."""
    return liquidity.most_traded(ticker_traded_value(spark, data_dir), k)


def most_traded_by_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each calendar year, the k tickers with the greatest traded value that year."""
    return liquidity.most_traded_by_year(traded_value_rows(spark, data_dir), k)


def exchange_traded_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total traded value per listing exchange and year, with the currency and ticker count."""
    return liquidity.exchange_traded_value(
        traded_value_rows(spark, data_dir),
        inputs.securities(spark, data_dir),
        inputs.exchanges(spark, data_dir),
    )


def yearly_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean return, sample deviation and annualized volatility per ticker and calendar year."""
    return volatility.yearly_return_stats(inputs.returns(spark, data_dir))


def most_volatile(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k ticker-years with the highest annualized volatility, across all years."""
    return volatility.most_volatile(yearly_return_stats(spark, data_dir), k)


def most_volatile_by_sector(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each sector and year, the k tickers with the highest annualized volatility."""
    return volatility.most_volatile_by_sector(
        yearly_return_stats(spark, data_dir), inputs.securities(spark, data_dir), k
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current bar, the sample deviation of the last 21 returns and its annualized value."""
    return volatility.rolling_volatility(inputs.returns(spark, data_dir))


def ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ticker: history span, bar counts, exact mean return and total traded value."""
    return summary.ticker_summary(inputs.returns(spark, data_dir, ("open", "volume")))


def ticker_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the least-squares slope of its return on the market's daily mean return."""
    r = inputs.returns(spark, data_dir)
    return market_beta(r, ret.daily_mean_return(r))


def listing_window_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars of unknown tickers, or dated outside their listing period."""
    return quality.listing_window_violations(
        inputs.bars(spark, data_dir, columns=()), inputs.securities(spark, data_dir)
    )


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each ticker's listing exchange, inside its bar history, without a bar."""
    return quality.price_gaps(
        inputs.bars(spark, data_dir, columns=()),
        inputs.securities(spark, data_dir),
        inputs.market_days(spark, data_dir),
    )


def halt_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading halts: runs of missing sessions longer than the ticker's usual gap."""
    return quality.halts(
        price_gaps(spark, data_dir), inputs.securities(spark, data_dir), inputs.market_days(spark, data_dir)
    )


def bad_tick_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose open or close is a power of ten away from the ticker's neighbouring closes."""
    return quality.bad_ticks(inputs.bars(spark, data_dir, inputs.RETURN_COLUMNS))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest peak-to-trough fall of each ticker's close over its history."""
    return volatility.max_drawdown(inputs.bars(spark, data_dir, columns=()))


def feed_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars delivered more than once with differing values: first and current delivery."""
    return quality.feed_restatements(read_prices(spark, data_dir))


def price_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows rejected by validation, each with the first rule it fails."""
    return quality.quarantined_rows(read_prices(spark, data_dir))


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated daily bars rolled up to one bar per ticker and month."""
    return bar.monthly_bars(quality.curated_bars(read_prices(spark, data_dir)))


def price_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered version of each bar with its period of validity."""
    return bar.version_history(read_prices(spark, data_dir))


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange and session, expected tickers delivered on time, late or not at all."""
    return quality.feed_completeness(
        read_prices(spark, data_dir), inputs.securities(spark, data_dir), inputs.market_days(spark, data_dir)
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, approximate 5th, 50th and 95th percentiles of its returns."""
    return return_quantiles(inputs.returns(spark, data_dir))


def approx_daily_median_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the approximate median return across tickers."""
    return daily_median_return(inputs.returns(spark, data_dir))


# Result SQL (DuckDB over the tables registered as views) ------------------------------

_CENTS = "CAST(ROUND(return * 100) AS BIGINT)"
_RETURNS = returns_sql()

PRICE_RETURNS_SQL = f"SELECT *, {RETURN_SQL} AS return FROM daily_prices"

DAILY_MEAN_RETURN_SQL = f"""WITH {_RETURNS}
SELECT date, {sql_exact_mean(f'SUM({_CENTS})', 'COUNT(return)')} AS daily_return
FROM returns GROUP BY date ORDER BY date"""

MARKET_BREADTH_SQL = f"""WITH {_RETURNS}
SELECT date, COUNT(*) FILTER (WHERE return > 0) AS advancing,
       COUNT(*) FILTER (WHERE return < 0) AS declining,
       COUNT(*) FILTER (WHERE return = 0) AS unchanged,
       COUNT(*) FILTER (WHERE return IS NULL) AS missing
FROM returns GROUP BY date"""

DAILY_RETURN_DISPERSION_SQL = f"""WITH {_RETURNS}
SELECT date, COUNT(return) AS n, {sql_round('STDDEV_SAMP(return)')} AS dispersion
FROM returns GROUP BY date"""

SECTOR_DAILY_RETURN_SQL = f"""WITH {_RETURNS}
SELECT s.sector, r.date, {sql_exact_mean(f'SUM({_CENTS})', 'COUNT(return)')} AS daily_return,
       COUNT(return) AS tickers
FROM returns r JOIN securities s ON r.ticker = s.ticker GROUP BY s.sector, r.date"""

CLOSE_TO_CLOSE_RETURNS_SQL = f"""WITH {current_bars_sql(())},
p AS (SELECT ticker, date, close, LAG(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
      FROM current_bars)
SELECT ticker, date, close, prev_close,
  CASE WHEN prev_close IS NULL OR close IS NULL OR prev_close = 0 THEN NULL
       ELSE {sql_round('(close - prev_close) / prev_close * 100')} END AS ctc_return
FROM p"""

_TRADED_VALUE_ROWS_CTE = f"""{current_bars_sql(VALUE_COLUMNS)},
v AS (SELECT ticker, date, close, volume,
        AVG(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
          AS avg_volume
      FROM current_bars),
tv AS (SELECT *, CAST(TRUNC(close * avg_volume) AS BIGINT) AS frequency FROM v)"""

TRADED_VALUE_ROWS_SQL = f"WITH {_TRADED_VALUE_ROWS_CTE} SELECT * FROM tv"

TICKER_TRADED_VALUE_SQL = f"""WITH {_TRADED_VALUE_ROWS_CTE}
SELECT ticker, CAST(SUM(frequency) AS BIGINT) AS total_frequency FROM tv GROUP BY ticker"""

MOST_TRADED_SQL = f"""WITH {_TRADED_VALUE_ROWS_CTE},
t AS (SELECT ticker, CAST(SUM(frequency) AS BIGINT) AS total_frequency FROM tv GROUP BY ticker)
SELECT CAST(row_number() OVER (ORDER BY total_frequency DESC NULLS LAST, ticker) AS INTEGER) AS position,
       ticker, total_frequency
FROM t ORDER BY position LIMIT 20"""

MOST_TRADED_BY_YEAR_SQL = f"""WITH {_TRADED_VALUE_ROWS_CTE},
t AS (SELECT CAST(YEAR(date) AS INTEGER) AS year, ticker, CAST(SUM(frequency) AS BIGINT) AS total_frequency
      FROM tv GROUP BY 1, 2),
r AS (SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY total_frequency DESC NULLS LAST, ticker)
        AS INTEGER) AS position, ticker, total_frequency FROM t)
SELECT * FROM r WHERE position <= 10"""

EXCHANGE_TRADED_VALUE_SQL = f"""WITH {_TRADED_VALUE_ROWS_CTE}
SELECT s.exchange, CAST(YEAR(tv.date) AS INTEGER) AS year, e.currency,
       CAST(SUM(frequency) AS BIGINT) AS total_frequency, COUNT(DISTINCT tv.ticker) AS tickers
FROM tv JOIN securities s ON tv.ticker = s.ticker LEFT JOIN exchanges e ON s.exchange = e.exchange
GROUP BY 1, 2, 3"""

_YEARLY_CTE = f"""{_RETURNS},
y AS (SELECT CAST(YEAR(date) AS INTEGER) AS year, ticker,
        {sql_exact_mean(f'SUM({_CENTS})', 'COUNT(return)')} AS average_return,
        {sql_round('STDDEV_SAMP(return)')} AS stddev
      FROM returns GROUP BY 1, 2),
ys AS (SELECT *, {sql_round('stddev * SQRT(252)')} AS annualized_volatility FROM y)"""

YEARLY_RETURN_STATS_SQL = f"WITH {_YEARLY_CTE} SELECT * FROM ys"

MOST_VOLATILE_SQL = f"""WITH {_YEARLY_CTE}
SELECT CAST(row_number() OVER (ORDER BY annualized_volatility DESC NULLS LAST, year, ticker) AS INTEGER)
         AS position, year, ticker, average_return, stddev, annualized_volatility
FROM ys ORDER BY position LIMIT 20"""

MOST_VOLATILE_BY_SECTOR_SQL = f"""WITH {_YEARLY_CTE},
r AS (SELECT s.sector, ys.year, CAST(row_number() OVER (PARTITION BY s.sector, ys.year
        ORDER BY annualized_volatility DESC NULLS LAST, ys.ticker) AS INTEGER) AS position,
        ys.ticker, annualized_volatility
      FROM ys JOIN securities s ON ys.ticker = s.ticker)
SELECT * FROM r WHERE position <= 5"""

ROLLING_VOLATILITY_SQL = f"""WITH {_RETURNS},
r AS (SELECT ticker, date, return,
        {sql_round('STDDEV_SAMP(return) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)')}
          AS rolling_stddev
      FROM returns)
SELECT *, {sql_round('rolling_stddev * SQRT(252)')} AS annualized_volatility FROM r"""

TICKER_SUMMARY_SQL = f"""WITH {current_bars_sql(("open", "volume"))},
tv AS (SELECT ticker, CAST(TRUNC(close * AVG(volume) OVER (PARTITION BY ticker ORDER BY date
         ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)) AS BIGINT) AS frequency FROM current_bars),
r AS (SELECT ticker, date, {RETURN_SQL} AS return FROM current_bars),
a AS (SELECT ticker, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS bars,
        COUNT(*) FILTER (WHERE return IS NULL) AS missing_returns,
        {sql_exact_mean(f'SUM({_CENTS})', 'COUNT(return)')} AS mean_return
      FROM r GROUP BY ticker),
f AS (SELECT ticker, CAST(SUM(frequency) AS BIGINT) AS total_frequency FROM tv GROUP BY ticker)
SELECT a.*, f.total_frequency FROM a JOIN f USING (ticker)"""

TICKER_MARKET_BETA_SQL = f"""WITH {_RETURNS},
d AS (SELECT date, {sql_exact_mean(f'SUM({_CENTS})', 'COUNT(return)')} AS daily_return
      FROM returns GROUP BY date),
p AS (SELECT r.ticker, d.daily_return AS x, r.return AS y FROM returns r JOIN d USING (date)
      WHERE r.return IS NOT NULL AND d.daily_return IS NOT NULL),
s AS (SELECT ticker, COUNT(*) AS n, COVAR_POP(x, y) AS c, VAR_POP(x) AS v FROM p GROUP BY ticker),
t AS (SELECT DISTINCT ticker FROM current_bars)
SELECT t.ticker, COALESCE(s.n, 0) AS n, CASE WHEN s.n >= 20 AND s.v <> 0 THEN s.c / s.v END AS beta
FROM t LEFT JOIN s USING (ticker)"""

LISTING_WINDOW_VIOLATIONS_SQL = f"""WITH {current_bars_sql(())},
j AS (SELECT b.ticker, b.date, s.ticker AS known, s.listed_on, s.delisted_on
      FROM current_bars b LEFT JOIN securities s ON b.ticker = s.ticker),
i AS (SELECT ticker, date, CASE WHEN known IS NULL THEN 'unknown_ticker'
        WHEN date < listed_on THEN 'before_listing'
        WHEN delisted_on IS NOT NULL AND date > delisted_on THEN 'after_delisting' END AS issue FROM j)
SELECT * FROM i WHERE issue IS NOT NULL"""

PRICE_GAPS_SQL = f"""WITH {current_bars_sql(())},
span AS (SELECT b.ticker, s.exchange, MIN(b.date) AS first, MAX(b.date) AS last
         FROM current_bars b JOIN securities s ON b.ticker = s.ticker GROUP BY 1, 2),
sessions AS (SELECT DISTINCT exchange, date FROM market_days WHERE status IN ('open', 'half'))
SELECT span.ticker, sessions.date FROM span JOIN sessions
  ON sessions.exchange = span.exchange AND sessions.date BETWEEN span.first AND span.last
WHERE NOT EXISTS (SELECT 1 FROM current_bars b WHERE b.ticker = span.ticker AND b.date = sessions.date)"""

PRICE_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN ticker IS NULL THEN 'no_ticker'
    WHEN open IS NULL OR close IS NULL THEN 'no_price'
    WHEN open <= 0 OR close <= 0 THEN 'bad_price'
    WHEN volume IS NULL OR volume < 0 THEN 'bad_volume'
    WHEN high IS NOT NULL AND low IS NOT NULL AND high < low THEN 'bad_range'
    WHEN DAYOFWEEK(date) IN (0, 6) THEN 'weekend' END AS reason
  FROM daily_prices) q
WHERE reason IS NOT NULL"""

EARLIEST_PRICES_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT CAST(row_number() OVER (ORDER BY date, ticker) AS INTEGER) AS position,
       date, ticker, open, high, low, close, volume, loaded_at
FROM current_bars ORDER BY date, ticker LIMIT 20"""

PRICE_PROFILE_SQL = """
SELECT 'date' AS "column", COUNT(date) AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
       NULL::DOUBLE AS min, NULL::DOUBLE AS max,
       strftime(MIN(date), '%Y-%m-%d') AS min_text, strftime(MAX(date), '%Y-%m-%d') AS max_text
FROM daily_prices
UNION ALL SELECT 'open', COUNT(open), AVG(open), STDDEV_SAMP(open), MIN(open), MAX(open), NULL, NULL FROM daily_prices
UNION ALL SELECT 'high', COUNT(high), AVG(high), STDDEV_SAMP(high), MIN(high), MAX(high), NULL, NULL FROM daily_prices
UNION ALL SELECT 'low', COUNT(low), AVG(low), STDDEV_SAMP(low), MIN(low), MAX(low), NULL, NULL FROM daily_prices
UNION ALL SELECT 'close', COUNT(close), AVG(close), STDDEV_SAMP(close), MIN(close), MAX(close), NULL, NULL
  FROM daily_prices
UNION ALL SELECT 'volume', COUNT(volume), AVG(volume), STDDEV_SAMP(volume), MIN(volume), MAX(volume), NULL, NULL
  FROM daily_prices
UNION ALL SELECT 'ticker', COUNT(ticker), NULL, NULL, NULL, NULL, MIN(ticker), MAX(ticker) FROM daily_prices"""

MAX_DRAWDOWN_SQL = f"""WITH {current_bars_sql(())},
p AS (SELECT ticker, date, close FROM current_bars WHERE close > 0),
k AS (SELECT *, MAX(close) OVER w AS peak_close,
        (close / MAX(close) OVER w) - 1 AS fall FROM p
      WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pk AS (SELECT k.*, (SELECT MAX(q.date) FROM p q WHERE q.ticker = k.ticker AND q.date <= k.date
                    AND q.close = k.peak_close) AS peak_date FROM k),
t AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fall, date) AS rn FROM pk)
SELECT ticker, peak_date, peak_close, date AS trough_date, close AS trough_close,
       {sql_round('(close - peak_close) / peak_close * 100')} AS max_drawdown
FROM t WHERE rn = 1"""

FEED_RESTATEMENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM daily_prices WHERE ticker IS NOT NULL),
r AS (SELECT *,
        row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at, close NULLS FIRST, open NULLS FIRST,
          volume NULLS FIRST, high NULLS FIRST, low NULLS FIRST) AS first_rn,
        row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC, close DESC NULLS LAST,
          open DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS last_rn,
        COUNT(*) OVER (PARTITION BY ticker, date) AS deliveries
      FROM (SELECT DISTINCT ticker, date, loaded_at, close, open, high, low, volume FROM d) x)
SELECT f.ticker, f.date, f.deliveries, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at,
       f.close AS first_close, l.close AS last_close, f.volume AS first_volume, l.volume AS last_volume,
       (epoch_us(l.loaded_at) - epoch_us(f.loaded_at)) / 86400000000 AS delay_days
FROM r f JOIN (SELECT ticker, date FROM (SELECT DISTINCT ticker, date, close, open, high, low, volume FROM d) v
               GROUP BY ALL HAVING COUNT(*) > 1) changed ON f.ticker = changed.ticker AND f.date = changed.date
  JOIN r l ON f.ticker = l.ticker AND f.date = l.date AND l.last_rn = 1
WHERE f.first_rn = 1 AND f.deliveries > 1"""

PRICE_VERSION_HISTORY_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY ticker, date, loaded_at ORDER BY close DESC NULLS LAST,
             open DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
           FROM daily_prices WHERE ticker IS NOT NULL)
SELECT ticker, date, CAST(row_number() OVER w AS INTEGER) AS version, open, high, low, close, volume,
       loaded_at AS valid_from, LEAD(loaded_at) OVER w AS valid_to
FROM v WHERE rn = 1 WINDOW w AS (PARTITION BY ticker, date ORDER BY loaded_at)"""

FEED_COMPLETENESS_SQL = """
WITH e AS (SELECT DISTINCT s.exchange, m.date, s.ticker FROM securities s JOIN market_days m
             ON s.exchange = m.exchange AND m.status IN ('open', 'half') AND m.date >= s.listed_on
             AND (s.delisted_on IS NULL OR m.date <= s.delisted_on)),
d AS (SELECT ticker, date, MIN(loaded_at) AS first, COUNT(DISTINCT loaded_at) AS times
      FROM daily_prices GROUP BY ticker, date)
SELECT e.exchange, e.date, COUNT(*) AS expected,
       COUNT(*) FILTER (WHERE epoch_us(first) < epoch_us(e.date + INTERVAL 30 HOUR)) AS on_time,
       COUNT(*) FILTER (WHERE epoch_us(first) >= epoch_us(e.date + INTERVAL 30 HOUR)) AS late,
       COUNT(*) FILTER (WHERE first IS NULL) AS missing,
       COUNT(*) FILTER (WHERE times > 1) AS redelivered
FROM e LEFT JOIN d ON e.ticker = d.ticker AND e.date = d.date GROUP BY e.exchange, e.date"""
