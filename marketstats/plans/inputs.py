"""The inputs most queries start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketstats.operators.bars import current_bars
from marketstats.operators.returns import with_return
from marketstats.sources.tables import read_prices, read_table


# Bar columns a query needs beyond those that every current bar carries.
RETURN_COLUMNS = ("open",)
VALUE_COLUMNS = ("volume",)
ALL_COLUMNS = None


def bars(spark: SparkSession, data_dir: str, columns=ALL_COLUMNS) -> DataFrame:
    """Current bars of the feed under ``data_dir`` (see ``current_bars`` for ``columns``)."""
    return current_bars(read_prices(spark, data_dir), columns)


def returns(spark: SparkSession, data_dir: str, columns=RETURN_COLUMNS) -> DataFrame:
    """Current bars with their open-to-close return (the returns table with ``ALL_COLUMNS``)."""
    return with_return(bars(spark, data_dir, columns))


def securities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "securities")


def exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exchanges")


def market_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_days")


# Result SQL (DuckDB) for the inputs above, used by the tests to state independently what
# the queries return. Spark rounds a double through its shortest decimal text, half away from
# zero; sql_round does the same in DuckDB (and "+ 0.0" turns a negative zero into zero).
def sql_round(expr: str, places: int = 2) -> str:
    return (
        f"(CAST(ROUND(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE) + 0.0)"
    )


def sql_exact_mean(total: str, count: str) -> str:
    """Exact mean of 2-place values given their sum in cents, rounded half away from zero."""
    q = f"((2 * ABS({total}) + {count}) // (2 * {count}))"
    return f"(CASE WHEN {count} > 0 THEN SIGN({total}) * {q} / 100.0 END)"


RETURN_SQL = (
    "CASE WHEN open IS NULL OR close IS NULL OR open = 0 THEN NULL ELSE "
    + sql_round("(close - open) / open * 100")
    + " END"
)

_FEED = ("date", "open", "high", "low", "close", "volume", "ticker", "loaded_at")


def current_bars_sql(columns=ALL_COLUMNS) -> str:
    """CTE ``current_bars`` keeping ``columns`` (as ``bars``), ties broken the same way."""
    keep = [c for c in _FEED if columns is None or c in {"date", "ticker", "loaded_at", "close", "open", "volume", *columns}]
    order = ", ".join(
        f"{c} DESC NULLS LAST" for c in ("loaded_at", "close", "open", "volume", "high", "low") if c in keep
    )
    return f"""
current_bars AS (
  SELECT {", ".join(keep)} FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY {order}) AS rn
    FROM daily_prices WHERE ticker IS NOT NULL) t
  WHERE rn = 1)"""


def returns_sql(columns=RETURN_COLUMNS) -> str:
    return f"""{current_bars_sql(columns)},
returns AS (SELECT *, {RETURN_SQL} AS return FROM current_bars)"""


CURRENT_BARS_SQL = current_bars_sql()
RETURNS_SQL = returns_sql(ALL_COLUMNS)
