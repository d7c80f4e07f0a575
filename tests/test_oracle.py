"""Every query that SQL can state is compared with DuckDB over the same tables."""

import pytest

from marketstats.plans import analytics, ingest, market_report, open_price_model, tape
from tests.compare import assert_same_rows

CASES = {
    "price_profile": (analytics.price_profile, analytics.PRICE_PROFILE_SQL),
    "earliest_prices": (analytics.earliest_prices, analytics.EARLIEST_PRICES_SQL),
    "price_returns": (analytics.price_returns, analytics.PRICE_RETURNS_SQL),
    "daily_mean_return": (analytics.daily_mean_return, analytics.DAILY_MEAN_RETURN_SQL),
    "market_breadth": (analytics.market_breadth, analytics.MARKET_BREADTH_SQL),
    "daily_return_dispersion": (analytics.daily_return_dispersion, analytics.DAILY_RETURN_DISPERSION_SQL),
    "sector_daily_return": (analytics.sector_daily_return, analytics.SECTOR_DAILY_RETURN_SQL),
    "close_to_close_returns": (analytics.close_to_close_returns, analytics.CLOSE_TO_CLOSE_RETURNS_SQL),
    "traded_value_rows": (analytics.traded_value_rows, analytics.TRADED_VALUE_ROWS_SQL),
    "ticker_traded_value": (analytics.ticker_traded_value, analytics.TICKER_TRADED_VALUE_SQL),
    "most_traded": (analytics.most_traded, analytics.MOST_TRADED_SQL),
    "most_traded_by_year": (analytics.most_traded_by_year, analytics.MOST_TRADED_BY_YEAR_SQL),
    "exchange_traded_value": (analytics.exchange_traded_value, analytics.EXCHANGE_TRADED_VALUE_SQL),
    "yearly_return_stats": (analytics.yearly_return_stats, analytics.YEARLY_RETURN_STATS_SQL),
    "most_volatile": (analytics.most_volatile, analytics.MOST_VOLATILE_SQL),
    "most_volatile_by_sector": (analytics.most_volatile_by_sector, analytics.MOST_VOLATILE_BY_SECTOR_SQL),
    "rolling_volatility": (analytics.rolling_volatility, analytics.ROLLING_VOLATILITY_SQL),
    "ticker_summary": (analytics.ticker_summary, analytics.TICKER_SUMMARY_SQL),
    "ticker_market_beta": (analytics.ticker_market_beta, analytics.TICKER_MARKET_BETA_SQL),
    "listing_window_violations": (analytics.listing_window_violations, analytics.LISTING_WINDOW_VIOLATIONS_SQL),
    "price_gaps": (analytics.price_gaps, analytics.PRICE_GAPS_SQL),
    "price_quarantine": (analytics.price_quarantine, analytics.PRICE_QUARANTINE_SQL),
    "max_drawdown": (analytics.max_drawdown, analytics.MAX_DRAWDOWN_SQL),
    "feed_restatements": (analytics.feed_restatements, analytics.FEED_RESTATEMENTS_SQL),
    "monthly_price_bars": (analytics.monthly_price_bars, ingest.MONTHLY_PRICE_BARS_SQL),
    "price_version_history": (analytics.price_version_history, analytics.PRICE_VERSION_HISTORY_SQL),
    "feed_completeness": (analytics.feed_completeness, analytics.FEED_COMPLETENESS_SQL),
    "market_report": (market_report.market_report, market_report.RETURNS_TABLE_SQL),
    "returns_table_store": (market_report.returns_table_store, market_report.RETURNS_TABLE_SQL),
    "daily_returns_store": (market_report.daily_returns_store, analytics.DAILY_MEAN_RETURN_SQL),
    "price_feed_ingest": (ingest.price_feed_ingest, ingest.CURATED_BARS_SQL),
    "price_features": (open_price_model.price_features, open_price_model.PRICE_FEATURES_SQL),
    "model_input_rows": (open_price_model.model_input_rows, open_price_model.MODEL_INPUT_ROWS_SQL),
    "train_test_assignment": (open_price_model.train_test_assignment, open_price_model.TRAIN_TEST_ASSIGNMENT_SQL),
    "session_vwap_by_exchange": (tape.session_vwap_by_exchange, tape.SESSION_VWAP_SQL),
    "trade_tape_ingest": (tape.trade_tape_ingest, tape.TRADE_TAPE_INGEST_SQL),
    "trade_daily_bars": (tape.trade_daily_bars, tape.TRADE_DAILY_BARS_SQL),
    "trade_minute_bars": (tape.trade_minute_bars, tape.TRADE_MINUTE_BARS_SQL),
    "trade_traded_value": (tape.trade_traded_value, tape.TRADE_TRADED_VALUE_SQL),
    "running_vwap": (tape.running_vwap, tape.RUNNING_VWAP_SQL),
    "trading_bursts": (tape.trading_bursts, tape.TRADING_BURSTS_SQL),
    "venue_share": (tape.venue_share, tape.VENUE_SHARE_SQL),
    "late_trade_report": (tape.late_trade_report, tape.LATE_TRADE_REPORT_SQL),
    "bar_reconciliation": (tape.bar_reconciliation, tape.BAR_RECONCILIATION_SQL),
}

# Sums of products of doubles depend on summation order.
TOLERANCE = {"trade_daily_bars": 1e-9, "trade_traded_value": 1e-9, "running_vwap": 1e-9, "ticker_market_beta": 1e-7}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name, scale):
    query, sql = CASES[name]
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(query(spark, data_dir), data_dir, sql, rel=TOLERANCE.get(name, 1e-12))
