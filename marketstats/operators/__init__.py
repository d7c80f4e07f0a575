"""DataFrame -> DataFrame operators.

bars        current bars: the latest delivery per (ticker, date)
windows     per-ticker frames: rolling means and lags
returns     returns, daily and sector means, breadth, dispersion
liquidity   traded value, its totals and rankings
volatility  yearly and rolling volatility, rankings, drawdown
profile     the feed profile and the earliest bars
quality     validation, quarantine, curated merges, listing checks, gaps, bad ticks
tape        trade-tape cleaning, OHLCV bars, venue share, lateness, reconciliation
sketches    approximate quantiles and distinct counts, heavy hitters
model       features, split, MLlib fit and diagnostics, per-ticker fit, beta
summary     one summary row per ticker
topk, joins top-k with positions, size-checked broadcast
"""
