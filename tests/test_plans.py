"""Physical plans: shuffles, pushdown, aggregation strategy and Python-free hot paths."""

import re

from marketstats.plans import analytics, open_price_model, tape


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count(pattern: str, text: str) -> int:
    return len(re.findall(pattern, text))


def test_bars_combine_before_the_shuffle_and_windows_reuse_the_ticker_exchange(spark, data_root):
    p = plan(analytics.ticker_summary(spark, f"{data_root}/sf0.01"))
    # One exchange for the (ticker, date) reduction, after its partial step; one by ticker
    # shared by the window and the per-ticker aggregate.
    assert count(r"Exchange hashpartitioning\(ticker#\d+, date", p) == 1
    assert count(r"Exchange hashpartitioning\(ticker#\d+, \d+\)", p) == 1
    assert count(r"partial_max\(struct", p) == 1
    assert count(r"\bWindow\b", p) == 1


def test_model_features_use_one_window_operator(spark, data_root):
    p = plan(open_price_model.price_features(spark, f"{data_root}/sf0.01"))
    assert count(r"Exchange hashpartitioning", p) == 2
    assert count(r"\bWindow\b", p) == 1


def test_scan_pushes_filters_and_prunes_columns(spark, data_root):
    p = plan(analytics.daily_mean_return(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(ticker)]" in p
    p = plan(analytics.market_breadth(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<date:date,open:double,close:double,volume:bigint,ticker:string,loaded_at:timestamp>" in p


def test_trade_bars_combine_map_side_with_hash_aggregation(spark, data_root):
    p = plan(tape.trade_daily_bars(spark, f"{data_root}/sf0.01"))
    assert count(r"Exchange hashpartitioning\(trade_id", p) == 1
    assert count(r"HashAggregate\(keys=\[ticker", p) == 2


def test_per_group_top_k_limits_before_the_shuffle(spark, data_root):
    p = plan(analytics.most_traded_by_year(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in p


def test_global_top_k_takes_ordered(spark, data_root):
    p = plan(analytics.most_volatile(spark, f"{data_root}/sf0.01"))
    assert "TakeOrderedAndProject" in p


def test_no_python_in_batch_queries(spark, data_root):
    d = f"{data_root}/sf0.01"
    for q in (analytics.daily_mean_return, analytics.most_traded, analytics.yearly_return_stats,
              analytics.price_gaps, tape.trade_minute_bars, tape.venue_share, open_price_model.model_input_rows):
        p = plan(q(spark, d))
        assert "Python" not in p and "ArrowEval" not in p, q.__name__
