"""Results do not depend on how the input is partitioned or ordered."""

from pyspark.sql import functions as F

from marketstats.operators import liquidity, volatility
from marketstats.operators import model as m
from marketstats.operators.bars import current_bars
from marketstats.operators.returns import daily_mean_return, with_return
from marketstats.operators.tape import clean_trades, trade_daily_bars
from marketstats.sources.tables import read_prices, read_trades


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_price_results_ignore_partitioning(spark, data_root):
    prices = read_prices(spark, f"{data_root}/odd")
    shuffled = prices.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    single = prices.coalesce(1)
    for build in (
        lambda p: daily_mean_return(with_return(current_bars(p))),
        lambda p: volatility.yearly_return_stats(with_return(current_bars(p))),
        lambda p: liquidity.ticker_traded_value(liquidity.traded_value_rows(current_bars(p))),
        lambda p: m.with_split(m.model_rows(m.price_features(current_bars(p)))),
    ):
        assert rows(build(shuffled)) == rows(build(single)) == rows(build(prices))


def test_trade_results_ignore_partitioning(spark, data_root):
    tape = read_trades(spark, f"{data_root}/odd")
    shuffled = tape.repartition(11, F.rand(5))
    assert rows(trade_daily_bars(clean_trades(shuffled))) == rows(trade_daily_bars(clean_trades(tape.coalesce(1))))
