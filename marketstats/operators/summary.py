"""One summary row per ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstats.functions.numeric import exact_mean
from marketstats.operators.liquidity import with_traded_value


def ticker_summary(returns: DataFrame) -> DataFrame:
    """History span, bar counts, exact mean return and total traded value per ticker.

    The traded-value window and this aggregation both key on ticker, so they share one exchange
    after that of the current bars.
    """
    valued = with_traded_value(returns.select("ticker", "date", "close", "volume", "return"))
    return valued.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(F.col("return").isNull(), 1)).alias("missing_returns"),
        exact_mean("return").alias("mean_return"),
        F.sum("frequency").alias("total_frequency"),
    )
