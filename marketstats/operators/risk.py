"""Risk over time: periods of steady volatility, and forecasts of the greatest daily loss.

Both work on one packed row per ticker (``comovement.return_series``), which holds one return per
session at most.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstats.functions.numeric import exact_stddev
from marketstats.operators.volatility import annualized

LEAST_RETURNS = 21
LEAST_VARIANCE = 1e-4
SAME = 1e-9  # costs that differ by less, as a share, are equal


def steady_periods(units: np.ndarray, least: int = LEAST_RETURNS) -> list[int]:
    """Where the periods of steady volatility begin, 0 first, for returns in hundredths.

    A period of m returns costs m * ln(variance), each cut 2 * ln(n). Dynamic programming over the end
    of the last period finds the cheapest cuts; every possible start of it is weighed at once. Ties go
    to fewer cuts, then to the earlier first differing one.
    """
    n = units.size
    sums = np.concatenate(([0], np.cumsum(units)))
    squares = np.concatenate(([0], np.cumsum(units * units)))
    best, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    best[0] = -2 * math.log(max(n, 1))  # the first period needs no cut
    for end in range(min(least, n), n + 1):
        starts = np.arange(0, max(end - least, 0) + 1)
        size = end - starts
        spread = size * (squares[end] - squares[starts]) - (sums[end] - sums[starts]) ** 2
        variance = np.maximum(spread / size.astype(float) ** 2 / 10_000, LEAST_VARIANCE)
        cost = best[starts] + size * np.log(variance) + 2 * math.log(n)
        low = cost.min()
        # Only ties are compared cut by cut.
        tied = starts[cost <= low + SAME * max(abs(low), 1)]
        cuts[end] = min(((*cuts[s], int(s)) for s in tied), key=lambda x: (len(x), x))
        best[end] = low
    return list(cuts[n])


def _cut(least: int):
    @F.arrow_udf("array<int>")
    def cut(series: pa.Array) -> pa.Array:
        return pa.array([steady_periods(np.array(x.as_py(), dtype=np.int64), least) for x in series], pa.list_(pa.int32()))

    return cut


def volatility_regimes(series: DataFrame, least: int = LEAST_RETURNS) -> DataFrame:
    """(ticker, period, first_date, last_date, returns, annualized_volatility): each ticker's steady periods.

    Periods have at least ``least`` returns and are numbered from 1 in date order; a ticker with fewer
    than twice as many has one. The time taken grows with the square of the calendar, not with the
    number of tickers.
    """
    starts = series.withColumn("starts", _cut(least)("units"))
    period = F.size(F.filter("starts", lambda start: start <= F.col("place")))
    returns = starts.select("ticker", "starts", F.posexplode(F.arrays_zip("days", "units")).alias("place", "value")).select(
        "ticker",
        period.alias("period"),
        F.date_from_unix_date("value.days").alias("date"),
        (F.col("value.units") / 100).alias("return"),
    )
    found = returns.groupBy("ticker", "period").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("return").alias("returns"),
        F.round(exact_stddev("return"), 2).alias("stddev"),
    )
    return found.withColumn("annualized_volatility", annualized("stddev")).drop("stddev")


DECAY = 0.94  # weight of the past in the forecast variance
ONE_IN_100 = 2.326  # deviations below which a normal return lies once in a hundred


def value_at_risk(series: DataFrame, warm_up: int = 21) -> DataFrame:
    """(ticker, last_date, forecasts, exceeded, next_loss): losses to exceed once in 100 sessions.

    The forecast variance starts as the mean square of the first ``warm_up`` returns and then follows
    each return with a weight of 1 - ``DECAY``. ``exceeded`` counts the past forecasts that the return after
    them fell below; ``next_loss``, in percent, is for the session to come. Tickers with fewer than
    ``warm_up`` returns are left out.
    """
    returns = F.transform("units", lambda x: x / 100)
    first = F.aggregate(F.slice(returns, 1, warm_up), F.lit(0.0), lambda total, x: total + x * x) / warm_up
    start = F.struct(first.alias("variance"), F.lit(0).cast("bigint").alias("exceeded"))

    def follow(state, x):
        return F.struct(
            (DECAY * state["variance"] + (1 - DECAY) * x * x).alias("variance"),
            (state["exceeded"] + (x < -ONE_IN_100 * F.sqrt(state["variance"])).cast("bigint")).alias("exceeded"),
        )

    known = series.where(F.size("units") >= warm_up)
    later = F.slice(returns, F.lit(warm_up + 1), F.size("units"))
    return known.withColumn("state", F.aggregate(later, start, follow)).select(
        "ticker",
        F.date_from_unix_date(F.array_max("days")).alias("last_date"),
        (F.size("units") - warm_up).cast("bigint").alias("forecasts"),
        F.col("state.exceeded").alias("exceeded"),
        (ONE_IN_100 * F.sqrt("state.variance")).alias("next_loss"),
    )
