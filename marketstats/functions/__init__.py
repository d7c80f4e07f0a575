"""Column expressions shared by the operators."""

from marketstats.functions.calendar import is_weekend, minute_start, trading_year, utc_date
from marketstats.functions.numeric import (
    exact_mean,
    exact_rolling_mean,
    exact_rolling_stddev,
    exact_stddev,
    rounded_quotient,
    scaled_units,
)
from marketstats.functions.returns import close_to_close_return, intraday_return
from marketstats.functions.split import TRAIN_FRACTION, split_label, trains

__all__ = [
    "TRAIN_FRACTION",
    "close_to_close_return",
    "exact_mean",
    "exact_rolling_mean",
    "exact_rolling_stddev",
    "exact_stddev",
    "intraday_return",
    "is_weekend",
    "minute_start",
    "rounded_quotient",
    "scaled_units",
    "split_label",
    "trading_year",
    "trains",
    "utc_date",
]
