"""Return expressions, in percent, rounded half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_change(base: str | Column, value: str | Column, decimals: int = 2) -> Column:
    """(value - base) / base * 100, dividing first; null when either is null or base is 0."""
    b, v = _col(base), _col(value)
    return F.round(F.try_divide(v - b, b) * 100, decimals)


def intraday_return(open_col: str = "open", close_col: str = "close", decimals: int = 2) -> Column:
    """Open-to-close return of one bar. Overnight moves are ignored by construction."""
    return percent_change(open_col, close_col, decimals)


def close_to_close_return(
    prev_close: str | Column = "prev_close", close: str | Column = "close", decimals: int = 2
) -> Column:
    """Return from the previous bar's close to this close, overnight move included."""
    return percent_change(prev_close, close, decimals)
