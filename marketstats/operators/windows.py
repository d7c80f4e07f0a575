"""Per-ticker time-series windows. Frames count bars, so calendar gaps are ignored."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from marketstats.functions.numeric import exact_rolling_mean


def by_ticker(ticker: str = "ticker", date: str = "date") -> WindowSpec:
    """Each ticker's bars in date order."""
    return Window.partitionBy(ticker).orderBy(date)


def trailing(bars: int, include_current: bool = True, spec: WindowSpec | None = None) -> WindowSpec:
    """The current bar and ``bars - 1`` before it, or the ``bars`` bars before the current one."""
    w = spec if spec is not None else by_ticker()
    return w.rowsBetween(-(bars - 1), 0) if include_current else w.rowsBetween(-bars, -1)


def rolling_avg_volume(volume: str = "volume", preceding: int = 20) -> Column:
    """Mean of the non-null volumes over the bar and ``preceding`` bars before it, unrounded."""
    return F.avg(volume).over(trailing(preceding + 1))


def rolling_avg_close(
    close: str = "close", preceding: int = 30, include_current: bool = True
) -> Column:
    """Exact mean of the non-null closes over the frame, rounded half away from zero to 2 places.

    By default the frame is the bar and ``preceding`` bars before it. That includes the day's
    own close; ``include_current=False`` uses the ``preceding + 1`` bars before the current one.
    """
    return exact_rolling_mean(close, trailing(preceding + 1, include_current))


def lag_or_zero(value: str, offset: int = 1) -> Column:
    """The value ``offset`` bars earlier; 0 before the ticker's first bar (a null stays null)."""
    return F.lag(value, offset, 0.0).over(by_ticker())


def previous(value: str, offset: int = 1) -> Column:
    """The value ``offset`` bars earlier, null before the ticker's first bar."""
    return F.lag(value, offset).over(by_ticker())
