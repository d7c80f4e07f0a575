"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_MINUTE = 60_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trading_year(date: str | Column = "date", fmt: str | None = None) -> Column:
    """Calendar year of a date; a string is parsed with ``fmt`` and gives null when unparsable."""
    c = _col(date)
    if fmt is not None:
        c = F.try_to_date(c.cast(StringType()), fmt)
    return F.year(c)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone is."""
    days = F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def minute_start(ts: str | Column) -> Column:
    """The timestamp truncated to the start of its minute."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_MINUTE)))


def utc_day_end(ts: str | Column) -> Column:
    """Start of the UTC day after the timestamp's day (24:00 of its UTC date)."""
    micros = F.unix_micros(_col(ts))
    day = F.floor(micros / _MICROS_PER_DAY)
    return F.timestamp_micros((day + 1) * _MICROS_PER_DAY)


def is_weekend(date: str | Column = "date") -> Column:
    """True on Saturdays and Sundays."""
    return F.dayofweek(_col(date)).isin(1, 7)
