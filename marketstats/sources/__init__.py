"""Schemas, readers, sinks and the shared folder for written tables."""

from marketstats.sources.schemas import (
    DAILY_SERIES_SCHEMA,
    PRICE_SCHEMA,
    RETURNS_SCHEMA,
    TRADE_SCHEMA,
)
from marketstats.sources.sinks import write_table
from marketstats.sources.tables import (
    read_csv,
    read_prices,
    read_table,
    read_trades,
)
from marketstats.sources.workspace import run_folder, shared_root

__all__ = [
    "DAILY_SERIES_SCHEMA",
    "PRICE_SCHEMA",
    "RETURNS_SCHEMA",
    "TRADE_SCHEMA",
    "read_csv",
    "read_prices",
    "read_table",
    "read_trades",
    "run_folder",
    "shared_root",
    "write_table",
]
