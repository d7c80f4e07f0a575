"""Explicit schemas, so no read needs an inference pass over the data."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# End-of-day feed: one bar per ticker and session, plus redeliveries.
PRICE_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
        StructField("ticker", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

# The returns table: every price column plus the open-to-close return in percent.
RETURNS_SCHEMA = StructType(PRICE_SCHEMA.fields + [StructField("return", DoubleType())])

# The daily mean return series.
DAILY_SERIES_SCHEMA = StructType(
    [StructField("date", DateType()), StructField("daily_return", DoubleType())]
)

# Consolidated trade tape, one row per message.
TRADE_SCHEMA = StructType(
    [
        StructField("trade_id", LongType()),
        StructField("ticker", StringType()),
        StructField("ts", TimestampType()),
        StructField("price", DoubleType()),
        StructField("size", LongType()),
        StructField("venue", StringType()),
        StructField("condition", StringType()),
        StructField("reported_at", TimestampType()),
    ]
)

# One row per live trade after cancels and corrections.
CLEAN_TRADE_SCHEMA = StructType(
    [
        StructField("trade_id", LongType()),
        StructField("ticker", StringType()),
        StructField("ts", TimestampType()),
        StructField("price", DoubleType()),
        StructField("size", LongType()),
        StructField("venue", StringType()),
        StructField("corrected", BooleanType()),
        StructField("first_reported_at", TimestampType()),
    ]
)
