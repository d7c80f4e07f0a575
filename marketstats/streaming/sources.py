"""File stream sources and the run helper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from marketstats.sources.schemas import PRICE_SCHEMA, TRADE_SCHEMA


def feed_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """End-of-day deliveries arriving as Parquet files under ``path`` (oldest file first)."""
    return (
        spark.readStream.schema(PRICE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def tape_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Trade-tape messages arriving as Parquet files under ``path`` (oldest file first)."""
    return (
        spark.readStream.schema(TRADE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now in as many batches as the source allows, then stop.

    Run it again with the same checkpoint to continue where the last run stopped.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
