"""Stored intermediate tables of the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketstats.sources.workspace import run_folder

BATCH_ROWS = 1000
_BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bound_batches(spark: SparkSession) -> None:
    """Lets the session send at most ``BATCH_ROWS`` rows at once to Python, or fewer if it says so.

    Whole texts are large rows: Spark's usual 10,000 of them take tens of megabytes, several
    times over, in the executor and in each Python worker.
    """
    rows = int(spark.conf.get(_BATCH_KEY))
    if not 0 < rows <= BATCH_ROWS:
        spark.conf.set(_BATCH_KEY, BATCH_ROWS)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Lets Spark remove what a query shuffled as soon as the query ends, so that steps don't add up on disk."""
    before = spark.conf.get(_CLEANUP_KEY, "false")
    spark.conf.set(_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_KEY, before)


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written once as Parquet in the shared folder and read back.

    Later steps then start from the files: nothing before them is computed again when an
    executor is lost or when several steps read the table.
    """
    bound_batches(table.sparkSession)
    path = f"{run_folder(table.sparkSession, name)}/table"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
