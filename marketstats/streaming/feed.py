"""Streaming jobs over the end-of-day feed.

Both jobs merge each micro-batch into a month-partitioned bar table (see
``marketstats.plans.ingest.CuratedBarTable``): only the months a batch touches are
rewritten, and a replayed batch changes nothing because the merge keeps the greatest
delivery per (ticker, date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstats.operators.returns import daily_mean_return, with_return
from marketstats.plans.ingest import PARTITION, CuratedBarTable
from marketstats.streaming.sources import run_available


class PriceUpsertStream:
    """Merge the feed into the curated bar table batch by batch, quarantining bad rows."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.table = CuratedBarTable(spark, f"{out_dir}/curated", f"{out_dir}/quarantine")
        self.checkpoint = f"{out_dir}/_checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(batch, batch_id)

    def run(self, feed: DataFrame) -> None:
        run_available(feed.writeStream.foreachBatch(self.process), self.checkpoint)

    def result(self) -> DataFrame:
        return self.table.read()

    def quarantine(self) -> DataFrame:
        return self.table.read_quarantine()


class DailyMeanReturnStream:
    """Keep the daily mean return current while deliveries, late or restated, arrive.

    Each batch updates the current bars of the months it touches, then recomputes the daily
    means of exactly those months, so a restated bar weeks late updates its own date.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.bars = CuratedBarTable(spark, f"{out_dir}/current_bars", validate=False)
        self.daily_path = f"{out_dir}/daily"
        self.checkpoint = f"{out_dir}/_checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        months = self.bars.merge(batch, batch_id)
        if not months:
            return
        daily = daily_mean_return(with_return(self.bars.read_partitions(months)))
        (
            daily.withColumn(PARTITION, F.date_format("date", "yyyy-MM"))
            .hint("rebalance", PARTITION)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION)
            .parquet(self.daily_path)
        )

    def run(self, feed: DataFrame) -> None:
        run_available(feed.writeStream.foreachBatch(self.process), self.checkpoint)

    def result(self) -> DataFrame:
        """The series in ascending date."""
        return self.spark.read.parquet(self.daily_path).select("date", "daily_return").orderBy("date")
