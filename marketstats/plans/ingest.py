"""Feed ingest: validate, quarantine, and merge good rows into the curated bar table.

The curated table is Parquet partitioned by month. A merge rewrites only the months its
batch touches: those partitions are read, merged with the batch, staged as a written table
(which cuts the lineage and avoids reading and overwriting one path in the same job) and
then swapped in with a dynamic partition overwrite. A daily delivery therefore rewrites one
or two months, not the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketstats.operators.bars import BAR_ORDER, latest_per_key
from marketstats.operators.quality import CURATED_ORDER, good_rows, quarantined_rows, rejection_reason
from marketstats.plans.inputs import RETURN_SQL
from marketstats.sources.schemas import PRICE_SCHEMA
from marketstats.sources.tables import read_prices
from marketstats.sources.workspace import run_folder

PARTITION = "month"


def _month(date: str = "date"):
    return F.date_format(F.col(date), "yyyy-MM")


def _path(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, files = _path(spark, path)
    return files.exists(p)


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this module staged in the same run."""
    p, files = _path(spark, path)
    files.delete(p, True)


class CuratedBarTable:
    """One bar per (ticker, date), kept at ``path``; rejected rows go to ``quarantine``.

    With ``validate`` (the default) a bar is the latest *good* delivery and rejected rows
    are quarantined. Without it every row with a ticker counts and the latest delivery wins
    (ties: greater close, null lowest): the current bars of the raw feed.
    """

    def __init__(
        self, spark: SparkSession, path: str, quarantine: str | None = None, validate: bool = True
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.quarantine = quarantine.rstrip("/") if quarantine else None
        self.validate = validate
        self.order = CURATED_ORDER if validate else BAR_ORDER

    def _keep(self, rows: DataFrame) -> DataFrame:
        return good_rows(rows) if self.validate else rows.where(F.col("ticker").isNotNull())

    def exists(self) -> bool:
        """Whether the table has been written. A folder that cannot be read is an error."""
        return _exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """The curated bars (feed columns only)."""
        if not self.exists():
            return self.spark.createDataFrame([], PRICE_SCHEMA)
        return self.spark.read.schema(PRICE_SCHEMA).parquet(self.path).select(*PRICE_SCHEMA.fieldNames())

    def read_quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine).select(*PRICE_SCHEMA.fieldNames(), "reason")

    def merge(
        self, batch: DataFrame, batch_id: str | int | None = None, replace: bool = False
    ) -> list[str]:
        """Merge ``batch`` so each (ticker, date) keeps its latest good delivery.

        With ``replace`` the batch becomes the whole table instead. Idempotent: merging the same
        batch again changes nothing, and batches commute. With a quarantine folder, the batch's
        rejected rows are written under ``batch=<batch_id>`` (replaced, never appended, when the
        same batch is replayed). Returns the months the batch touched.

        Unless it replaces the table, the batch is evaluated once: its checked rows are written to
        the shared folder, and everything after reads them there.
        """
        batch = batch.select(*PRICE_SCHEMA.fieldNames())
        tag = str(batch_id if batch_id is not None else uuid.uuid4().hex)
        if replace:
            self._set_aside(quarantined_rows(batch), tag)
            bars = latest_per_key(self._keep(batch), order=self.order).withColumn(PARTITION, _month())
            bars.hint("rebalance", PARTITION).write.mode("overwrite").partitionBy(PARTITION).parquet(self.path)
            return []
        self.finish_swaps()
        folder = run_folder(self.spark, "delivered-batch")
        try:
            checked, months = self._checked(batch, f"{folder}/rows")
            self._set_aside(checked.where("reason IS NOT NULL"), tag)
            return self._merge_good(checked.where("reason IS NULL").drop("reason"), months)
        finally:
            _delete(self.spark, folder)

    def _set_aside(self, rejected: DataFrame, tag: str) -> None:
        if self.quarantine is not None:
            rejected.write.mode("overwrite").parquet(f"{self.quarantine}/batch={tag}")

    def _checked(self, batch: DataFrame, path: str) -> tuple[DataFrame, list[str]]:
        """The batch as written once, with ``reason`` for rejected rows, and the months of the others.

        The months are a handful of values, bounded by the calendar.
        """
        reason = rejection_reason() if self.validate else F.when(F.col("ticker").isNull(), "no_ticker")
        checked, seen = batch.withColumn("reason", reason), Observation()
        month = F.when(F.col("reason").isNull(), _month())
        checked.observe(seen, F.collect_set(month).alias("months")).write.parquet(path)
        return self.spark.read.schema(checked.schema).parquet(path), sorted(seen.get["months"])

    def _merge_good(self, good: DataFrame, months: list[str]) -> list[str]:
        if not months:
            return []
        exists = self.exists()
        stored = self.read_partitions(months) if exists else self.spark.createDataFrame([], PRICE_SCHEMA)
        # Rebalancing on the partition column lets adaptive execution size the write tasks:
        # small months are coalesced into one file, large ones split across tasks.
        merged = (
            latest_per_key(stored.unionByName(good), order=self.order)
            .withColumn(PARTITION, _month())
            .hint("rebalance", PARTITION)
        )
        if not exists:
            # A new table: written directly, and never over a folder that already holds files.
            merged.write.mode("errorifexists").partitionBy(PARTITION).parquet(self.path)
            return months
        staging = f"{self.path}/_staging/{uuid.uuid4().hex}"
        merged.write.partitionBy(PARTITION).parquet(staging)
        self._swap_in(staging)
        _delete(self.spark, staging)
        return months

    def _swap_in(self, staging: str) -> None:
        """Replace the months that a staged copy holds."""
        (
            self.spark.read.parquet(staging)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION)
            .parquet(self.path)
        )

    def finish_swaps(self) -> None:
        """Swap in the complete staged copy that a stopped merge left, if there is one.

        A swap removes a month before it moves the new files in, so a merge stopped between the
        two leaves that month in the staged copy alone. Every merge starts with this. The copy
        stays where it is, marked as done. A table has one writer at a time.
        """
        folder, files = _path(self.spark, f"{self.path}/_staging")
        if not files.exists(folder):
            return
        for status in files.listStatus(folder):
            staging = status.getPath().toString()
            if _exists(self.spark, f"{staging}/_SUCCESS") and not _exists(self.spark, f"{staging}/_DONE"):
                self._swap_in(staging)
                done, _ = _path(self.spark, f"{staging}/_DONE")
                files.create(done).close()

    def read_partitions(self, months: list[str]) -> DataFrame:
        return (
            self.spark.read.parquet(self.path)
            .where(F.col(PARTITION).isin(months))
            .select(*PRICE_SCHEMA.fieldNames())
        )


def ingest_feed(spark: SparkSession, prices: DataFrame, out_dir: str) -> CuratedBarTable:
    """Validate ``prices``, quarantine bad rows and write the curated table under ``out_dir``.

    A table from an earlier run is replaced.
    """
    table = CuratedBarTable(spark, f"{out_dir}/curated", f"{out_dir}/quarantine")
    table.merge(prices, batch_id="full", replace=True)
    return table


def price_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated bar table built from the whole feed."""
    table = ingest_feed(spark, read_prices(spark, data_dir), run_folder(spark, "price_feed_ingest"))
    return table.read()


# Result SQL (DuckDB over the tables registered as views) ------------------------------

_CURATED_CTE = """
good AS (
  SELECT * FROM daily_prices
  WHERE ticker IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL AND open > 0 AND close > 0
    AND volume IS NOT NULL AND volume >= 0 AND NOT (high IS NOT NULL AND low IS NOT NULL AND high < low)
    AND DAYOFWEEK(date) NOT IN (0, 6)),
curated AS (SELECT date, open, high, low, close, volume, ticker, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
    ORDER BY loaded_at DESC, close DESC, volume DESC, open DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST) AS rn
  FROM good) t
WHERE rn = 1)"""

CURATED_BARS_SQL = f"WITH {_CURATED_CTE} SELECT * FROM curated"

MONTHLY_PRICE_BARS_SQL = f"""WITH {_CURATED_CTE},
m AS (SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_min(open, date) AS open,
        MAX(high) AS high, MIN(low) AS low, arg_max(close, date) AS close,
        CAST(SUM(volume) AS BIGINT) AS volume, COUNT(*) AS sessions
      FROM curated GROUP BY 1, 2)
SELECT *, {RETURN_SQL} AS return FROM m"""
