"""Alerts on implausible prices as deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstats.sources.schemas import PRICE_SCHEMA
from marketstats.streaming.sources import run_available

RECENT = 5  # closes a price is compared with
FACTOR = 5.0  # how many times above or below their median it may lie
FIELDS = ("open", "high", "low", "close")
ALERT_SCHEMA = "ticker string, date date, loaded_at timestamp, field string, price double, recent_close double"


def with_recent_close(rows: DataFrame) -> DataFrame:
    """Adds ``recent_close``: the median of the ticker's ``RECENT`` latest positive closes.

    Only closes loaded before the row count, latest by loaded_at, then date, then close. Null with
    fewer of them. A ticker's rows are bounded by the calendar and its restatements.
    """
    columns = [F.col(c) for c in rows.columns if c not in ("ticker", "loaded_at")]
    close = F.when(F.col("close") > 0, F.struct("loaded_at", "date", "close"))
    deliveries = rows.groupBy("ticker", "loaded_at").agg(
        F.collect_list(F.struct(*columns)).alias("rows"),
        F.slice(F.sort_array(F.collect_list(close), asc=False), 1, RECENT).alias("closes"),
    )
    # Deliveries with a close are numbered; one without carries the number of the last that has.
    has_close = F.size("closes") > 0
    in_order = Window.partitionBy("ticker").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, 0)
    numbered = deliveries.withColumn("number", F.count(F.when(has_close, 1)).over(in_order))
    by_number = Window.partitionBy("ticker").orderBy("number")
    earlier = F.when(
        has_close, F.collect_list("closes").over(by_number.rangeBetween(-RECENT, -1))
    ).otherwise(F.collect_list("closes").over(by_number.rangeBetween(1 - RECENT, 0)))
    latest = F.slice(F.sort_array(F.flatten(earlier), asc=False), 1, RECENT)
    ordered = F.sort_array(F.transform("latest", lambda c: c["close"]))
    median = F.when(F.size("latest") == RECENT, F.get(ordered, F.lit(RECENT // 2)))
    return (
        numbered.withColumn("latest", latest)
        .select("ticker", "loaded_at", median.alias("recent_close"), F.explode("rows").alias("row"))
        .select("ticker", "loaded_at", "row.*", "recent_close")
    )


def implausible_prices(rows: DataFrame) -> DataFrame:
    """One row per price more than ``FACTOR`` times above or below ``recent_close``."""
    prices = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("price")) for f in FIELDS])
    far = (F.col("price") > F.col("recent_close") * FACTOR) | (F.col("price") < F.col("recent_close") / FACTOR)
    return (
        rows.where(F.col("recent_close").isNotNull())
        .select("ticker", "date", "loaded_at", "recent_close", F.inline(prices))
        .where(far)
        .select("ticker", "date", "loaded_at", "field", "price", "recent_close")
    )


def still_needed(rows: DataFrame) -> DataFrame:
    """The rows later ones are compared with: each ticker's latest delivery and the closes before it.

    The latest delivery is kept whole, as more of it, or a copy of it, may come in the next batch.
    """
    latest = F.col("loaded_at") == F.max("loaded_at").over(Window.partitionBy("ticker"))
    newest_first = Window.partitionBy("ticker", "latest", "priced").orderBy(
        F.desc("loaded_at"), F.desc("date"), F.desc("close")
    )
    return (
        rows.withColumn("latest", latest)
        .withColumn("priced", F.coalesce(F.col("close") > 0, F.lit(False)))
        .withColumn("place", F.row_number().over(newest_first))
        .where(F.col("latest") | (F.col("priced") & (F.col("place") <= RECENT)))
        .select(*PRICE_SCHEMA.fieldNames())
    )


class BadTickAlertStream:
    """Append an alert for each implausible price of the feed, read in ``loaded_at`` order.

    Every batch writes its alerts, and the rows the next one needs, under its own number: a batch
    that runs again replaces what it wrote. How the feed is cut into batches changes nothing.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.alerts = f"{out_dir}/alerts"
        self.recent = f"{out_dir}/recent"
        self.checkpoint = f"{out_dir}/_checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        columns = PRICE_SCHEMA.fieldNames()
        rows = batch.select(*columns, F.lit(True).alias("new")).where(F.col("ticker").isNotNull())
        if batch_id > 0:
            before = self.spark.read.schema(PRICE_SCHEMA).parquet(f"{self.recent}/{batch_id - 1}")
            rows = rows.unionByName(before.withColumn("new", F.lit(False)))
        # Identical rows count once, also when the first came in the batch before.
        rows = rows.groupBy(*columns).agg(F.min("new").alias("new"))
        still_needed(rows).write.mode("overwrite").parquet(f"{self.recent}/{batch_id}")
        found = implausible_prices(with_recent_close(rows).where("new"))
        found.write.mode("overwrite").parquet(f"{self.alerts}/batch={batch_id}")

    def run(self, feed: DataFrame) -> None:
        run_available(feed.writeStream.foreachBatch(self.process), self.checkpoint)

    def result(self) -> DataFrame:
        """All alerts so far."""
        return self.spark.read.schema(ALERT_SCHEMA).parquet(self.alerts).drop("batch")


# Result SQL (DuckDB over the tables registered as views) ------------------------------

BAD_TICK_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM daily_prices WHERE ticker IS NOT NULL),
n AS (SELECT *, row_number() OVER () AS id FROM d),
p AS (SELECT n.id, c.close, row_number() OVER (PARTITION BY n.id ORDER BY c.loaded_at DESC, c.date DESC, c.close DESC) AS k
      FROM n JOIN d c ON c.ticker = n.ticker AND c.loaded_at < n.loaded_at AND c.close > 0),
m AS (SELECT id, MEDIAN(close) AS recent_close FROM p WHERE k <= 5 GROUP BY id HAVING COUNT(*) = 5),
f AS (SELECT n.*, m.recent_close FROM n JOIN m USING (id)),
u AS (SELECT ticker, date, loaded_at, 'open' AS field, open AS price, recent_close FROM f
      UNION ALL SELECT ticker, date, loaded_at, 'high', high, recent_close FROM f
      UNION ALL SELECT ticker, date, loaded_at, 'low', low, recent_close FROM f
      UNION ALL SELECT ticker, date, loaded_at, 'close', close, recent_close FROM f)
SELECT * FROM u WHERE price > 5 * recent_close OR price < recent_close / 5"""
