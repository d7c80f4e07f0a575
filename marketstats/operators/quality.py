"""Feed validation, curated bars, listing checks, session gaps and bad ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstats.functions.calendar import is_weekend
from marketstats.operators.bars import BAR_ORDER, latest_per_key
from marketstats.operators.joins import broadcast_if_small

def rejection_reason() -> Column:
    """The first validation rule a price row fails, or null for a good row.

    The rules, in the order they are checked, and the reason each gives:
    null ticker ('no_ticker'); null open or close ('no_price'); open or close not positive
    ('bad_price'); null or negative volume ('bad_volume'); high below low with both present
    ('bad_range'); a Saturday or Sunday date ('weekend').
    """
    o, c, v, h, lo = (F.col(n) for n in ("open", "close", "volume", "high", "low"))
    return (
        F.when(F.col("ticker").isNull(), "no_ticker")
        .when(o.isNull() | c.isNull(), "no_price")
        .when((o <= 0) | (c <= 0), "bad_price")
        .when(v.isNull() | (v < 0), "bad_volume")
        .when(h.isNotNull() & lo.isNotNull() & (h < lo), "bad_range")
        .when(is_weekend("date"), "weekend")
    )


def quarantined_rows(prices: DataFrame) -> DataFrame:
    """Every rejected row (repeats stay repeated) with all its columns and ``reason``."""
    return prices.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def good_rows(prices: DataFrame) -> DataFrame:
    """The rows that pass every rule. With ``quarantined_rows`` they make up the input."""
    return prices.where(rejection_reason().isNull())


CURATED_ORDER = ("loaded_at", "close", "volume")


def curated_bars(prices: DataFrame) -> DataFrame:
    """One bar per (ticker, date): its latest good delivery (ties: greater close, then volume).

    A bad later delivery never hides an earlier good one, as bad rows are set aside first.
    """
    return latest_per_key(good_rows(prices), order=CURATED_ORDER)


def merge_bars(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of deliveries into stored curated bars.

    Per (ticker, date) the latest good delivery wins, with the same tie-break as
    ``curated_bars``. Merging is idempotent and the order of batches does not matter.
    """
    return latest_per_key(stored.unionByName(good_rows(batch)), order=CURATED_ORDER)


def listing_window_violations(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Bars for unknown tickers, or dated before listing or after a known delisting."""
    master = securities.select(
        "ticker", "listed_on", "delisted_on", F.lit(True).alias("_known")
    )
    joined = bars.select("ticker", "date").join(master, "ticker", "left")
    issue = (
        F.when(F.col("_known").isNull(), "unknown_ticker")
        .when(F.col("date") < F.col("listed_on"), "before_listing")
        .when(F.col("delisted_on").isNotNull() & (F.col("date") > F.col("delisted_on")), "after_delisting")
    )
    return joined.select("ticker", "date", issue.alias("issue")).where(F.col("issue").isNotNull())


def price_gaps(bars: DataFrame, securities: DataFrame, market_days: DataFrame) -> DataFrame:
    """Sessions of a ticker's listing exchange inside its bar history that have no bar.

    Each ticker's span (first to last bar) meets the sessions of its exchange; the calendar
    is a fixed-size table and is broadcast after a size check. The expected sessions are
    then anti-joined with the bars.
    """
    spans = bars.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    listed = spans.join(securities.select("ticker", "exchange"), "ticker", "inner")
    sessions = broadcast_if_small(
        market_days.where(F.col("status").isin("open", "half"))
        .select("exchange", F.col("date").alias("session"))
        .distinct()
    )
    expected = listed.join(
        sessions,
        (listed["exchange"] == sessions["exchange"])
        & sessions["session"].between(listed["first"], listed["last"]),
        "inner",
    ).select("ticker", F.col("session").alias("date"))
    return expected.join(bars.select("ticker", "date"), ["ticker", "date"], "left_anti")


def halts(gaps: DataFrame, securities: DataFrame, market_days: DataFrame) -> DataFrame:
    """Runs of missing sessions longer than the ticker's usual gap.

    ``gaps`` holds the missing sessions (``ticker``, ``date``). A run is a longest series of them
    that follow each other in the listing exchange's sessions. The usual gap is the median length
    of the ticker's runs without its longest one, or 1 when that is the only one.
    """
    sessions = (
        market_days.where(F.col("status").isin("open", "half"))
        .select("exchange", "date")
        .distinct()
        .withColumn("number", F.row_number().over(Window.partitionBy("exchange").orderBy("date")))
    )
    numbered = gaps.join(securities.select("ticker", "exchange"), "ticker").join(
        broadcast_if_small(sessions), ["exchange", "date"]
    )
    in_order = F.row_number().over(Window.partitionBy("ticker").orderBy("number"))
    runs = (
        numbered.withColumn("run", F.col("number") - in_order)
        .groupBy("ticker", "run")
        .agg(
            F.min("date").alias("first_missing"),
            F.max("date").alias("last_missing"),
            F.count(F.lit(1)).alias("sessions"),
        )
    )
    longest_first = Window.partitionBy("ticker").orderBy(F.desc("sessions"), "first_missing")
    others = F.when(F.row_number().over(longest_first) > 1, F.col("sessions"))
    usual = F.coalesce(F.median("other").over(Window.partitionBy("ticker")), F.lit(1.0))
    return (
        runs.withColumn("other", others)
        .withColumn("usual_gap", usual)
        .where(F.col("sessions") > F.col("usual_gap"))
        .select("ticker", "first_missing", "last_missing", "sessions", "usual_gap")
    )


def bad_ticks(bars: DataFrame, neighbours: int = 2, min_log10_ratio: float = 1.5) -> DataFrame:
    """Bars whose open or close is off from the ticker's neighbouring closes by a power of ten.

    The reference level of a bar is the median of the positive closes of the ``neighbours``
    bars on each side (the bar itself excluded), so one misplaced decimal point among them
    cannot move it. A price whose ratio to that level is at least 10**min_log10_ratio (about
    31x) either way is flagged, with the power of ten it is off by and the close scaled back;
    a price that is zero or negative is flagged as such. The neighbours come from lag and
    lead over the ticker's bars, so the whole check is one window pass.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    near = [F.lag("close", i).over(w) for i in range(1, neighbours + 1)]
    near += [F.lead("close", i).over(w) for i in range(1, neighbours + 1)]
    usable = [F.when(c > 0, c) for c in near]
    # Nulls sort last, so the first n entries are the usable closes in ascending order.
    closes = F.array_sort(F.array(*usable))
    n = sum((F.when(c > 0, 1).otherwise(0) for c in near), F.lit(0))
    median = F.when(
        n > 0,
        (
            F.element_at(closes, F.floor((n + 1) / 2).cast("int"))
            + F.element_at(closes, F.floor(n / 2 + 1).cast("int"))
        )
        / 2,
    )
    scored = bars.select("ticker", "date", "open", "close", median.alias("reference"))

    def shift(c: str) -> Column:
        return F.when(
            (F.col(c) > 0) & F.col("reference").isNotNull(), F.log10(F.col(c) / F.col("reference"))
        )

    scored = scored.withColumn("close_shift", shift("close")).withColumn("open_shift", shift("open"))
    flagged_close = F.abs(F.col("close_shift")) >= min_log10_ratio
    flagged_open = F.abs(F.col("open_shift")) >= min_log10_ratio
    not_positive = F.coalesce(F.col("open") <= 0, F.lit(False)) | F.coalesce(F.col("close") <= 0, F.lit(False))
    issue = (
        F.when(not_positive, "not_positive")
        .when(flagged_close & flagged_open, "open_and_close_scaled")
        .when(flagged_close, "close_scaled")
        .when(flagged_open, "open_scaled")
    )
    power = F.round(
        F.when(flagged_close, F.col("close_shift")).otherwise(F.col("open_shift"))
    ).cast("int")
    suggested = F.when(
        flagged_close & ~not_positive, F.col("close") / F.pow(F.lit(10.0), power)
    ).otherwise(F.col("close"))
    return (
        scored.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select(
            "ticker", "date", "open", "close", "reference", "issue",
            F.when(F.col("issue") != "not_positive", power).alias("power_of_ten"),
            suggested.alias("suggested_close"),
        )
    )


def feed_restatements(prices: DataFrame) -> DataFrame:
    """Per (ticker, date) delivered with differing values: the first and the current bar.

    A redelivery that differs only in ``loaded_at`` is no restatement. ``deliveries`` counts
    distinct delivered rows. The first delivery is the earliest
    ``loaded_at`` (ties: smaller close, nulls first); the current one follows the
    current-bar rule. ``delay_days`` is the time from the first to the current delivery.
    """
    rows = prices.where(F.col("ticker").isNotNull())
    cols = BAR_ORDER
    grouped = rows.groupBy("ticker", "date").agg(
        F.min(F.struct(*cols)).alias("first"),
        F.max(F.struct(*cols)).alias("last"),
        F.count_distinct(F.struct(*cols)).alias("deliveries"),
        F.count_distinct(F.struct(*cols[1:])).alias("versions"),
    )
    seconds = F.unix_micros("last.loaded_at") - F.unix_micros("first.loaded_at")
    return grouped.where(F.col("versions") > 1).select(
        "ticker",
        "date",
        "deliveries",
        F.col("first.loaded_at").alias("first_loaded_at"),
        F.col("last.loaded_at").alias("last_loaded_at"),
        F.col("first.close").alias("first_close"),
        F.col("last.close").alias("last_close"),
        F.col("first.volume").alias("first_volume"),
        F.col("last.volume").alias("last_volume"),
        (seconds / 86_400_000_000).alias("delay_days"),
    )


def feed_completeness(
    prices: DataFrame, securities: DataFrame, market_days: DataFrame, deadline_hours: float = 30
) -> DataFrame:
    """Per exchange and session, how many expected tickers were delivered on time, late or never.

    Expected are the securities listed on the exchange at that date. A ticker is on time when its
    first delivery came before the deadline, ``deadline_hours`` after the start of the session's
    UTC date (06:00 of the next day by default). ``redelivered`` counts tickers delivered at more
    than one time. The expected tickers are the listings up to a date less the delistings before it,
    counted per date first, so no row is made for a ticker and session.
    """
    sessions = market_days.where(F.col("status").isin("open", "half")).select("exchange", "date").distinct()
    listed = securities.select("ticker", "exchange", "listed_on", "delisted_on")
    on_list = (F.col("date") >= F.col("listed_on")) & (
        F.col("delisted_on").isNull() | (F.col("date") <= F.col("delisted_on"))
    )
    ever = listed.where("exchange IS NOT NULL AND (delisted_on IS NULL OR delisted_on >= listed_on)")
    changes = ever.select("exchange", F.col("listed_on").alias("date"), F.lit(1).alias("change")).unionByName(
        ever.select("exchange", F.date_add("delisted_on", 1).alias("date"), F.lit(-1).alias("change"))
    )
    per_date = (
        changes.where("date IS NOT NULL")
        .unionByName(sessions.withColumn("change", F.lit(0)).withColumn("session", F.lit(True)), allowMissingColumns=True)
        .groupBy("exchange", "date")
        .agg(F.sum("change").alias("change"), F.max("session").alias("session"))
    )
    so_far = F.sum("change").over(Window.partitionBy("exchange").orderBy("date"))
    expected = per_date.select("exchange", "date", "session", so_far.alias("expected")).where(
        "session AND expected > 0"
    ).drop("session")
    deliveries = prices.groupBy("ticker", "date").agg(
        F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")
    )
    deadline = F.unix_date("date").cast("long") * 86_400_000_000 + int(deadline_hours * 3_600_000_000)
    on_time = F.unix_micros("first") < deadline
    delivered = (
        deliveries.join(listed, "ticker")
        .where(on_list)
        .groupBy("exchange", "date")
        .agg(
            F.count(F.when(on_time, 1)).alias("on_time"),
            F.count(F.when(~on_time, 1)).alias("late"),
            F.count(F.when(F.col("first") < F.col("last"), 1)).alias("redelivered"),
        )
    )
    counts = expected.join(delivered, ["exchange", "date"], "left").na.fill(0, ["on_time", "late", "redelivered"])
    missing = F.col("expected") - F.col("on_time") - F.col("late")
    return counts.select(
        "exchange", "date", "expected", "on_time", "late", missing.alias("missing"), "redelivered"
    )
