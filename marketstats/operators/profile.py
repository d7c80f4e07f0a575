"""Table profile and the earliest bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType

from marketstats.operators.topk import top_k

PROFILE_COLUMNS = ("date", "open", "high", "low", "close", "volume", "ticker")
RETURNS_COLUMNS = (*PROFILE_COLUMNS, "return")


def table_profile(df: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """One row per column: count, mean, stddev, min, max, min_text, max_text.

    Numeric columns get the mean, sample deviation, minimum and maximum as doubles. Date and
    text columns get their least and greatest value as text (dates as yyyy-MM-dd, strings in
    code point order). All statistics come from a single aggregation pass.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs, rows = [], []
    for i, name in enumerate(columns):
        c = F.col(name)
        aggs.append(F.count(c).alias(f"n{i}"))
        if isinstance(types[name], NumericType):
            x = c.cast("double")
            aggs += [
                F.avg(x).alias(f"mean{i}"),
                F.stddev_samp(x).alias(f"sd{i}"),
                F.min(x).alias(f"lo{i}"),
                F.max(x).alias(f"hi{i}"),
            ]
            rows.append((name, f"n{i}", f"mean{i}", f"sd{i}", f"lo{i}", f"hi{i}", None, None))
        elif isinstance(types[name], (DateType, StringType)):
            ends = [F.min(c), F.max(c)]
            if isinstance(types[name], DateType):
                ends = [F.date_format(end, "yyyy-MM-dd") for end in ends]
            aggs += [ends[0].alias(f"lot{i}"), ends[1].alias(f"hit{i}")]
            rows.append((name, f"n{i}", None, None, None, None, f"lot{i}", f"hit{i}"))
        else:
            raise TypeError(f"cannot profile column {name} of type {types[name]}")
    stats = df.agg(*aggs)

    def cell(ref, kind):
        return F.col(ref).cast(kind) if ref else F.lit(None).cast(kind)

    entries = [
        F.struct(
            F.lit(name).alias("column"),
            cell(n, "long").alias("count"),
            cell(mean, "double").alias("mean"),
            cell(sd, "double").alias("stddev"),
            cell(lo, "double").alias("min"),
            cell(hi, "double").alias("max"),
            cell(lot, "string").alias("min_text"),
            cell(hit, "string").alias("max_text"),
        )
        for name, n, mean, sd, lo, hi, lot, hit in rows
    ]
    return stats.select(F.explode(F.array(*entries)).alias("p")).select("p.*")


def earliest_prices(bars: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` bars first by date, then ticker, numbered from 1."""
    cols = ["date", "ticker", "open", "high", "low", "close", "volume", "loaded_at"]
    return top_k(bars.select(*cols), [F.col("date").asc(), F.col("ticker").asc()], k)
