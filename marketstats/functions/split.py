"""Reproducible train/test assignment.

``randomSplit`` depends on partitioning and row order, so the same seed can pick different
rows on two runs. Here a row's side depends only on its key: the first 8 hex digits of
md5("<seed>|<ticker>|<yyyy-MM-dd>") read as an unsigned 32-bit number, compared with
fraction * 2**32.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN_FRACTION = 0.75
SPLIT_SEED = 42


def split_hash(ticker: str = "ticker", date: str = "date", seed: int = SPLIT_SEED) -> Column:
    key = F.concat_ws("|", F.lit(str(seed)), F.col(ticker), F.date_format(F.col(date), "yyyy-MM-dd"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def trains(
    ticker: str = "ticker", date: str = "date", fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> Column:
    """True for training rows."""
    return split_hash(ticker, date, seed) < F.lit(fraction * 2**32)


def split_label(
    ticker: str = "ticker", date: str = "date", fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> Column:
    """'train' or 'test'."""
    return F.when(trains(ticker, date, fraction, seed), F.lit("train")).otherwise(F.lit("test"))
