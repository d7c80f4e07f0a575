"""Top-k rankings with a numbered position and a key tie-break.

The global ranking uses ``orderBy().limit()``, which Spark runs as a per-partition top-k
followed by a merge of k rows per partition (TakeOrderedAndProject): no full sort. The
per-group ranking filters ``row_number() <= k``; Spark then inserts a partial group limit
before the shuffle, so each map task ships at most k rows per group and a hot group stays
cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with ``position`` 1..k (fewer when fewer rows)."""
    head = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so it runs in one small task.
    return head.select(F.row_number().over(Window.orderBy(*order)).alias(position), *df.columns)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    position: str = "position",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` with ``position`` 1..k within the group."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.select(rank.alias(position), *df.columns).where(F.col(position) <= k)
