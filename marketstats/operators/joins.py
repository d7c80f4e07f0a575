"""Size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstats.sources.workspace import shared_root

# Rows a broadcast side may hold. Calendar tables (dates x exchanges) stay far below it.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, materialize: bool = False
) -> DataFrame:
    """``df`` hinted for broadcast when it has at most ``max_rows`` rows, else unchanged.

    Above the limit Spark keeps its shuffle join. With ``materialize`` a derived table is
    checkpointed to the shared checkpoint folder first, so counting it and broadcasting it do
    not compute it twice.
    """
    if materialize:
        shared_root(df.sparkSession)  # a local session without a checkpoint folder gets one
        df = df.checkpoint(eager=True)
    return F.broadcast(df) if df.count() <= max_rows else df
