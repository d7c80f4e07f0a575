"""Overwrite sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketstats.sources.tables import CSV_OPTIONS


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    header: bool = True,
    single_file: bool = False,
    order_by: Sequence[str] = (),
) -> str:
    """Write ``df`` to ``path`` in ``fmt``, replacing whatever the target held.

    Writes run in parallel, one part file per task. ``single_file`` funnels the rows through
    one task to get one data file (with ``order_by`` its rows are in that order); use it only
    for tables of bounded size such as a per-date series.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.sortWithinPartitions(*order_by)
    writer = out.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**{**CSV_OPTIONS, "header": str(header).lower()})
    writer.save(path)
    return path
