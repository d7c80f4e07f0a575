"""How shares move together: each share's closest peers, and the factors common to all.

Both work on one packed row per ticker (its dates and returns, at most one per session), never on a
row per pair of tickers and date. Returns have two decimals and are handled as whole hundredths, so
that sums of products are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstats.functions.numeric import scaled_units

BLOCK_TICKERS = 512

_PEERS = "ticker string, peer string, days bigint, correlation double"


def return_series(returns: DataFrame) -> DataFrame:
    """(ticker, days, units): each ticker's non-null ``adj_return`` in hundredths, by date.

    ``days`` are numbers of days since 1970. A ticker holds at most one value per session.
    """
    known = returns.where("ticker IS NOT NULL AND adj_return IS NOT NULL")
    value = F.struct(F.unix_date("date").alias("day"), scaled_units("adj_return", 2).alias("units"))
    series = known.groupBy("ticker").agg(F.sort_array(F.collect_list(value)).alias("values"))
    return series.select("ticker", F.col("values.day").alias("days"), F.col("values.units").alias("units"))


def correlations(x: np.ndarray, there: np.ndarray, y: np.ndarray, also: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common dates and Pearson correlation of each row of ``x`` with each of ``y``.

    ``there`` and ``also`` are 1 where the rows have a value, else 0, as has the value then. The
    correlation is minus infinity where either side doesn't vary over the common dates.
    """
    n = there @ also.T
    sum_x, sum_y = x @ also.T, there @ y.T
    spread = (n * (x * x @ also.T) - sum_x**2) * (n * (there @ (y * y).T) - sum_y**2)
    found = np.full(n.shape, -np.inf)
    np.divide(n * (x @ y.T) - sum_x * sum_y, np.sqrt(np.maximum(spread, 0)), out=found, where=spread > 0)
    return n, np.where(spread > 0, np.clip(found, -1, 1), -np.inf)


def _matrix(days: pa.Array, units: pa.Array, calendar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row per series with its values at their dates, and where it has one."""
    row = np.repeat(np.arange(len(days)), days.value_lengths().to_numpy())
    place = np.searchsorted(calendar, days.flatten().to_numpy())
    values, there = np.zeros((2, len(days), calendar.size))
    values[row, place], there[row, place] = units.flatten().to_numpy(), 1.0
    return values, there


def _block_peers(k: int, least_days: int):
    def peers(block: pa.Table) -> pa.Table:
        # In order of their names, so that a stable sort leaves ties by name.
        block = block.sort_by("ticker").combine_chunks()
        names = np.array(block["ticker"].to_pylist(), dtype=object)
        days, units = (block[c].combine_chunks() for c in ("days", "units"))
        values, there = _matrix(days, units, np.unique(days.flatten().to_numpy()))
        own = block["own"].to_numpy()
        sides = [np.flatnonzero(own == side) for side in np.unique(own)]
        a, b = sides[0], sides[-1]
        # Two blocks of which one is empty have no pairs; a block with itself pairs within.
        within = block["i"][0] == block["j"][0]
        if len(sides) == 1 and not within:
            a = a[:0]
        n, found = correlations(values[a], there[a], values[b], there[b])
        found[n < least_days] = -np.inf
        if within:
            np.fill_diagonal(found, -np.inf)
        rows = []
        for left, right, score, common in [(a, b, found, n)] + ([] if within else [(b, a, found.T, n.T)]):
            best = np.argsort(-score, axis=1, kind="stable")[:, :k]
            at = np.repeat(np.arange(left.size), best.shape[1]), best.ravel()
            kept = np.isfinite(score[at])
            rows.append([x[kept] for x in (names[left[at[0]]], names[right[at[1]]], common[at].astype(np.int64), score[at])])
        columns = [np.concatenate(x) for x in zip(*rows, strict=True)]
        types = (pa.string(), pa.string(), pa.int64(), pa.float64())
        return pa.table(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["ticker", "peer", "days", "correlation"]
        )

    return peers


def correlated_peers(series: DataFrame, securities: DataFrame, k: int = 5, least_days: int = 60) -> DataFrame:
    """(ticker, position, peer, days, correlation): the ``k`` closest peers of each ticker in its sector.

    Two tickers are compared over the ``days`` on which both have a return, at least ``least_days``.
    Ties go to the first peer by name. A sector's tickers are dealt into blocks of about
    ``BLOCK_TICKERS``; each pair of blocks is one task of matrix products, which passes on ``k`` peers
    a ticker.
    """
    listed = securities.where("sector IS NOT NULL").select("ticker", "sector")
    blocks = listed.groupBy("sector").agg(F.ceil(F.count("*") / BLOCK_TICKERS).alias("blocks"))
    dealt = (
        series.join(listed.join(blocks, "sector"), "ticker")
        .withColumn("own", F.pmod(F.xxhash64("ticker"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select("sector", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "ticker", "days", "units")
    )
    found = dealt.groupBy("sector", "i", "j").applyInArrow(_block_peers(k, least_days), _PEERS)
    order = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")
    return (
        found.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
        .select("ticker", "position", "peer", "days", "correlation")
    )


# Common factors ------------------------------------------------------------------------

BLOCK = 24  # directions added in each pass
CLOSE = 1e-5  # of a factor's variance: how far its direction may be from exact
NO_FACTOR = 1e-9  # of all variance


def _standardized(batch: pa.RecordBatch, calendar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the tickers that vary, and their returns with mean 0 and deviation 1 (0 where there is none)."""
    values, there = _matrix(batch.column("days"), batch.column("units"), calendar)
    n = there.sum(axis=1, keepdims=True)
    spread = n * (values * values).sum(axis=1, keepdims=True) - values.sum(axis=1, keepdims=True) ** 2
    rows = np.flatnonzero(spread[:, 0] > 0)
    values, there, n, spread = values[rows], there[rows], n[rows], spread[rows]
    return rows, (n * values - values.sum(axis=1, keepdims=True) * there) / np.sqrt(spread)


def _passed(series: DataFrame, calendar: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The date-by-date products of all returns, applied to ``directions``: one pass over the tickers."""

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(directions)
        for batch in batches:
            _, z = _standardized(batch, calendar)
            total += z.T @ (z @ directions)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = series.mapInArrow(applied, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found, out = sums.toArrow(), np.zeros(directions.size)
    out[found["place"].to_numpy()] = found["value"].to_numpy()
    return out.reshape(directions.shape)


def leading_directions(apply, size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues of a symmetric matrix and their vectors as columns.

    The matrix is known only through ``apply``, its product with a few columns. Block power
    iteration that keeps all directions met so far: each pass adds the part of the last product
    that they don't span, and the best combinations of all are tested against the matrix.
    """
    new = np.linalg.qr(np.random.default_rng(5).standard_normal((size, min(BLOCK, size))))[0]
    basis, products = np.zeros((2, size, 0))
    while True:
        basis, products = np.hstack([basis, new]), np.hstack([products, apply(new)])
        inner = basis.T @ products
        values, mixes = np.linalg.eigh((inner + inner.T) / 2)
        values, mixes = values[::-1][:k], mixes[:, ::-1][:, :k]
        off = np.linalg.norm(products @ mixes - basis @ mixes * values, axis=0)
        if basis.shape[1] >= size or (off <= CLOSE * max(values[0], 0) + CLOSE * np.abs(values)).all():
            return values, basis @ mixes
        new = products[:, -new.shape[1] :]
        for _ in range(2):
            new = new - basis @ (basis.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10 * max(values[0], 1e-300)][:, : size - basis.shape[1]]
        if not new.shape[1]:
            return values, basis @ mixes


def return_factors(series: DataFrame, k: int = 5) -> DataFrame:
    """(factor, ticker, exposure, explained): the ``k`` main common factors of all returns.

    Each ticker's returns are first given mean 0 and deviation 1; dates without one count as 0, and
    tickers whose returns don't vary are left out. Factors are numbered from 1 by the share of all
    squared returns they explain; ``exposure`` is a ticker's part in the factor, whose squares sum to 1.
    ``series`` is read once per pass, so it should be stored. Only vectors over the calendar reach the
    driver, a few dozen at a time.
    """
    calendar = np.sort(series.select(F.explode("days").alias("day")).distinct().toArrow()["day"].to_numpy())
    kind = "factor int, ticker string, exposure double, explained double"
    if not calendar.size:
        return series.sparkSession.createDataFrame([], kind)
    values, vectors = leading_directions(lambda x: _passed(series, calendar, x), calendar.size, k)
    varies = "array_max(units) > array_min(units)"
    total = series.where(varies).agg(F.sum(F.size("days"))).first()[0] or 0
    kept = values > NO_FACTOR * total
    values, vectors = values[kept], vectors[:, kept]

    def exposures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, z = _standardized(batch, calendar)
            found = z @ vectors / np.sqrt(values)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.tile(np.arange(1, values.size + 1, dtype=np.int32), rows.size)),
                    batch.column("ticker").take(pa.array(np.repeat(rows, values.size))),
                    pa.array(found.ravel()),
                    pa.array(np.tile(values / max(total, 1), rows.size)),
                ],
                ["factor", "ticker", "exposure", "explained"],
            )

    return series.mapInArrow(exposures, kind)
