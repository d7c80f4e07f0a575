"""Mixing sources to target weights with hash thresholds instead of sorting.

The size of a document is its number of words. Every source gets a target: its weight's share of
all words, at most ``MOST_REPEATS`` times its own size, with the excess shared out again by
weight. A source then takes each document as often as its target fully covers the source, and
some documents once more. Which ones follows from a hash of the document:

1. Sum the words by source, size class (powers of two) and hash bucket.
2. In that histogram, find the bucket in which each class's share of the budget is used up.
3. Sum only those boundary buckets again by finer buckets, and fix the final thresholds, the
   largest documents first, so that what one class misses the next ones make good.
4. Take the documents below their threshold: a filter against a small table.

Nothing is sorted, reruns agree, and a hot source is only a row of sums. A null text has size 0
and is never taken; a null source is a source of its own, the last in order. Equal rows are
decided alike.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstats.llm.tables import stored
from marketstats.operators.joins import broadcast_if_small

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BUCKETS = 1024  # coarse buckets, and fine buckets in each

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS
) -> dict[str | None, float]:
    """Words to take from each source, given each one's size.

    Sources in code point order, null last, take ``weights`` in turn.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, targets = float(sum(sizes.values())), list(order), {}
    while free:
        total = sum(weight[s] for s in free)
        over = [s for s in free if left * weight[s] / total > most * sizes[s]]
        if not over:
            return targets | {s: left * weight[s] / total for s in free}
        for s in over:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
        free = [s for s in free if s not in targets]
    return targets


def _with_place(documents: DataFrame) -> DataFrame:
    """Each row as ``document``, with ``size``, its class, and ``place``: its fine bucket among all.

    Inside ``document`` the row's own columns keep their names, whatever they are.
    """
    size = F.coalesce(F.regexp_count("document.text", F.lit(_WORD)), F.lit(0)).cast("bigint")
    place = F.pmod(F.xxhash64("document.doc_id", "document.text"), F.lit(BUCKETS * BUCKETS))
    return documents.select(F.struct("*").alias("document")).withColumns(
        {
            "size": size,
            "size_class": F.length(F.bin(size)),
            "place": place,
        }
    )


def _same(left: DataFrame, right: DataFrame) -> Column:
    return left.source.eqNullSafe(right.source) & (left.size_class == right.size_class)


def _thresholds(coarse: DataFrame, placed: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source and size class, the first place that is not taken once more."""
    schema = "source string, size_class int, bucket bigint, before bigint, budget double"

    def boundary(rows: pd.DataFrame) -> pd.DataFrame:
        """The bucket where each class uses up its share of the budget, and the words before it."""
        out, missed = [], 0.0
        for size_class, own in sorted(rows.sort_values("bucket").groupby("size_class"), reverse=True):
            budget = own["share"].iloc[0] * own["words"].sum()
            used = own["words"].cumsum()
            at = min(int((used <= budget + missed).sum()), len(own) - 1)
            after, words = used.iloc[at], own["words"].iloc[at]
            out.append((own["source"].iloc[0], size_class, own["bucket"].iloc[at], int(after - words), budget))
            # Finer buckets come near the budget, unless there is but one document to take or leave.
            alone = own["documents"].iloc[at] == 1
            missed = min(budget + missed - after, budget + missed - after + words, key=abs) if alone else 0.0
        return pd.DataFrame(out, columns=["source", "size_class", "bucket", "before", "budget"])

    planned = coarse.join(F.broadcast(plan), coarse.source.eqNullSafe(plan.source)).select(coarse["*"], "share")
    found = stored(planned.groupBy("source").applyInPandas(boundary, schema), "mix-boundaries")
    found = broadcast_if_small(found)
    fine = (
        placed.join(found, _same(placed, found) & (F.floor(placed.place / BUCKETS) == found.bucket))
        .groupBy(placed.source, placed.size_class, "place", "before", "budget")
        .agg(F.sum("size").alias("words"))
    )

    def refine(rows: pd.DataFrame) -> pd.DataFrame:
        """Final thresholds, from the largest documents to the smallest."""
        out, missed = [], 0.0
        for size_class, own in sorted(rows.sort_values("place").groupby("size_class"), reverse=True):
            budget = own["budget"].iloc[0] + missed
            used = [int(own["before"].iloc[0]), *(own["before"].iloc[0] + own["words"].cumsum())]
            places = [*own["place"], int(own["place"].iloc[-1]) + 1]
            best = min(range(len(used)), key=lambda i: abs(used[i] - budget))
            missed = budget - used[best]
            out.append((own["source"].iloc[0], size_class, places[best]))
        return pd.DataFrame(out, columns=["source", "size_class", "threshold"])

    return fine.groupBy("source").applyInPandas(refine, "source string, size_class int, threshold bigint")


def _decided(documents: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """Each row as ``document``, with ``size``, ``source_size``, ``target`` and ``copies``.

    The words taken from a source differ from its target by about the size of its smallest
    documents at most. The driver holds one number per source.
    """
    spark = documents.sparkSession
    inputs = documents.select("doc_id", "text", "source")
    placed = stored(_with_place(inputs).select("document.source", "size_class", "place", "size"), "mix-sizes")
    coarse = stored(
        placed.groupBy("source", "size_class", F.floor(F.col("place") / BUCKETS).alias("bucket")).agg(
            F.sum("size").alias("words"), F.count("*").alias("documents")
        ),
        "mix-histogram",
    )
    sizes = {r.source: r.words for r in coarse.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    targets = source_targets(sizes, weights, most_repeats)
    rows = []
    for source, size in sizes.items():
        whole = int(targets[source] // size) if size else 0
        share = targets[source] / size - whole if size else 0.0
        rows.append((source, size, targets[source], whole, share))
    plan = spark.createDataFrame(
        rows, "source string, source_size bigint, target double, whole bigint, share double"
    )
    limits = stored(_thresholds(coarse, placed, plan), "mix-thresholds")
    limits = limits.join(F.broadcast(plan), limits.source.eqNullSafe(plan.source)).select(
        limits["*"], "source_size", "target", "whole"
    )
    limits = broadcast_if_small(limits.withColumnsRenamed({"source": "of_source", "size_class": "of_class"}))
    taken = F.when(F.col("size") > 0, F.col("whole") + (F.col("place") < F.col("threshold")).cast("bigint"))
    return (
        _with_place(documents)
        .join(limits, F.col("document.source").eqNullSafe(F.col("of_source")) & (F.col("size_class") == F.col("of_class")), "left")
        .withColumn("copies", F.coalesce(taken, F.lit(0)).cast("bigint"))
        .select("document", "size", "source_size", "target", "copies")
    )


def mix(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: float = MOST_REPEATS
) -> DataFrame:
    """Per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``, how often it is taken."""
    decided = _decided(documents.select("doc_id", "text", "source"), weights, most_repeats)
    return decided.select("document.doc_id", "document.source", "size", "source_size", "target", "copies")


def mixed_documents(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: float = MOST_REPEATS
) -> DataFrame:
    """The mix itself: each document's row as often as it is taken."""
    taken = _decided(documents, weights, most_repeats).where(F.col("copies") > 0)
    each = taken.select("document", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
    return each.select("document.*")
