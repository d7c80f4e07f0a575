"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct shingles: runs of consecutive words, letters A to Z in
lower case. Two documents are linked if their sets' Jaccard similarity is at least
``SIMILARITY``; linked documents form groups, of which the one with the smallest id is kept.

1. Each text is read once. Every permutation of the shingles gives two signature values, the
   minimum and the maximum, so half the hash evaluations fill the bands. Two documents at the
   threshold share none of the ``BANDS`` bands with a probability below one in a million.
2. Documents with equal sets are collapsed to the first one, whatever their number.
3. Documents that share a band are candidates. In each band's bucket every member is paired with
   the ``HUBS`` most central members, those with most company over all bands. Up to that size,
   that is every pair; in larger groups the number of pairs stays in proportion to the members.
4. Candidate pairs are confirmed on their full shingle sets, and the links are connected.
5. In crowded buckets some members may still stand apart from the rest. Those are checked by two exact
   rules. With the shingles of every set in one order, the rarest first, two similar sets share one among
   their first few. And if they share no rare one, they have at most as many in common as the one with
   fewer common shingles has of those. Pages made from one template, or copies with many edits, differ
   in just the rare ones, so they meet few others. No link is lost to the choice of hubs.

A text with fewer words than a shingle is its whole sequence as one shingle. Null and empty
texts, and rows without an id, are linked with nothing and kept. Rows that share an id share
its component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstats.llm.components import components
from marketstats.llm.tables import stored
from marketstats.llm.text import batch_words, distinct_per_document, mix, shingles, window_hashes
from marketstats.operators.joins import broadcast_if_small

SHINGLE = 5
SIMILARITY = 80  # percent
BANDS = 20
BAND_VALUES = 3
PERMUTATIONS = BANDS * BAND_VALUES // 2
HUBS = 8
COUNTERS = 1 << 20  # of shingles, by hash, to tell rare ones from common ones
COMMON = 64  # sets that hold a common shingle, at least

_MULTIPLIERS = np.random.default_rng(11).integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNATURE = "n_shingles bigint, print_a bigint, print_b bigint, bands array<bigint>"


def band_keys(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The bands of documents whose shingles start at ``starts``, as (document, band) hashes."""
    signature = np.empty((starts.size, 2 * PERMUTATIONS), dtype=np.uint64)
    for i, a in enumerate(_MULTIPLIERS):
        permuted = values * a
        signature[:, 2 * i] = np.minimum.reduceat(permuted, starts)
        signature[:, 2 * i + 1] = np.maximum.reduceat(permuted, starts)
    # Neighbouring values are the two ends of one permutation: spread them over the bands.
    spread = signature.reshape(starts.size, PERMUTATIONS, 2).transpose(0, 2, 1).reshape(-1)
    keys = window_hashes(np.append(spread, np.zeros(BAND_VALUES - 1, np.uint64)), BAND_VALUES)[::BAND_VALUES]
    return mix(keys.reshape(starts.size, BANDS) + np.arange(BANDS, dtype=np.uint64))


def signature(text: str | Column, length: int) -> Column:
    """Set size, a 128-bit print of the shingle set, and the band keys of each text."""

    @F.arrow_udf(_SIGNATURE)
    def signed(texts: pa.Array) -> pa.Array:
        columns: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(4)]
        for first, end, words in batch_words(texts, lower=True):
            values, offsets = distinct_per_document(*shingles(words, length))
            held = np.flatnonzero(np.diff(offsets))
            out = np.zeros((3 + BANDS, end - first), dtype=np.uint64)
            out[0] = np.diff(offsets)
            if held.size:
                starts = offsets[held]
                out[1, held] = np.add.reduceat(mix(values), starts)
                out[2, held] = np.add.reduceat(mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)), starts)
                out[3:, held] = band_keys(values, starts).T
            for column, part in zip(columns, (*out[:3], out[3:].T.ravel()), strict=True):
                column.append(part.view(np.int64) if part.flags.c_contiguous else part.copy().view(np.int64))
        n, a, b, bands = (np.concatenate(c) for c in columns)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(n.size + 1) * BANDS, pa.int32()), pa.array(bands))
        return pa.StructArray.from_arrays(
            [pa.array(n), pa.array(a), pa.array(b), lists], ["n_shingles", "print_a", "print_b", "bands"]
        )

    return signed(text)


def shingle_set(text: str | Column, length: int) -> Column:
    """The distinct shingles of each text in ascending order, 8 bytes each."""

    @F.arrow_udf("binary")
    def sets(texts: pa.Array) -> pa.Array:
        out = []
        for _, _, words in batch_words(texts, lower=True):
            values, offsets = distinct_per_document(*shingles(words, length))
            out += [values[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.array(out, pa.binary())

    return sets(text)


def shared(left: str, right: str) -> Column:
    """How many shingles two sets have in common."""

    @F.arrow_udf("bigint")
    def counted(a: pa.Array, b: pa.Array) -> pa.Array:
        out = np.empty(len(a), dtype=np.int64)
        for i, pair in enumerate(zip(a, b, strict=True)):
            both = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in pair]))
            out[i] = np.count_nonzero(both[1:] == both[:-1])
        return pa.array(out)

    return counted(left, right)


def _bands(distinct: DataFrame) -> DataFrame:
    """``band``, its ``size`` and members, for all bands that several documents share."""
    members = distinct.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(stored(sizes, "duplicate-band-sizes"), "band")


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of documents to compare: each member of a band with the band's hubs."""
    company = members.groupBy("doc_id").agg(F.sum("size").alias("company"))
    order = Window.partitionBy("band").orderBy(F.desc("company"), "doc_id")
    hubs = (
        members.join(company, "doc_id")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= HUBS)
        .select("band", F.col("doc_id").alias("hub"), F.col("n_shingles").alias("hub_shingles"))
    )
    sizes_fit = 100 * F.least("n_shingles", "hub_shingles") >= SIMILARITY * F.greatest("n_shingles", "hub_shingles")
    # Joining stored tables by sorting lets Spark split a band that many documents share over several tasks.
    return (
        members.join(stored(hubs, "duplicate-hubs").hint("merge"), "band")
        .where((F.col("doc_id") != F.col("hub")) & sizes_fit)
        .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))
        .distinct()
    )


def _sets(members: DataFrame, documents: DataFrame, length: int) -> DataFrame:
    """The shingle sets of all members."""
    wanted = broadcast_if_small(stored(members.select("doc_id").distinct(), "duplicate-candidates"))
    texts = documents.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return stored(texts.select("doc_id", shingle_set("text", length).alias("set")), "duplicate-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose shingle sets are similar enough."""
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("set").alias("set_a")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("set").alias("set_b")), "b"
    )
    union = (F.length("set_a") + F.length("set_b")) / 8 - F.col("common")
    similar = 100 * F.col("common") >= SIMILARITY * union
    return both.withColumn("common", shared("set_a", "set_b")).where(similar).select("a", "b")


def _counted(sets: DataFrame) -> np.ndarray:
    """How many sets hold a shingle, by counter; shingles may share one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for x in batch.column("set"):
                total += np.bincount((np.frombuffer(x.as_buffer(), np.uint64) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["counter", "n"])

    found = sets.select("set").mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(COUNTERS, dtype=np.int64)
    out[found["counter"].to_numpy()] = found["n"].to_numpy()
    return out


def rarest(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int, int, int]:
    """The shingles that a set at least as similar as wanted has to share one of, the rarest first.

    All of them are for sets that are not larger than this one; for those that are not smaller, the
    first ``few`` are enough. Also how many of them are ``rare``, and how many of the whole set are ``common``.
    """
    size = values.size
    all_needed = size - -(-SIMILARITY * size // 100) + 1
    few = size - -(-2 * SIMILARITY * size // (100 + SIMILARITY)) + 1
    own = counts[(values % np.uint64(COUNTERS)).astype(np.int64)]
    first = np.lexsort((values, own))[:all_needed]
    return values[first], few, np.count_nonzero(own[first] < COMMON), np.count_nonzero(own >= COMMON)


def _rarest(counts: np.ndarray):
    @F.arrow_udf("shingles array<bigint>, few int, rare int, common int")
    def first(sets: pa.Array) -> pa.Array:
        found = [rarest(np.frombuffer(x.as_buffer(), np.uint64), counts) for x in sets]
        lists = pa.array([x[0].view(np.int64) for x in found], pa.list_(pa.int64()))
        numbers = [pa.array([x[i] for x in found], pa.int32()) for i in (1, 2, 3)]
        return pa.StructArray.from_arrays([lists, *numbers], ["shingles", "few", "rare", "common"])

    return first


def _pairs_of_apart(members: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that hubs may have missed: crowd members outside their crowd's main component, and others."""
    crowded = members.where(F.col("size") > HUBS + 1).select("band", "doc_id")
    first = crowded.groupBy("band").agg(F.min("doc_id").alias("b"))
    crowds = components(crowded.join(first, "band").select(F.col("doc_id").alias("a"), "b"))
    crowds = crowds.select(F.col("node").alias("doc_id"), F.col("component").alias("crowd"))
    crowds = crowds.unionByName(crowds.select(F.col("crowd").alias("doc_id"), "crowd").distinct())
    placed = stored(
        crowds.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "doc_id", "crowd", F.coalesce("component", "doc_id").alias("component")
        ),
        "duplicate-crowds",
    )
    counts = placed.groupBy("crowd", "component").count()
    main = counts.groupBy("crowd").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("components")
    )
    standing = placed.join(main.where("components > 1"), "crowd").select(
        "doc_id", "component", (F.col("component") != F.col("main")).alias("apart")
    )
    standing = stored(standing.join(sets, "doc_id"), "duplicate-apart")
    size = (F.length("set") / 8).cast("bigint").alias("size")
    first = standing.select("doc_id", "component", "apart", size, _rarest(_counted(standing))("set").alias("first"))
    first = first.select(
        "doc_id", "component", "apart", "size", "first.*", F.posexplode("first.shingles").alias("place", "shingle")
    ).select(
        "doc_id",
        "component",
        "apart",
        "size",
        "shingle",
        (F.col("place") < F.col("few")).alias("leads"),
        # The most this set can share with one that it meets here first.
        F.when(F.col("place") < F.col("rare"), F.col("size")).otherwise(F.col("common")).alias("most"),
    )
    first = stored(first.where(100 * F.col("most") >= SIMILARITY * F.col("size")), "duplicate-rarest")
    # Most shingles stand in one component alone: nothing new can come of them.
    met = first.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("greatest"))
    first = stored(first.join(met.where("least < greatest").select("shingle"), "shingle"), "duplicate-met")
    own, other = first.where("apart").alias("own"), first.alias("other")
    larger, smaller = F.greatest("own.size", "other.size"), F.least("own.size", "other.size")
    # The smaller set of a pair has the shared shingle among its leading ones.
    leads = (F.col("own.leads") & (F.col("own.size") <= F.col("other.size"))) | (
        F.col("other.leads") & (F.col("other.size") <= F.col("own.size"))
    )
    met = (F.col("own.shingle") == F.col("other.shingle")) & (F.col("own.component") != F.col("other.component"))
    enough = (100 + SIMILARITY) * F.least("own.most", "other.most") >= SIMILARITY * (larger + smaller)
    return (
        own.join(other, met & leads & enough & (100 * smaller >= SIMILARITY * larger))
        .select(F.least("own.doc_id", "other.doc_id").alias("a"), F.greatest("own.doc_id", "other.doc_id").alias("b"))
        .distinct()
    )


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept``."""
    documents = documents.select("doc_id", "text")
    signed = stored(
        documents.select("doc_id", signature("text", shingle).alias("signed")).select("doc_id", "signed.*"),
        "duplicate-signatures",
    )
    same = ["n_shingles", "print_a", "print_b"]
    distinct = (
        signed.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy(same)
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.any_value("bands").alias("bands"))
    )
    distinct = stored(distinct, "duplicate-sets-once")
    members = stored(_bands(distinct), "duplicate-bands")
    sets = _sets(members, documents, shingle)
    links = stored(_confirmed(_candidates(members), sets), "duplicate-links")
    groups = components(links)
    missed = _confirmed(_pairs_of_apart(members, groups, sets), sets)
    groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(missed))
    grouped = (
        distinct.select(*same, "doc_id", "copies")
        .join(groups, F.col("doc_id") == F.col("node"), "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select(*same, F.coalesce("component", "doc_id").alias("component_id"))
    )
    grouped = broadcast_if_small(stored(grouped, "duplicate-groups"))
    found = signed.select("doc_id", *same).join(grouped, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


_LATER = 1 << 62  # stand-in ids begin here, so that such rows come after all others


def without_duplicates(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """The documents, all columns, with one left of each group of near-duplicates.

    Rows without an id, and rows with different texts under one id, are documents of their own. Of rows
    equal in id and text one is left. Rows without any word all stay.
    """
    repeated = documents.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL")
    repeated = broadcast_if_small(stored(repeated.select("doc_id", F.lit(True).alias("repeated")), "duplicates-ids"))
    stand_in = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(_LATER)
    key = F.when(F.col("doc_id").isNull() | F.col("repeated").isNotNull(), stand_in).otherwise(F.col("doc_id"))
    rows = documents.select("doc_id", "text", F.struct("*").alias("row")).join(repeated, "doc_id", "left")
    rows = rows.select(key.alias("doc_id"), "text", "row")
    dropped = near_duplicates(rows, shingle).where(~F.col("kept")).select("doc_id")
    dropped = broadcast_if_small(stored(dropped.distinct(), "duplicates-dropped"))
    left = rows.join(dropped, "doc_id", "left_anti")
    alone = (F.col("doc_id") < _LATER) | ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    once = left.where(~alone).groupBy("doc_id").agg(F.first("row").alias("row")).select("row")
    return left.where(alone).select("row").unionByName(once).select("row.*")
