"""Finds benchmark items inside documents: size-partitioned MinHash containment search.

An item counts as contained in a document that holds at least ``CONTAINMENT`` of the item's
distinct shingles of five words (letters A to Z in lower case).

Comparing an item with a whole long document by MinHash would find nothing, since their sets
differ too much in size. So items are partitioned by size, and each partition is searched in
windows of the text only somewhat larger than its items: minima over blocks of ``BLOCK``
shingles are doubled up to 2, 4, 8, ... blocks, and the windows of each length are looked up
among the items of that size. A window whose minimum under any permutation equals an item's is a
candidate. Candidates are then verified on the exact shingle sets. Items of one or two shingles
would be lost now and then in such windows, so their shingles are looked up directly.

The items are a query set: they are searched in blocks of bounded size, each sent to all tasks,
and every document meets every block.

A null or empty document or item matches nothing. An item with fewer than five words has its whole
sequence as its one shingle, and is contained wherever that sequence stands, so an item of one
common word is found in most documents. Items that are equal are all reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstats.llm.text import Words, batch_words, inner_windows, sequence_hashes, shingles

SHINGLE = 5
CONTAINMENT = 0.8
PERMUTATIONS = 48
BLOCK = 8  # shingles per block of minima
DIRECT = 2  # items of at most so many shingles are looked up by each of them
INDEX_SHINGLES = 1 << 20  # shingles of the items searched in one go (8 MB)
MATCH_TYPE = "array<struct<item_id: bigint, item_shingles: int, shared: int>>"

_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW = np.uint64(0xFFFF)


class ItemIndex(NamedTuple):
    """A block of items: their distinct shingles, and per size partition the minima to look up.

    ``direct`` holds the shingles of the smallest items in ascending order, and whose each one is.
    """

    item_ids: np.ndarray
    offsets: np.ndarray
    values: np.ndarray
    partitions: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    direct: tuple[np.ndarray, np.ndarray]


def _minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    out = np.empty((PERMUTATIONS, starts.size), dtype=np.uint64)
    for i, a in enumerate(_MULTIPLIERS):
        np.minimum.reduceat(values * a, starts, out=out[i])
    return out


def build_index(item_ids: list[int], sets: list[np.ndarray]) -> ItemIndex:
    """Index of items with non-empty shingle sets."""
    offsets = np.concatenate(([0], np.cumsum([s.size for s in sets])))
    values = np.concatenate(sets)
    minima = _minima(values, offsets[:-1])
    # An item of at most (2**p - 1) blocks lies whole in some window of 2**p blocks.
    blocks = -(-np.diff(offsets) // BLOCK) + 1
    power = np.ceil(np.log2(blocks)).astype(int)
    small = np.diff(offsets) <= DIRECT
    owner = np.repeat(np.arange(small.size), np.diff(offsets))
    looked_up = np.flatnonzero(small[owner])
    looked_up = looked_up[np.argsort(values[looked_up])]
    partitions = {}
    for p in np.unique(power[~small]).tolist():
        items = np.flatnonzero((power == p) & ~small)
        keys = minima[:, items]
        order = np.argsort(keys, axis=1)
        seen = np.zeros((PERMUTATIONS, 1 << 16), dtype=bool)
        for i in range(PERMUTATIONS):
            seen[i, keys[i] & _LOW] = True
        partitions[p] = np.take_along_axis(keys, order, axis=1), items[order], seen
    direct = values[looked_up], owner[looked_up]
    return ItemIndex(np.array(item_ids, dtype=np.int64), offsets, values, partitions, direct)


def item_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of consecutive blocks of items, none much over ``INDEX_SHINGLES`` (or one item)."""

    @F.arrow_udf("array<bigint>")
    def shingle_set(texts: pa.Array) -> pa.Array:
        out = []
        for _, _, words in batch_words(texts, lower=True):
            values, offsets = shingles(words, SHINGLE)
            out += [np.unique(values[a:b]).view(np.int64) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.array(out, pa.list_(pa.int64()))

    ids, sets, size = [], [], 0
    for row in items.select("item_id", shingle_set("text").alias("shingles")).toLocalIterator():
        if not row.shingles:
            continue
        ids.append(row.item_id if row.item_id is not None else -1)
        sets.append(np.array(row.shingles, dtype=np.int64).view(np.uint64))
        size += len(row.shingles)
        if size >= INDEX_SHINGLES:
            yield build_index(ids, sets)
            ids, sets, size = [], [], 0
    if ids:
        yield build_index(ids, sets)


def _looked_up(values: np.ndarray, places: np.ndarray, offsets: np.ndarray, index: ItemIndex) -> set[tuple[int, int]]:
    """(document, item) pairs of small items that have one of ``values``, which stand at ``places``."""
    keys, items = index.direct
    low, high = (np.searchsorted(keys, values, side=side) for side in ("left", "right"))
    hits = np.flatnonzero(high > low)
    documents = np.searchsorted(offsets, places[hits], side="right") - 1
    return {(int(d), int(i)) for d, a, b in zip(documents, low[hits], high[hits], strict=True) for i in items[a:b]}


def _short_items(words: Words, index: ItemIndex) -> set[tuple[int, int]]:
    """(document, item) pairs of items with fewer words than a shingle that stand in the document."""
    found: set[tuple[int, int]] = set()
    for length in range(1, SHINGLE if index.direct[0].size else 1):
        places = inner_windows(words.offsets, length)
        places = places[places + length <= words.hashes.size]
        found |= _looked_up(sequence_hashes(words.hashes, places, length), places, words.offsets, index)
    return found


def _candidates(values: np.ndarray, offsets: np.ndarray, index: ItemIndex) -> set[tuple[int, int]]:
    """(document, item) pairs of which some window has a minimum of the item's."""
    counts = np.diff(offsets)
    blocks = -(-counts // BLOCK)
    document = np.repeat(np.arange(counts.size), blocks)
    number = np.arange(document.size) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    minima = _minima(values, offsets[:-1][document] + number * BLOCK)
    found = _looked_up(values, np.arange(values.size), offsets, index) if index.direct[0].size else set()
    width = 1
    for power in range(max(index.partitions, default=-1) + 1):
        if power:
            # A window that would leave the document ends with it.
            if width < document.size:
                same = document[width:] == document[:-width]
                joined = np.minimum(minima[:, :-width], minima[:, width:])
                minima = np.concatenate(
                    [np.where(same, joined, minima[:, :-width]), minima[:, -width:]], axis=1
                )
            width *= 2
        if power not in index.partitions:
            continue
        keys, items, seen = index.partitions[power]
        for i in range(PERMUTATIONS):
            windows = np.flatnonzero(seen[i, minima[i] & _LOW])
            wanted = minima[i, windows]
            low = np.searchsorted(keys[i], wanted, side="left")
            high = np.searchsorted(keys[i], wanted, side="right")
            for w, a, b in zip(windows[high > low], low[high > low], high[high > low], strict=True):
                found.update((int(document[w]), int(item)) for item in items[i, a:b])
    return found


def matches(text: str | Column, index: ItemIndex, containment: float = CONTAINMENT) -> Column:
    """The items of ``index`` that each text of a column contains, as an array of structs."""

    @F.arrow_udf(MATCH_TYPE)
    def contained(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, _, words in batch_words(texts, lower=True):
            values, offsets = shingles(words, SHINGLE)
            if not values.size:
                continue
            short = _short_items(words, index)
            for document, item in sorted(_candidates(values, offsets, index) | short):
                wanted = index.values[index.offsets[item] : index.offsets[item + 1]]
                own = values[offsets[document] : offsets[document + 1]]
                shared = 1 if (document, item) in short else int(np.isin(wanted, own).sum())
                if shared >= containment * wanted.size:
                    out[first + document].append(
                        {"item_id": int(index.item_ids[item]), "item_shingles": wanted.size, "shared": shared}
                    )
        kind = pa.struct([("item_id", pa.int64()), ("item_shingles", pa.int32()), ("shared", pa.int32())])
        return pa.array(out, pa.list_(kind))

    return contained(text)


def with_matches(
    documents: DataFrame, items: DataFrame, name: str = "benchmark_matches", containment: float = CONTAINMENT
) -> DataFrame:
    """All documents with a column ``name`` that lists the items found in each."""
    found = F.array().cast(MATCH_TYPE)
    for index in item_indexes(items):
        found = F.concat(found, matches("text", index, containment))
    return documents.withColumn(name, found)
