"""Stretches of text that repeat themselves with a fixed period, such as a generator stuck in a loop.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are identical) that
has at least ``LEAST`` words, is at least ``2 q`` long, and that neither neighbouring word extends. All
runs of a text are found, in these steps:

1. Every word of a run lies in a window of ``LEAST / 2`` words that occurs again in the text. Only
   stretches covered by such windows are searched, which leaves most texts out.
2. The grouping phase of Baier's suffix sorting, applied to the words once in ascending and once in
   descending order, yields the Lyndon array of each order: the longest Lyndon word (smaller than all
   its proper suffixes) that starts at each place. Every run contains a period of itself among them.
3. Each Lyndon word is taken as a period and extended to both sides as far as words that far apart are
   identical. The common extension of two places is found by halving steps over hashes of 1, 2, 4, ... words.

A word is any run of characters but space and the control characters 9 to 13. Null and empty texts
have no words and no runs; a null text becomes an empty one. Memory follows the longest text.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketstats.llm.text import (
    Words,
    batch_words,
    covered,
    inner_windows,
    mix,
    repeated_in_document,
    window_hashes,
)

LEAST = 12

FOUND = "text string, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>"


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word from each place on, for words given by their rank from 1 on.

    Zeros separate texts; the first and the last value are zeros.
    """
    group = ranks.tolist()
    members = [x.tolist() for x in np.split(np.argsort(ranks, kind="stable"), np.cumsum(np.bincount(ranks))[:-1])]
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    before, after = list(range(-1, len(group) - 1)), list(range(1, len(group) + 1))
    lengths = [0] * len(group)
    # From the greatest group down. Places of a finished group leave the list that ``before`` and
    # ``after`` link, so the neighbours of a place are the nearest ones in its own or a lower group.
    current = len(members) - 1
    while current > 0:
        reached: dict[int, list[int]] = {}  # places followed by the current group, by how many times
        place, times = 0, 0
        for i in members[current]:
            if group[i] != current:
                continue  # has moved to a greater group
            follower = after[i]
            lengths[i] = follower - i
            if group[before[i]] != current:
                place, times = before[i], 0
            times += 1
            if group[follower] != current:
                after[place], before[follower] = follower, place
                if group[place]:
                    reached.setdefault(times, []).append(place)
        for times in sorted(reached, reverse=True):
            # These places are now followed by more than their old group's: they form new ones just above.
            moved: dict[int, int] = {}
            for place in reached[times]:
                old = group[place]
                new = moved.get(old)
                if new is None:
                    new = moved[old] = len(members)
                    members.append([])
                    below.append(old)
                    above.append(above[old])
                    below[above[old]], above[old] = new, new
                members[new].append(place)
                group[place] = new
        current = below[current]
    return np.array(lengths, dtype=np.int64)


def common_extension(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from both places on, forwards (``step`` 1) or backwards and without them (-1).

    ``levels[k]`` has the hash of the ``2 ** k`` words from each place on.
    """
    total = np.zeros(left.size, dtype=np.int64)
    for k in reversed(range(len(levels))):
        size, hashes = 1 << k, levels[k]
        a, b = (left + total, right + total) if step > 0 else (left - total - size, right - total - size)
        valid = (a >= 0) & (b < hashes.size)
        total[valid] += size * (hashes[a[valid]] == hashes[b[valid]])
    return total


def find_runs(words: Words, least: int = LEAST) -> np.ndarray:
    """Rows of (start, length, period) in words of the whole piece, by start and period."""
    half, size = least // 2, words.hashes.size
    windows = inner_windows(words.offsets, half)
    again = repeated_in_document(window_hashes(words.hashes, half)[windows], np.searchsorted(windows, words.offsets))
    inside = covered(windows[again], half, size)
    # Stretches end where the cover or the text does; each is led by a separator, a word like no other.
    places = np.flatnonzero(inside)
    if not places.size:
        return np.empty((0, 3), dtype=np.int64)
    text = np.searchsorted(words.offsets, places, side="right")
    new = np.ones(places.size, dtype=bool)
    new[1:] = (np.diff(places) > 1) | (np.diff(text) > 0)
    at = np.arange(places.size) + np.cumsum(new)
    total = int(at[-1]) + 2
    _, rank = np.unique(words.hashes[places], return_inverse=True)
    ranks = np.zeros(total, dtype=np.int64)
    ranks[at] = rank + 1
    hashes = mix(np.arange(total, dtype=np.uint64))
    hashes[at] = words.hashes[places]
    origin = np.zeros(total, dtype=np.int64)
    origin[at] = places

    levels, longest = [hashes], int(np.diff(np.flatnonzero(ranks == 0)).max())
    while 2 << len(levels) <= 2 * longest:
        step = 1 << (len(levels) - 1)
        levels.append(mix(levels[-1][:-step] * np.uint64(0xD1342543DE82EF95) + levels[-1][step:]))

    found = []
    for own in (ranks, np.where(ranks > 0, ranks.max() + 1 - ranks, 0)):
        period = lyndon_lengths(own)
        start = np.flatnonzero((period > 0) & (np.arange(total) + period < total))
        period = period[start]
        ahead = common_extension(levels, start, start + period, 1)
        back = common_extension(levels, start, start + period, -1)
        length = period + ahead + back
        run = (length >= least) & (length >= 2 * period)
        found.append(np.stack([origin[(start - back)[run]], length[run], period[run]], axis=1))
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse(text: str | Column, least: int = LEAST) -> Column:
    """A struct of ``text`` with one period left of each run, ``n_words`` before that, and the ``runs``.

    Words are joined by single spaces. Runs tell their first word (from 0), length and period in words.
    """

    @F.arrow_udf(FOUND)
    def collapsed(texts: pa.Array) -> pa.Array:
        kept, counts, sizes, found = [], [np.empty(0, np.int64)], [np.zeros(1, np.int64)], [np.empty((0, 3), np.int64)]
        for first, end, words in batch_words(texts):
            runs = find_runs(words, least)
            document = np.searchsorted(words.offsets, runs[:, 0], side="right") - 1
            change = np.zeros(words.hashes.size + 1, dtype=np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            stays = np.cumsum(change[:-1]) == 0
            for text, a, b in zip(texts[first:end], words.offsets[:-1], words.offsets[1:], strict=True):
                own = (text.as_py() or "").encode().split()
                kept.append(b" ".join(own if stays[a:b].all() else compress(own, stays[a:b])))
            runs[:, 0] -= words.offsets[document]
            counts.append(words.counts)
            sizes.append(np.bincount(document, minlength=end - first))
            found.append(runs)
        columns = [pa.array(x) for x in np.concatenate(found).T]
        lists = pa.ListArray.from_arrays(
            pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()),
            pa.StructArray.from_arrays(columns, ["start", "length", "period"]),
        )
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(np.concatenate(counts)), lists],
            ["text", "n_words", "runs"],
        )

    return collapsed(text)
