"""Removes passages that repeat earlier ones: exact substring deduplication by fixed-block anchors.

Every word is removed that lies in a window of ``WINDOW`` words (unchanged, white space aside)
whose sequence also starts earlier: in a document with a smaller id, or further up in the same one.

Any such window holds a whole block of ``ANCHOR`` words at a multiple of ``ANCHOR``. So these
non-overlapping blocks are the index, every run of ``ANCHOR`` words is a probe, and only around
probes that hit another place's block are whole windows compared, which extends the hits to the
maximal repeats.

The texts are dealt once into chunks by a hash of the document. A chunk asks about its distinct hashes
in packed form, range by range, and gets one bit for each back. So a passage that stands in a third of
all documents is one entry per chunk, no text moves twice, and the volume follows the words. Probes
are told apart by hashes just long enough to make false hits rare; the windows that decide are told
apart by full 64-bit hashes.

A null text has no words. Rows that share an id are taken as parts of one document, ordered by
text; rows without an id are documents of their own (equal ones are parts of one) and come last, in
the order of a hash of their text.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstats.llm.chunks import Kind, Route, answers, consult, deal, questions, route
from marketstats.llm.text import batch_words, covered, inner_windows, window_hashes

WINDOW = 20
ANCHOR = 10

_QUESTION = "asker bigint, part bigint, hashes binary, detail binary"


def _pack_flags(details: np.ndarray) -> bytes:
    return b"".join(np.packbits(column).tobytes() for column in details.T)


def _unpack_flags(data: bytes, size: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8).reshape(2, -1), axis=1, count=size).T


def _merge_probes(details: np.ndarray, which: np.ndarray, size: int) -> np.ndarray:
    block = np.bincount(which, weights=details[:, 0], minlength=size) > 0
    return np.stack([block, np.bincount(which, weights=1 + details[:, 1], minlength=size) > 1], axis=1)


# Of a probe: whether it is a block, and whether it starts in several places. The answer is whether it equals a
# block that stands somewhere else, or is such a block.
PROBES = Kind(
    pack=_pack_flags,
    unpack=_unpack_flags,
    merge=_merge_probes,
    answer=lambda merged: merged.all(axis=1),
    passed_on=lambda own, merged, bits: bits,
)


def _pack_owners(details: np.ndarray) -> bytes:
    return details.astype("<i8").view(np.uint8).reshape(-1, 16).T.tobytes()


def _unpack_owners(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(16, size).T.copy().view("<i8")


def _first_owners(details: np.ndarray, which: np.ndarray, size: int) -> np.ndarray:
    first = np.full((size, 2), 2**63 - 1)
    np.minimum.at(first[:, 0], which, details[:, 0])
    same = details[:, 0] == first[which, 0]
    np.minimum.at(first[:, 1], which[same], details[same, 1])
    return first


def _after(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    return (own[:, 0] > first[:, 0]) | ((own[:, 0] == first[:, 0]) & (own[:, 1] > first[:, 1]))


# Of a window: the id and turn of the first document it starts in. The answer is whether an earlier one has it.
WINDOWS = Kind(
    pack=_pack_owners,
    unpack=_unpack_owners,
    merge=_first_owners,
    answer=lambda merged: np.zeros(len(merged), dtype=bool),
    passed_on=lambda own, merged, bits: bits | _after(own, merged),
)


class Chunk:
    """The words of a chunk's documents in order of their ids."""

    def __init__(self, documents: pa.Table) -> None:
        order = pc.sort_indices(documents, [(c, "ascending") for c in ("doc_id", "turn", "text")])
        self.documents = documents.take(order).combine_chunks()
        found = [(w.hashes, w.counts) for c in self.documents["text"].chunks for _, _, w in batch_words(c)]
        self.hashes = np.concatenate([np.empty(0, np.uint64), *(h for h, _ in found)])
        self.offsets = np.concatenate(([0], np.cumsum(np.concatenate([np.empty(0, np.int64), *(n for _, n in found)]))))
        self.offsets = self.offsets.astype(np.int64)
        doc_ids = pc.fill_null(self.documents["doc_id"], 2**63 - 1).to_numpy()
        self.order = np.stack([doc_ids, self.documents["turn"].to_numpy()], axis=1)

    def probes(self, way: Route) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct probes, where each one starts, and which distinct one it is."""
        places = inner_windows(self.offsets, ANCHOR)
        hashes = window_hashes(self.hashes, ANCHOR)[places] >> np.uint64(64 - way.bits)
        distinct, which = np.unique(hashes, return_inverse=True)
        return distinct, places, which

    def windows(self, found: pa.Table, way: Route) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct windows around hits, their places, which is which, and each one's first place."""
        distinct, places, which = self.probes(way)
        hits = np.zeros(self.hashes.size + 1, dtype=np.int64)
        hits[places[answers(way, 1, distinct, found)[which]] + 1] = 1
        hits = np.cumsum(hits)
        places = inner_windows(self.offsets, WINDOW)
        places = places[hits[places + WINDOW - ANCHOR + 1] > hits[places]]
        distinct, first, which = np.unique(
            window_hashes(self.hashes, WINDOW)[places], return_index=True, return_inverse=True
        )
        return distinct, places, which, first


def _of_kind(table: pa.Table, kind: int) -> pa.Table:
    return table.filter(pc.equal(table["kind"], kind))


def _ask_probes(way: Route):
    def ask(documents: pa.Table) -> pa.Table:
        chunk = Chunk(documents)
        distinct, places, which = chunk.probes(way)
        details = np.zeros((distinct.size, 2), dtype=bool)
        details[which[places % ANCHOR == 0], 0] = True
        details[:, 1] = np.bincount(which, minlength=distinct.size) > 1
        return questions(way, PROBES, 1, documents["chunk"][0].as_py(), distinct, details)

    return ask


def _ask_windows(probe_way: Route, window_way: Route):
    def ask(documents: pa.Table, found: pa.Table) -> pa.Table:
        if not documents.num_rows or not found.num_rows:
            return questions(window_way, WINDOWS, 1, 0, np.empty(0, np.uint64), np.empty((0, 2), np.int64))
        chunk = Chunk(documents)
        distinct, places, _, first = chunk.windows(found, probe_way)
        owner = chunk.order[np.searchsorted(chunk.offsets, places[first], side="right") - 1]
        return questions(window_way, WINDOWS, 1, documents["chunk"][0].as_py(), distinct, owner)

    return ask


def _remove(probe_way: Route, window_way: Route):
    def remove(documents: pa.Table, found: pa.Table) -> pa.Table:
        chunk = Chunk(documents)
        gone = np.zeros(chunk.hashes.size, dtype=bool)
        if found.num_rows:
            distinct, places, which, first = chunk.windows(_of_kind(found, 0), probe_way)
            repeated = answers(window_way, 1, distinct, _of_kind(found, 1))[which]
            later = np.ones(places.size, dtype=bool)
            later[first] = False
            gone = covered(places[repeated | later], WINDOW, gone.size)
        kept = []
        for text, a, b in zip(chunk.documents["text"], chunk.offsets[:-1], chunk.offsets[1:], strict=True):
            words = (text.as_py() or "").encode().split()
            kept.append(b" ".join(compress(words, ~gone[a:b])))
        total = np.concatenate(([0], np.cumsum(gone)))
        return pa.table(
            {
                "doc_id": chunk.documents["doc_id"],
                "text": pa.array(kept, pa.binary()).cast(pa.string()),
                "n_words": pa.array(np.diff(chunk.offsets)),
                "n_removed": pa.array(np.diff(total[chunk.offsets]).astype(np.int64)),
            }
        )

    return remove


def without_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, the kept words as ``text`` joined by single spaces, ``n_words`` and ``n_removed``."""
    dealt, chunks, size = deal(documents)
    probe_way, window_way = route(chunks, min(size.bit_length() + 11, 64)), route(chunks, 64)
    texts = dealt.groupBy("chunk")
    hits = consult(texts.applyInArrow(_ask_probes(probe_way), _QUESTION), probe_way, PROBES)
    asked = texts.cogroup(hits.groupBy("asker")).applyInArrow(_ask_windows(probe_way, window_way), _QUESTION)
    earlier = consult(asked, window_way, WINDOWS)
    found = hits.withColumn("kind", F.lit(0)).unionByName(earlier.withColumn("kind", F.lit(1)))
    return texts.cogroup(found.groupBy("asker")).applyInArrow(
        _remove(probe_way, window_way), "doc_id bigint, text string, n_words bigint, n_removed bigint"
    )
