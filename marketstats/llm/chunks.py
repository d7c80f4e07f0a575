"""Asking the whole corpus about the words of some documents, without a row per word.

Documents are dealt into chunks of bounded size. A chunk has questions about its distinct hashes;
the answer to each depends on all chunks that ask about the same one. So the questions travel, sorted
and packed, to where equal hashes meet, and one bit or number per hash comes back in the same order. However
often a word or passage occurs, it is one entry per chunk.

Each chunk splits its hashes over a fixed number of ranges at most (``FAN_OUT``). With more chunks than
that, the rows of one range are first merged for groups of chunks, each as large as one chunk's own
questions, and every merged question is split and sent on in the same way. The number of rows then
grows with the number of chunks, times the number of such steps: two up to half a terabyte of text,
three up to a hundred.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstats.llm.tables import stored
from marketstats.llm.text import byte_planes, pack_sorted, unpack_sorted

CHUNK_BYTES = 8 << 20
FAN_OUT = 256  # a power of two

_QUESTION = "asker bigint, part bigint, hashes binary, detail binary"
_ANSWER = "asker bigint, part bigint, found binary"


def squeeze(data: bytes) -> bytes:
    """Packed data as it travels: small from the start, in Python, in the executor and on disk."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unsqueeze(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


class Route(NamedTuple):
    """``steps`` splits of the space of ``bits``-bit hashes, each into ``2 ** split`` ranges."""

    bits: int
    split: int
    steps: int

    def cuts(self, hashes: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """The ranges that ascending hashes lie in after ``step`` splits, and where each one's begin and end."""
        parts = (hashes >> np.uint64(self.bits - self.split * step)).astype(np.int64)
        first = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])[: parts.size])
        return parts[first], np.append(first, parts.size)


def route(chunks: int, bits: int) -> Route:
    """The fewest steps in which the questions of all chunks meet."""
    wanted, most = max((chunks - 1).bit_length(), 1), FAN_OUT.bit_length() - 1
    steps = -(-wanted // most)
    return Route(bits, -(-wanted // steps), steps)


class Reply(NamedTuple):
    """How the answers to one question travel: one value of type ``dtype`` per hash."""

    dtype: type
    pack: Callable[[np.ndarray], bytes]
    unpack: Callable[[bytes, int], np.ndarray]


BITS = Reply(
    dtype=bool,
    pack=lambda values: np.packbits(values).tobytes(),
    unpack=lambda data, size: np.unpackbits(np.frombuffer(data, np.uint8), count=size),
)


class Kind(NamedTuple):
    """What is asked about a hash, as an array with a row of details for each.

    ``merge(details, which, size)`` joins the details of equal hashes; ``answer(merged)`` gives the value for
    details joined over all chunks; ``passed_on(own, merged, found)`` the value for one asker among those merged.
    """

    pack: Callable[[np.ndarray], bytes]
    unpack: Callable[[bytes, int], np.ndarray]
    merge: Callable[[np.ndarray, np.ndarray, int], np.ndarray]
    answer: Callable[[np.ndarray], np.ndarray]
    passed_on: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    reply: Reply = BITS


def pack_counts(values: np.ndarray) -> bytes:
    """Numbers from zero on, byte plane by byte plane, with as many planes as the greatest needs."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    return bytes([width]) + byte_planes(values, width)


def unpack_counts(data: bytes, size: int) -> np.ndarray:
    values = np.zeros((size, 8), dtype=np.uint8)
    values[:, : data[0]] = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], size).T
    return values.reshape(-1).view("<i8")


# Of a hash: how often it occurs in a chunk. The answer is how often it does in all of them.
TOTALS = Kind(
    pack=pack_counts,
    unpack=unpack_counts,
    merge=lambda counts, which, size: np.bincount(which, weights=counts, minlength=size).astype(np.int64),
    answer=lambda merged: merged,
    passed_on=lambda own, merged, found: found,
    reply=Reply(np.int64, pack_counts, unpack_counts),
)


def questions(way: Route, kind: Kind, step: int, asker: int, hashes: np.ndarray, details: np.ndarray) -> pa.Table:
    """One row for each range that ascending distinct hashes lie in."""
    parts, cuts = way.cuts(hashes, step)
    spans = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.table(
        {
            "asker": pa.array(np.full(parts.size, asker, dtype=np.int64)),
            "part": pa.array(parts),
            "hashes": pa.array([squeeze(pack_sorted(hashes[x])) for x in spans], pa.binary()),
            "detail": pa.array([squeeze(kind.pack(details[x])) for x in spans], pa.binary()),
        }
    )


def answers(way: Route, step: int, hashes: np.ndarray, table: pa.Table, reply: Reply = BITS) -> np.ndarray:
    """The value that came back for each hash; those in ranges without an answer are zero."""
    out = np.zeros(hashes.size, dtype=reply.dtype)
    parts, cuts = way.cuts(hashes, step)
    for part, found in zip(table["part"].to_pylist(), table["found"].to_pylist(), strict=True):
        i = np.searchsorted(parts, part)
        out[cuts[i] : cuts[i + 1]] = reply.unpack(unsqueeze(found), cuts[i + 1] - cuts[i])
    return out


class _Met:
    """The questions of several askers about one range, and their merged form."""

    def __init__(self, table: pa.Table, kind: Kind) -> None:
        self.table, self.kind = table, kind
        hashes = [unpack_sorted(unsqueeze(x)) for x in table["hashes"].to_pylist()]
        self.ends = np.cumsum([x.size for x in hashes])
        self.details = np.concatenate(
            [kind.unpack(unsqueeze(x), h.size) for x, h in zip(table["detail"].to_pylist(), hashes, strict=True)]
        )
        self.hashes, self.which = np.unique(np.concatenate(hashes), return_inverse=True)
        self.merged = kind.merge(self.details, self.which, self.hashes.size)

    def replies(self, found: np.ndarray) -> pa.Table:
        """One row for each question with an answer other than zero."""
        own = self.kind.passed_on(self.details, self.merged[self.which], found[self.which])
        rows = [
            (asker, part, squeeze(self.kind.reply.pack(x)))
            for asker, part, x in zip(
                self.table["asker"].to_pylist(), self.table["part"].to_pylist(), np.split(own, self.ends[:-1]), strict=True
            )
            if x.any()
        ]
        types = (pa.int64(), pa.int64(), pa.binary())
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=["asker", "part", "found"])


def consult(asked: DataFrame, way: Route, kind: Kind, step: int = 1) -> DataFrame:
    """(asker, part, found): the answers to ``asked``, rows of ``questions``."""
    if step == way.steps:

        def answer(table: pa.Table) -> pa.Table:
            met = _Met(table, kind)
            return met.replies(kind.answer(met.merged))

        return asked.groupBy("part").applyInArrow(answer, _ANSWER)

    def send_on(table: pa.Table) -> pa.Table:
        met = _Met(table, kind)
        return questions(way, kind, step + 1, table["asker"][0].as_py() >> way.split, met.hashes, met.merged)

    def pass_back(table: pa.Table, found: pa.Table) -> pa.Table:
        met = _Met(table, kind)
        return met.replies(answers(way, step + 1, met.hashes, found, kind.reply))

    # Read by both directions of this step, and by all steps beyond it.
    asked = stored(asked, "corpus-questions")
    group = F.shiftright("asker", way.split)
    beyond = consult(asked.groupBy("part", group).applyInArrow(send_on, _QUESTION), way, kind, step + 1)
    return (
        asked.groupBy("part", group)
        .cogroup(beyond.groupBy(F.shiftright("part", way.split), "asker"))
        .applyInArrow(pass_back, _ANSWER)
    )


def deal(documents: DataFrame, *more: str) -> tuple[DataFrame, int, int]:
    """``chunk``, ``doc_id``, ``turn``, ``text`` and ``more`` dealt by chunk; the number of chunks and bytes of text.

    Rows without an id are dealt by a hash of their text, which is also their ``turn``: their order
    among each other. Rows with an id have turn 0.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    without_id = F.col("doc_id").isNull()
    turn = F.when(without_id, F.shiftrightunsigned(F.xxhash64("text"), 1)).otherwise(F.lit(0).cast("bigint"))
    chunk = F.pmod(F.when(without_id, turn).otherwise(F.xxhash64("doc_id")), F.lit(chunks))
    dealt = documents.select(
        chunk.alias("chunk"), F.col("doc_id").cast("bigint"), turn.alias("turn"), "text", *more
    ).repartition("chunk")
    return dealt, chunks, size
