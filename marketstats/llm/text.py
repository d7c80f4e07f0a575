"""Words and shingles of whole Arrow text columns, computed with numpy for many documents at once.

A word is a maximal run of bytes other than space and the control characters 9 to 13. Texts
are handled in pieces of about ``PIECE_BYTES``, cut between documents, so that memory follows
the piece (or the one longest document), not the batch. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)
_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """The words of some documents: byte spans, 64-bit hashes, and word offsets per document.

    ``prefix`` holds running sums over the bytes from which the hash of any span follows.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray
    prefix: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit integers, so that every output bit depends on every input bit."""
    shifted = x >> np.uint64(30)
    x = x ^ shifted
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= np.right_shift(x, np.uint64(27), out=shifted)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= np.right_shift(x, np.uint64(31), out=shifted)
    return x


def _power_table(kind: str, n: int) -> np.ndarray:
    table = _powers[kind]
    if table.size < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, PIECE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[kind] = np.multiply.accumulate(steps)
    return table[:n]


def text_pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, byte offsets) of consecutive rows of a string column, about ``size`` each."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def words_of(data: np.ndarray, text_offsets: np.ndarray, lower: bool = False) -> Words:
    """Finds and hashes all words; with ``lower``, the letters A to Z count as a to z."""
    if lower:
        data = LOWER[data]
    n = data.size
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = _IS_WORD[data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[text_offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table("up", n), out=total[1:])
    hashes = span_hashes(total, starts, ends)
    return Words(data, text_offsets, starts, ends, hashes, np.searchsorted(starts, text_offsets), total)


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; equal bytes have equal hashes wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * _power_table("down", prefix.size)[starts])


def batch_words(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    for first, end, data, offsets in text_pieces(column):
        yield first, end, words_of(data, offsets, lower)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on; windows may cross documents."""
    n = max(hashes.size - length + 1, 0)
    value = hashes[:n].copy()
    for i in range(1, length):
        value *= _STEP
        value += hashes[i : i + n]
    return mix(value)


def sequence_hashes(hashes: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place on, as a whole text of so many words has it."""
    value = np.full(places.size, length, dtype=np.uint64)
    for i in range(length):
        value = value * _STEP + hashes[places + i]
    return mix(value)


def inner_windows(offsets: np.ndarray, length: int) -> np.ndarray:
    """Positions where a window of ``length`` words starts that lies within one document."""
    crossing = np.zeros(offsets[-1] + 1, dtype=bool)
    some = np.diff(offsets) > 0
    firsts, ends = offsets[:-1][some], offsets[1:][some]
    for back in range(1, length):
        crossing[np.maximum(ends - back, firsts)] = True
    return np.flatnonzero(~crossing[:-1])


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All shingles (repeats kept) and their offsets per document.

    A document with fewer than ``length`` words has its whole sequence as the only shingle; one
    without words has none.
    """
    counts = words.counts
    sizes = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    out = np.empty(offsets[-1], dtype=np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < length))
    full = np.ones(out.size, dtype=bool)
    full[offsets[short]] = False
    out[full] = window_hashes(words.hashes, length)[inner_windows(words.offsets, length)]
    for size in range(1, length):
        docs = short[counts[short] == size]
        out[offsets[docs]] = sequence_hashes(words.hashes, words.offsets[docs], size)
    return out, offsets


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets (zero for empty ranges)."""
    total = np.zeros(values.size + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[offsets])


def document_keys(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.uint64]:
    """Hashes led by their document's number, and the bits to shift it down by.

    Sorted keys stand by document; equal keys are equal values of one document.
    """
    documents = offsets.size - 1
    bits = np.uint64(max(documents - 1, 1).bit_length())
    number = np.repeat(np.arange(documents, dtype=np.uint64), np.diff(offsets))
    return (number << (np.uint64(64) - bits)) | (values >> bits), np.uint64(64) - bits


def distinct_per_document(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct values in ascending order, and their offsets per document."""
    keys, shift = document_keys(values, offsets)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.ones(keys.size, dtype=bool)
    first[1:] = keys[1:] != keys[:-1]
    counts = np.bincount((keys[first] >> shift).astype(np.int64), minlength=offsets.size - 1)
    return values[order[first]], np.concatenate(([0], np.cumsum(counts)))


def distinct_counts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of distinct values of each document."""
    keys, shift = document_keys(values, offsets)
    keys.sort()
    first = np.ones(keys.size, dtype=bool)
    first[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[first] >> shift).astype(np.int64), minlength=offsets.size - 1)


def repeated_in_document(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each value stands at least twice in its document."""
    keys, _ = document_keys(values, offsets)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(keys.size, dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated


def covered(positions: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a window of ``length`` words starting at ``positions`` (distinct)."""
    change = np.zeros(size + length + 1, dtype=np.int32)
    change[positions] += 1
    change[positions + length] -= 1
    return np.cumsum(change[:size]) > 0


def byte_planes(values: np.ndarray, width: int) -> bytes:
    """The lowest byte of every number, then the next one of every number, up to ``width`` of them."""
    return b"".join((values >> values.dtype.type(8 * i)).astype(np.uint8).tobytes() for i in range(width))


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending 64-bit integers as their gaps, byte plane by byte plane, so that they compress well."""
    if not values.size:
        return b""
    gaps = np.diff(values)
    width = max((int(gaps.max()).bit_length() + 7) // 8, 1) if gaps.size else 1
    return values[:1].astype("<u8").tobytes() + bytes([width]) + byte_planes(gaps, width)


def unpack_sorted(data: bytes) -> np.ndarray:
    if not data:
        return np.empty(0, np.uint64)
    planes = np.frombuffer(data, np.uint8, offset=9).reshape(data[8], -1)
    gaps = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    gaps[:, : data[8]] = planes.T
    first = np.frombuffer(data, "<u8", 1)
    return np.concatenate([first, first + np.cumsum(gaps.reshape(-1).view("<u8"))])
