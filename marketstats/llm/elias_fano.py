"""Elias-Fano coding of ascending integers: about two bits more per value than the theoretical least.

Each value's low bits are stored as they are; the high bits become the gaps between set bits in
a bitmap. The i-th value follows from the position of the i-th set bit, found from a sample of
positions, so one offset can be read without decoding the rest.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np

_HEADER = struct.Struct("<QqBQQ")
SAMPLE = 512  # every so many set bits, their position is stored


class EliasFano(NamedTuple):
    """``size`` ascending values from ``base`` on."""

    size: int
    base: int
    low_bits: int
    low: np.ndarray  # packed low bits, uint8
    high: np.ndarray  # bitmap of the high parts, uint8
    samples: np.ndarray  # bit positions of every SAMPLE-th set bit, uint64

    def high_positions(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self.high, bitorder="little"))

    def values(self) -> np.ndarray:
        """All values, as int64."""
        if not self.size:
            return np.empty(0, np.int64)
        high = self.high_positions()[: self.size] - np.arange(self.size)
        low = np.zeros(self.size, dtype=np.int64)
        if self.low_bits:
            bits = np.unpackbits(self.low, bitorder="little", count=self.size * self.low_bits)
            for i, column in enumerate(bits.reshape(self.size, self.low_bits).T):
                low |= column.astype(np.int64) << i
        return (high << self.low_bits) + low + self.base

    def select(self, i: int) -> int:
        """The i-th value, read from a stretch of the bitmap after the nearest sample."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = at // 8
        step = 64
        current = np.unpackbits(self.high[byte : byte + step], bitorder="little")
        current[: at % 8] = 0
        while (found := int(current.sum())) <= left:
            left -= found
            byte += step
            current = np.unpackbits(self.high[byte : byte + step], bitorder="little")
        high = byte * 8 + int(np.flatnonzero(current)[left]) - i
        first = i * self.low_bits
        stretch = np.unpackbits(self.low[first // 8 : (first + self.low_bits + 7) // 8], bitorder="little")
        low = sum(int(b) << k for k, b in enumerate(stretch[first % 8 : first % 8 + self.low_bits]))
        return (high << self.low_bits) + low + self.base

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.size, self.base, self.low_bits, self.low.size, self.high.size)
        return header + self.low.tobytes() + self.high.tobytes() + self.samples.astype("<u8").tobytes()


def encode(values: np.ndarray) -> EliasFano:
    """Encodes ascending int64 values (equal neighbours are fine)."""
    size = values.size
    if not size:
        empty = np.empty(0, np.uint8)
        return EliasFano(0, 0, 0, empty, empty, np.empty(0, np.uint64))
    base = int(values[0])
    above = values.astype(np.int64).view(np.uint64) - np.uint64(base % 2**64)
    low_bits = max(int(above[-1]) // size, 1).bit_length() - 1
    positions = (above >> np.uint64(low_bits)) + np.arange(size, dtype=np.uint64)
    high = np.zeros(int(positions[-1]) + 1, dtype=np.uint8)
    high[positions] = 1
    low = np.empty((size, low_bits), dtype=np.uint8)
    for i in range(low_bits):
        low[:, i] = (above >> np.uint64(i)) & np.uint64(1)
    return EliasFano(
        size,
        base,
        low_bits,
        np.packbits(low.ravel(), bitorder="little"),
        np.packbits(high, bitorder="little"),
        positions[::SAMPLE],
    )


def decode(data: bytes) -> tuple[EliasFano, int]:
    """The sequence at the start of ``data`` and the number of bytes it takes."""
    size, base, low_bits, low, high = _HEADER.unpack_from(data)
    at = _HEADER.size
    end = at + low + high
    samples = np.frombuffer(data, "<u8", -(-size // SAMPLE), end)
    parts = np.frombuffer(data, np.uint8, low, at), np.frombuffer(data, np.uint8, high, at + low)
    return EliasFano(size, base, low_bits, *parts, samples), end + samples.nbytes
