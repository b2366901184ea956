"""Elias-Fano coding of sorted integers: about two bits more each than their average
spacing needs, with any one of them readable without decoding the rest."""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<QQQ")
STEP = 64


class EliasFano:
    """Values split into low bits, stored as they are, and high parts, stored in unary: one
    set bit per value, one clear bit per step of the high part. The place of every 64th set
    bit is kept, so that finding the i-th one reads a few bytes."""

    def __init__(self, count: int, width: int, low: np.ndarray, high: np.ndarray, marks: np.ndarray):
        self.count, self.width, self.low, self.high, self.marks = count, width, low, high, marks

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        count = len(values)
        if not count:
            return cls(0, 0, *(np.zeros(0, t) for t in (np.uint8, np.uint8, np.uint64)))
        width = max(0, (int(values[-1]) // count).bit_length() - 1)
        shifts = np.arange(width, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (values >> np.uint64(width)) + np.arange(count, dtype=np.uint64)
        bits = np.zeros(int(ones[-1]) + 1, np.uint8)
        bits[ones] = 1
        return cls(count, width, low, np.packbits(bits, bitorder="little"), ones[::STEP])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.count:
            raise IndexError(i)
        mark, rest = int(self.marks[i // STEP]), i % STEP
        start, size = mark // 8, 32
        while True:
            bits = np.unpackbits(self.high[start : start + size], bitorder="little")
            ones = np.flatnonzero(bits[mark % 8 :])
            if len(ones) > rest:
                break
            size *= 4
        high = mark + int(ones[rest]) - i
        first, last = i * self.width, (i + 1) * self.width
        whole = int.from_bytes(self.low[first // 8 : (last + 7) // 8].tobytes(), "little")
        return high << self.width | whole >> first % 8 & (1 << self.width) - 1

    def decode(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little")).astype(np.uint64)
        out = (ones - np.arange(self.count, dtype=np.uint64)) << np.uint64(self.width)
        if self.width:
            bits = np.unpackbits(self.low, count=self.count * self.width, bitorder="little")
            weights = np.uint64(1) << np.arange(self.width, dtype=np.uint64)
            out |= bits.reshape(self.count, self.width) @ weights
        return out

    def to_bytes(self) -> bytes:
        parts = HEADER.pack(self.count, self.width, len(self.high))
        return parts + self.marks.tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_buffer(cls, buffer: memoryview) -> tuple[EliasFano, int]:
        """The sequence at the start of the buffer and its size in bytes."""
        count, width, high_size = HEADER.unpack_from(buffer)
        at = HEADER.size
        marks = np.frombuffer(buffer, np.uint64, (count + STEP - 1) // STEP, at)
        at += marks.nbytes
        low = np.frombuffer(buffer, np.uint8, (count * width + 7) // 8, at)
        at += low.nbytes
        return cls(count, width, low, np.frombuffer(buffer, np.uint8, high_size, at), marks), at + high_size
