"""Elias-Fano coding of ascending numbers.

n numbers up to u take about 2 + log2(u / n) bits each.  The low bits are stored
as they are, the high bits as gaps in a bitmap with one set bit per number; a
sampled select directory finds the i-th of them without decoding the rest.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<QQB")
#: Numbers between two entries of the select directory.
SAMPLE = 256


class EliasFano:
    def __init__(self, data: bytes | memoryview):
        data = memoryview(data)
        self.count, high_bytes, self.low_bits = HEADER.unpack_from(data)
        samples = -(-self.count // SAMPLE)
        at = HEADER.size
        self.directory = np.frombuffer(data, "<u4", samples, at)
        at += 4 * samples
        self.high = np.frombuffer(data, np.uint8, high_bytes, at)
        at += high_bytes
        self.low = np.frombuffer(data, np.uint8, -(-self.count * self.low_bits // 8), at)
        self.size = at + len(self.low)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """`values` ascending, not negative; repeated ones are allowed."""
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        bits[places] = 1
        high = np.packbits(bits, bitorder="little")
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        low = np.packbits(low.astype(np.uint8).ravel(), bitorder="little")
        return HEADER.pack(n, len(high), low_bits) + places[::SAMPLE].astype("<u4").tobytes() + high.tobytes() + low.tobytes()

    def low_parts(self, first: int, end: int) -> np.ndarray:
        """The low bits of numbers first to end."""
        at, to = first * self.low_bits, end * self.low_bits
        bits = np.unpackbits(self.low[at // 8 : -(-to // 8)], bitorder="little")[at % 8 : at % 8 + to - at]
        return (bits.reshape(end - first, self.low_bits).astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def select(self, i: int) -> int:
        """The i-th number."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at, missing = int(self.directory[i // SAMPLE]), i % SAMPLE
        byte, skip = at // 8, at % 8
        while True:  # from the nearest entry on, by groups of bytes
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 64], bitorder="little")[skip:])
            if missing < len(ones):
                place = 8 * byte + skip + int(ones[missing])
                return (place - i << self.low_bits) + int(self.low_parts(i, i + 1)[0])
            missing -= len(ones)
            byte, skip = byte + 64, 0

    def all(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        return (places - np.arange(self.count) << self.low_bits) + self.low_parts(0, self.count)
