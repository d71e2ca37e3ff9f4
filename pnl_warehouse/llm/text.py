"""Words of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Odd multipliers of polynomial hashes modulo 2**64, and the constants of the splitmix64 finaliser.
CHAR_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

#: Which bytes separate words: ASCII white space.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Words(NamedTuple):
    """Words of consecutive texts: `first[d]:first[d + 1]` are those of text d."""

    starts: np.ndarray  # byte offsets in the block
    ends: np.ndarray
    hashes: np.ndarray  # uint64
    first: np.ndarray


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = 1 << max(20, n.bit_length())
        of = lambda x: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, x, np.uint64)]))
        have = _powers[base] = of(base), of(pow(base, -1, 1 << 64))
    return have[0][:n], have[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """splitmix64's finaliser: spreads every bit of `x` over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair; equal contents and lengths give equal hashes."""
    up, down = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_blocks(texts: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts in blocks of about `most` bytes: (first row, bytes, offsets of the texts in them).

    A longer text is a block of its own.  A null text counts as empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Words of the block's texts: runs of bytes that `separators` (a flag for each byte value) doesn't mark."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    # A text's end also ends its last word.
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts[cuts] = ends[cuts] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    hashes = range_hashes(data.astype(np.uint64), CHAR_BASE, starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def prefix_hashes(data: np.ndarray, words: Words, length: int) -> np.ndarray:
    """Hashes of the words' first `length` bytes (of the whole word, where it is shorter)."""
    return range_hashes(data.astype(np.uint64), CHAR_BASE, words.starts, np.minimum(words.ends, words.starts + length))
