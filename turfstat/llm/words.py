"""Hashes of the words of many texts at once, as numpy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = b" \t\n\x0b\x0c\r"
STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Index of each text's first word, and the number of words at the end.
    bounds: np.ndarray


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def split(texts: list[str], separators: bytes = SPACE) -> Words:
    """Words of the texts between separator bytes (line feed is one), A-Z in lower case."""
    data = [t.encode("utf-8", "replace").lower() for t in texts]
    joined = np.frombuffer(b"\n".join([*data, b""]), np.uint8)
    table = np.ones(256, bool)
    table[list(separators)] = False
    edges = np.flatnonzero(np.diff(table[joined], prepend=False))
    lengths = np.fromiter(map(len, data), np.int64, len(data)) + 1
    starts = edges[::2]
    return Words(joined, starts, edges[1::2], np.searchsorted(starts, np.r_[0, np.cumsum(lengths)]))


class Hasher:
    """Hash of any byte range of a text block in constant time, from one running sum."""

    byte = mixed(np.arange(1, 257, dtype=np.uint64) * STEP)

    def __init__(self, data: np.ndarray):
        # Powers are not kept between blocks: this class travels with every task that uses it.
        self.down = self.powers(pow(int(STEP), -1, 2**64), len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(Hasher.byte[data] * self.powers(int(STEP), len(data)), out=self.sums[1:])

    @staticmethod
    def powers(base: int, n: int) -> np.ndarray:
        factors = np.full(n, base, np.uint64)
        factors[:1] = 1
        return np.cumprod(factors, out=factors)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


def blocks(column: pa.Array | list[str | None], chars: int = 2_000_000):
    """(first row, texts) of a column in runs of bounded length; nulls are empty."""
    start, size, held = 0, 0, []
    for i, value in enumerate(column):
        held.append((value if value is None or isinstance(value, str) else value.as_py()) or "")
        size += len(held[-1])
        if size >= chars:
            yield start, held
            start, size, held = i + 1, 0, []
    if held:
        yield start, held
