"""Words of many texts at once, as numpy arrays over an Arrow column.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. Words are compared by 64-bit fingerprints, so
no Python string is made per word.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Python workers may lack the package path: ship these functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_SEGMENT = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers(n: int, cache: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    if cache.get("n", 0) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            cache[name] = np.multiply.accumulate(steps)
        cache["n"] = n
    return cache["up"], cache["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column end to end, and where each text starts; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, whole rows only."""
    _, offsets = text_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


class Words:
    """Fingerprints and byte spans of the words of a string column.

    ``first[d]:first[d + 1]`` are the words of text ``d``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        data, offsets = text_bytes(texts)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        before = np.ones(len(data), bool)
        before[1:] = space[:-1]
        after = np.ones(len(data), bool)
        after[:-1] = space[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        before[edges] = True
        after[edges - 1] = True
        self.data = data
        self.start = np.flatnonzero(before & ~space)
        self.end = np.flatnonzero(after & ~space) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.offsets = offsets
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        self.mark = self._marks(data)

    def _marks(self, data: np.ndarray) -> np.ndarray:
        out = np.empty(len(self.start), np.uint64)
        at = 0
        while at < len(out):
            low = self.start[at]
            to = max(at + 1, int(np.searchsorted(self.end, low + _SEGMENT, "right")))
            piece = data[low:self.end[to - 1]]
            up, down = _powers(len(piece) + 1)
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum((piece + np.uint64(1)) * up[:len(piece)], out=sums[1:])
            start, end = self.start[at:to] - low, self.end[at:to] - low
            out[at:to] = (sums[end] - sums[start]) * down[start]
            at = to
        return mix(out)

    def grams(self, k: int) -> np.ndarray:
        """Fingerprint of the k words from each position on; those that leave their text mean nothing."""
        return fold([self.mark[j:max(0, len(self.mark) - k + 1) + j] for j in range(k)])


def fold(parts: list) -> np.ndarray:
    """One fingerprint for an ordered list of fingerprints (arrays: element by element)."""
    total = np.zeros_like(parts[0])
    for part in parts:
        total = total * np.uint64(0xD6E8FEB86659FD93) + part
    return mix(total + np.uint64(len(parts)))
