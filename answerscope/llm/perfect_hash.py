"""Minimal perfect hashing: n distinct keys get the numbers 0 to n - 1."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

from answerscope.llm.words import mix

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PerfectHash:
    """Numbers distinct 64-bit keys without gaps, from about six bits for each.

    Keys fall on twice as many bits as there are keys. Those alone on their
    bit set it; the others try again on the next level. A key's number is how
    many bits are set before its own. Other keys get any number, or -1.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, levels, start = [], [], 0
        keys = keys.astype(np.uint64)
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = self._places(keys, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            self.levels.append((start, size))
            start += size
            keys = keys[~alone[at]]
        bits = np.packbits(np.concatenate([np.zeros(0, bool), *levels]), bitorder="little")
        self.bits = np.frombuffer(bits.tobytes(), np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64) - np.bitwise_count(self.bits)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        keys = keys.astype(np.uint64)
        for level, (start, size) in enumerate(self.levels):
            at = start + self._places(keys[left], level, size)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            is_set = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[is_set]] = (self.before[at >> 6] + below)[is_set]
            left = left[~is_set]
        return found
