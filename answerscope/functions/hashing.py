"""Repeatable pseudo-random numbers derived from a seed and row keys.

``rand()`` depends on how rows are partitioned; hashing the seed with a row
key gives the same number on any cluster layout and on task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform01(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) fixed by ``seed`` and the key columns."""
    h = F.xxhash64(F.lit(seed).cast("long"), *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def uniform_index(seed: int, n: Column, *keys: Column) -> Column:
    """An integer in [1, n], equally likely up to 2^-53, fixed by seed and keys."""
    return (F.floor(uniform01(seed, *keys) * n) + 1).cast("long")
