"""Runs of numbers end to end, for gathering many slices of an array at once."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The numbers ``start[i]`` to ``end[i] - 1`` for each i, one run after the other."""
    size = np.maximum(end - start, 0)
    skip = np.repeat(start - (np.cumsum(size) - size), size)
    return skip + np.arange(len(skip))


def run_sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The sum of ``values[edges[i]:edges[i + 1]]`` for each i; empty runs give 0."""
    total = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=total[1:])
    return total[edges[1:]] - total[edges[:-1]]
