"""Token ids of many texts, where each distinct stretch between spaces is tokenized once."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from answerscope.llm.words import slices, text_bytes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Ids = tuple[np.ndarray, np.ndarray]  # ids of many strings end to end, and the n + 1 places where they begin and end


def chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before single spaces between two characters that are no white space.

    Text ``d`` is the strings ``first[d]:first[d + 1]``. Characters that share
    their first byte with a white space, and those of three bytes or more
    before a space, count as white space, so some spaces are left uncut.
    """
    data, offsets = text_bytes(texts)
    at = np.flatnonzero(data[1:-1] == 32) + 1
    last, lead, after = data[at - 1], data[np.maximum(at - 2, 0)], data[at + 1]
    solid = (last > 32) & ((last < 128) | ((lead > 0xC2) & (lead < 0xE0)))
    at = at[solid & (after > 32) & ~np.isin(after, [0xC2, 0xE1, 0xE2, 0xE3])]
    is_edge = np.zeros(len(data) + 1, bool)
    is_edge[offsets] = is_edge[at] = True
    edges = np.flatnonzero(is_edge)
    cut = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
    return cut, np.searchsorted(edges, offsets)


class IdMemory:
    """Gives the ids of runs of strings and codes each distinct string once.

    ``code`` turns a list of strings into ``Ids``. When the strings remembered
    have more than ``keep`` characters, the memory starts anew.
    """

    def __init__(self, code: Callable[[list[str]], Ids], keep: int = 10_000_000):
        self.code, self.keep = code, keep
        self._forget()

    def _forget(self) -> None:
        self.held, self.places = 0, {}
        self.ids, self.cuts = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def __call__(self, strings: pa.Array, first: np.ndarray) -> Ids:
        """Ids of the runs ``first[d]:first[d + 1]`` of ``strings``."""
        if self.held > self.keep:
            self._forget()
        coded = strings.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [s for s in distinct if s not in self.places]
        if new:
            ids, cuts = self.code(new)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.held += sum(map(len, new))
            self.ids = np.concatenate([self.ids, ids])
            self.cuts = np.concatenate([self.cuts, self.cuts[-1] + cuts[1:]])
        place = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        start, size = self.cuts[place], self.cuts[place + 1] - self.cuts[place]
        ends = np.concatenate([[0], np.cumsum(size)])
        take = np.repeat(start - ends[:-1], size)
        take += np.arange(len(take))
        return self.ids[take], ends[first]


def text_ids(batches: Iterator[pa.RecordBatch], memory: IdMemory,
             size: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches, of about ``size`` bytes of text, with the ids of their ``text``; a null text has none."""
    for batch in batches:
        for part in slices(batch, "text", size):
            yield part, *memory(*chunks(part.column("text")))


def id_column(ids: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary column of little-endian unsigned 32-bit ids."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer((4 * cuts).astype(np.int32)), pa.py_buffer(ids.astype("<u4", copy=False))])
