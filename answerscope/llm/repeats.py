"""Removal of passages that repeat an earlier document, with suffix trees split by prefixes.

A passage is repeated when ``window`` consecutive words also occur in a
document with a smaller doc_id. Looking up every suffix of every text would
shuffle the corpus many times over, so the work goes in steps:

1. Only some suffixes are looked up: each window names the smallest of its
   short word sequences, its prefix. Neighbouring windows mostly name the same
   one and form a context. Equal windows name equal prefixes, so a prefix seen
   in one document alone needs no further look.
2. Where a smaller doc_id holds the whole context, all its windows repeat.
3. What is left, the first document of each context, goes into suffix trees.
   Suffixes are split by their prefix into groups that fit in memory. A prefix
   shared by too many contexts is lengthened to the whole window, which leaves
   a grouped minimum instead of a tree. A tree is
   the sorted list of suffixes with the length that neighbours share; its
   inner nodes at least ``window`` deep are the repeated passages.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from answerscope.llm.components import cut
from answerscope.llm.row_keys import ROW, with_row_keys
from answerscope.llm.words import Words, fold, slices
from answerscope.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PREFIX = 4  # words of a prefix
TREE_WORDS = 8_000_000  # words of all suffixes in one tree, 64 MB


def _sliding_minimum(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest of every ``width`` neighbours and its place, the first among equals."""
    low, place, span = values, np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        less = low[step:] < low[:-step]
        low = np.where(less, low[step:], low[:-step])
        place = np.where(less, place[step:], place[:-step])
        span += step
    return low, place


class Contexts:
    """The contexts of a text column: runs of windows that name the same prefix.

    ``doc``, ``start``, ``end``: text and words of each context (words counted
    over the whole column); ``prefix``, ``mark``: fingerprints of the prefix
    and of the whole context.
    """

    def __init__(self, words: Words, window: int):
        size = min(PREFIX, window)
        grams = words.grams(size)
        n = max(0, len(words.mark) - window + 1)
        doc = np.searchsorted(words.first, np.arange(n), "right") - 1
        at = np.flatnonzero(np.arange(n) + window <= words.first[doc + 1])
        low, place = _sliding_minimum(grams, window - size + 1)
        low, place, doc = low[at], place[at], doc[at]
        new = np.ones(len(at), bool)
        new[1:] = (place[1:] != place[:-1]) | (doc[1:] != doc[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at))[:len(first)] - 1
        whole = words.grams(window)
        self.doc, self.start, self.end = doc[first], at[first], at[last] + window
        self.prefix = low[first]
        self.mark = fold([whole[at[first]], whole[at[last]], (self.end - self.start).astype(np.uint64)])


def _list_contexts(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = Contexts(Words(part.column("text")), window)
                # A text that says the same over and over lists a context once.
                once = np.unique(fold([found.mark, found.doc.astype(np.uint64)]), return_index=True)[1]
                ids = part.column("doc_id").to_numpy()[found.doc[once]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.prefix[once].view(np.int64)), pa.array(found.mark[once].view(np.int64)), pa.array(ids)],
                    ["prefix", "context", "doc_id"])
    return run


def _asked(part: pa.RecordBatch, name: str, marks: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which contexts are in their own row's list ``name``."""
    lists = part.column(name)
    values = lists.flatten().to_numpy().view(np.uint64)
    sizes = np.diff(lists.offsets.to_numpy())
    sizes[~lists.is_valid().to_numpy(zero_copy_only=False)] = 0
    rows = np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64)
    return np.isin(fold([marks, doc.astype(np.uint64)]), fold([values, rows]))


def _open_contexts(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                found = Contexts(words, window)
                keep = np.flatnonzero(_asked(part, "open", found.mark, found.doc))
                start, end, doc = found.start[keep], found.end[keep], found.doc[keep]
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.prefix[keep].view(np.int64)),
                    pa.array(part.column("doc_id").to_numpy()[doc]),
                    pa.array(start - words.first[doc]),
                    pa.array([words.mark[a:b].tobytes() for a, b in zip(start, end)], pa.binary()),
                ], ["prefix", "doc_id", "start", "words"])
    return run


def _crowded_windows(window: int):
    """Every window of the contexts whose prefix is too frequent for one tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                found = Contexts(words, window)
                keep = np.flatnonzero(_asked(part, "crowded", found.mark, found.doc))
                size = found.end[keep] - found.start[keep] - window + 1
                at = np.repeat(found.start[keep] - np.cumsum(size) + size, size) + np.arange(size.sum())
                doc = np.repeat(found.doc[keep], size)
                yield pa.RecordBatch.from_arrays([
                    pa.array(words.grams(window)[at].view(np.int64)), pa.array(part.column("doc_id").to_numpy()[doc]),
                    pa.array(at - words.first[doc])], ["passage", "doc_id", "start"])
    return run


def _suffixes(rows, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, place and first ``window`` words of every suffix that starts a window of the rows."""
    column = rows.column("words")
    column = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, int), np.zeros(0, int), np.zeros((0, window), np.uint64), np.zeros(0, int)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].copy().view(np.uint64)
    first = (offsets - offsets[0]) // 8
    row = np.repeat(np.arange(len(column)), np.diff(first) - window + 1)
    base = np.cumsum(np.append(0, np.diff(first) - window + 1))[:-1]
    within = np.arange(len(row)) - base[row]
    suffixes = np.lib.stride_tricks.sliding_window_view(flat, window)[first[:-1][row] + within]
    return rows.column("doc_id").to_numpy()[row], rows.column("start").to_numpy()[row] + within, suffixes, row


def _suffix_tree(window: int):
    def run(rows: pa.Table) -> pa.Table:
        doc, at, suffixes, row = _suffixes(rows, window)
        order = np.lexsort(suffixes.T[::-1])
        # Length that each suffix shares with the one before it; it ends a node where it falls below the window.
        differs = suffixes[order[1:]] != suffixes[order[:-1]]
        shared = np.where(differs.any(axis=1), differs.argmax(axis=1), window)
        node = np.flatnonzero(np.append(True, shared < window)[:len(order)])
        first = np.minimum.reduceat(doc[order], node) if len(node) else doc
        repeated = np.empty(len(order), bool)
        repeated[order] = np.repeat(first, np.diff(np.append(node, len(order)))) < doc[order]
        # Neighbouring windows of a context join into one passage.
        found = np.flatnonzero(repeated)
        new = np.ones(len(found), bool)
        new[1:] = (np.diff(found) > 1) | (np.diff(row[found]) > 0)
        begin = found[new]
        last = found[np.append(np.flatnonzero(new)[1:], len(found))[:len(begin)] - 1]
        return pa.table({"doc_id": doc[begin], "start": at[begin], "end": at[last] + window})
    return run


def _cut_passages(window: int, one_space: bool, carried: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                found = Contexts(words, window)
                whole = _asked(part, "covered", found.mark, found.doc)
                passages = part.column("passages")
                sizes = np.diff(passages.offsets.to_numpy())
                sizes[~passages.is_valid().to_numpy(zero_copy_only=False)] = 0
                base = np.repeat(words.first[:-1], sizes)
                spans = passages.flatten()
                start = np.append(found.start[whole], spans.field("start").to_numpy() + base)
                end = np.append(found.end[whole], spans.field("end").to_numpy() + base)
                steps = np.bincount(start, minlength=len(words.mark) + 1) - np.bincount(end, minlength=len(words.mark) + 1)
                kept = np.cumsum(steps)[:-1] == 0
                removed = np.append(0, np.cumsum(~kept))[words.first]
                texts = _kept_text(part.column("text"), words, kept, np.diff(removed) > 0, one_space)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.diff(removed)), texts,
                     *map(part.column, carried)], ["doc_id", "n_words", "n_removed", "text", *carried])
    return run


def _kept_text(texts: pa.Array, words: Words, kept: np.ndarray, changed: np.ndarray, one_space: bool) -> pa.Array:
    """Texts without the words dropped; each kept word brings the white space behind it."""
    data, keep = words.data.copy(), np.zeros(len(words.data) + 1, np.int8)
    limit = np.append(words.start[1:], len(data))
    limit = np.minimum(limit, np.repeat(words.offsets[1:], np.diff(words.first)))
    if one_space:
        limit = np.minimum(words.end + 1, limit)
        data[words.end[words.end < limit]] = 32
    np.add.at(keep, words.start[kept], 1)
    np.add.at(keep, limit[kept], -1)
    keep = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
    out = []
    for k, text in enumerate(texts if not one_space else changed):
        if not one_space and not changed[k]:
            out.append(text.as_py())
            continue
        a, b = words.offsets[k], words.offsets[k + 1]
        piece = data[a:b][keep[a:b]].tobytes()
        out.append((piece[:-1] if one_space and piece.endswith(b" ") else piece).decode())
    return pa.array(out, pa.string())


def cut_repeated_passages(docs: DataFrame, window: int = 13, one_space: bool = False,
                          carry: str | None = None) -> DataFrame:
    """Remove every word covered by ``window`` words that a smaller doc_id also has in a row.

    Takes ``doc_id`` (long, not null) and ``text``; a column named by ``carry``
    comes back as it is, others are ignored. Returns one row per row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``. Windows are judged on the input. A text that loses nothing comes
    back as it was; with ``one_space``, words are joined by one space in all
    texts. A null text has no words and stays null (``one_space``: empty).
    Rows that repeat a doc_id are judged as that document and don't repeat
    each other; a row with a null doc_id is left out of the comparison.
    """
    carried = [carry] if carry else []
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *carried)
    # A context has half a window of suffixes on average, each a window long.
    group = max(1, 2 * TREE_WORDS // window ** 2)
    listed = (docs.select("doc_id", "text").where("doc_id IS NOT NULL")
              .mapInArrow(_list_contexts(window), "prefix long, context long, doc_id long"))
    of_prefix = Window.partitionBy("prefix").orderBy("context", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    of_context = Window.partitionBy("prefix", "context").orderBy("doc_id")
    seen = listed.select(
        "doc_id", "context", F.min("doc_id").over(of_prefix).alias("low"), F.max("doc_id").over(of_prefix).alias("high"),
        (F.min("context").over(of_prefix) < F.max("context").over(of_prefix)).alias("varied"),
        (F.count("*").over(of_prefix) > group).alias("many"), F.min("doc_id").over(of_context).alias("first"))
    seen = seen.where("low < high AND (doc_id > first OR varied)")
    listed_as = {"covered": "doc_id > first", "open": "doc_id = first AND NOT many", "crowded": "doc_id = first AND many"}
    by_doc = cut(seen.groupBy("doc_id").agg(
        *[F.collect_list(F.when(F.expr(which), F.col("context"))).alias(name) for name, which in listed_as.items()]))
    n_open, n_crowded = by_doc.agg(F.sum(F.size("open")), F.sum(F.size("crowded"))).first()

    # The texts are shuffled once: all reads of this join take the same columns and so use the same exchange.
    asked = docs.repartition("doc_id").join(by_doc, "doc_id", "left")
    suffixes = asked.select(*docs.columns, "open").mapInArrow(
        _open_contexts(window), "prefix long, doc_id long, start long, words binary")
    trees = max(1, -(-(n_open or 0) // group))
    passages = (suffixes.groupBy(F.pmod("prefix", F.lit(trees)).alias("tree"))
                .applyInArrow(_suffix_tree(window), "doc_id long, start long, end long"))
    if n_crowded:
        windows = cut(asked.select(*docs.columns, "crowded")
                      .mapInArrow(_crowded_windows(window), "passage long, doc_id long, start long"))
        lowest = windows.groupBy("passage").agg(F.min("doc_id").alias("first"))
        passages = passages.unionByName(windows.join(lowest, "passage").where("doc_id > first").select(
            "doc_id", "start", (F.col("start") + window).alias("end")))
    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("passages"))
    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, text string")
    for name in carried:
        schema.add(docs.schema[name])
    return (asked.select(*docs.columns, "covered").join(spans, "doc_id", "left")
            .mapInArrow(_cut_passages(window, one_space, carried), schema))


def without_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """The documents with repeated passages cut out of ``text``; other columns stay as they are.

    ``n_chars``, if present, follows the new text. Of rows that share a
    doc_id, one counts as the earlier document; rows without one come last.
    """
    rest = F.struct(*[name for name in docs.columns if name != "text"]).alias("rest")
    rows = with_row_keys(docs).select(F.col(ROW).alias("doc_id"), "text", rest)
    cleaned = cut_repeated_passages(rows, window, carry="rest")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return cleaned.select(*[new.get(name, F.col("rest").getField(name)).alias(name) for name in docs.columns])


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and a digest of what stays of each of the ``documents``, words joined by one space."""
    found = cut_repeated_passages(read_table(spark, root, "documents"), window=13, one_space=True)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
