"""Near-duplicate texts: a Jaccard join over sets of word n-grams with prefix trees.

A text's set holds the fingerprints of its distinct n-grams. Three steps keep
the work local:

1. Texts with equal sets become one (grouped before the shuffle).
2. Every set is put in one global order, seen as a ring. A member found in
   only one of two sets breaks at most r of the runs of r neighbours, so two
   similar sets share many runs. Texts that share one of their ``RUNS``
   smallest runs (by fingerprint) go to the same block.
3. Each block's sets are joined in a prefix tree (``trie.SetTrie``), which
   checks overlaps exactly. Large blocks are cut into slots, and every pair of
   slots is joined in a task of its own.

Sets of up to 1.6 * RUNS n-grams lose no link. For larger ones, a pair right
at the threshold is missed with a chance below 1e-10, which is in the order
of the chance that fingerprints collide.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.llm.components import components, cut
from answerscope.llm.row_keys import ROW, with_row_keys
from answerscope.llm.trie import SetTrie
from answerscope.llm.words import Words, fold, mix, slices
from answerscope.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUNS = 48
SLOT_NGRAMS = 1_500_000  # n-grams of one slot; a task holds two slots


def _sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted fingerprints of each text's distinct n-grams; a shorter text is one n-gram."""
    words = Words(texts, lower=True)
    grams, empty = words.grams(n), np.zeros(0, np.uint64)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= n:
            out.append(np.unique(grams[a:b - n + 1]))
        else:
            out.append(fold([words.mark[i:i + 1] for i in range(a, b)]) if b > a else empty)
    return out


def _runs(ngrams: np.ndarray, r: int) -> np.ndarray:
    """The smallest fingerprints of r neighbours on the ring of sorted n-grams."""
    ring = np.resize(ngrams, len(ngrams) + r - 1)
    runs = fold([ring[i:i + len(ngrams)] for i in range(r)])
    return np.partition(runs, RUNS)[:RUNS] if len(runs) > RUNS else runs


def _sketches(n: int, r: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = _sets(part.column("text"), n)
                runs = [_runs(s, r) if len(s) else s for s in sets]
                keys = [np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([k.tobytes() if len(s) else None for k, s in zip(keys, sets)], pa.binary()),
                    pa.ListArray.from_arrays(np.cumsum([0, *map(len, runs)], dtype=np.int32),
                                             pa.array(np.concatenate(runs).view(np.int64))),
                ], ["doc_id", "n_ngrams", "set_key", "runs"])
    return run


def _ngram_bytes(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("block"), part.column("slots"),
                    pa.array([s.tobytes() for s in _sets(part.column("text"), n)], pa.binary()),
                ], ["doc_id", "block", "slots", "ngrams"])
    return run


def _join_block(num: int, den: int):
    def run(rows: pa.Table) -> pa.Table:
        ids = rows.column("doc_id").to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for chunk in rows.column("ngrams").chunks for s in chunk]
        pairs = np.array(SetTrie(sets).links(num, den), int).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})
    return run


def near_duplicate_groups(docs: DataFrame, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group texts whose n-gram sets have a Jaccard similarity of at least ``similarity``.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns
    one row per row: ``doc_id``, ``n_ngrams`` (set size) and ``component_id``,
    the smallest doc_id reachable over links, itself included. Only A-Z are
    lower-cased. A text of fewer than n words is a single n-gram. Null texts
    and texts without words have no n-grams and link with nothing. Rows with a
    repeated doc_id are one node; a null doc_id links with nothing and gets a
    null component.
    """
    exact = Fraction(similarity).limit_denominator(10_000)
    num, den = exact.numerator, exact.denominator
    r = max(1, min(16, 6 * den // (10 * max(den - num, 1))))  # leaves two fifths of the runs in common
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = cut(docs.mapInArrow(_sketches(n, r), "doc_id long, n_ngrams long, set_key binary, runs array<long>"))
    classes = (sketches.where("doc_id IS NOT NULL AND set_key IS NOT NULL").groupBy("set_key")
               .agg(F.min("doc_id").alias("doc"), F.min_by("runs", "doc_id").alias("runs"),
                    F.first("n_ngrams").alias("n_ngrams")))
    members = cut(classes)

    runs = members.select("doc", F.explode("runs").alias("run"))
    hubs = runs.groupBy("run").agg(F.min("doc").alias("hub"), F.max("doc").alias("last")).where("hub < last")
    candidates = runs.join(hubs, "run").where("doc > hub").select(F.col("doc").alias("a"), F.col("hub").alias("b"))
    blocks = components(candidates).withColumnRenamed("component", "block")
    weights = (members.select(F.col("doc").alias("node"), "n_ngrams").join(blocks, "node").groupBy("block")
               .agg(F.ceil(F.sum("n_ngrams") / SLOT_NGRAMS).cast("int").alias("slots")))
    placed = blocks.join(weights, "block").withColumnRenamed("node", "doc_id")
    slot = F.pmod(F.xxhash64("doc_id"), F.col("slots")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("slots") - 2, F.lit(0))))
    cells = (docs.join(placed, "doc_id").mapInArrow(_ngram_bytes(n), "doc_id long, block long, slots int, ngrams binary")
             .select("doc_id", "block", "ngrams", slot.alias("slot"), other.alias("k"), "slots")
             .withColumn("other", F.when(F.col("slots") == 1, 0).otherwise(F.col("k") + (F.col("k") >= F.col("slot")).cast("int")))
             .select("doc_id", "ngrams", "block", F.least("slot", "other").alias("x"), F.greatest("slot", "other").alias("y")))
    links = cells.groupBy("block", "x", "y").applyInArrow(_join_block(num, den), "a long, b long")
    copies = (sketches.join(members.select("set_key", "doc"), "set_key").where("doc_id > doc")
              .select(F.col("doc_id").alias("a"), F.col("doc").alias("b")))
    groups = components(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    found = sketches.select("doc_id", "n_ngrams").join(groups, "doc_id", "left")
    return found.select("doc_id", "n_ngrams", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """Keep the row with the smallest doc_id of each group of near copies; columns stay as they are.

    Rows that share a doc_id are compared like any others, and so are rows
    without one, which come last. Texts without words are no copies of each
    other and stay.
    """
    rows = with_row_keys(docs)
    groups = near_duplicate_groups(rows.select(F.col(ROW).alias("doc_id"), "text"), n, similarity)
    copies = groups.where("component_id < doc_id").select(F.col("doc_id").alias(ROW))
    return rows.join(copies, ROW, "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` over 4-word shingles at a similarity of 0.85."""
    found = near_duplicate_groups(read_table(spark, root, "documents"), n=4, similarity=0.85)
    return found.withColumnRenamed("n_ngrams", "n_shingles")
