"""Which tokens of two tokenizers stand for the same text, and how often in a corpus.

The places where tokens of both end cut a text into groups; all tokens of one
tokenizer in a group are linked with all of the other. A first pass over the
documents gathers the pairs of ids that are linked. Minimal perfect hashing
numbers them, so their counts are dense vectors, which are added up in a tree.
A second pass aligns the documents again and looks their pairs up; each number
leads to a stored key that tells whether it is really this pair's.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from answerscope.llm.byte_letters import as_bytes
from answerscope.llm.chunks import Ids, chunks
from answerscope.llm.components import cut
from answerscope.llm.perfect_hash import PerfectHash
from answerscope.llm.ranges import ranges, run_sums
from answerscope.llm.words import slices, text_bytes
from answerscope.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS = 4_000_000  # counted and looked up at once
PIECE, FAN_IN = 1 << 16, 64  # numbers in one part of a count vector; vectors added at once
TEXT_AT_ONCE = 8 << 20

# The split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_tokens(vocabulary: str) -> dict[bytes, int]:
    """Tokens as bytes with their ids, from the text of a byte-level BPE ``.json`` file; no special tokens."""
    given = json.loads(vocabulary)
    special = {t["id"] for t in given["added_tokens"]}
    return {as_bytes(token): i for token, i in given["model"]["vocab"].items() if i not in special}


def _flat(ids: list[list[int]]) -> Ids:
    held = pa.array(ids, pa.list_(pa.int64()))
    return held.flatten().to_numpy(), held.offsets.to_numpy().astype(np.int64)


class ByteCoder:
    """Token ids of strings, and the bytes of each id, for a byte-level BPE vocabulary."""

    def __init__(self, vocabulary: str):
        ranks = byte_tokens(vocabulary)
        self.library = tiktoken.Encoding("given", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        spelled = dict(zip(ranks.values(), ranks))
        self.bytes = pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.large_binary())
        self.size = pc.binary_length(self.bytes).to_numpy()

    def __call__(self, strings: list[str]) -> Ids:
        return _flat(list(map(self.library.encode_ordinary, strings)))


class PieceCoder:
    """The same for a sentencepiece model, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        self.bytes = pa.array([bytes([int(piece[1:-1], 16)]) if library.is_byte(i) else piece.replace("▁", " ").encode()
                               for i, piece in enumerate(library.id_to_piece(list(range(len(library)))))], pa.large_binary())
        self.size = pc.binary_length(self.bytes).to_numpy()

    def __call__(self, strings: list[str]) -> Ids:
        return _flat(self.library.encode([s[1:] for s in strings], num_threads=1))


class Alignment:
    """The texts of a column, each with a space in front, cut at spaces and aligned.

    Each different ``stretch`` between cuts is tokenized once. Text ``d`` is
    the stretches ``code[first[d]:first[d + 1]]``. ``good`` tells for each
    text whether it has tokens: it isn't null or empty, and both tokenizers
    give its bytes back.
    """

    def __init__(self, texts: pa.Array, a: ByteCoder, b: PieceCoder):
        texts = texts.cast(pa.large_string()).fill_null("")
        space, empty = (pa.scalar(s, pa.large_string()) for s in (" ", ""))
        texts = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(space, texts, empty))
        parts, self.first = chunks(texts)
        coded = parts.dictionary_encode()
        self.code, strings = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        self.tokens = [coder(strings.to_pylist()) for coder in (a, b)]
        same = np.ones(len(strings), bool)
        for (ids, edges), coder in zip(self.tokens, (a, b)):
            same &= self._spells(strings, coder.bytes.take(pa.array(ids)), edges)
        self.good = (np.diff(self.first) > 0) & (run_sums((~same[self.code]).astype(np.int64), self.first) == 0)
        self._group(same, [a.size, b.size])

    @staticmethod
    def _spells(strings: pa.Array, pieces: pa.Array, edges: np.ndarray) -> np.ndarray:
        """For each string, whether its pieces joined are its bytes."""
        def held(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
            return np.frombuffer(values.buffers()[2] or b"", np.uint8), ends
        if not len(strings):
            return np.zeros(0, bool)
        (text, want), (spelled, ends) = held(strings), held(pieces)
        have = ends[edges]
        same = np.diff(want) == np.diff(have)
        rows = np.flatnonzero(same)
        differs = text[ranges(want[rows], want[rows + 1])] != spelled[ranges(have[rows], have[rows + 1])]
        cuts = np.concatenate([[0], np.cumsum(np.diff(want)[rows])])
        same[rows] = run_sums(differs.astype(np.int64), cuts) == 0
        return same

    def _group(self, same: np.ndarray, sizes: list[np.ndarray]) -> None:
        """Cut the stretches into groups. Stretches that a tokenizer doesn't give back lose their tokens."""
        kept = []
        for (ids, edges), size in zip(self.tokens, sizes):
            n = np.diff(edges) * same
            ids = ids[np.repeat(same, np.diff(edges))]
            kept.append((ids, np.concatenate([[0], np.cumsum(n)]), np.cumsum(size[ids])))
        self.tokens = [(ids, edges) for ids, edges, _ in kept]
        ends = np.intersect1d(kept[0][2], kept[1][2], assume_unique=True)
        of = [np.searchsorted(ends, at) for *_, at in kept]  # the group of each token
        self.edges = [np.searchsorted(g, np.arange(len(ends) + 1)) for g in of]  # the first token of each group
        # Every stretch ends a group, so its groups are those of its first token and on.
        self.groups = np.append(of[0], len(ends))[kept[0][1]]

        rows = []
        for (ids, _), group in zip(self.tokens, of):
            pair, n = np.unique(group << 32 | ids, return_counts=True)
            rows.append((pair >> 32, pair & 0xFFFFFFFF, n))
        (group_a, a, n_a), (group_b, b, n_b) = rows
        start = np.searchsorted(group_b, np.arange(len(ends) + 1))
        other = ranges(start[group_a], start[group_a + 1])
        mine = np.repeat(np.arange(len(a)), start[group_a + 1] - start[group_a])
        self.pair, self.links = a[mine] << 32 | b[other], n_a[mine] * n_b[other]
        self.pairs = np.searchsorted(group_a[mine], self.groups)  # the first pair of each stretch

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sums over the stretches of each text; 0 for texts without tokens."""
        return run_sums(values[self.code], self.first) * self.good

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        def joined(values: pa.Array, edges: np.ndarray, mark: str) -> pa.Array:
            lists = pa.LargeListArray.from_arrays(pa.array(edges.astype(np.int64)), values)
            return pc.binary_join(lists, pa.scalar(mark, values.type))
        sides = [joined(pa.array(ids).cast(pa.string()), edges, ",") for (ids, _), edges in zip(self.tokens, self.edges)]
        written = joined(pc.binary_join_element_wise(*sides, "|"), self.groups, ";").cast(pa.large_string())
        data, edges = text_bytes(joined(written.take(pa.array(self.code)), self.first, ";"))
        return [hashlib.sha256(data[a:b]).hexdigest() if good else "" for good, a, b in zip(self.good, edges, edges[1:])]


def _alignments(batches: Iterator[pa.RecordBatch], vocabulary: str, model: bytes) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    a, b = ByteCoder(vocabulary), PieceCoder(model)
    for batch in batches:
        for part in slices(batch, "text", TEXT_AT_ONCE):
            yield part, Alignment(part.column("text"), a, b)


def linked_pairs(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """``pair`` (both ids in one long) and ``n``, how many documents of some slice of the table hold it linked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _alignments(batches, vocabulary, model):
            text = np.repeat(np.arange(len(found.good)), np.diff(found.first))
            held = np.unique((text * len(found.pairs) + found.code)[found.good[text]])
            text, code = held // len(found.pairs), held % len(found.pairs)
            pairs, number = np.unique(found.pair, return_inverse=True)
            at = ranges(found.pairs[code], found.pairs[code + 1])
            text = np.repeat(text, found.pairs[code + 1] - found.pairs[code])
            once = np.unique(text * max(1, len(pairs)) + number[at])
            n = np.bincount(once % max(1, len(pairs)), minlength=len(pairs))
            del found, text, held, code, number, at, once  # before the next texts are aligned
            yield pa.RecordBatch.from_arrays([pa.array(pairs[n > 0]), pa.array(n[n > 0])], ["pair", "n"])
    return docs.select("text").mapInArrow(run, "pair long, n long")


def summed(parts: DataFrame, number: PerfectHash, size: int) -> np.ndarray:
    """Counts of ``size`` pairs by their numbers: one dense vector a task, added up in a tree."""
    def vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(total, number(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        if total.any():
            pieces = range(0, size, PIECE)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(len(pieces), dtype=np.int32)), pa.array([total[k:k + PIECE].tobytes() for k in pieces])], ["piece", "counts"])

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int64) for c in rows.column("counts"))
        return pa.table({"piece": pa.array([key[0].as_py()], pa.int32()), "branch": pa.array([key[1].as_py()], pa.int32()),
                         "counts": [total.tobytes()]})
    branches = parts.rdd.getNumPartitions()
    vectors = parts.mapInArrow(vector, "piece int, counts binary").withColumn("branch", F.spark_partition_id())
    while branches > 1:
        branches = -(-branches // FAN_IN)
        vectors = vectors.withColumn("branch", F.floor(F.col("branch") / FAN_IN).cast("int"))
        vectors = vectors.groupBy("piece", "branch").applyInArrow(add, "piece int, branch int, counts binary")
    found = dict(vectors.select("piece", "counts").collect())  # ``size`` numbers in all
    return np.frombuffer(b"".join(found[k] for k in sorted(found)), np.int64)


class PairCounts:
    """How many documents hold each pair, for pairs that include all those of their first ids."""

    def __init__(self, keys: np.ndarray, number: PerfectHash, counts: np.ndarray):
        self.number, self.counts = number, counts
        self.key = np.empty(len(keys), np.int64)
        self.key[number(keys)] = keys
        _, first = np.unique(self.key >> 32, return_inverse=True)
        most = np.zeros(len(keys), np.int64)
        np.maximum.at(most, first, counts)
        self.is_most = counts == most[first]

    def __call__(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each pair, and whether it is the highest of its first id; 0 and False for pairs not held."""
        if not len(self.key):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = self.number(pairs)
        held = (at >= 0) & (self.key[at] == pairs)
        return np.where(held, self.counts[at], 0), held & self.is_most[at]


def _look_up(docs: DataFrame, vocabulary: str, model: bytes, counts: PairCounts) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _alignments(batches, vocabulary, model):
            count, is_most = counts(found.pair)
            (_, a), (_, b) = found.tokens
            sums = [np.diff(a), np.diff(b), np.diff(found.groups)]
            sums += [run_sums(v, found.pairs) for v in (found.links, found.links * is_most, found.links * count)]
            columns = [*(pa.array(found.total(s)) for s in sums), pa.array(found.digests(), pa.string())]
            del found, a, b, count, is_most, sums  # before the next texts are aligned
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *columns],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def align_documents(docs: DataFrame, vocabulary: str, model: bytes, pairs: int = PAIRS) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how common its links are in all.

    ``vocabulary`` is the text of a byte-level BPE ``.json`` file (A),
    ``model`` a sentencepiece model (B). Returns ``doc_id``, the numbers of
    tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links
    that are the most common one of their A id), ``count_sum`` (documents that
    hold a link's pair, summed over links) and ``groups_sha256``. Null and
    empty texts, and those that a tokenizer doesn't give back, have no tokens.
    One row per row, also where doc_ids repeat or are missing.

    About ``pairs`` pairs are held at once. If there are more, they are dealt
    out by their A id, and each share takes one more pass over the documents.
    """
    parts = cut(linked_pairs(docs, vocabulary, model))
    keys = cut(parts.select("pair").distinct())
    shares = max(1, -(-keys.count() // pairs))
    mine = F.pmod(F.xxhash64(F.shiftright("pair", 32)), F.lit(shares))
    found = []
    for share in range(shares):
        held = keys.where(mine == share).toArrow().column("pair").to_numpy()
        number = PerfectHash(held)
        counts = summed(parts.where(mine == share), number, len(held))
        found.append(_look_up(docs, vocabulary, model, PairCounts(held, number, counts)))
    if shares == 1:
        return found[0]
    # What a share adds depends on a text's groups alone, so the passes meet by their digest.
    sums, by = ["n_best", "count_sum"], "groups_sha256"
    added = [f.groupBy(by).agg(*(F.first(c).alias(c) for c in sums)) for f in found]
    total = added[0]
    for more in added[1:]:
        total = total.unionByName(more)
    total = total.groupBy(by).agg(*(F.sum(c).alias(c) for c in sums))
    return found[0].drop(*sums).join(total, by).select(found[0].columns)


def documents_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level and a sentencepiece vocabulary over all ``documents``.

    ``tokenizers`` is the folder with both files; the variable TOKENIZER_DIR names it otherwise.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as text, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return align_documents(read_table(spark, root, "documents", ["doc_id", "text"]), text.read(), model.read())
