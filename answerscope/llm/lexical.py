"""Ranked word search over a whole corpus with the Best Position Algorithm.

A document's score is a sum over the words of a question: the word's weight
times its impact in the document. Documents are cut into blocks. Each block
keeps a list per word, by falling impact, and the words of each document for
direct access. A question reads its lists from the top. Every document met is
scored at once, which also marks its places in all other lists. The best
position of a list is the place up to which everything was marked; what stands
there bounds all documents not met yet. Reading ends when that bound falls
below the k-th score.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerscope.llm.components import cut
from answerscope.llm.ranges import ranges, run_sums
from answerscope.llm.words import Words, slices, text_bytes
from answerscope.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIEVE_BITS = 1 << 23  # 1 MB, whatever the number of questions
POSTINGS, QUESTIONS = 2_000_000, 1_000  # of one block
FIRST_READ = 32  # places of each list that are read at first; later reads double

_code = np.arange(256, dtype=np.uint8)
_is_letter = (_code >= 65) & (_code <= 90)
_in_term = _is_letter | ((_code >= 48) & (_code <= 57)) | ((_code >= 97) & (_code <= 122)) | (_code >= 128)
_PLAIN = np.where(_is_letter, _code + 32, np.where(_in_term, _code, 32)).astype(np.uint8)


def terms(texts: pa.Array) -> Words:
    """The terms of each text, with A-Z in lower case: runs of letters, digits and all that is not ASCII."""
    data, offsets = text_bytes(texts)
    return Words(pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(_PLAIN[data])]))


def _counted(found: Words, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and number of occurrences for each different term of each text, among the ``wanted`` ones."""
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))[wanted]
    known, code = np.unique(found.mark[wanted], return_inverse=True)
    pair, n = np.unique(text * max(1, len(known)) + code, return_counts=True)
    return pair // max(1, len(known)), known[pair % max(1, len(known))], n


def question_terms(questions: DataFrame) -> DataFrame:
    """``item_id``, ``term`` (fingerprint) and ``n`` for every term of every question."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = terms(part.column("text"))
                text, term, n = _counted(found, np.ones(len(found.mark), bool))
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id").take(pa.array(text)), pa.array(term.view(np.int64)), pa.array(n)], ["item_id", "term", "n"])
    asked = questions.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    return asked.mapInArrow(run, "item_id long, term long, n long").groupBy("item_id", "term").agg(F.sum("n").alias("n"))


def _sieve(asked: DataFrame) -> np.ndarray:
    """Whether a term's last bits are those of a term that some question holds."""
    bit = F.pmod("term", F.lit(SIEVE_BITS)) + 1  # pages count their bits from 1
    pages = asked.groupBy(F.bitmap_bucket_number(bit)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit))).collect()
    bits = np.zeros((SIEVE_BITS // 32768, 4096), np.uint8)
    for page, held in pages:  # at most 256 pages of 4 KB
        bits[page - 1] = np.frombuffer(held, np.uint8)
    return bits.ravel()


def term_counts(docs: DataFrame, sieve: np.ndarray) -> DataFrame:
    """How many terms each document has, and how often it holds each of those that pass the sieve.

    Documents without any term are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                found = terms(part.column("text"))
                bit = (found.mark % np.uint64(SIEVE_BITS)).astype(np.int64)
                text, term, n = _counted(found, (sieve[bit >> 3] >> (bit & 7) & 1).astype(bool))
                size = np.diff(found.first)
                rows = np.flatnonzero(size)
                cuts = pa.array(np.append(np.searchsorted(text, rows), len(text)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(rows)), pa.array(size[rows]),
                    pa.ListArray.from_arrays(cuts, pa.array(term.view(np.int64))),
                    pa.ListArray.from_arrays(cuts, pa.array(n.astype(np.int32)))], ["doc_id", "size", "terms", "counts"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, size long, terms array<long>, counts array<int>")


def impacts(docs: pa.Table, n_docs: int, n_terms: int) -> np.ndarray:
    """The impact of each term of each document; long documents need more occurrences for the same impact."""
    counts = docs.column("counts").combine_chunks()
    n = counts.flatten().to_numpy().astype(np.int64)
    length = 12 * (75 + 25 * docs.column("size").to_numpy() * n_docs // n_terms)
    return 1_000_000_000 * n // (1000 * n + np.repeat(length, np.diff(counts.offsets.to_numpy())))


class ImpactLists:
    """A block of documents: per term a list of documents by falling impact, and per document its terms."""

    def __init__(self, docs: pa.Table, n_docs: int, n_terms: int):
        held = docs.column("terms").combine_chunks()
        self.first = held.offsets.to_numpy().astype(np.int64) - held.offsets[0].as_py()
        self.terms, self.term = np.unique(held.flatten().to_numpy(), return_inverse=True)
        self.impact = impacts(docs, n_docs, n_terms)
        order = np.lexsort((-self.impact, self.term))
        self.doc = np.repeat(np.arange(len(docs)), np.diff(self.first))[order]
        self.high = self.impact[order]
        self.edge = np.searchsorted(self.term[order], np.arange(len(self.terms) + 1))
        self.place = np.empty(len(order), np.int64)  # where a document's term stands in the lists
        self.place[order] = np.arange(len(order))
        self.id = docs.column("doc_id").combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy()

    def best(self, asked: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k documents with the highest scores above 0, and the scores; ties go to smaller ids."""
        lists = np.searchsorted(self.terms, asked)
        there = lists < len(self.terms)
        there[there] = self.terms[lists[there]] == asked[there]
        lists, weights = lists[there], weights[there]
        weight = np.zeros(len(self.terms), np.int64)
        weight[lists] = weights
        at, end = self.edge[lists].copy(), self.edge[lists + 1]  # the first place of each list that is not marked
        marked, met = np.zeros(len(self.high), bool), np.zeros(len(self.id), bool)
        docs, scores, read = np.zeros(0, np.int64), np.zeros(0, np.int64), FIRST_READ
        while (at < end).any():
            new = np.unique(self.doc[ranges(at, np.minimum(at + read, end))])
            new = new[~met[new]]
            met[new] = True
            own = ranges(self.first[new], self.first[new + 1])
            worth = weight[self.term[own]]
            marked[self.place[own[worth > 0]]] = True
            edges = np.concatenate([[0], np.cumsum(self.first[new + 1] - self.first[new])])
            docs, scores = np.append(docs, new), np.append(scores, run_sums(worth * self.impact[own], edges))
            order = np.lexsort((self.id[docs], -scores))[:k]
            docs, scores = docs[order], scores[order]
            for i in np.flatnonzero(at < end):
                rest = marked[at[i]:end[i]]
                gap = int(rest.argmin())
                at[i] = end[i] if rest[gap] else at[i] + gap
            bound = (weights * np.where(at < end, self.high[np.minimum(at, len(self.high) - 1)], 0)).sum()
            if len(docs) == k and bound < scores[-1]:
                break
            read *= 2
        return docs[scores > 0], scores[scores > 0]


def _search(k: int, n_docs: int, n_terms: int):
    def run(key: tuple, questions: pa.Table, docs: pa.Table) -> pa.Table:
        items, found, scores = [], [], []
        if len(questions) and len(docs):
            lists = ImpactLists(docs, n_docs, n_terms)
            questions = questions.sort_by("item_id")
            item, term, weight = (questions.column(c).to_numpy() for c in ("item_id", "term", "weight"))
            edges = np.flatnonzero(np.diff(item, prepend=item[0] - 1, append=item[-1] + 1))
            for a, b in zip(edges, edges[1:]):
                some, score = lists.best(term[a:b], weight[a:b], k)
                items.append(np.full(len(some), item[a]))
                found.append(some)
                scores.append(score)
        none = [np.zeros(0, np.int64)]
        return pa.table({"item_id": np.concatenate(none + items), "doc_id": docs.column("doc_id").take(pa.array(np.concatenate(none + found))),
                         "score": np.concatenate(none + scores)})
    return run


def rank_documents(docs: DataFrame, questions: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents for each question: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``questions`` ``item_id`` and
    ``text``; other columns are ignored. Ids are whole numbers. Scores are
    above 0, ties go to the smaller doc_id, and documents without an id come
    last among equals. Repeated documents count and rank each. Questions
    without an id ask nothing; different texts under one item_id are one
    question. Null and empty texts have no terms.
    """
    asked = cut(question_terms(questions))
    counted = cut(term_counts(docs, _sieve(asked)))
    n_docs, n_terms, postings = counted.agg(
        F.count("*"), *[F.coalesce(F.sum(n), F.lit(0)) for n in ("size", F.size("terms"))]).first()
    held = counted.where(F.size("terms") > 0)

    holders = held.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(float(n_docs)) + 2) / (2 * F.col("df") + 1)))
    weighted = asked.join(holders, "term").select("item_id", "term", (F.col("n") * weight).alias("weight")).where("weight > 0")

    n_blocks = max(1, -(-postings // POSTINGS))
    n_groups = max(1, -(-asked.select("item_id").distinct().count() // QUESTIONS))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    by = ["block", "group"]
    here = held.withColumn("block", F.pmod(F.monotonically_increasing_id(), F.lit(n_blocks)).cast("int")).withColumn("group", every(n_groups))
    there = weighted.withColumn("group", F.pmod(F.xxhash64("item_id"), F.lit(n_groups)).cast("int")).withColumn("block", every(n_blocks))
    found = there.groupBy(*by).cogroup(here.groupBy(*by)).applyInArrow(_search(k, n_docs, n_terms), "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each ``benchmark`` item best, among all ``documents``."""
    return rank_documents(read_table(spark, root, "documents", ["doc_id", "text"]),
                          read_table(spark, root, "benchmark", ["item_id", "text"]), 20)
