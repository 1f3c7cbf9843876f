"""Exact top-k search by inner product with vector-approximation files.

Rows are cut into blocks, and so are queries; every pair of blocks is a task
of bounded size. A block keeps a few bits per component beside its vectors.
These cells bound each score from above. Vectors are then read in the order of
their bounds until no bound left can reach the k-th score found.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerscope.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS, QUERIES = 20_000, 2_000  # vectors of one block
BITS = 6


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _matrix(rows: pa.Table) -> np.ndarray:
    flat = rows.column("vector").combine_chunks().flatten().to_numpy()
    return flat.reshape(len(rows), -1)


class ApproximationFile:
    """Vectors with the cell of each component: equal steps between its least and largest value."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.low = vectors.min(axis=0).astype(float)
        self.step = np.maximum((vectors.max(axis=0) - self.low) / (1 << BITS), 1e-300)
        self.cells = np.minimum((vectors - self.low) // self.step, (1 << BITS) - 1).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Upper bound of the inner product of each query with each vector."""
        scaled = queries * self.step
        upper = scaled @ self.cells.T.astype(float) + (queries @ self.low + np.maximum(scaled, 0).sum(axis=1))[:, None]
        return upper + 1e-9 * np.abs(upper) + 1e-6


def _search(k: int):
    def run(key: tuple, queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(rows):
            ids, query_ids = rows.column("id").to_numpy(), queries.column("id").to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, file = ids[order], ApproximationFile(_matrix(rows)[order])
            asked = _matrix(queries)
            for a in range(0, len(asked), 64):
                bounds = file.bounds(asked[a:a + 64].astype(float))
                for query_id, query, bound in zip(query_ids[a:], asked[a:], bounds):
                    found.append((query_id, *_best(query_id, query, bound, ids, file.vectors, k)))
        n = [len(f[1]) for f in found]
        return pa.table({
            "query_id": pa.array(np.repeat(np.array([f[0] for f in found], np.int64), n)),
            "id": pa.array(np.concatenate([np.zeros(0, np.int64), *(f[1] for f in found)])),
            "score": pa.array(np.concatenate([np.zeros(0, np.int64), *(f[2] for f in found)]))})
    return run


def _best(query_id: int, query: np.ndarray, bound: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """The k best ids and scores of a block, ties to smaller ids, reading vectors in the order of their bounds."""
    read = np.zeros(0, np.int64)
    size = min(len(ids), 8 * k)
    while True:
        near = np.argpartition(-bound, size - 1)[:size] if size < len(ids) else np.arange(len(ids))
        read = np.sort(near)
        read = read[ids[read] != query_id]
        scores = vectors[read] @ query
        best = np.lexsort((ids[read], -scores))[:k]
        if size == len(ids):
            break
        left = np.partition(-bound, size)[size]
        if len(best) == k and scores[best[-1]] > -left:
            break
        size = min(len(ids), 4 * size)
    return ids[read][best], scores[best]


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the highest inner product for every query: ``query_id``, ``rank``, ``id``, ``score``.

    Both take ``id`` (long) and ``vector`` (array<long>, below 2**20 in size,
    so that scores are exact); only vectors of equal length meet. A row with
    the query's own id is no candidate. Ties go to the smaller id. Null or
    empty vectors, null ids and vectors with null components take no part.
    Repeated rows count each; a repeated query id is one query if its vector
    is the same.
    """
    whole = "id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL)"
    rows, queries = rows.where(whole).select("id", "vector"), queries.where(whole).select("id", "vector").distinct()
    n_rows, n_queries = max(1, -(-rows.count() // ROWS)), max(1, -(-queries.count() // QUERIES))

    def spread(side: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return (side.withColumn("size", F.size("vector")).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))))
    by = ["size", "query_block", "row_block"]
    asked = spread(queries, "query_block", n_queries, "row_block", n_rows).groupBy(*by)
    there = spread(rows, "row_block", n_rows, "query_block", n_queries).groupBy(*by)
    found = asked.cogroup(there).applyInArrow(_search(k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every hundredth of the ``embeddings``, the ten others with the highest integer inner product."""
    given = read_table(spark, root, "embeddings", ["vec_id", "embedding"]).where(usable("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long"))
    rows = given.select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return top_k(rows.where("id % 100 = 0"), rows, k).withColumnRenamed("id", "vec_id")
