"""Near-duplicate embeddings through an inverted multi-index.

A vector is cut into two halves, and each half has its own codebook. The pairs
of centroids form a grid of cells, and each vector lies in one. From the
vector's side, the cells are visited in the order of a lower bound on the
distance to anything inside them. The visit ends where the bound passes the
distance that the cosine allows, so no partner is missed, or earlier for a
lower target recall. Whatever lies in a visited cell is compared exactly.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.llm.components import components, cut
from answerscope.llm.topk import usable
from answerscope.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE = 5000  # vectors that the codebooks are fitted on
CENTROIDS = 8  # of each half
SLOT = 4096  # vectors of a cell in one task


def _kmeans(x: np.ndarray, k: int, seed: int, steps: int = 15) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centers = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(steps):
        nearest = _squares(x, centers).argmin(axis=1)
        centers = np.array([x[nearest == c].mean(axis=0) if (nearest == c).any() else centers[c] for c in range(len(centers))])
    return np.unique(centers, axis=0)


def _squares(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances, up to the square of x itself."""
    return (centers ** 2).sum(axis=1) - 2 * x @ centers.T


@dataclass
class MultiIndex:
    """Codebooks of both halves and the squared bound up to which cells are visited."""

    books: list[np.ndarray]
    limit: float = np.inf

    def _halves(self, x: np.ndarray) -> list[np.ndarray]:
        return [_squares(h, book) for h, book in zip(np.split(x, [x.shape[1] // 2], axis=1), self.books)]

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell that each vector lies in."""
        first, second = (s.argmin(axis=1) for s in self._halves(x))
        return first * len(self.books[1]) + second

    def bounds(self, x: np.ndarray) -> np.ndarray:
        """Lower bound of the squared distance from each vector to the vectors in each cell.

        A cell is bounded by the planes halfway between its centroid and the
        others; the farthest of them that lies between counts.
        """
        parts = []
        for squares, book in zip(self._halves(x), self.books):
            apart = np.sqrt(((book[:, None] - book[None]) ** 2).sum(axis=2))
            np.fill_diagonal(apart, np.inf)
            parts.append((np.maximum((squares[:, :, None] - squares[:, None, :]) / (2 * apart), 0).max(axis=2)) ** 2)
        return (parts[0][:, :, None] + parts[1][:, None, :]).reshape(len(x), -1)

    def visits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vector and cell of every visit, nearest cells first."""
        bounds = self.bounds(x)
        order = np.argsort(bounds, axis=1, kind="stable")
        row, place = np.nonzero(np.take_along_axis(bounds, order, axis=1) <= self.limit)
        return row, order[row, place]


def fit(vectors: np.ndarray, cosine: float, recall: float = 1.0, centroids: int = CENTROIDS) -> MultiIndex:
    """Codebooks from some unit vectors; with a recall below 1, partners at the very threshold set the limit."""
    index = MultiIndex([_kmeans(h, centroids, 11) for h in np.split(vectors, [vectors.shape[1] // 2], axis=1)])
    if recall < 1:
        noise = np.random.default_rng(12).normal(size=vectors.shape)
        noise -= (noise * vectors).sum(axis=1, keepdims=True) * vectors
        partners = cosine * vectors + np.sqrt(1 - cosine ** 2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
        reached = index.bounds(vectors)[np.arange(len(vectors)), index.cells(partners)]
        index.limit = float(np.quantile(reached, recall))
    else:
        index.limit = 2 - 2 * cosine + 1e-9
    return index


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy().reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _visit(indexes: dict[int, MultiIndex]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                whole = batch.filter(pa.array(sizes == size))
                for a in range(0, len(whole), 1000):
                    part = whole.slice(a, 1000)
                    x = _matrix(part.column("vector"))
                    row, cell = indexes[size].visits(x)
                    own = indexes[size].cells(x)
                    row, cell = np.append(np.arange(len(x)), row), np.append(own, cell)
                    yield pa.RecordBatch.from_arrays(
                        [*(part.column(c).take(pa.array(row)) for c in ("id", "label", "size")), pa.array(cell),
                         pa.array(np.arange(len(row)) < len(x))], ["id", "label", "size", "cell", "stored"])
    return run


def _compare(cosine: float, indexes: dict[int, MultiIndex]):
    """Links between those that visit a cell and those stored in it, as ``a``, ``b`` and how many ids ``a`` gains."""
    def run(asked: pa.Table, stored: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(stored):
            ids, other = asked.column("id").to_numpy(), stored.column("id").to_numpy()
            x, y, copies = _matrix(asked.column("vector")), _matrix(stored.column("vector")), stored.column("copies").to_numpy()
            group = np.arange(len(other))
            index, weight = indexes[x.shape[1]], asked.column("copies").to_numpy()
            own, visits = index.cells(x), index.bounds(y) <= index.limit
            for a in range(0, len(ids), 500):
                near = (x[a:a + 500] @ y.T >= cosine) & (ids[a:a + 500, None] != other)
                # Who is found by a vector but doesn't visit its cell counts the link here.
                for k, other_one in zip(*np.nonzero(near & ~visits[:, own[a:a + 500]].T)):
                    out.append((other[other_one], ids[a + k], weight[a + k]))
                for k in np.flatnonzero(near.any(axis=1)):
                    links = np.flatnonzero(near[k])
                    # One link to each group of stored vectors; the groups it joins are one from then on.
                    groups, first = np.unique(group[links], return_index=True)
                    out.append((ids[a + k], other[links[first[0]]], copies[links].sum()))
                    out += [(ids[a + k], other[links[f]], 0) for f in first[1:]]
                    if len(groups) > 1:
                        group[np.isin(group, groups)] = groups[0]
        a, b, n = np.array(out, np.int64).reshape(-1, 3).T
        return pa.table({"a": a, "b": b, "n": n})
    return run


def near_duplicate_vectors(rows: DataFrame, cosine: float, recall: float = 1.0) -> DataFrame:
    """Link vectors of the same label with a cosine of at least ``cosine``.

    Takes ``id`` (long), ``vector`` (array of floats) and ``label`` (long).
    Returns one row per id: ``n_links``, the number of other ids linked
    directly, and ``component``, the smallest id reachable by links, itself
    included. Vectors that are null, empty, zero or hold a null or non-finite
    component, and those without a label or of another length, link with
    nothing. Rows that repeat an id count once, with their smallest vector; a
    null id is left out. Equal vectors are compared once.
    """
    rows = rows.where("id IS NOT NULL").select("id", F.col("vector").cast("array<double>").alias("vector"), "label")
    rows = cut(rows.groupBy("id").agg(F.min(F.struct("vector", "label")).alias("row")).select("id", "row.*"))
    sound = rows.where(usable("vector") & F.expr("exists(vector, x -> x != 0) AND label IS NOT NULL"))
    classes = cut(sound.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                  .withColumn("size", F.size("vector")))
    sizes = [r.size for r in classes.select("size").distinct().collect()]
    indexes = {}
    for size in sizes:
        sample = classes.where(F.col("size") == size).orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()
        indexes[size] = fit(_matrix(sample.column("vector")), cosine, recall)

    visits = cut(classes.select("id", "label", "size", "vector").mapInArrow(
        _visit(indexes), "id long, label long, size int, cell long, stored boolean"))
    place = ["label", "size", "cell"]
    slots = visits.where("stored").groupBy(*place).agg(F.ceil(F.count("*") / SLOT).cast("int").alias("slots"))
    visits = visits.join(slots, place)
    vectors = classes.select("id", "vector", "copies")
    stored = visits.where("stored").withColumn("slot", F.pmod(F.xxhash64("id"), "slots").cast("int"))
    asked = visits.where("NOT stored").withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), "slots").cast("int"))
    stored = stored.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
    by = [*place, "slot", "part"]
    asked = asked.join(vectors, "id").select("id", "vector", "copies", *by)
    # New column identities, as both sides come from the same table.
    stored = stored.join(vectors, "id").select(*[F.col(c).alias(c) for c in ("id", "vector", "copies", *by)])
    found = cut(asked.groupBy(*by).cogroup(stored.groupBy(*by))
                .applyInArrow(_compare(cosine, indexes), "a long, b long, n long"))

    copies = (sound.join(classes.select("label", "vector", F.col("id").alias("first"), "copies"), ["label", "vector"])
              .select("id", "first", "copies"))
    groups = components(found.select("a", "b")).withColumnRenamed("node", "first")
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    linked = copies.join(groups, "first", "left").join(counts, "first", "left").select(
        "id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component"))
    return rows.select("id").join(linked, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``embeddings`` with the same label and a cosine of 0.93 or more; the first of each is kept.

    One in 10,000 partners right at 0.93 may be missed; closer ones are found
    more surely still. Visiting every cell that could hold a partner takes
    several times as many visits.
    """
    given = read_table(spark, root, "embeddings", ["vec_id", "embedding", "label"])
    found = near_duplicate_vectors(given.select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), F.col("label").cast("long").alias("label")), 0.93, recall=0.9999)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
