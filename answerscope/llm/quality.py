"""Text quality scores: random-indexing word vectors and a small calibrated network.

Every word has a fixed sparse random vector. A word's context vector is the
sum of the random vectors of its neighbours in all documents, so words used
alike point alike. The same is done for word shapes (case, length and
closing marks), which also covers words never seen before. A document is the
mean of the vectors of all its words, plus its size and its share of different
words. A network with two layers scores it, and a temperature fitted on rows
kept from its training makes the scores probabilities.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerscope.llm.words import Words, fold, mix, slices
from answerscope.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DIMENSIONS = 32
BUCKETS = {"word": 1 << 15, "shape": 1 << 12}
SAMPLE_ROWS = 6000  # labelled texts that a model learns from, at most
SAMPLE_BYTES = 32 << 20  # of all texts that a model learns from; the last one drawn of each label may go beyond


def _units(words: Words) -> dict[str, np.ndarray]:
    """Table row of each word and of its shape."""
    if not len(words.mark):
        return {name: np.zeros(0, np.int64) for name in BUCKETS}
    start, last = words.start, words.end - 1

    def mark(at: np.ndarray) -> np.ndarray:  # ASCII marks and digits as they are, letters by case
        c = words.data[np.maximum(at, start)]
        return np.where((c >= 65) & (c <= 90), 1, np.where((c >= 97) | (c >= 128), 2, c)).astype(np.uint64)
    size = np.minimum(words.end - start, 12).astype(np.uint64) // np.uint64(3)
    shape = fold([mark(start), mark(np.minimum(start + 1, last)), mark(last), mark(last - 1), size])
    return {"word": (words.mark % np.uint64(BUCKETS["word"])).astype(np.int64),
            "shape": (shape % np.uint64(BUCKETS["shape"])).astype(np.int64)}


def _random_vectors(n: int) -> tuple[np.ndarray, np.ndarray]:
    """A fixed sparse vector for each of n rows: the places of its four signs, and the signs."""
    h = mix(np.arange(4 * n, dtype=np.uint64) + np.uint64(1)).reshape(n, 4)
    return (h >> np.uint64(8)).astype(np.int64) % DIMENSIONS, np.where(h & np.uint64(1), 1.0, -1.0)


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed neighbours of all words and shapes of a partition; shapes are numbered behind the words."""
    index = {name: _random_vectors(n) for name, n in BUCKETS.items()}
    tables = {name: np.zeros(n * DIMENSIONS) for name, n in BUCKETS.items()}
    for batch in batches:
        for part in slices(batch, "text"):
            words = Words(part.column("text"))
            doc = np.searchsorted(words.first, np.arange(len(words.mark)), "right")
            near = np.flatnonzero(doc[1:] == doc[:-1])
            for name, unit in _units(words).items():
                place, sign = index[name]
                for a, b in ((unit[near], unit[near + 1]), (unit[near + 1], unit[near])):
                    for k in range(4):
                        tables[name] += np.bincount(a * DIMENSIONS + place[b, k], sign[b, k], len(tables[name]))
    sums = np.concatenate([table.reshape(-1, DIMENSIONS) for table in tables.values()]).astype(np.int64)
    seen = np.flatnonzero(sums.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, np.ascontiguousarray(sums[seen].T))],
                                     ["unit", *(f"d{k}" for k in range(DIMENSIONS))])


def word_vectors(docs: DataFrame) -> dict[str, np.ndarray]:
    """Context vectors of length 1 for all words and shapes of all texts; rows never seen are 0."""
    names = [f"d{k}" for k in range(DIMENSIONS)]
    parts = docs.select("text").mapInArrow(_context_sums, ", ".join(f"{name} long" for name in ["unit", *names]))
    sums = parts.groupBy("unit").agg(*[F.sum(name).alias(name) for name in names]).toArrow()
    table = np.zeros((sum(BUCKETS.values()), DIMENSIONS), np.float32)
    table[sums.column("unit").to_numpy()] = np.stack([sums.column(name).to_numpy() for name in names], axis=1)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    return dict(zip(BUCKETS, np.split(table, np.cumsum(list(BUCKETS.values()))[:-1])))


def features(texts: pa.Array, vectors: dict[str, np.ndarray]) -> np.ndarray:
    """One row per text: mean vectors, share of different words, log of the word count."""
    words = Words(texts)
    n = np.diff(words.first)
    full = np.flatnonzero(n)
    out = np.zeros((len(n), 2 * DIMENSIONS + 2), np.float32)
    if len(full):
        for k, (name, unit) in enumerate(_units(words).items()):
            sums = np.add.reduceat(vectors[name][unit], words.first[full], axis=0)
            out[full, k * DIMENSIONS:(k + 1) * DIMENSIONS] = sums / n[full, None]
        doc = np.repeat(np.arange(len(n)), n)
        once = np.unique(fold([words.mark, doc.astype(np.uint64)]), return_index=True)[1]
        out[full, -2] = np.bincount(doc[once], minlength=len(n))[full] / n[full]
    out[:, -1] = np.log1p(n)
    return out


@dataclass
class Network:
    """Two layers over standardized features; scores are probabilities of label 1."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list
    temperature: float = 1.0

    def __call__(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        z = np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2
        return 1 / (1 + np.exp(-np.clip(z[:, 0] / self.temperature, -40, 40)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 7) -> Network:
    """Fit the network with Adam on four fifths of the rows and its temperature on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    kept, x_all, y_all = order[:len(y) // 5], x, y
    x, y = x[order[len(kept):]], y[order[len(kept):]]
    scale = x.std(axis=0)
    net = Network(x.mean(axis=0), np.where(scale > 1e-6, scale, 1), [
        rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
        rng.normal(0, np.sqrt(1 / hidden), (hidden, 1)), np.zeros(1)])
    x = (x - net.mean) / net.scale
    first, second, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(epochs):
        shuffled = rng.permutation(len(y))
        for at in range(0, len(y), 64):
            rows, step = shuffled[at:at + 64], step + 1
            w1, b1, w2, b2 = net.layers
            h = np.maximum(x[rows] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -40, 40))) - y[rows, None]) / len(rows)
            back = error @ w2.T * (h > 0)
            steps = [x[rows].T @ back + 1e-4 * w1, back.sum(axis=0), h.T @ error + 1e-4 * w2, error.sum(axis=0)]
            for k, g in enumerate(steps):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                net.layers[k] = net.layers[k] - 0.003 * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    if len(kept):
        losses = {}
        for t in np.geomspace(0.25, 8, 41):
            net.temperature = t
            p = np.clip(net(x_all[kept]), 1e-9, 1 - 1e-9)
            losses[t] = -np.mean(np.where(y_all[kept] == 1, np.log(p), np.log(1 - p)))
        net.temperature = min(losses, key=losses.get)
    return net


@dataclass
class QualityModel:
    """Word vectors and the network over them."""

    vectors: dict[str, np.ndarray]
    network: Network

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return self.network(features(texts, self.vectors))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth whose labels no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def undecided() -> QualityModel:
    """A model that gives every text a score of 0.5, for when there is nothing to learn from."""
    size = 2 * DIMENSIONS + 2
    network = Network(np.zeros(size), np.ones(size), [np.zeros((size, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])
    return QualityModel({name: np.zeros((n, DIMENSIONS), np.float32) for name, n in BUCKETS.items()}, network)


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, need_both: bool = True) -> QualityModel:
    """Learn from up to ``rows`` labelled texts outside the held-out fifth, drawn by a hash of doc_id.

    The word vectors come from all texts of ``docs``, labelled or not.
    Half of SAMPLE_BYTES goes to each label; null labels are passed over. When the sample
    lacks one of the two labels, raises ValueError, or without ``need_both``
    returns the ``undecided`` model.
    """
    known = labels.where("quality IN (0, 1)").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    # A doc_id may stand on many rows, so the rows are counted once more.
    order = Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id")
    before = F.sum(F.octet_length("text")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    sample = (docs.select("doc_id", "text").join(drawn, "doc_id")
              .withColumns({"before": F.coalesce(before, F.lit(0)), "place": F.row_number().over(order)})
              .where((F.col("before") < SAMPLE_BYTES // 2) & (F.col("place") <= rows))
              .orderBy("doc_id", "text").select("text", "quality").toArrow())
    y = sample.column("quality").to_numpy().astype(float)
    if len(set(y)) < 2:
        if not need_both:
            return undecided()
        raise ValueError("the labelled sample must hold both good and poor texts")
    texts = sample.column("text").combine_chunks()
    vectors = word_vectors(docs)
    parts = [features(texts.slice(k, 200), vectors) for k in range(0, len(texts), 200)]
    return QualityModel(vectors, train(np.concatenate(parts), y))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row from its whole text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(shared.value(part.column("text")).astype(float))], ["doc_id", "score"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows with a score of at least ``least``, as they are; without labels of both kinds, every score is 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, need_both=False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(shared.value(part.column("text")) >= least))
    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, root: str, least: float = 0.3) -> DataFrame:
    """Quality of all ``documents``; ``predicted`` is 1 from a score of ``least`` on."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = score(docs, fit(docs, read_table(spark, root, "labels", ["doc_id", "quality"]), need_both=False))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= least).cast("int").alias("predicted"))
