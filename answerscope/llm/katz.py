"""Texts scored by a word model with Katz backoff, counted over a whole corpus.

Words and pairs of words are counted in the texts learned from. Good-Turing
discounts take a share from small counts, and each word hands what its
followers lost to the words never seen behind it. The weight that does so
makes the probabilities of all next words sum to exactly 1.

Counts don't fit into one task. They are stored in shares of the space of
keys. A block of texts asks each share once for all its different words and
pairs, so a frequent pair costs no more than a rare one, and gets the counts
back in the same order. What the backoff weights need goes the same way.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from answerscope.llm.ranges import run_sums
from answerscope.llm.words import Words, fold, slices
from answerscope.session import new_work_dir
from answerscope.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK, SHARE = 8 << 20, 6 << 20  # bytes of text in a block, and for each share of the keys
SMALL = 5  # counts up to this one are discounted
SPARE = 0.01  # of a count, kept for what was never seen even where no small count is discounted
BITS = 56  # of the key of a word or pair
END = np.uint64(0x2545F4914F6CDD)  # stands behind each text, and so before the first word of the next
_PAIR = np.uint64(1)  # last bit of the key of a pair; words have 0

ASKED = "share long, block long, keys binary, own binary, docs binary"
TOLD = "block long, share long, counts binary, docs binary, sums array<long>"
SCORED = "share long, block long, docs binary, word binary, lost binary, seen binary, back binary, row array<int>, times array<int>"


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Keys in rising order."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


def _stored(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


class Tokens:
    """The tokens of a block of texts: each word with A-Z in lower case, and one end for each text.

    ``keys`` are the different words and pairs in order. ``word``, ``before``
    and ``pair`` give each token's place in them, its predecessor's and that
    of both together. ``first[d]:first[d + 1]`` are the tokens of text ``d``.
    """

    def __init__(self, texts: pa.Array):
        found = Words(texts, lower=True)
        self.first = found.first + np.arange(len(found.first))
        spare = np.uint64(64 - BITS)
        token = np.insert(found.mark >> spare, found.first[1:], END) & ~_PAIR
        before = np.roll(token, 1)
        n = len(token)
        self.keys, at = np.unique(np.concatenate([token, fold([before, token]) >> spare | _PAIR]), return_inverse=True)
        self.word, self.pair, self.before = at[:n], at[n:], np.roll(at[:n], 1)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def edges(self, shares: int) -> np.ndarray:
        """Where the keys of each share begin and end."""
        low = np.array([(s << BITS) // shares for s in range(1, shares)], np.uint64)
        return np.concatenate([[0], np.searchsorted(self.keys, low), [len(self.keys)]])


def _ask(shares: int):
    """Rows with the keys of a block for each share, and one with the block's texts for a share of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", BLOCK):
                found = Tokens(part.column("text"))
                learned = ~part.column("held_out").to_numpy(zero_copy_only=False)[found.text]
                own = np.bincount(np.concatenate([found.word[learned], found.pair[learned]]), minlength=len(found.keys))
                edges = found.edges(shares)
                rows = [{"share": s, "block": block, "keys": _packed_keys(found.keys[a:b]), "own": packed(own[a:b])}
                        for s, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                yield from pa.Table.from_pylist(
                    [*rows, {"share": shares + block, "block": block, "docs": _stored(part)}], _schema(ASKED)).to_batches()
                block += 1
    return run


def _schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def _tell(key: tuple, rows: pa.Table) -> pa.Table:
    """Counts of one share's keys for each block that asks, doubled, plus 1 where the block is the first that holds the key."""
    if rows.column("docs")[0].is_valid:
        return pa.table([rows.column("block"), rows.column("share"), pa.nulls(len(rows), pa.binary()), rows.column("docs"),
                         pa.nulls(len(rows), pa.list_(pa.int64()))], schema=_schema(TOLD))
    asked = [_unpacked_keys(k.as_py()) for k in rows.column("keys")]
    keys, at = np.unique(np.concatenate(asked), return_inverse=True)
    own = np.concatenate([unpacked(n.as_py()) for n in rows.column("own")]).astype(np.int64)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, at, own)
    holds = np.flatnonzero(own)
    told = 2 * total[at]
    told[holds[np.unique(at[holds], return_index=True)[1]]] += 1
    is_word = keys & _PAIR == 0
    sums = [total[is_word].sum(), (total[is_word] > 0).sum()]
    for some in (total[is_word], total[~is_word]):
        sums += [(some == r).sum() for r in range(1, SMALL + 2)]
    out = [{"block": b.as_py(), "share": key[0].as_py(), "counts": packed(c)}
           for b, c in zip(rows.column("block"), np.split(told, np.cumsum([len(k) for k in asked])[:-1]))]
    return pa.Table.from_pylist([*out, {"sums": [int(s) for s in sums]}], _schema(TOLD))


def discounts(n: list[int]) -> np.ndarray:
    """What part of a count stays, for counts 0 to ``SMALL`` + 1 and above, from how many things were counted 1, 2, ... times.

    These are Katz's Good-Turing discounts. Where the numbers are too few or
    too uneven for them, each count loses the same amount below 1 instead.
    """
    r = np.arange(1, SMALL + 1)
    with np.errstate(all="ignore"):
        n = np.array(n, float)
        top = (SMALL + 1) * n[SMALL] / n[0]
        kept = ((r + 1) * n[1:] / (r * n[:-1]) - top) / (1 - top)
    if not ((kept > 0) & (kept < 1)).all():
        kept = 1 - (n[0] + 0.5) / (n[0] + 2 * n[1] + 1) / r
    return np.concatenate([[0], kept, [1]])


class Katz:
    """Probabilities of words and pairs from their counts."""

    def __init__(self, sums: list[int]):
        self.tokens, self.types, *small = sums
        self.word, self.pair = discounts(small[:SMALL + 1]), discounts(small[SMALL + 1:])
        singles = np.array(small[:SMALL + 1]) * np.arange(1, SMALL + 2)
        lost = (singles * (1 - self.word[1:])).sum()
        self.unknown = (lost + SPARE) / (self.tokens + SPARE)  # of all words never seen, as one

    def alone(self, count: np.ndarray) -> np.ndarray:
        """A word's probability without a word before it."""
        return np.where(count > 0, self.word[np.minimum(count, SMALL + 1)] * count / (self.tokens + SPARE), self.unknown)

    def after(self, pair: np.ndarray, before: np.ndarray) -> np.ndarray:
        """A word's discounted probability behind another, from the counts of both together and of the first."""
        return self.pair[np.minimum(pair, SMALL + 1)] * pair / (before + SPARE)


def _score(shares: int, model: Katz):
    """Scores of a block's texts without backoff weights; for each share what its words' weights are made of and who needs them."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        with pa.ipc.open_stream(next(d.as_py() for d in rows.column("docs") if d.is_valid)) as stream:
            docs = stream.read_all().combine_chunks()
        found = Tokens(docs.column("text").combine_chunks())
        told = rows.filter(rows.column("counts").is_valid()).sort_by("share").column("counts")
        told = np.concatenate([unpacked(c.as_py()) for c in told]).astype(np.int64)
        count, is_first = told >> 1, (told & 1).astype(bool)
        alone, pair, before = model.alone(count), count[found.pair], count[found.before]
        backs_off = (pair == 0) & (before > 0)
        shared = np.where(backs_off, before + SPARE, 1)  # the rest of the backoff weight is added by share
        logs = np.log10(np.where(pair > 0, model.after(pair, before), alone[found.word] / shared))
        base = np.log10((count[found.word] + 1) / (model.tokens + model.types + 1))
        scored = pa.record_batch({
            "row": np.arange(len(docs), dtype=np.int32), "doc_id": docs.column("doc_id").combine_chunks(), "held_out": docs.column("held_out").combine_chunks(),
            "n_tokens": np.diff(found.first), "n_known": run_sums((count[found.word] > 0).astype(np.int64), found.first),
            "base_score": run_sums(base, found.first), "score": run_sums(logs, found.first)})

        pairs, place = np.unique(found.pair, return_index=True)
        place = place[is_first[pairs]]
        n, word = count[found.pair[place]], found.before[place]
        lost = np.bincount(word, n * (1 - model.pair[np.minimum(n, SMALL + 1)]), len(found.keys))
        seen = np.bincount(word, alone[found.word[place]], len(found.keys))
        need, times = np.unique(found.before[backs_off] * len(docs) + found.text[backs_off], return_counts=True)
        back, row = need // len(docs), need % len(docs)
        words, keys, edges, out = np.unique(word), found.keys, found.edges(shares), []
        for s, (a, b) in enumerate(zip(edges, edges[1:])):
            some = words[slice(*np.searchsorted(words, [a, b]))]
            part = slice(*np.searchsorted(back, [a, b]))
            if len(some) or part.start < part.stop:
                out.append({"share": s, "block": key[0].as_py(), "word": _packed_keys(keys[some]), "lost": packed(lost[some]),
                            "seen": packed(seen[some]), "back": _packed_keys(keys[back[part]]), "row": row[part].astype(np.int32), "times": times[part].astype(np.int32)})
        out.append({"share": shares + key[0].as_py(), "block": key[0].as_py(), "docs": _stored(scored)})
        return pa.Table.from_pylist(out, _schema(SCORED))
    return run


def _weigh(schema: pa.Schema):
    """Scored texts, and what the backoff weights of one share add to the scores of texts."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        if rows.column("docs")[0].is_valid:
            with pa.ipc.open_stream(rows.column("docs")[0].as_py()) as stream:
                found = stream.read_all()
            return found.add_column(0, "block", rows.column("block").take(pa.array(np.zeros(len(found), int)))).cast(schema)

        def joined(name: str, read=_unpacked_keys) -> np.ndarray:
            return np.concatenate([read(c.as_py()) for c in rows.column(name)])

        def flat(name: str) -> np.ndarray:
            return rows.column(name).combine_chunks().flatten().to_numpy()
        word, at = np.unique(joined("word"), return_inverse=True)
        lost, seen = (np.bincount(at, joined(name, unpacked).view(float)) for name in ("lost", "seen"))
        need = np.searchsorted(word, joined("back"))
        blocks, block = np.unique(rows.column("block").to_numpy(), return_inverse=True)
        block = np.repeat(block, pc.list_value_length(rows.column("row")).to_numpy())
        text, of = np.unique(block << 32 | flat("row"), return_inverse=True)
        weight = np.log10(lost[need] + SPARE) - np.log10(1 - seen[need])
        added = pa.table({"block": blocks[text >> 32], "row": (text & 0xFFFFFFFF).astype(np.int32),
                          "score": np.bincount(of, weight * flat("times"), len(text))})
        return pa.table([added.column(f.name) if f.name in added.column_names else pa.nulls(len(text), f.type) for f in schema], schema=schema)
    return run


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Lets Spark delete the shuffle files of each query run inside as soon as its result is stored."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def score_texts(docs: DataFrame) -> DataFrame:
    """The log10 probability of each text under a model of word pairs learned from the others.

    ``docs`` has ``doc_id``, ``text`` and ``held_out`` (boolean), which keeps
    a text from being learned from; null means false. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that were learned),
    ``train_tokens``, ``base_score`` (single words, each counted once more)
    and ``score``. All words never seen are one word to the model. A null or
    empty text is its end alone. One row per row, also where doc_ids repeat or
    are missing; other columns are dropped.
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shares = max(1, -(-size // SHARE))
    spark, stored = docs.sparkSession, new_work_dir(docs.sparkSession, "word_counts")
    with shuffles_removed(spark):
        docs.mapInArrow(_ask(shares), ASKED).groupBy("share").applyInArrow(_tell, TOLD).write.parquet(stored)
    told = spark.read.parquet(stored)
    sums = dict(told.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect())
    model = Katz([sums.get(k, 0) for k in range(2 * SMALL + 4)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"block long, row int, doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    empty = spark.createDataFrame([], columns)
    scored = told.where("block IS NOT NULL").groupBy("block").applyInArrow(_score(shares, model), SCORED)
    parts = scored.groupBy("share").applyInArrow(_weigh(to_arrow_schema(empty.schema)), columns)
    kept = [F.first(c, ignorenulls=True).alias(c) for c in ("doc_id", "held_out", "n_tokens", "n_known")]
    return parts.groupBy("block", "row").agg(*kept, F.lit(model.tokens).cast("long").alias("train_tokens"),
                                             F.first("base_score", ignorenulls=True).alias("base_score"),
                                             F.sum("score").alias("score")).drop("block", "row")


def documents_probability(spark: SparkSession, root: str) -> DataFrame:
    """Score all ``documents``, learning from those whose id's checksum doesn't leave 2 when divided by 7."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return score_texts(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2))
