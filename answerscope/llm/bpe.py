"""Byte-level BPE in DuckDB queries that run inside Spark tasks.

Words start as one row per byte. A recursive query joins neighbouring tokens
with the merge table and contracts each word's leftmost pair of the smallest
rank, until no pair is left to merge. Decoding joins token rows with the
vocabulary and aggregates their bytes in order.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.llm.chunks import IdMemory, Ids, id_column, text_ids
from answerscope.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The split pattern published with the rank files; each match is coded on its own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENS_AT_ONCE = 1_000_000

ENCODE_SQL = """
WITH RECURSIVE state AS (
  SELECT word, false AS done, list(token ORDER BY pos) AS ids FROM letters GROUP BY word
  UNION ALL
  SELECT s.word, best IS NULL,
         CASE WHEN best IS NULL THEN ids
              ELSE ids[:best.pos - 1] || [best.merged] || ids[best.pos + 2:] END
  FROM (SELECT * FROM state WHERE NOT done) s
  LEFT JOIN (
    SELECT word, min({'merged': m.merged, 'pos': pos}) AS best
    FROM (SELECT word, unnest(ids[:-2]) AS token, unnest(ids[2:]) AS next, generate_subscripts(ids[2:], 1) AS pos
          FROM state WHERE NOT done) p
    JOIN merges m ON m.token = p.token AND m.next = p.next
    GROUP BY word
  ) b ON b.word = s.word
)
SELECT ids FROM state WHERE done ORDER BY word
"""

DECODE_SQL = """
SELECT text, list(bytes ORDER BY pos) AS parts
FROM tokens JOIN vocabulary USING (id) GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _connect() -> duckdb.DuckDBPyConnection:
    return duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})


class Merger:
    """Turns pieces of text into token ids with the recursive query."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = _connect()
        pairs = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks]
        merges = pa.table(list(map(list, zip(*pairs))) or [[], [], []], ["token", "next", "merged"])
        self.db.register("merge_rows", merges)
        self.db.execute("CREATE TABLE merges AS SELECT token::INT AS token, next::INT AS next, merged::INT AS merged FROM merge_rows")

    def __call__(self, pieces: list[str]) -> Ids:
        coded = [p.encode() for p in pieces]
        sizes = np.array([len(p) for p in coded])
        self.db.register("letters", pa.table({
            "word": np.repeat(np.arange(len(coded), dtype=np.int32), sizes),
            "pos": np.arange(sizes.sum(), dtype=np.int64),
            "token": self.bytes[np.frombuffer(b"".join(coded), np.uint8)]}))
        merged = self.db.sql(ENCODE_SQL).to_arrow_table().column("ids").combine_chunks()
        return merged.flatten().to_numpy().astype("<u4"), merged.offsets.to_numpy().astype(np.int64) - merged.offsets[0].as_py()


def bpe_memory(ranks: dict[bytes, int]) -> IdMemory:
    """Ids of texts: split by the pattern, each distinct piece merged once."""
    find, pieces = regex.compile(SPLIT).findall, IdMemory(Merger(ranks))

    def code(strings: list[str]) -> Ids:
        found = list(map(find, strings))
        return pieces(pa.array(chain.from_iterable(found), pa.large_string()), np.cumsum([0, *map(len, found)]))
    return IdMemory(code)


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of ``text``: ``doc_id``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers end to end. Strings of
    special tokens are ordinary text. A null or empty text has no tokens. One
    row per row, also for repeated or null doc_ids; other columns are dropped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, cuts in text_ids(batches, bpe_memory(ranks)):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), id_column(ids, cuts)], ["doc_id", "ids"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def _joined(parts: pa.ListArray) -> list[bytes]:
    """The byte strings of each list end to end; they already lie so in memory."""
    flat = parts.flatten().cast(pa.large_binary())
    if not len(flat):
        return [b""] * len(parts)
    ends = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
    cuts, data = ends[parts.offsets.to_numpy() - parts.offsets[0].as_py()].tolist(), memoryview(flat.buffers()[2])
    return [bytes(data[a:b]) for a, b in zip(cuts, cuts[1:])]


def decode(coded_texts: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; no or null ids give no bytes."""
    schema = coded_texts.withColumn("decoded", F.lit(b"")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        db = _connect()
        words = pa.table({"id": list(ranks.values()), "bytes": list(ranks)})
        db.register("words", words)
        db.execute("CREATE TABLE vocabulary AS SELECT id::UINTEGER AS id, bytes FROM words")
        for batch in batches:
            ids = [i or b"" for i in batch.column("ids").to_pylist()]
            sizes = np.array([len(i) // 4 for i in ids], int)
            out, a = [], 0
            while a < len(ids):
                b = max(a + 1, int(np.searchsorted(np.cumsum(sizes[a:]), TOKENS_AT_ONCE, "right")) + a)
                db.register("tokens", pa.table({
                    "text": np.repeat(np.arange(b - a, dtype=np.int32), sizes[a:b]),
                    "pos": np.arange(sizes[a:b].sum(), dtype=np.int64), "id": np.frombuffer(b"".join(ids[a:b]), "<u4")}))
                rows = db.sql(DECODE_SQL).to_arrow_table()
                texts = dict(zip(rows.column("text").to_pylist(), _joined(rows.column("parts").combine_chunks())))
                out += [texts.get(k, b"") for k in range(b - a)]
                a = b
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, "decoded"])
    return coded_texts.mapInArrow(run, schema)


def documents_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all ``documents``, decode the ids again and give a digest of both.

    ``tokenizers`` is the folder with ``byte_bpe_50k.tiktoken``; the variable
    TOKENIZER_DIR names it otherwise.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    both = decode(encode(read_table(spark, root, "documents", ["doc_id", "text"]), ranks), ranks)
    return both.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
