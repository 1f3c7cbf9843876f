"""Packing of tokenized documents into training sequences of one length.

Only the histogram of piece lengths matters for a packing, and it has at most
one row per length, whatever the number of documents. Lengths are placed from
the longest to the shortest, each into the shortest packs begun so far, and
whole counts of equal packs move at once. The patterns found are then handed
out to the pieces by their rank among pieces of the same length.
"""

from __future__ import annotations

import json
import os
import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from answerscope.llm.byte_letters import as_bytes
from answerscope.llm.chunks import IdMemory, Ids, id_column, text_ids
from answerscope.llm.components import cut
from answerscope.llm.ranges import ranges
from answerscope.session import new_work_dir
from answerscope.sources.tables import read_table, shuffled

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIZE = 2048
# Characters of the strings and words whose ids a task remembers; each worker holds them in memory.
STRINGS_KEPT, WORDS_KEPT = 4_000_000, 1_000_000
_LATIN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_LETTER_MARK = r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{-~])"


def pack_lengths(counts: dict[int, int], size: int = SIZE) -> list[tuple[list[int], int]]:
    """Patterns (lengths that share a sequence, longest first) and how often each is used."""
    room = defaultdict(list)  # free tokens -> packs begun, as [pattern, count]
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            free = max(room, default=0)
            if free < length:  # begin packs, each with as many of this length as fit
                for each, n in ((size // length, left // (size // length)), (left % (size // length), 1)):
                    if each and n:
                        room[size - each * length].append([[length] * each, n])
                break
            pattern, n = room[free].pop()
            used = min(n, left)
            if used < n:
                room[free].append([pattern, n - used])
            if not room[free]:
                del room[free]
            room[free - length].append([[*pattern, length], used])
            left -= used
    return [(pattern, n) for packs in room.values() for pattern, n in packs]


def _places(patterns: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """For each length: columns first rank, first sequence and offset of the places its pieces take, by rank."""
    places, ranks, sequence = defaultdict(list), defaultdict(int), 0
    for pattern, n in patterns:
        offset = 0
        for length in pattern:
            places[length].append((ranks[length], sequence, offset))
            ranks[length] += n
            offset += length
        sequence += n
    return {length: np.array(rows).T for length, rows in places.items()}


def pack(pieces: DataFrame, size: int = SIZE, number: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` (long, 1 to ``size``).

    Every piece gets one place; the pieces of a sequence lie end to end from
    offset 0. The pieces are stored before they are counted, so keep their
    columns narrow and join wide ones afterwards. ``number`` names a column that
    numbers them, if there is one; then the same numbers get the same places.
    """
    pieces = cut(pieces.withColumn("_row", F.col(number) if number else F.monotonically_increasing_id()))
    salts = max(1, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64("_row"), F.lit(salts)))
    parts = pieces.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    histogram = dict(parts.groupBy("length").agg(F.sum("_n")).collect())  # at most ``size`` rows
    places = _places(pack_lengths(histogram, size))

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1 + F.col("_before")
    ranked = pieces.join(parts, ["length", "_part"]).withColumn("_rank", rank).drop("_row", "_part", "_before")
    columns = [c for c in pieces.columns if c not in ("_row", "_part")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            for one in np.unique(length):
                rows = np.flatnonzero(length == one)
                first, start, at = places[one]
                k = np.searchsorted(first, rank[rows], "right") - 1
                sequence[rows], offset[rows] = start[k] + rank[rows] - first[k], at[k]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(sequence), pa.array(offset)],
                                             [*columns, "sequence_id", "offset"])
    schema = pieces.select(*columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.select(*columns, "_rank").mapInArrow(place, schema)


class LetterCoder:
    """Ids of words of Latin letters in lower case, many in one call.

    ``END`` closes each word in place of the vocabulary's own mark for word
    ends, so that a faster library can merge them: the ids of a vocabulary of
    this kind rise in the order of its merges.
    """

    END = "\x01"

    def __init__(self, vocabulary: dict[str, int]):
        ranks = {as_bytes(token.removesuffix("</w>")) + self.END.encode() * token.endswith("</w>"): i
                 for token, i in vocabulary.items()}
        self.library = tiktoken.Encoding("words", pat_str=rf"[^{self.END}]+{self.END}", mergeable_ranks=ranks, special_tokens={})
        self.is_last = np.zeros(max(ranks.values()) + 1, bool)
        self.is_last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def __call__(self, words: list[str]) -> Ids:
        ids = np.array(self.library.encode_ordinary(self.END.join([*words, ""])), "<u4")
        return ids, np.concatenate([[0], np.flatnonzero(self.is_last[ids]) + 1])


class WordCoder:
    """Ids of words from a tokenizer that codes words and marks one by one and drops white space.

    Many words go to the library as one text, set apart by a mark that has an
    id of its own. Words of Latin letters take a faster way to the same ids.
    """

    APART = "~"

    def __init__(self, tokenizer: str):
        self.library = Tokenizer.from_str(tokenizer)
        self.letters = LetterCoder(json.loads(tokenizer)["model"]["vocab"])
        self.apart = self._ids(self.APART)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def __call__(self, words: list[str]) -> Ids:
        texts = pa.array(words, pa.large_string())
        plain = pc.match_substring_regex(texts, _LATIN).to_numpy(zero_copy_only=False)
        n = np.zeros(len(words), np.int64)
        parts = []
        for some, code in ((np.flatnonzero(plain), self.letters), (np.flatnonzero(~plain), self._others)):
            held = texts.take(pa.array(some))
            ids, cuts = code((pc.utf8_lower(held) if code is self.letters else held).to_pylist())
            n[some] = np.diff(cuts)
            parts.append((some, ids))
        order = np.concatenate([some for some, _ in parts])
        start = np.empty_like(n)
        start[order] = np.cumsum(n[order]) - n[order]
        return np.concatenate([ids for _, ids in parts])[ranges(start, start + n)], np.concatenate([[0], np.cumsum(n)])

    def _others(self, words: list[str]) -> Ids:
        alone = [len(self.apart) != 1 or self.APART in w or "<|" in w for w in words]
        ids, sizes = [np.zeros(0, "<u4")], np.zeros(len(words) + 1, np.int64)
        for one, run in groupby(range(len(words)), alone.__getitem__):
            run = list(run)
            for k in range(0, len(run), 1 if one else 1000):
                some = run[k:k + (1 if one else 1000)]
                found = self._ids(f" {self.APART} ".join(words[some[0]:some[-1] + 1]))
                if one:
                    sizes[some[0] + 1] = len(found)
                else:
                    between = found == self.apart[0]
                    sizes[some[0] + 1:some[-1] + 2] = np.diff([-1, *np.flatnonzero(between), len(found)]) - 1
                    found = found[~between]
                ids.append(found)
        return np.concatenate(ids), np.cumsum(sizes)


def word_memory(tokenizer: str) -> IdMemory:
    """Ids of texts: cut at white space and between a letter and a mark, each distinct word tokenized once."""
    words = IdMemory(WordCoder(tokenizer), WORDS_KEPT)

    def code(strings: list[str]) -> Ids:
        texts = pa.array(strings, pa.large_string())
        lower = pc.if_else(pc.string_is_ascii(texts), pc.ascii_lower(texts), texts)
        # Strings of special tokens count in their own case and stay whole.
        apart = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.replace_substring_regex(lower, _LETTER_MARK, r"\1 \2"))
        found = pc.ascii_split_whitespace(apart)
        return words(found.flatten(), found.offsets.to_numpy())
    return IdMemory(code, STRINGS_KEPT)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SIZE, end_id: int = 1) -> DataFrame:
    """Cut each document's token ids, closed by ``end_id``, into pieces of at most ``size``.

    ``tokenizer`` is the text of a tokenizer file; see WordCoder for the kind
    it must be. Returns ``doc_id``,
    ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers). A null or empty text is the end id alone. Rows are
    treated one by one, also those that repeat a doc_id or have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, cuts in text_ids(batches, word_memory(tokenizer), 2 << 20):
            ids, cuts = np.insert(ids, cuts[1:], end_id), cuts + np.arange(len(cuts))
            tokens = np.diff(cuts)
            n = -(-tokens // size)
            row = np.repeat(np.arange(len(n)), n)
            start = size * (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(np.minimum(size, tokens[row] - start)),
                pa.array(tokens[row]), id_column(ids, np.append(cuts[row] + start, len(ids)))],
                ["doc_id", "start", "length", "doc_tokens", "ids"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def read_tokenizer(folder: str | None = None) -> str:
    """The word-level BPE tokenizer file in ``folder``, or in the folder TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as text:
        return text.read()


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SIZE) -> DataFrame:
    """All pieces of the documents with their token ids and their places in sequences of at most ``size`` tokens.

    The columns are those of :func:`token_pieces`, ``ids_crc32``,
    ``sequence_id`` and ``offset``. The pieces are stored once in a work
    folder, so that only their lengths are packed and ids are read where
    they are asked for.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "packing")
    token_pieces(docs, tokenizer, size).select(
        F.monotonically_increasing_id().alias("piece"), "*", F.crc32("ids").alias("ids_crc32")).write.parquet(work, compression="zstd")
    pieces = spark.read.parquet(work)
    places = pack(pieces.select("piece", "length"), size, "piece").drop("length")
    return pieces.join(shuffled(places), "piece").drop("piece")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where the pieces of all ``documents`` lie in sequences of 2048 tokens, with a checksum of their ids."""
    packed = pack_documents(read_table(spark, root, "documents", ["doc_id", "text"]), read_tokenizer())
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
