"""Packed pieces against the tokenizer library, and the rules every packing keeps."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from answerscope.llm.packing import pack, pack_documents, pack_lengths, packed_documents, read_tokenizer, token_pieces
from table_compare import sf_dir


def check_sequences(rows, size):
    """Pieces lie end to end from 0 and fit; returns the share of padding."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= size
    return 1 - sum(r.length for r in rows) / (size * len(sequences))


def test_patterns_use_every_length_once():
    rng = random.Random(1)
    counts = {k: rng.randint(1, 50) for k in rng.sample(range(1, 513), 200)}
    used = defaultdict(int)
    for pattern, n in pack_lengths(counts, 512):
        assert sum(pattern) <= 512
        for length in pattern:
            used[length] += n
    assert used == counts


def test_one_length_may_hold_most_pieces(spark):
    lengths = [7] * 900 + [100] * 3 + list(range(1, 90))
    df = spark.createDataFrame([(n, k) for k, n in enumerate(lengths)], "length long, offset_of long").repartition(7)
    rows = pack(df, 100).collect()
    assert sorted((r.length, r.offset_of) for r in rows) == sorted((n, k) for k, n in enumerate(lengths))
    assert check_sequences(rows, 100) < 0.03


def test_pieces_hold_the_ids_of_the_library(spark):
    library = Tokenizer.from_str(read_tokenizer())
    rng = random.Random(2)
    parts = ["The", " ", "  ", "\n", "É", "é", "Σ", "ΑΣ", "1234", "!!", "'s", "<|endoftext|>", " ", "語", "x" * 30, "\x1c"]
    some = [t.removesuffix("</w>") for t in sorted(library.get_vocab()) if t.isascii()]
    texts = [None, "", " ", "word " * 3000, *("".join(rng.choices(some, k=3)) for _ in range(2000)), *("".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(400))]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)] + [(None, "a", 0)], "doc_id long, text string, start int")
    found = defaultdict(dict)
    for r in token_pieces(docs, read_tokenizer(), 64).collect():
        found[r.doc_id][r.start] = (r.length, bytes(r.ids), r.doc_tokens)
    for k, text in enumerate(texts):
        want = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = [found[k][at] for at in sorted(found[k])]
        assert b"".join(p[1] for p in pieces) == want.tobytes()
        assert all(p[0] <= 64 and p[2] == len(want) for p in pieces)


@pytest.mark.parametrize("folder, padding", [("sf0.1", 0.01), ("odd", 0.02)])
def test_documents(spark, folder, padding):
    library = Tokenizer.from_str(read_tokenizer())
    rows = packed_documents(spark, sf_dir(folder)).collect()
    assert check_sequences(rows, 2048) < padding
    docs = spark.read.parquet(f"{sf_dir(folder)}/documents.parquet").select("doc_id", "text").limit(150).collect()
    have = {(r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows}
    for i, text in docs:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for at in range(0, len(ids), 2048):
            piece = ids[at:at + 2048]
            assert (i, at, len(piece), zlib.crc32(piece.tobytes()), len(ids)) in have


def test_packed_pieces_hold_every_token_once(spark):
    library = Tokenizer.from_str(read_tokenizer())
    texts = [None, "", *(f"word {k} " * k for k in range(1, 60))]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "no id"), (None, "no id")], "doc_id long, text string")
    rows, found = pack_documents(docs, read_tokenizer(), 64).collect(), defaultdict(list)
    check_sequences(rows, 64)
    for r in sorted(rows, key=lambda r: r.start):
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for k, text in enumerate(texts):
        assert found[k] == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    assert found[None] == 2 * [*library.encode("no id", add_special_tokens=False).ids, 1]


def test_empty_table(spark):
    assert pack(token_pieces(spark.createDataFrame([], "doc_id long, text string"), read_tokenizer()).drop("ids")).count() == 0
