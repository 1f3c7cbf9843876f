"""Token ids against the tiktoken library, and the round trip back to bytes."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from answerscope.llm.bpe import SPLIT, decode, documents_round_trip, encode, read_ranks
from table_compare import sf_dir


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(3)
    parts = ["a", "The", " ", "  ", "\n", "\t", "'s", "'ll", "12", "½", "é", "é", " ", " ", "\x1c", "\x85", "語", "🙂", "!!",
             "<|endoftext|>", "​", "zzzz", "\r\n", "Ω", "_", "\x00"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(600)]
    return [None, "", " ", "\n\n", "x" * 3000, "word " * 4000, *made]


def test_ids_equal_the_library(spark, ranks, library):
    rows = [(k, t) for k, t in enumerate(odd_texts())] + [(None, "a b"), (5, "a b")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, text string, ids int").repartition(3)
    got = decode(encode(docs, ranks), ranks).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])  # repeated ids sort by their content
    want = [(k, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for k, t in rows]
    assert sorted(((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got), key=key) == sorted(want, key=key)
    assert all(r.n_tokens * 4 == len(r.ids) for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, library, folder):
    rows = spark.read.parquet(f"{sf_dir(folder)}/documents.parquet").select("doc_id", "text").collect()
    want = []
    for i, text in rows:
        ids = library.encode_ordinary(text or "")
        want.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(tuple(r) for r in documents_round_trip(spark, sf_dir(folder)).collect()) == sorted(want)


def test_empty_table(spark, ranks):
    assert decode(encode(spark.createDataFrame([], "doc_id long, text string"), ranks), ranks).count() == 0
