"""Token alignment against the tokenizer libraries on whole texts and counts by hand."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from answerscope.llm.alignment import align_documents, byte_tokens, documents_alignment
from answerscope.llm.perfect_hash import PerfectHash
from table_compare import sf_dir

FOLDER = os.environ["TOKENIZER_DIR"]
with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as _text:
    VOCABULARY = _text.read()
with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as _model:
    MODEL = _model.read()


def expected(docs):
    a_library, b_library = Tokenizer.from_str(VOCABULARY), SentencePieceProcessor(model_proto=MODEL)
    a_library.encode_special_tokens = True
    a_bytes = {i: t for t, i in byte_tokens(VOCABULARY).items()}

    def groups(text):
        if not text:
            return []
        a = [(i, a_bytes[i]) for i in a_library.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if b_library.is_byte(i) else p.replace("▁", " ").encode())
             for i in b_library.encode(text) for p in [b_library.id_to_piece(i)]]
        if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            return []
        out, ends = [[[], []]], [0, 0]
        sides = [list(reversed(a)), list(reversed(b))]
        while any(sides):
            if ends[0] == ends[1] and ends[0]:
                out.append([[], []])
            for k in (0, 1) if ends[0] == ends[1] else (int(ends[1] < ends[0]),):
                token, spelled = sides[k].pop()
                out[-1][k].append(token)
                ends[k] += len(spelled)
        return out
    found = [(i, groups(text)) for i, text in docs]
    links = [[(x, y) for a, b in g for x in a for y in b] for _, g in found]
    count, most = Counter(pair for some in links for pair in set(some)), defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    out = []
    for (i, g), some in zip(found, links):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in g)
        out.append((i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(some),
                    sum(count[p] == most[p[0]] for p in some), sum(count[p] for p in some),
                    hashlib.sha256(text.encode()).hexdigest() if g else ""))
    return sorted(out, key=repr)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("at_once", [4_000_000, 40])
def test_equals_whole_texts(spark, at_once):
    rng = random.Random(3)
    parts = ["The", " the", " ", "  ", "\n", "\r\n", "é", "é", "▁", "1234", "!!", "'s", "<|endoftext|>", "</s>", "<0x41>",
             "　", "\xa0", "語", "🙂", "\x00", "\t", " Wörter", "antidisestablishment", "=" * 70]
    texts = [None, "", " ", "  ", " a", "a ", "word " * 2000, "x" * 5000, " " * 300]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 9))) for _ in range(400)]
    docs = [*enumerate(texts), (7, "the same"), (7, "the same"), (None, "the same")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    assert rows(align_documents(df, VOCABULARY, MODEL, at_once)) == expected(docs)


def test_empty_table(spark):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY, MODEL).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, folder):
    docs = spark.read.parquet(f"{sf_dir(folder)}/documents.parquet").select("doc_id", "text").collect()
    assert rows(documents_alignment(spark, sf_dir(folder))) == expected([tuple(d) for d in docs])


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 100_000])
def test_perfect_hash_numbers_keys_without_gaps(n):
    keys = np.unique(np.random.default_rng(5).integers(0, 1 << 62, n))
    assert sorted(PerfectHash(keys)(keys).tolist()) == list(range(len(keys)))
