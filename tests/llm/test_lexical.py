"""Ranked word search against scores of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from answerscope.llm import lexical
from answerscope.llm.lexical import benchmark_matches, rank_documents
from table_compare import sf_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items, k):
    counts = [(i, Counter(split(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(n for *_, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        asked = {t: n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t, n in Counter(split(text)).items()}
        scored = []
        for i, c, n in counts:
            m = 75 + 25 * n * n_docs // n_terms
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t, w in asked.items() if t in c)
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=lambda r: r[:2])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("block", [2_000_000, 300])
def test_equals_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(lexical, "POSTINGS", block)
    monkeypatch.setattr(lexical, "QUESTIONS", 1000 if block > 300 else 3)
    monkeypatch.setattr(lexical, "FIRST_READ", 2)
    rng = random.Random(4)
    words = ["the", "The", "of", "Ñu", "ñu", "été", "42", "x_y", "語", *(f"w{k}" for k in range(60))]

    def text(n):
        return "".join(rng.choice(words[:rng.choice([6, 69])]) + rng.choice([" ", "\n", "--", "\x7f"]) for _ in range(n))
    docs = [(k, text(rng.randint(1, 60))) for k in range(400)]
    docs += [(1000 + k, docs[7][1]) for k in range(30)]  # ties
    docs += [(5000, "w1 " * 4000), (5001, None), (5002, ""), (5003, " .,- "), (None, docs[7][1])]
    items = [(k, text(rng.randint(1, 25))) for k in range(12)] + [(20, docs[7][1]), (21, None), (22, "nowhere"), (23, "the")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    asked = spark.createDataFrame([*items, items[0], (None, "w1")], "item_id long, text string")
    assert rows(rank_documents(df, asked, 10)) == expected(docs, items, 10)


def test_documents_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    docs = [(1, "a b"), (1, "a b"), (2, None), (3, "..."), (None, "a"), (4, "c")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    asked = [(1, "a"), (2, None)]
    found = rank_documents(df.mapInArrow(noted, df.schema), spark.createDataFrame(asked, "item_id long, text string"))
    assert rows(found) == expected(docs, asked, 20)
    assert read.value == len(docs)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(none, asked).collect() == []
    assert rank_documents(some, asked.where("false")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_benchmark(spark, folder):
    docs = spark.read.parquet(f"{sf_dir(folder)}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{sf_dir(folder)}/benchmark.parquet").select("item_id", "text").collect()
    assert rows(benchmark_matches(spark, sf_dir(folder))) == expected(docs, items, 20)
