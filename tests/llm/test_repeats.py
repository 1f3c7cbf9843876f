"""Removed passages against a lookup of every window."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from answerscope.llm import repeats
from answerscope.llm.repeats import cut_repeated_passages, documents_without_repeats, without_repeated_passages
from table_compare import sf_dir

WORD = r"[^\x20\x09-\x0D]+"


def expected(rows, window):
    first, out = {}, []
    split = [(i, re.findall(WORD, text or "")) for i, text in rows]
    for i, words in split:
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            first[key] = min(first.get(key, i), i)
    for i, words in split:
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def some_rows(seed, n=150):
    rng = random.Random(seed)
    vocabulary = ["a", "the", "Ünder", "b,"] + [f"w{k}" for k in range(400)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(10, 60))] for _ in range(8)]
    rows = []
    for i in range(n):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += rng.choice(passages) if rng.random() < 0.4 else [rng.choice(vocabulary) for _ in range(rng.randint(1, 30))]
        if rng.random() < 0.05:
            words += ["again"] * 40
        rows.append((i * 7 % 1000, rng.choice([" ", "\n", " \t "]).join(words)))
    return rows + [(2001, None), (2002, ""), (2003, " \n "), (2004, rows[3][1]), (2004, rows[3][1])]


@pytest.mark.parametrize("window, group", [(13, 100_000), (13, 5), (3, 100_000), (6, 20)])
def test_removed_words_equal_a_full_lookup(spark, monkeypatch, window, group):
    monkeypatch.setattr(repeats, "TREE_WORDS", group * window ** 2 // 2 + window)
    rows = some_rows(window)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = sorted(tuple(r) for r in cut_repeated_passages(df, window, one_space=True).collect())
    assert got == expected(rows, window)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_equal_a_full_lookup(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir(folder)}/documents.parquet").select("doc_id", "text").collect()]
    want = [(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, n, gone, text in expected(rows, 13)]
    assert sorted(tuple(r) for r in documents_without_repeats(spark, sf_dir(folder)).collect()) == sorted(want)


def test_untouched_texts_and_other_columns_stay(spark):
    passage = " ".join(f"p{k}" for k in range(20))
    rows = [(1, f"x\n{passage}  y", 7, 0), (2, f" new  words\n{passage} end", 8, 0), (3, "  two\nlines ", None, 0), (4, None, 9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prefix int, n_chars long")
    kept = without_repeated_passages(docs)
    assert kept.columns == docs.columns
    assert sorted((tuple(r) for r in kept.collect()), key=lambda r: r[0]) == [
        (1, rows[0][1], 7, len(rows[0][1])), (2, "new  words\nend", 8, 14), (3, "  two\nlines ", None, 12), (4, None, 9, None)]


def test_rows_that_share_or_lack_a_doc_id_stay_single(spark):
    passage = " ".join(f"p{k}" for k in range(20))
    rows = [(7, f"{name} {passage}", name) for name in "abc"] + [(None, f"{name} {passage}", name) for name in "def"] + [(3, passage, "g")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string").repartition(4)
    kept = without_repeated_passages(docs)
    assert kept.dtypes == docs.dtypes
    assert sorted((r.source, r.doc_id, r.text.strip()) for r in kept.collect()) == [
        ("a", 7, "a"), ("b", 7, "b"), ("c", 7, "c"), ("d", None, "d"), ("e", None, "e"), ("f", None, "f"), ("g", 3, passage)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert cut_repeated_passages(empty).count() == without_repeated_passages(empty).count() == 0
