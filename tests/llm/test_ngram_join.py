"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from answerscope.llm import ngram_join
from answerscope.llm.ngram_join import document_groups, keep_one_per_group, near_duplicate_groups
from table_compare import sf_dir

SCHEMA = "doc_id long, text string"


def expected(rows, n, num, den):
    """Component of every doc_id, by comparing all pairs."""
    sets, parent = [], {i: i for i, _ in rows if i is not None}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((i, {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if None not in (i, j) and a and b and den * len(a & b) >= num * len(a | b):
                x, y = find(i), find(j)
                parent[max(x, y)] = min(x, y)
    return sorted((i, len(s), find(i)) for i, s in sets if i is not None)


def result(df):
    return sorted(tuple(r) for r in df.collect() if r[0] is not None)


@pytest.mark.parametrize("n, similarity, num", [(4, 0.85, 85), (5, 0.8, 80), (2, 0.5, 50)])
def test_groups_equal_all_pairs(spark, n, similarity, num):
    rng = random.Random(n)
    vocabulary = [f"w{k}" for k in range(300)] + ["Ünder", "A", "b,"]
    bases = [[rng.choice(vocabulary) for _ in range(rng.choice([3, 12, 60, 400]))] for _ in range(12)]
    rows = []
    for i in range(260):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, max(1, len(words) // 25))):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((i * 3, rng.choice([" ", "\n", "\t "]).join(words)))
    rows += [(1, None), (2, ""), (4, " \n"), (5, "one"), (7, "ONE"), (8, "one two"), (None, "one"), (3, rows[9][1]), (3, "one two")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert result(near_duplicate_groups(df, n, similarity)) == expected(rows, n, num, 100)


def test_blocks_larger_than_a_slot_lose_no_link(spark, monkeypatch):
    rng = random.Random(5)
    base = [f"w{k}" for k in range(100)]
    rows = []
    for i in range(80):
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(100)] = f"x{rng.randrange(10_000)}"
        rows.append((i, " ".join(words)))
    monkeypatch.setattr(ngram_join, "SLOT_NGRAMS", 2000)
    assert result(near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), 4, 0.85)) == expected(rows, 4, 85, 100)


def test_empty_table_and_extra_columns(spark):
    empty = spark.createDataFrame([], SCHEMA + ", block long, component_id string")
    assert near_duplicate_groups(empty).count() == 0
    docs = spark.createDataFrame([(2, "a b c d e f g", 1, "x"), (1, "a b c d e f g", 2, None), (3, None, 3, "y")],
                                 SCHEMA + ", block long, component_id string")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_copies_that_share_or_lack_a_doc_id_go(spark):
    rows = [(5, "a b c d e f g")] * 3 + [(None, "a b c d e f g")] * 3 + [(5, "h i j k l m n"), (None, "o p q r s t u"), (None, "o p q r s t u")]
    kept = keep_one_per_group(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [
        (5, "a b c d e f g"), (5, "h i j k l m n"), (None, "o p q r s t u")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_equal_all_pairs(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir(folder)}/documents.parquet").select("doc_id", "text").collect()]
    assert result(document_groups(spark, sf_dir(folder))) == expected(rows, 4, 85, 100)
