"""Shard tables are even, stable and independent of the order of names."""

from __future__ import annotations

from collections import Counter

import pytest

from answerscope.llm.sharding import assign_shards, document_shards, fill_table
from table_compare import sf_dir

NAMES = [f"s{k}" for k in range(20)]


def test_slots_are_shared_evenly():
    counts = Counter(fill_table(NAMES, 2003))
    assert max(counts.values()) - min(counts.values()) <= 1 and len(counts) == 20


def test_names_count_and_their_order_does_not():
    table = [NAMES[k] for k in fill_table(NAMES, 2003)]
    turned = NAMES[::-1]
    assert table == [turned[k] for k in fill_table(turned, 2003)]
    fewer = [n for n in NAMES if n != "s7"]
    after = [fewer[k] for k in fill_table(fewer, 2003)]
    moved = sum(a != b for a, b in zip(table, after) if a != "s7")
    assert moved < 0.15 * 2003


@pytest.mark.parametrize("names, slots", [([], 7), (["a", "a"], 7), (["a"], 8), (list("abc"), 2)])
def test_impossible_tables(names, slots):
    with pytest.raises(ValueError, match="prime"):
        fill_table(names, slots)


def test_rows_keep_their_columns(spark):
    rows = [(k % 5 if k % 7 else None, k, "old") for k in range(50)]
    df = assign_shards(spark.createDataFrame(rows, "key int, value int, shard string"), "key", ["a", "b", "c"], 101)
    out = df.collect()
    assert df.columns == ["key", "value", "slot", "shard"]
    assert sorted(r.value for r in out) == list(range(50))
    assert len({(r.key, r.slot, r.shard) for r in out}) == 6
    assert assign_shards(df.limit(0), "key", ["a"]).count() == 0


def test_documents(spark):
    rows = document_shards(spark, sf_dir("sf0.1")).collect()
    docs = spark.read.parquet(f"{sf_dir('sf0.1')}/documents.parquet")
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert max(Counter(r.shard for r in rows).values()) < 3 * len(rows) / 256
