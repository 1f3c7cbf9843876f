"""Blocked scans and distributed numbering at their boundaries, against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from answerscope.operators.numbering import number_in_place, number_rows
from answerscope.operators.ordered_scan import offset_gaps, prior_max


def _offsets(seed: int):
    rnd = random.Random(seed)
    rows = []
    for part in range(3):
        offset = rnd.randint(0, 5)
        for _ in range(120):
            offset += rnd.choice([1, 1, 1, 2, 5, 17])
            ts = rnd.randint(0, 10_000)
            rows.append((part, offset, ts))
            if rnd.random() < 0.05:
                rows.append((part, offset, ts))  # a copy of the same record
    return rows


@pytest.mark.parametrize("block_size", [1, 4, 16, 1 << 20])
def test_offset_gaps_across_blocks(spark, block_size):
    rows = _offsets(1)
    df = spark.createDataFrame(rows, "topic_partition int, msg_offset long, ts long")
    got = sorted(tuple(r) for r in offset_gaps(df, ["topic_partition"], block_size=block_size).collect())
    want = []
    for part in range(3):
        offs = sorted({o for p, o, _ in rows if p == part})
        for a, b in zip(offs, offs[1:]):
            if b - a > 1:
                want.append((part, a + 1, b - 1, b - a - 1))
    assert got == sorted(want)


@pytest.mark.parametrize("block_size", [1, 3, 32, 1 << 20])
def test_prior_max_across_blocks(spark, block_size):
    rows = _offsets(2)
    df = spark.createDataFrame(rows, "topic_partition int, msg_offset long, ts long")
    got = {(r.topic_partition, r.msg_offset): r.prior_max
           for r in prior_max(df, ["topic_partition"], "ts", block_size=block_size).collect()}
    for part, off, _ in rows:
        earlier = [t for p, o, t in rows if p == part and o < off]
        assert got[(part, off)] == (max(earlier) if earlier else None)


@pytest.mark.parametrize("ranges", [1, 3, 37])
def test_number_rows_dense_per_group(spark, ranges):
    rnd = random.Random(ranges)
    rows = [(g, rnd.randint(0, 40), f"w{i}") for g in ("a", "b", "c") for i in range(rnd.randint(0, 90))]
    df = spark.createDataFrame(rows, "g string, c long, w string").repartition(7)
    out = number_rows(df, [F.col("c").desc(), F.col("w").asc()], ["g"], name="n", num_ranges=ranges).collect()
    for g in ("a", "b", "c"):
        mine = sorted((r for r in out if r.g == g), key=lambda r: r.n)
        want = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        assert [(r.c, r.w) for r in mine] == [(c, w) for _, c, w in want]
        assert [r.n for r in mine] == list(range(1, len(want) + 1))


def test_null_group_keys_keep_their_rows(spark):
    rows = [(None, 3, "x"), (None, 1, "y"), ("a", 2, "z")]
    df = spark.createDataFrame(rows, "g string, c long, w string")
    out = number_rows(df, [F.col("c").asc()], ["g"], name="n").collect()
    assert sorted((r.g or "", r.c, r.n) for r in out) == [("", 1, 1), ("", 3, 2), ("a", 2, 1)]
    scans = spark.createDataFrame([(None, 1, 5), (None, 2, 9), (None, 3, 1)], "p int, msg_offset long, ts long")
    got = sorted((r.msg_offset, r.prior_max) for r in prior_max(scans, ["p"], "ts", block_size=1).collect())
    assert got == [(1, None), (2, 5), (3, 9)]


@pytest.mark.parametrize("buckets", [1, 4, 50])
def test_number_by_numeric_key(spark, buckets):
    from answerscope.operators.numbering import number_by_numeric_key
    rnd = random.Random(buckets)
    keys = rnd.sample(range(-10_000, 10**12), 700)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k long, v string").repartition(9)
    out = number_by_numeric_key(df, "k", name="n", num_buckets=buckets).collect()
    assert sorted((r.n, r.k) for r in out) == list(enumerate(sorted(keys), start=1))


def test_rows_are_numbered_where_they_lie(spark, scratch_dir):
    spark.range(1000).repartition(7).write.parquet(f"{scratch_dir}/rows")
    stored = spark.read.parquet(f"{scratch_dir}/rows")
    numbered = number_in_place(stored, "n")
    assert sorted(r.n for r in numbered.collect()) == list(range(1, 1001))
    assert "rangepartitioning" not in numbered._jdf.queryExecution().toString()
    assert number_in_place(stored.where("id < 0"), "n").count() == 0
