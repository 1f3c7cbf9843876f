"""Top-k search against all scores."""

from __future__ import annotations

import math
import random

import pytest

from answerscope.llm import topk
from answerscope.llm.topk import nearest_embeddings, top_k
from table_compare import sf_dir


def expected(queries, rows, k):
    out = []
    for q, a in queries:
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q and len(a) == len(b))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(20_000, 2_000), (40, 7)])
def test_equals_all_scores(spark, monkeypatch, blocks):
    monkeypatch.setattr(topk, "ROWS", blocks[0])
    monkeypatch.setattr(topk, "QUERIES", blocks[1])
    rng = random.Random(8)
    rows = [(i, [rng.randint(-3, 3) * rng.choice([1, 300]) for _ in range(rng.choice([8, 8, 8, 5]))]) for i in range(400)]
    rows += [(1000 + k, [7] * 8) for k in range(30)] + [(2000, [1, 2])]
    odd = [(3000, None), (3001, []), (3002, [1, None]), (None, [1] * 8)]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "id long, vector array<long>, score int")
    queries = [r for r in rows if r[0] % 9 == 0 or r[0] >= 2000]
    got = top_k(spark.createDataFrame(queries + odd, "id long, vector array<long>"), df, 10)
    assert sorted(tuple(r) for r in got.collect()) == expected(queries, rows, 10)
    assert top_k(df.limit(0), df).count() == 0


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_embeddings(spark, folder):
    given = spark.read.parquet(f"{sf_dir(folder)}/embeddings.parquet").select("vec_id", "embedding").collect()
    rows = [(i, [math.floor(1024 * x) for x in v]) for i, v in given if v and all(x is not None and math.isfinite(x) for x in v)]
    queries = {(i, tuple(v)) for i, v in rows if i is not None and i % 100 == 0}
    assert sorted(tuple(r) for r in nearest_embeddings(spark, sf_dir(folder)).collect()) == expected(queries, rows, 10)
