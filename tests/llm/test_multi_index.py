"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from answerscope.llm import multi_index
from answerscope.llm.multi_index import embedding_groups, fit, near_duplicate_vectors
from table_compare import sf_dir


def expected(rows, cosine):
    """Links and component of every id, by comparing all pairs."""
    ids = sorted({i for i, _, _ in rows})
    first = {i: min((v or [], label) for j, v, label in rows if j == i) for i in ids}
    links = {i: set() for i in ids}
    sound = {i: np.array(v, float) for i, (v, label) in first.items()
             if v and label is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    for i, a in sound.items():
        for j, b in sound.items():
            if i != j and first[i][1] == first[j][1] and len(a) == len(b):
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine:
                    links[i].add(j)
    out, seen = [], {}
    for i in ids:
        if i not in seen:
            todo = [i]
            while todo:
                x = todo.pop()
                if x not in seen:
                    seen[x] = i
                    todo += links[x]
        out.append((i, len(links[i]), seen[i]))
    return out


@pytest.mark.parametrize("slot", [4096, 10])
def test_equals_all_pairs(spark, monkeypatch, slot):
    monkeypatch.setattr(multi_index, "SLOT", slot)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 10))
    rows = [(k, (base[rng.integers(12)] + rng.normal(size=10) * rng.choice([0.05, 0.2, 0.35])).tolist(), int(rng.integers(2)))
            for k in range(300)]
    rows += [(500 + k, rows[5][1], rows[5][2]) for k in range(40)] + [(600, [1.0, 2.0], 0), (601, [2.0, 4.0], 0)]
    rows += [(700, None, 0), (701, [], 0), (702, [0.0] * 10, 0), (703, [float("nan")] * 10, 0), (704, [1.0] * 9 + [None], 0),
             (705, rows[5][1], None), (706, [float("inf")] * 10, 0), (3, rows[3][1], rows[3][2])]
    df = spark.createDataFrame([(*r, 0) for r in rows], "id long, vector array<double>, label long, cell int")
    got = sorted(tuple(r) for r in near_duplicate_vectors(df, 0.93).collect())
    assert got == expected(rows, 0.93)
    assert near_duplicate_vectors(df.limit(0), 0.93).count() == 0


@pytest.mark.parametrize("recall", [0.9, 0.9999])
def test_both_ends_of_a_link_count_it(spark, recall):
    """Pairs just above the threshold: some are found from one side only, or at a low recall from none."""
    rng = np.random.default_rng(8)
    x, noise = rng.normal(size=(2, 3000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    noise -= (noise * x).sum(axis=1, keepdims=True) * x
    y = 0.9301 * x + np.sqrt(1 - 0.9301 ** 2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    rows = [(k, v.tolist(), 0) for k, v in enumerate(np.concatenate([x, y, y[:100]]))]  # the last hundred are copies
    found = {r.id: r.n_links for r in near_duplicate_vectors(spark.createDataFrame(rows, "id long, vector array<double>, label long"),
                                                             0.93, recall).collect()}
    ends = [(found[k], found[3000 + k]) for k in range(3000)]
    assert all(a == b for a, b in ends[100:]) and all((a, b) in ((2, 2), (0, 1)) for a, b in ends[:100])
    share = sum(a > 0 for a, _ in ends) / len(ends)
    print(f"recall {share:.4f}")
    assert share >= recall - 0.002


def test_a_lower_recall_visits_fewer_cells():
    x = np.random.default_rng(4).normal(size=(2000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    exact, most = fit(x, 0.93), fit(x, 0.93, recall=0.95)
    assert len(most.visits(x)[0]) < len(exact.visits(x)[0]) / 2


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_embeddings(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir(folder)}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    got = sorted(tuple(r) for r in embedding_groups(spark, sf_dir(folder)).collect())
    assert got == [(i, n, c, i == c) for i, n, c in expected(rows, 0.93)]
