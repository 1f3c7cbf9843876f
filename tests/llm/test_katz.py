"""Scores of the backoff model against a dictionary version that checks its own sums."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from answerscope.llm import katz
from answerscope.llm.katz import SPARE, discounts, documents_probability, score_texts
from table_compare import sf_dir

END = "\n"


def tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [END]


def expected(docs):
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score."""
    single, pairs = Counter(), Counter()
    for _, text, out in docs:
        if not out:
            single.update(tokens(text))
            pairs.update(zip([END, *tokens(text)], tokens(text)))
    total = sum(single.values())

    def kept(counts):
        times = Counter(counts.values())
        d = discounts([times[r] for r in range(1, 7)])
        return lambda n: d[min(n, 6)]
    d1, d2 = kept(single), kept(pairs)
    alone = {w: d1(n) * n / (total + SPARE) for w, n in single.items()}
    alone[None] = 1 - sum(alone.values())
    after = defaultdict(dict)
    for (h, w), n in pairs.items():
        after[h][w] = d2(n) * n / (single[h] + SPARE)
    weight = {h: (1 - sum(p.values())) / (1 - sum(alone[w] for w in p)) for h, p in after.items()}
    for h in list(after)[:50]:
        assert math.isclose(sum(after[h].get(w, weight[h] * p) for w, p in alone.items()), 1)

    def chance(h, w):
        if h not in after:
            return alone.get(w, alone[None])
        return after[h].get(w) or weight[h] * alone.get(w, alone[None])
    out = []
    for i, text, held_out in docs:
        own = tokens(text)
        out.append((i, bool(held_out), len(own), sum(w in single for w in own), total,
                    sum(math.log10((single[w] + 1) / (total + len(single) + 1)) for w in own),
                    sum(math.log10(chance(h, w)) for h, w in zip([END, *own], own))))
    return sorted(out, key=repr)


def assert_equal(df, docs):
    got, want = sorted((tuple(r) for r in df.collect()), key=repr), expected(docs)
    assert [r[:5] for r in got] == [r[:5] for r in want]
    for g, w in zip(got, want):
        assert g[5:] == pytest.approx(w[5:], rel=1e-9)
    return got


@pytest.mark.parametrize("block, share", [(8 << 20, 16 << 20), (2000, 3000)])
def test_equals_dictionaries(spark, monkeypatch, block, share):
    monkeypatch.setattr(katz, "BLOCK", block)
    monkeypatch.setattr(katz, "SHARE", share)
    rng = random.Random(6)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(300)] + ["The", "the", "été", "語"]
    docs = [(k, " ".join(rng.choices(words, k=rng.randint(0, 40))), k % 5 == 1) for k in range(300)]
    docs += [(400, None, False), (401, "", True), (402, " \n", None), (403, "the " * 3000, False), (403, "new words", True), (None, "the", True)]
    df = spark.createDataFrame(docs, "doc_id long, text string, held_out boolean").repartition(4)
    scores = score_texts(df)
    assert_equal(scores, docs)
    assert scores.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, held_out boolean")
    assert score_texts(none).collect() == []
    docs = [(1, "a b", True)]
    assert_equal(score_texts(spark.createDataFrame(docs, none.schema)), docs)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, folder):
    docs = [(i, text, i is not None and zlib.crc32(str(i).encode()) % 7 == 2) for i, text in
            spark.read.parquet(f"{sf_dir(folder)}/documents.parquet").select("doc_id", "text").collect()]
    got = assert_equal(documents_probability(spark, sf_dir(folder)), docs)
    unseen = [r for r in got if r[1]]
    assert sum(r[6] for r in unseen) > sum(r[5] for r in unseen)  # better than single words on texts not learned from
