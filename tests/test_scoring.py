"""Answer score: worked examples and a brute-force comparison on real pairs."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from answerscope.functions.scoring import with_score
from table_compare import sf_dir

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85"


def _py_strip(s):
    return None if s is None else s.strip()


def brute_score(ref, gen):
    """Straightforward Python statement of the score, term by term."""
    a, b = _py_strip(ref), _py_strip(gen)
    if not a or not b:
        return (0.0, 0.0, 0.0, 0.0)
    term = re.compile(r"(?u)\b\w\w+\b")
    ta, tb = term.findall(a.lower()), term.findall(b.lower())
    if not ta and not tb:
        return (0.0, 0.0, 0.0, 0.0)
    if ta and tb:
        ca, cb = Counter(ta), Counter(tb)
        vocab = set(ca) | set(cb)
        idf = {t: math.log(3 / (1 + (t in ca) + (t in cb))) + 1 for t in vocab}
        va = {t: ca[t] * idf[t] for t in vocab}
        vb = {t: cb[t] * idf[t] for t in vocab}
        na = math.sqrt(sum(x * x for x in va.values()))
        nb = math.sqrt(sum(x * x for x in vb.values()))
        cos = sum(va[t] * vb[t] for t in vocab) / (na * nb)
    else:
        cos = 0.0
    wa, wb = a.split(), b.split()
    ba = {(wa[i], wa[i + 1]) for i in range(len(wa) - 1)}
    bb = {(wb[i], wb[i + 1]) for i in range(len(wb) - 1)}
    if not ba and not bb:
        jac = 1.0
    elif not ba or not bb:
        jac = 0.0
    else:
        jac = len(ba & bb) / len(ba | bb)
    ratio = min(len(a), len(b)) / max(len(a), len(b))
    return (cos, jac, ratio, (cos + jac + ratio) / 3)


# Made-up answer pairs with their expected components, worked out by hand.
EXAMPLES = [
    ("the cat sat", "the cat sat", (1, 1, 1, 1)),
    ("the cat sat", "the cat ran", (0.503103, 0.333333, 1, 0.612145)),
    ("The Cat", "the cat", (1, 0, 1, 0.666667)),
    ("yes", "no", (0, 1, 0.666667, 0.555556)),
    ("hello", "hello world", (0.579739, 0, 0.454545, 0.344761)),
    ("a b", "cat dog", (0, 0, 0.428571, 0.142857)),
    ("go go go stop", "go stop", (0.894427, 0.5, 0.538462, 0.644296)),
    ("\tniño feliz\n", "niño\xa0feliz", (1, 1, 1, 1)),
    ("a", "a", (0, 0, 0, 0)),
    ("?!", "?!", (0, 0, 0, 0)),
    (None, "x y", (0, 0, 0, 0)),
    ("  ", "cat", (0, 0, 0, 0)),
]


def test_worked_examples(spark):
    df = spark.createDataFrame([(i, a, b) for i, (a, b, _) in enumerate(EXAMPLES)],
                               "k int, a string, b string")
    got = {r.k: (r.cosine, r.jaccard, r.length_ratio, r.score)
           for r in with_score(df, "a", "b").collect()}
    for i, (a, b, want) in enumerate(EXAMPLES):
        assert got[i] == pytest.approx(want, abs=1e-6), (a, b)
        assert brute_score(a, b) == pytest.approx(want, abs=1e-6), (a, b)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_brute_force_on_answers(spark, sf):
    from answerscope.plans import topics
    df = topics.decode_answer_messages(spark, sf_dir(sf))
    rows = with_score(df, "expected", "answer").select(
        "expected", "answer", "cosine", "jaccard", "length_ratio", "score").collect()
    assert rows
    for r in rows:
        want = brute_score(r.expected, r.answer)
        got = (r.cosine, r.jaccard, r.length_ratio, r.score)
        assert got == pytest.approx(want, abs=1e-9), (r.expected, r.answer)
        assert got == pytest.approx(tuple(brute_score(r.answer, r.expected)), abs=1e-9)
