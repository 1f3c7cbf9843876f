"""Properties of the answer score on generated text pairs."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from answerscope.functions.scoring import with_score
from test_scoring import brute_score

# Made-up texts: words from a small mixed alphabet, joined by assorted white space.
WORD = st.text(alphabet="abcAB_1ñé?,.", min_size=0, max_size=6)
SEP = st.sampled_from([" ", "  ", "\t", "\n", "\r\n", "\xa0", " "])
TEXT = st.one_of(
    st.none(),
    st.lists(st.tuples(WORD, SEP), max_size=12).map(lambda ws: "".join(w + s for w, s in ws)),
)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(TEXT, TEXT), min_size=150, max_size=150))
def test_score_symmetric_bounded_and_equal_to_brute_force(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "k int, a string, b string")
    forward = {r.k: r for r in with_score(df, "a", "b").collect()}
    backward = {r.k: r for r in with_score(df, "b", "a").collect()}
    for i, (a, b) in enumerate(pairs):
        f, g = forward[i], backward[i]
        got = (f.cosine, f.jaccard, f.length_ratio, f.score)
        assert got == pytest.approx((g.cosine, g.jaccard, g.length_ratio, g.score), abs=1e-12)
        assert all(-1e-12 <= x <= 1 + 1e-12 for x in got)
        assert got == pytest.approx(brute_score(a, b), abs=1e-9), (a, b)
