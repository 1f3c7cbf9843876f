"""Answer-quality score of a generated answer against the expected one.

score = (cosine + jaccard + length_ratio) / 3, computed on texts stripped of
outer Unicode white space:

* cosine: TF-IDF vectors fitted on the pair alone. Terms are runs of two or
  more letters, digits or underscores in lower-cased text; weights are raw
  counts times ``idf = ln(3 / (1 + d)) + 1`` with ``d`` the number of the two
  texts holding the term, vectors L2-normalised. A term in both texts weighs
  1, a term in one text ``K = 1 + ln 1.5``, so with counts ``x`` and ``y``::

      cos = sum_shared(x*y) / sqrt((sum_shared x^2 + K^2 sum_only_a x^2)
                                   * (sum_shared y^2 + K^2 sum_only_b y^2))

  It is 0 when either text has no term.
* jaccard: Jaccard similarity of the sets of adjacent word pairs, words split
  on white space with case and punctuation kept; 1 when both sets are empty,
  0 when just one is.
* length_ratio: shorter over longer length in characters.

A pair with a null or blank text, or where neither text has a term, scores 0
in every component.

The term counts per pair come from one sorted pass over the pair's tagged
terms (``array_sort`` then ``aggregate``), and the word pairs from one
regular-expression pass: O(n log n) per row, entirely in the JVM and without
any shuffle, so the score also runs inside streaming queries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerscope.functions.text import WHITE_SPACE, strip_ws

# Pattern of a scoring term: two or more letters, digits or underscores.
TERM = "[\\p{L}\\p{N}_]{2,}"

# Weight of a term found in only one of the two texts, squared.
ONE_SIDED_WEIGHT_SQ = (1.0 + math.log(1.5)) ** 2


def terms(text: Column) -> Column:
    """Scoring terms of a (stripped) text in order; [] for an empty text."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)


# Tags appended to the terms of each text before sorting. Terms hold only
# letters, digits and underscores, so each tag sorts below every term
# character: all copies of a term end up adjacent, first text before second.
_TAG_A = "\u0001"
_TAG_B = "\u0002"

# One match per word boundary (or the text start); the lookahead captures the
# word pair that starts there, so consecutive pairs overlap as they should.
_WORD_PAIR = "(?:^| )(?=([^ ]+ [^ ]+))"


def bigram_set(text: Column) -> Column:
    """Distinct adjacent word pairs of a stripped text split on white space.

    White-space runs become single spaces, then one regular-expression pass
    extracts every ``first second`` pair.
    """
    normalized = F.regexp_replace(text, f"{WHITE_SPACE}+", " ")
    return F.array_distinct(F.regexp_extract_all(normalized, F.lit(_WORD_PAIR), 1))


def _flushed(acc: Column) -> tuple[Column, ...]:
    """The five sums after folding in the finished run of one term."""
    ca, cb = acc["ca"], acc["cb"]
    both = (ca > 0) & (cb > 0)
    return (
        acc["dot"] + F.when(both, ca * cb).otherwise(0),
        acc["sa"] + F.when(both, ca * ca).otherwise(0),
        acc["sb"] + F.when(both, cb * cb).otherwise(0),
        acc["oa"] + F.when(~both, ca * ca).otherwise(0),
        acc["ob"] + F.when(~both, cb * cb).otherwise(0),
    )


def cosine_from_terms(ta: Column, tb: Column) -> Column:
    """Pair-fitted TF-IDF cosine from the two term arrays (0 if either is empty).

    The side-tagged terms are sorted as plain strings, then one fold walks
    the runs: a run's counts ``ca, cb`` go into the shared sums when both are
    positive, into the one-sided sums otherwise.
    """
    tagged = F.array_sort(F.concat(
        F.transform(ta, lambda t: F.concat(t, F.lit(_TAG_A))),
        F.transform(tb, lambda t: F.concat(t, F.lit(_TAG_B))),
    ))
    zero = F.lit(0).cast("long")
    zd = F.lit(0.0)
    init = F.struct(
        F.lit("").alias("cur"), zero.alias("ca"), zero.alias("cb"),
        zd.alias("dot"), zd.alias("sa"), zd.alias("sb"), zd.alias("oa"), zd.alias("ob"),
    )
    names = ("dot", "sa", "sb", "oa", "ob")

    def step(acc, x):
        term = F.substring(x, 1, F.length(x) - 1)
        from_a = F.substring(x, -1, 1) == F.lit(_TAG_A)
        one_a = F.when(from_a, 1).otherwise(0).cast("long")
        one_b = F.when(from_a, 0).otherwise(1).cast("long")
        same_run = F.struct(
            acc["cur"].alias("cur"), (acc["ca"] + one_a).alias("ca"), (acc["cb"] + one_b).alias("cb"),
            *[acc[n].alias(n) for n in names],
        )
        new_run = F.struct(
            term.alias("cur"), one_a.alias("ca"), one_b.alias("cb"),
            *[v.cast("double").alias(n) for n, v in zip(names, _flushed(acc))],
        )
        return F.when(acc["cur"] == term, same_run).otherwise(new_run)

    def finish(acc):
        dot, sa, sb, oa, ob = _flushed(acc)
        na = sa + F.lit(ONE_SIDED_WEIGHT_SQ) * oa
        nb = sb + F.lit(ONE_SIDED_WEIGHT_SQ) * ob
        return F.when((na > 0) & (nb > 0), F.try_divide(dot, F.sqrt(na * nb))).otherwise(F.lit(0.0))

    cos = F.aggregate(tagged, init, step, finish)
    return F.when((F.size(ta) > 0) & (F.size(tb) > 0), cos).otherwise(F.lit(0.0))


def jaccard_from_sets(ba: Column, bb: Column) -> Column:
    """Jaccard similarity of two distinct arrays: 1 when both are empty, 0 when only one is."""
    union = F.size(F.array_union(ba, bb))
    inter = F.size(F.array_intersect(ba, bb))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.try_divide(inter, union))


def with_score(df: DataFrame, reference: str, generated: str, prefix: str = "") -> DataFrame:
    """Append ``cosine, jaccard, length_ratio, score`` for two text columns.

    Intermediate arrays are built in their own projection so each is
    computed once per row.
    """
    tmp = "__score_"
    staged = df.withColumns({
        f"{tmp}a": strip_ws(F.col(reference)),
        f"{tmp}b": strip_ws(F.col(generated)),
    }).withColumns({
        f"{tmp}ta": terms(F.col(f"{tmp}a")),
        f"{tmp}tb": terms(F.col(f"{tmp}b")),
        f"{tmp}ba": bigram_set(F.col(f"{tmp}a")),
        f"{tmp}bb": bigram_set(F.col(f"{tmp}b")),
    })
    a, b = F.col(f"{tmp}a"), F.col(f"{tmp}b")
    ta, tb = F.col(f"{tmp}ta"), F.col(f"{tmp}tb")
    valid = (
        a.isNotNull() & b.isNotNull() & (F.length(a) > 0) & (F.length(b) > 0)
        & ((F.size(ta) > 0) | (F.size(tb) > 0))
    )
    la, lb = F.length(a), F.length(b)
    ratio = F.try_divide(F.least(la, lb), F.greatest(la, lb))
    staged = staged.withColumns({
        f"{tmp}valid": F.coalesce(valid, F.lit(False)),
        f"{tmp}cos": cosine_from_terms(ta, tb),
        f"{tmp}jac": jaccard_from_sets(F.col(f"{tmp}ba"), F.col(f"{tmp}bb")),
        f"{tmp}len": ratio,
    })
    v = F.col(f"{tmp}valid")
    zero = F.lit(0.0).cast("double")
    cos = F.when(v, F.col(f"{tmp}cos")).otherwise(zero)
    jac = F.when(v, F.col(f"{tmp}jac")).otherwise(zero)
    rat = F.when(v, F.col(f"{tmp}len")).otherwise(zero)
    out = staged.withColumns({
        f"{prefix}cosine": cos.cast("double"),
        f"{prefix}jaccard": jac.cast("double"),
        f"{prefix}length_ratio": rat.cast("double"),
        f"{prefix}score": F.when(v, (cos + jac + rat) / 3.0).otherwise(zero).cast("double"),
    })
    return out.drop(*[c for c in out.columns if c.startswith(tmp)])
