"""Vocabulary jobs against their DuckDB statements, plus tokenizer edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from answerscope.operators import vocabulary as voc
from answerscope.plans import vocabulary as plans
from table_compare import assert_same, sf_dir

CASES = [
    (plans.stopword_set, plans.STOPWORD_SET_SQL),
    (plans.extract_answer_corpora, plans.EXTRACT_ANSWER_CORPORA_SQL),
    (plans.clean_tokens_per_answer, plans.CLEAN_TOKENS_PER_ANSWER_SQL),
    (plans.top_words_by_corpus, plans.TOP_WORDS_BY_CORPUS_SQL),
    (plans.word_counts_by_corpus, plans.WORD_COUNTS_BY_CORPUS_SQL),
    (plans.top_words_documents, plans.TOP_WORDS_DOCUMENTS_SQL),
    (plans.top_words_conversations, plans.TOP_WORDS_CONVERSATIONS_SQL),
    (plans.vocabulary_gap, plans.VOCABULARY_GAP_SQL),
    (plans.stopword_share_by_corpus, plans.STOPWORD_SHARE_BY_CORPUS_SQL),
    (plans.top_bigrams_by_corpus, plans.TOP_BIGRAMS_BY_CORPUS_SQL),
    (plans.answer_length_stats, plans.ANSWER_LENGTH_STATS_SQL),
    (plans.top_words_overlap, plans.TOP_WORDS_OVERLAP_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    root = sf_dir(sf)
    assert_same(job(spark, root), root, sql)


# Short made-up texts with the tokenizer's edge cases.
TOKEN_CASES = [
    ("The cat, the CAT!", ["cat", "cat"]),
    ("don't stop-me", ["dont", "stopme"]),
    ("end.Start", ["endstart"]),
    ("foo\tbar", ["foobar"]),
    ("foo\nbar\r\nbaz", ["foo", "bar", "baz"]),
    ('say("hi")*now', ["say", "hi", "now"]),
    ("canción niño", ["cancin", "nio"]),
    ("a I x9 42", []),
    ("", []),
    (None, None),
]


def test_token_edge_cases(spark):
    stop = spark.createDataFrame([("the",), ("it's",), ("its",)], "word string")
    rows = [(i, t) for i, (t, _) in enumerate(TOKEN_CASES)]
    df = spark.createDataFrame(rows, "k int, text string")
    out = {r.k: r.tokens for r in voc.token_lists(df, stop).collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert out[i] == want, (TOKEN_CASES[i], out[i])


def test_counts_sum_to_token_total(spark):
    root = sf_dir("sf0.01")
    counts = plans.word_counts_by_corpus(spark, root)
    totals = {r.corpus: r.n for r in counts.groupBy("corpus").agg(F.sum("count").alias("n")).collect()}
    lists = plans.clean_tokens_per_answer(spark, root)
    human_tokens = lists.agg(F.sum("n_tokens")).first()[0]
    assert totals["human"] == human_tokens


def test_rank_all_is_dense_and_ordered(spark):
    root = sf_dir("sf0.01")
    ranked = plans.word_counts_by_corpus(spark, root).collect()
    for corpus in ("human", "llm"):
        rows = sorted((r for r in ranked if r.corpus == corpus), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        keys = [(-r["count"], r.word) for r in rows]
        assert keys == sorted(keys)


@pytest.mark.parametrize("sf,tracked", [("sf0.01", 10_000), ("odd", 10_000), ("sf0.01", 60)])
def test_approx_top_words_within_stated_error(spark, sf, tracked):
    root = sf_dir(sf)
    approx = plans.approx_top_words(spark, root, tracked=tracked).collect()
    exact_rows = plans.word_counts_by_corpus(spark, root).collect()
    for corpus in ("human", "llm"):
        exact = {r.word: r["count"] for r in exact_rows if r.corpus == corpus}
        total = sum(exact.values())
        got = [r for r in approx if r.corpus == corpus]
        bound = 3.5 * total / tracked
        assert len(got) <= 50
        for r in got:
            assert abs(exact[r.word] - r.approx_count) <= bound
        c50 = sorted(exact.values(), reverse=True)[min(49, len(exact) - 1)]
        listed = {r.word for r in got}
        for w, c in exact.items():
            if c > c50 + 2 * bound:
                assert w in listed
        ranks = sorted(got, key=lambda r: r["rank"])
        keys = [(-r.approx_count, r.word) for r in ranks]
        assert keys == sorted(keys) and [r["rank"] for r in ranks] == list(range(1, len(ranks) + 1))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_top_words_by_language_matches_sql(spark, sf):
    root = sf_dir(sf)
    assert_same(plans.top_words_documents_by_lang(spark, root), root, plans.TOP_WORDS_DOCUMENTS_BY_LANG_SQL)
