"""Vocabulary operators: stopword set, tokens, counts and rankings.

A token is a lower-cased piece of text between ``WORD_DELIMITERS`` with every
character outside a-z deleted, at least two letters long, and not a stopword.
Counting runs as explode -> anti join with the stopword set ->
partial and final hash aggregate; ranking the top ``k`` per
corpus uses a window whose row limit Spark applies before the shuffle
(``WindowGroupLimit``), so only ``k`` rows per corpus and task move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answerscope.functions.text import candidate_words, strip_ws
from answerscope.operators.numbering import number_rows

HUMAN = "human"
LLM = "llm"
TOP_K = 50


def stopword_set(lines: DataFrame) -> DataFrame:
    """One row per distinct stopword with the first line that lists it.

    The stopword of a line is the text before its first tab, taken exactly:
    no trimming and no case folding; a blank line yields the empty string.
    """
    word = F.substring_index(F.col("line"), "\t", 1)
    return (
        lines.where(F.col("line").isNotNull())
        .groupBy(word.alias("word"))
        .agg(F.min("line_no").cast("int").alias("first_line_no"))
    )


def stopword_words(lines: DataFrame) -> DataFrame:
    """Single-column ``word`` frame of distinct stopwords."""
    return stopword_set(lines).select("word")


def answer_corpora(qa: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Raw answer texts tagged by corpus: ``corpus, source_key, text``.

    human: ``best_answer_text`` of every export record (key: record_no);
    llm: ``llm_response`` of every stored result (key: question).
    Null texts are dropped; repeated texts stay.
    """
    human = qa.select(
        F.lit(HUMAN).alias("corpus"),
        F.col("record_no").cast("string").alias("source_key"),
        F.col("best_answer_text").alias("text"),
    )
    llm = snapshot.select(
        F.lit(LLM).alias("corpus"),
        F.col("question").alias("source_key"),
        F.col("llm_response").alias("text"),
    )
    return human.unionByName(llm).where(F.col("text").isNotNull())


def stripped_corpora(corpora: DataFrame) -> DataFrame:
    """Corpus texts stripped of outer Unicode white space; blank texts dropped."""
    return (
        corpora.withColumn("text", strip_ws("text"))
        .where(F.length("text") > 0)
    )


def explode_candidates(texts: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per cleaned piece (stopwords included): ``*keep, word``."""
    keep = keep or []
    return texts.select(*keep, F.explode(candidate_words(text_col)).alias("word"))


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Anti join of the ``word`` column against the stopword set (Spark broadcasts it by its size in bytes)."""
    return tokens.join(stopwords, on="word", how="left_anti")


def tokens(texts: DataFrame, stopwords: DataFrame, text_col: str = "text",
           keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence: ``*keep, word``."""
    return remove_stopwords(explode_candidates(texts, text_col, keep), stopwords)


def token_lists(texts: DataFrame, stopwords: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``tokens``: the ordered token list of each text (repeats kept).

    The stopwords, a dictionary whose size does not follow the texts, are
    inlined as a hash set (``In`` -> ``InSet``), so each row is filtered in
    place without a shuffle.
    """
    words = [r.word for r in stopwords.select("word").distinct().collect()]
    cands = candidate_words(text_col)
    if words:
        toks = F.filter(cands, lambda w: ~w.isin(words))
    else:
        toks = cands
    return texts.withColumn("tokens", toks)


def word_counts(tok: DataFrame, by: list[str]) -> DataFrame:
    """Occurrences per ``by`` group and word: ``*by, word, count``."""
    return tok.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def top_k(counts: DataFrame, k: int, by: list[str], value: str = "count", key: str = "word",
          rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``value`` per ``by`` group, ties to smaller ``key``."""
    order = [F.col(value).desc(), F.col(key).asc()]
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return counts.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def rank_all(counts: DataFrame, by: list[str], value: str = "count", key: str = "word",
             rank: str = "rank") -> DataFrame:
    """Rank every row per ``by`` group by ``value`` descending then ``key``.

    Uses distributed numbering, so a large vocabulary is never sorted by one task.
    """
    ranked = number_rows(counts, [F.col(value).desc(), F.col(key).asc()], by, name=rank)
    return ranked.withColumn(rank, F.col(rank).cast("int"))


def adjacent_pairs(arr: Column) -> Column:
    """``first second`` for each pair of consecutive elements of an array."""
    n = F.size(arr)
    return F.when(n < 2, F.array().cast("array<string>")).otherwise(
        F.zip_with(
            F.slice(arr, 1, n - 1), F.slice(arr, 2, n - 1),
            lambda a, b: F.concat(a, F.lit(" "), b),
        )
    )
