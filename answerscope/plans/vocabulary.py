"""Vocabulary jobs: which words do humans and the model use, and how often.

Each job takes ``(spark, root)`` where ``root`` holds the input tables, and
returns a DataFrame. The ``*_SQL`` constants state the same results in
DuckDB SQL over views named like the tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerscope.functions.draws import chance_missed
from answerscope.functions.text import split_ws
from answerscope.operators import vocabulary as voc
from answerscope.operators.reuse import materialize
from answerscope.sources import tables
from answerscope.sources.text_files import read_stopword_lines

# ---------------------------------------------------------------- shared SQL

# Stopwords, answer corpora and vocabulary tokens, as DuckDB common table expressions.
VOCABULARY_TOKENS_SQL_CTE = r"""
WITH stop AS (
  SELECT DISTINCT split_part(line, chr(9), 1) AS word FROM stopword_lines WHERE line IS NOT NULL
),
corpora AS (
  SELECT 'human' AS corpus, CAST(record_no AS VARCHAR) AS source_key, best_answer_text AS text
  FROM qa_records WHERE best_answer_text IS NOT NULL
  UNION ALL
  SELECT 'llm', question, llm_response FROM answered_snapshot WHERE llm_response IS NOT NULL
),
pieces AS (
  SELECT corpus, source_key, unnest(regexp_split_to_array(lower(text), '[ ",()*\r\n]+')) AS piece
  FROM corpora
),
candidates AS (
  SELECT corpus, source_key, regexp_replace(piece, '[^a-z]', '', 'g') AS word FROM pieces
),
tokens AS (
  SELECT corpus, source_key, word FROM candidates
  WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop)
),
counts AS (
  SELECT corpus, word, count(*) AS count FROM tokens GROUP BY corpus, word
)
"""

# ---------------------------------------------------------------- stopwords

def _stopwords(spark: SparkSession, root: str, stopword_file: str | None = None) -> DataFrame:
    """The stopword set from the ``stopword_lines`` table, or from a plain stopword file when given."""
    lines = read_stopword_lines(spark, stopword_file) if stopword_file else tables.stopword_lines(spark, root)
    return voc.stopword_words(lines)


STOPWORD_SET_SQL = r"""
SELECT split_part(line, chr(9), 1) AS word, CAST(min(line_no) AS INTEGER) AS first_line_no
FROM stopword_lines WHERE line IS NOT NULL
GROUP BY 1
"""


def stopword_set(spark: SparkSession, root: str) -> DataFrame:
    """The exact set of words every vocabulary job removes."""
    return voc.stopword_set(tables.stopword_lines(spark, root))


# ---------------------------------------------------------------- corpora

EXTRACT_ANSWER_CORPORA_SQL = r"""
SELECT corpus, source_key, t AS text FROM (
  SELECT corpus, source_key,
         regexp_replace(text, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS t
  FROM (
    SELECT 'human' AS corpus, CAST(record_no AS VARCHAR) AS source_key, best_answer_text AS text FROM qa_records
    UNION ALL
    SELECT 'llm', question, llm_response FROM answered_snapshot
  )
) WHERE t IS NOT NULL AND length(t) > 0
"""


def extract_answer_corpora(spark: SparkSession, root: str) -> DataFrame:
    """Human answers from the export and model answers from the result table, stripped."""
    corpora = voc.answer_corpora(tables.qa_records(spark, root), tables.answered_snapshot(spark, root))
    return voc.stripped_corpora(corpora)


# ---------------------------------------------------------------- tokens per answer

CLEAN_TOKENS_PER_ANSWER_SQL = r"""
WITH stop AS (
  SELECT DISTINCT split_part(line, chr(9), 1) AS word FROM stopword_lines WHERE line IS NOT NULL
),
pieces AS (
  SELECT record_no, generate_subscripts(p, 1) AS pos, unnest(p) AS piece
  FROM (SELECT record_no, regexp_split_to_array(lower(best_answer_text), '[ ",()*\r\n]+') AS p
        FROM qa_records WHERE best_answer_text IS NOT NULL)
),
toks AS (
  SELECT record_no, pos, regexp_replace(piece, '[^a-z]', '', 'g') AS word FROM pieces
)
SELECT record_no, list(word ORDER BY pos) AS tokens, CAST(count(*) AS INTEGER) AS n_tokens
FROM toks
WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop)
GROUP BY record_no
"""


def clean_tokens_per_answer(spark: SparkSession, root: str) -> DataFrame:
    """Ordered, cleaned, stopword-free token list of every human answer."""
    qa = tables.qa_records(spark, root).select(
        "record_no", F.col("best_answer_text").alias("text")
    ).where(F.col("text").isNotNull())
    stop = voc.stopword_words(tables.stopword_lines(spark, root))
    with_tokens = voc.token_lists(qa, stop)
    return with_tokens.select(
        "record_no", "tokens", F.size("tokens").cast("int").alias("n_tokens")
    ).where(F.col("n_tokens") > 0)


# ---------------------------------------------------------------- counts and rankings

def _corpus_tokens(spark: SparkSession, root: str, stopword_file: str | None = None) -> DataFrame:
    corpora = voc.answer_corpora(tables.qa_records(spark, root), tables.answered_snapshot(spark, root))
    return voc.tokens(corpora, _stopwords(spark, root, stopword_file), keep=["corpus"])


TOP_WORDS_BY_CORPUS_SQL = VOCABULARY_TOKENS_SQL_CTE + r"""
SELECT corpus, word, count, rank FROM (
  SELECT corpus, word, count,
         CAST(row_number() OVER (PARTITION BY corpus ORDER BY count DESC, word) AS INTEGER) AS rank
  FROM counts
) WHERE rank <= 50
"""


def top_words_by_corpus(spark: SparkSession, root: str, stopword_file: str | None = None) -> DataFrame:
    """The 50 most frequent words of the human and the model answer corpora.

    ``stopword_file`` reads the stopwords from a plain file (first tab-separated
    field of each line) instead of the ``stopword_lines`` table.
    """
    counts = voc.word_counts(_corpus_tokens(spark, root, stopword_file), ["corpus"])
    return voc.top_k(counts, voc.TOP_K, ["corpus"]).select("corpus", "word", "count", "rank")


WORD_COUNTS_BY_CORPUS_SQL = VOCABULARY_TOKENS_SQL_CTE + r"""
SELECT corpus, word, count,
       CAST(row_number() OVER (PARTITION BY corpus ORDER BY count DESC, word) AS INTEGER) AS rank
FROM counts
"""


def word_counts_by_corpus(spark: SparkSession, root: str, stopword_file: str | None = None) -> DataFrame:
    """Every word of both corpora with its count and its rank, not just the top 50."""
    counts = voc.word_counts(_corpus_tokens(spark, root, stopword_file), ["corpus"])
    return voc.rank_all(counts, ["corpus"]).select("corpus", "word", "count", "rank")


TOP_WORDS_DOCUMENTS_SQL = r"""
WITH stop AS (
  SELECT DISTINCT split_part(line, chr(9), 1) AS word FROM stopword_lines WHERE line IS NOT NULL
),
pieces AS (
  SELECT unnest(regexp_split_to_array(lower(text), '[ ",()*\r\n]+')) AS piece
  FROM documents WHERE text IS NOT NULL
),
toks AS (SELECT regexp_replace(piece, '[^a-z]', '', 'g') AS word FROM pieces),
counts AS (
  SELECT word, count(*) AS count FROM toks
  WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop) GROUP BY word
)
SELECT word, count, rank FROM (
  SELECT word, count, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank FROM counts
) WHERE rank <= 50
"""


def top_words_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 most frequent cleaned words of the document collection."""
    docs = tables.documents(spark, root).select("text").where(F.col("text").isNotNull())
    stop = voc.stopword_words(tables.stopword_lines(spark, root))
    counts = voc.word_counts(voc.tokens(docs, stop), [])
    return voc.top_k(counts, voc.TOP_K, []).select("word", "count", "rank")


TOP_WORDS_CONVERSATIONS_SQL = r"""
WITH stop AS (
  SELECT DISTINCT split_part(line, chr(9), 1) AS word FROM stopword_lines WHERE line IS NOT NULL
),
pieces AS (
  SELECT CASE role WHEN 'user' THEN 'human' ELSE 'llm' END AS corpus,
         unnest(regexp_split_to_array(lower(text), '[ ",()*\r\n]+')) AS piece
  FROM conversations WHERE role IN ('user', 'assistant') AND text IS NOT NULL
),
toks AS (SELECT corpus, regexp_replace(piece, '[^a-z]', '', 'g') AS word FROM pieces),
counts AS (
  SELECT corpus, word, count(*) AS count FROM toks
  WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop) GROUP BY corpus, word
)
SELECT corpus, word, count, rank FROM (
  SELECT corpus, word, count,
         CAST(row_number() OVER (PARTITION BY corpus ORDER BY count DESC, word) AS INTEGER) AS rank
  FROM counts
) WHERE rank <= 50
"""


def top_words_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Top 50 words of user turns (human) and assistant turns (llm) of chat logs."""
    conv = tables.conversations(spark, root).where(
        F.col("role").isin("user", "assistant") & F.col("text").isNotNull()
    ).select(
        F.when(F.col("role") == "user", F.lit(voc.HUMAN)).otherwise(F.lit(voc.LLM)).alias("corpus"),
        "text",
    )
    stop = voc.stopword_words(tables.stopword_lines(spark, root))
    counts = voc.word_counts(voc.tokens(conv, stop, keep=["corpus"]), ["corpus"])
    return voc.top_k(counts, voc.TOP_K, ["corpus"]).select("corpus", "word", "count", "rank")


VOCABULARY_GAP_SQL = VOCABULARY_TOKENS_SQL_CTE + r"""
, totals AS (
  SELECT sum(CASE WHEN corpus = 'human' THEN count ELSE 0 END) AS th,
         sum(CASE WHEN corpus = 'llm' THEN count ELSE 0 END) AS tl FROM counts
),
per_word AS (
  SELECT word,
         CAST(sum(CASE WHEN corpus = 'human' THEN count ELSE 0 END) AS BIGINT) AS human_count,
         CAST(sum(CASE WHEN corpus = 'llm' THEN count ELSE 0 END) AS BIGINT) AS llm_count
  FROM counts GROUP BY word
)
SELECT word, human_count, llm_count,
       CASE WHEN th > 0 THEN human_count / th ELSE 0 END AS human_share,
       CASE WHEN tl > 0 THEN llm_count / tl ELSE 0 END AS llm_share,
       (CASE WHEN tl > 0 THEN llm_count / tl ELSE 0 END) - (CASE WHEN th > 0 THEN human_count / th ELSE 0 END) AS share_diff
FROM per_word, totals
"""


def vocabulary_gap(spark: SparkSession, root: str) -> DataFrame:
    """Each word's share of the human and of the model corpus, side by side."""
    per_word = materialize(_corpus_tokens(spark, root).groupBy("word").agg(
        F.count_if(F.col("corpus") == voc.HUMAN).alias("human_count"),
        F.count_if(F.col("corpus") == voc.LLM).alias("llm_count"),
    ))
    # Corpus totals come from the materialized per-word counts, not from a second tokenizing pass.
    th = per_word.select(F.coalesce(F.sum("human_count"), F.lit(0))).scalar()
    tl = per_word.select(F.coalesce(F.sum("llm_count"), F.lit(0))).scalar()
    human_share = F.when(th > 0, F.col("human_count") / th).otherwise(F.lit(0.0))
    llm_share = F.when(tl > 0, F.col("llm_count") / tl).otherwise(F.lit(0.0))
    return per_word.select(
        "word",
        F.col("human_count").cast("long").alias("human_count"),
        F.col("llm_count").cast("long").alias("llm_count"),
        human_share.cast("double").alias("human_share"),
        llm_share.cast("double").alias("llm_share"),
        (llm_share - human_share).cast("double").alias("share_diff"),
    )


STOPWORD_SHARE_BY_CORPUS_SQL = r"""
WITH stop AS (
  SELECT DISTINCT split_part(line, chr(9), 1) AS word FROM stopword_lines WHERE line IS NOT NULL
),
corpora AS (
  SELECT 'human' AS corpus, best_answer_text AS text FROM qa_records WHERE best_answer_text IS NOT NULL
  UNION ALL
  SELECT 'llm', llm_response FROM answered_snapshot WHERE llm_response IS NOT NULL
),
pieces AS (SELECT corpus, unnest(regexp_split_to_array(lower(text), '[ ",()*\r\n]+')) AS piece FROM corpora),
cands AS (
  SELECT corpus, regexp_replace(piece, '[^a-z]', '', 'g') AS word FROM pieces
),
agg AS (
  SELECT corpus, count(*) AS n_candidates,
         count(*) FILTER (WHERE word IN (SELECT word FROM stop)) AS n_stopwords
  FROM cands WHERE length(word) >= 2 GROUP BY corpus
),
names AS (SELECT 'human' AS corpus UNION ALL SELECT 'llm')
SELECT n.corpus, CAST(coalesce(a.n_candidates, 0) AS BIGINT) AS n_candidates,
       CAST(coalesce(a.n_stopwords, 0) AS BIGINT) AS n_stopwords,
       CASE WHEN coalesce(a.n_candidates, 0) = 0 THEN NULL ELSE a.n_stopwords / a.n_candidates END AS stopword_share
FROM names n LEFT JOIN agg a ON a.corpus = n.corpus
"""


def stopword_share_by_corpus(spark: SparkSession, root: str) -> DataFrame:
    """How much of each corpus the stopword list removes."""
    corpora = voc.answer_corpora(tables.qa_records(spark, root), tables.answered_snapshot(spark, root))
    stop = voc.stopword_words(tables.stopword_lines(spark, root)).withColumn("is_stop", F.lit(True))
    cands = voc.explode_candidates(corpora, keep=["corpus"])
    marked = cands.join(stop, on="word", how="left")
    agg = marked.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.count("is_stop").alias("n_stopwords"),
    )
    names = spark.createDataFrame([(voc.HUMAN,), (voc.LLM,)], "corpus string")
    out = F.broadcast(names).join(agg, on="corpus", how="left")
    n_c = F.coalesce(F.col("n_candidates"), F.lit(0)).cast("long")
    n_s = F.coalesce(F.col("n_stopwords"), F.lit(0)).cast("long")
    return out.select(
        "corpus",
        n_c.alias("n_candidates"),
        n_s.alias("n_stopwords"),
        F.when(n_c == 0, F.lit(None).cast("double")).otherwise(n_s / n_c).alias("stopword_share"),
    )


TOP_BIGRAMS_BY_CORPUS_SQL = r"""
WITH stop AS (
  SELECT DISTINCT split_part(line, chr(9), 1) AS word FROM stopword_lines WHERE line IS NOT NULL
),
corpora AS (
  SELECT 'human' AS corpus, 'h' || CAST(record_no AS VARCHAR) AS k, best_answer_text AS text
  FROM qa_records WHERE best_answer_text IS NOT NULL
  UNION ALL
  SELECT 'llm', 'l' || CAST(row_number() OVER () AS VARCHAR), llm_response
  FROM answered_snapshot WHERE llm_response IS NOT NULL
),
pieces AS (
  SELECT corpus, k, generate_subscripts(p, 1) AS pos, unnest(p) AS piece
  FROM (SELECT corpus, k, regexp_split_to_array(lower(text), '[ ",()*\r\n]+') AS p FROM corpora)
),
toks AS (
  SELECT corpus, k, pos, word FROM (
    SELECT corpus, k, pos, regexp_replace(piece, '[^a-z]', '', 'g') AS word FROM pieces
  ) WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop)
),
pairs AS (
  SELECT corpus, word || ' ' || lead(word) OVER (PARTITION BY corpus, k ORDER BY pos) AS bigram FROM toks
),
counts AS (SELECT corpus, bigram, count(*) AS count FROM pairs WHERE bigram IS NOT NULL GROUP BY corpus, bigram)
SELECT corpus, bigram, count, rank FROM (
  SELECT corpus, bigram, count,
         CAST(row_number() OVER (PARTITION BY corpus ORDER BY count DESC, bigram) AS INTEGER) AS rank
  FROM counts
) WHERE rank <= 50
"""


def top_bigrams_by_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The 50 most frequent adjacent token pairs of each corpus; pairs never span texts."""
    corpora = voc.answer_corpora(tables.qa_records(spark, root), tables.answered_snapshot(spark, root))
    stop = voc.stopword_words(tables.stopword_lines(spark, root))
    lists = voc.token_lists(corpora.select("corpus", "text"), stop)
    pairs = lists.select("corpus", F.explode(voc.adjacent_pairs(F.col("tokens"))).alias("bigram"))
    counts = pairs.groupBy("corpus", "bigram").agg(F.count(F.lit(1)).alias("count"))
    return voc.top_k(counts, voc.TOP_K, ["corpus"], key="bigram").select("corpus", "bigram", "count", "rank")


ANSWER_LENGTH_STATS_SQL = r"""
WITH texts AS (
  SELECT corpus, t FROM (
    SELECT corpus, regexp_replace(text, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS t
    FROM (
      SELECT 'human' AS corpus, best_answer_text AS text FROM qa_records
      UNION ALL SELECT 'llm', llm_response FROM answered_snapshot
    )
  ) WHERE t IS NOT NULL AND length(t) > 0
),
agg AS (
  SELECT corpus, count(*) AS n_texts, avg(length(t)) AS mean_chars, max(length(t)) AS max_chars,
         avg(len(regexp_split_to_array(t, '[\t-\r\x1c-\x1f\x85\p{Z}]+'))) AS mean_words
  FROM texts GROUP BY corpus
),
names AS (SELECT 'human' AS corpus UNION ALL SELECT 'llm')
SELECT n.corpus, CAST(coalesce(a.n_texts, 0) AS BIGINT) AS n_texts, a.mean_chars,
       CAST(a.max_chars AS BIGINT) AS max_chars, a.mean_words
FROM names n LEFT JOIN agg a ON a.corpus = n.corpus
"""


def answer_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Answer lengths of both corpora in characters and words."""
    corpora = voc.stripped_corpora(
        voc.answer_corpora(tables.qa_records(spark, root), tables.answered_snapshot(spark, root))
    )
    agg = corpora.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.avg(F.length("text")).alias("mean_chars"),
        F.max(F.length("text")).cast("long").alias("max_chars"),
        F.avg(F.size(split_ws("text"))).alias("mean_words"),
    )
    names = spark.createDataFrame([(voc.HUMAN,), (voc.LLM,)], "corpus string")
    out = F.broadcast(names).join(agg, on="corpus", how="left")
    return out.select(
        "corpus",
        F.coalesce(F.col("n_texts"), F.lit(0)).cast("long").alias("n_texts"),
        F.col("mean_chars").cast("double"),
        "max_chars",
        F.col("mean_words").cast("double"),
    )


TOP_WORDS_OVERLAP_SQL = VOCABULARY_TOKENS_SQL_CTE + r"""
, ranked AS (
  SELECT corpus, word FROM (
    SELECT corpus, word, row_number() OVER (PARTITION BY corpus ORDER BY count DESC, word) AS rank FROM counts
  ) WHERE rank <= 50
),
h AS (SELECT word FROM ranked WHERE corpus = 'human'),
l AS (SELECT word FROM ranked WHERE corpus = 'llm'),
s AS (
  SELECT (SELECT count(*) FROM h WHERE word IN (SELECT word FROM l)) AS n_shared,
         (SELECT count(*) FROM h WHERE word NOT IN (SELECT word FROM l)) AS n_human_only,
         (SELECT count(*) FROM l WHERE word NOT IN (SELECT word FROM h)) AS n_llm_only
)
SELECT CAST(n_shared AS BIGINT) AS n_shared, CAST(n_human_only AS BIGINT) AS n_human_only,
       CAST(n_llm_only AS BIGINT) AS n_llm_only,
       CASE WHEN n_shared + n_human_only + n_llm_only = 0 THEN NULL
            ELSE n_shared / (n_shared + n_human_only + n_llm_only) END AS jaccard
FROM s
"""


def top_words_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Shared and one-sided words of the two top-50 lists, with their Jaccard overlap."""
    top = top_words_by_corpus(spark, root)
    sides = top.groupBy("word").agg(
        F.max(F.when(F.col("corpus") == voc.HUMAN, 1).otherwise(0)).alias("h"),
        F.max(F.when(F.col("corpus") == voc.LLM, 1).otherwise(0)).alias("l"),
    )
    agg = sides.agg(
        F.sum(F.when((F.col("h") == 1) & (F.col("l") == 1), 1).otherwise(0)).alias("n_shared"),
        F.sum(F.when((F.col("h") == 1) & (F.col("l") == 0), 1).otherwise(0)).alias("n_human_only"),
        F.sum(F.when((F.col("h") == 0) & (F.col("l") == 1), 1).otherwise(0)).alias("n_llm_only"),
    )
    shared = F.coalesce(F.col("n_shared"), F.lit(0)).cast("long")
    h_only = F.coalesce(F.col("n_human_only"), F.lit(0)).cast("long")
    l_only = F.coalesce(F.col("n_llm_only"), F.lit(0)).cast("long")
    union = shared + h_only + l_only
    return agg.select(
        shared.alias("n_shared"), h_only.alias("n_human_only"), l_only.alias("n_llm_only"),
        F.when(union == 0, F.lit(None).cast("double")).otherwise(shared / union).alias("jaccard"),
    )


def approx_top_words(spark: SparkSession, root: str, tracked: int = 10_000) -> DataFrame:
    """Top 50 words per corpus from Spark's frequent-items sketch.

    The sketch tracks ``tracked`` words per corpus. Every ``approx_count``
    lies within ``3.5 / tracked`` of the corpus's token total from the exact
    count (0.035% with the default), so any word whose count beats the 50th
    largest by more than twice that margin is listed.
    """
    found = _corpus_tokens(spark, root).groupBy("corpus").agg(
        F.expr(f"approx_top_k(word, {voc.TOP_K}, {tracked})").alias("top"))
    counts = found.select("corpus", F.inline("top")).select("corpus", F.col("item").alias("word"), F.col("count").alias("approx_count"))
    return voc.top_k(counts, voc.TOP_K, ["corpus"], value="approx_count").select(
        "corpus", "word", "approx_count", "rank")


TOP_WORDS_DOCUMENTS_BY_LANG_SQL = r"""
WITH stop AS (
  SELECT DISTINCT split_part(line, chr(9), 1) AS word FROM stopword_lines WHERE line IS NOT NULL
),
pieces AS (
  SELECT lang, unnest(regexp_split_to_array(lower(text), '[ ",()*\r\n]+')) AS piece
  FROM documents WHERE text IS NOT NULL
),
toks AS (SELECT lang, regexp_replace(piece, '[^a-z]', '', 'g') AS word FROM pieces),
counts AS (
  SELECT lang, word, count(*) AS count FROM toks
  WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop) GROUP BY lang, word
)
SELECT lang, word, count, rank FROM (
  SELECT lang, word, count,
         CAST(row_number() OVER (PARTITION BY lang ORDER BY count DESC, word) AS INTEGER) AS rank
  FROM counts
) WHERE rank <= 50
"""


def top_words_documents_by_lang(spark: SparkSession, root: str) -> DataFrame:
    """The 50 most frequent cleaned words of the documents of each language.

    The a-z cleaning keeps the Latin-script part of every language, so the
    lists show which shared and borrowed words dominate each language.
    """
    docs = tables.documents(spark, root).select("lang", "text").where(F.col("text").isNotNull())
    stop = voc.stopword_words(tables.stopword_lines(spark, root))
    counts = voc.word_counts(voc.tokens(docs, stop, keep=["lang"]), ["lang"])
    return voc.top_k(counts, voc.TOP_K, ["lang"]).select("lang", "word", "count", "rank")


VOCABULARY_RICHNESS_SQL = VOCABULARY_TOKENS_SQL_CTE + r""",
sizes AS (
  SELECT c.corpus, CAST(coalesce(sum(count), 0) AS BIGINT) AS n_tokens, count(word) AS n_words,
         count(word) FILTER (WHERE count = 1) AS n_once
  FROM (SELECT 'human' AS corpus UNION ALL SELECT 'llm') c LEFT JOIN counts USING (corpus) GROUP BY c.corpus
),
drawn AS (SELECT *, min(n_tokens) OVER () AS n FROM sizes)
SELECT corpus, n_tokens, n_words, n_once, coalesce(sum(CASE
    WHEN n = 0 THEN 0 WHEN n_tokens - count < n THEN 1
    ELSE 1 - exp(lgamma(n_tokens - count + 1) - lgamma(n_tokens - count - n + 1) - lgamma(n_tokens + 1) + lgamma(n_tokens - n + 1))
  END), 0) AS expected_words
FROM drawn LEFT JOIN counts USING (corpus) GROUP BY ALL
"""


def vocabulary_richness(spark: SparkSession, root: str) -> DataFrame:
    """Distinct words of each corpus, also as expected in as many tokens as the smaller corpus has.

    Longer texts always show more words, so ``expected_words`` compares equal
    amounts: the mean number of distinct words over all draws of that many
    tokens, computed exactly from how many words occur how often.
    """
    counts = voc.word_counts(_corpus_tokens(spark, root), ["corpus"])
    alike = materialize(counts.groupBy("corpus", "count").agg(F.count(F.lit(1)).alias("words")))
    corpora = spark.createDataFrame([(voc.HUMAN,), (voc.LLM,)], "corpus string")
    words = F.coalesce("words", F.lit(0))
    sizes = corpora.join(alike, "corpus", "left").groupBy("corpus").agg(
        F.sum(words * F.coalesce("count", F.lit(0))).alias("n_tokens"), F.sum(words).alias("n_words"),
        F.coalesce(F.sum(F.when(F.col("count") == 1, F.col("words"))), F.lit(0)).alias("n_once"))
    sizes = sizes.withColumn("drawn", F.min("n_tokens").over(Window.partitionBy(F.lit(0))))  # two rows
    found = 1 - chance_missed(F.col("n_tokens"), F.col("drawn"), F.col("count"))
    return sizes.join(alike, "corpus", "left").groupBy("corpus", "n_tokens", "n_words", "n_once").agg(
        F.coalesce(F.sum(F.col("words") * found), F.lit(0.0)).alias("expected_words"))
