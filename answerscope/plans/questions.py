"""Question-list jobs: numbering the export, skipping answered questions, data checks.

The export is numbered 1..N in ``record_no`` order with distributed
numbering (no single-task window). Joins on question text are shuffle joins;
adaptive execution splits a question text that carries a large share of the
export (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.functions import payload as pl
from answerscope.functions.hashing import uniform_index
from answerscope.functions.scoring import with_score
from answerscope.functions.text import is_blank, loose_form
from answerscope.operators.numbering import number_by_numeric_key
from answerscope.operators.questions import require_questions, skip_answered, to_question_list, to_requests
from answerscope.operators.reuse import materialize
from answerscope.plans import duckdb_json as dj
from answerscope.session import new_work_dir
from answerscope.sources import tables
from answerscope.sources.topic_io import Send, to_folders


def numbered_questions(qa: DataFrame) -> DataFrame:
    """Adds ``id``: the record's 1-based position in ``record_no`` order (record_no is unique)."""
    return number_by_numeric_key(qa, "record_no", name="id")


ASSIGN_QUESTION_IDS_SQL = """
SELECT record_no, row_number() OVER (ORDER BY record_no) AS id, question_text FROM qa_records
"""


def assign_question_ids(spark: SparkSession, root: str) -> DataFrame:
    """Numbers the export's records 1..N in file order."""
    qa = tables.qa_records(spark, root).select("record_no", "question_text")
    return numbered_questions(qa).select("record_no", "id", "question_text")


QUESTION_LIST_SQL = """
SELECT row_number() OVER (ORDER BY record_no) AS id, question_text AS question, best_answer_text AS expected
FROM qa_records
"""


def question_list(spark: SparkSession, root: str) -> DataFrame:
    """The list the request producer draws from: id, question and expected answer."""
    qa = tables.qa_records(spark, root).select("record_no", "question_text", "best_answer_text")
    return to_question_list(numbered_questions(qa))


QUESTION_COUNT_SQL = f"""
SELECT count(*) AS n_records, count(DISTINCT question_text) AS n_distinct_questions,
       count(*) FILTER (WHERE best_answer_text IS NOT NULL AND length({dj.strip('best_answer_text')}) > 0) AS n_with_answer
FROM qa_records
"""


def question_count(spark: SparkSession, root: str) -> DataFrame:
    """Records, distinct question texts and records with a usable expected answer."""
    qa = tables.qa_records(spark, root)
    return qa.agg(
        F.count(F.lit(1)).cast("long").alias("n_records"),
        F.count_distinct("question_text").cast("long").alias("n_distinct_questions"),
        F.count_if(~is_blank("best_answer_text")).cast("long").alias("n_with_answer"),
    )


def sample_questions(spark: SparkSession, root: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """``n`` draws of question ids, uniform with replacement, repeatable from ``seed``.

    Draw ``d`` picks ``id = 1 + floor(u(seed, d) * N)`` with ``u`` a hash of
    the seed and the draw number, so the sample does not depend on the
    cluster layout. Only record numbers are ranked to find what was drawn;
    the ``n`` results then pick their texts where these are read.
    """
    qa = tables.qa_records(spark, root).select("record_no", "question_text", "best_answer_text")
    listed = number_by_numeric_key(qa.select("record_no"), "record_no", name="id")
    total = qa.select(F.count(F.lit(1))).scalar()
    draws = spark.range(n).select(F.col("id").alias("draw"))
    draws = draws.select("draw", uniform_index(seed, total, F.col("draw")).alias("id"))
    picked = listed.join(F.broadcast(draws), "id")
    return qa.join(F.broadcast(picked), "record_no").select(
        "draw", "id", F.col("question_text").alias("question"), F.col("best_answer_text").alias("expected"))


ALREADY_ANSWERED_QUESTIONS_SQL = """
SELECT q.record_no, q.question_text, s.score AS stored_score
FROM qa_records q JOIN answered_snapshot s ON s.question = q.question_text
"""


def already_answered_questions(spark: SparkSession, root: str) -> DataFrame:
    """Export records whose exact question text is stored in the result table."""
    qa = tables.qa_records(spark, root).select("record_no", "question_text")
    snap = tables.answered_snapshot(spark, root).select("question", F.col("score").alias("stored_score"))
    j = qa.join(snap, qa["question_text"] == snap["question"], "inner")
    return j.select("record_no", "question_text", "stored_score")


def send_requests(requests: DataFrame, work: str, send: Send | None = None, unsent: Sequence[str] = ()) -> DataFrame:
    """Store request rows, send them as messages without the columns ``unsent``, and return the stored rows."""
    requests.write.parquet(f"{work}/requests")
    rows = requests.sparkSession.read.parquet(f"{work}/requests")
    (send or to_folders(work))("request_topic", rows.drop(*unsent), 0)
    return rows


def admit_unanswered_questions(spark: SparkSession, root: str, run_id: str | None = None,
                               send: Send | None = None, work: str | None = None) -> DataFrame:
    """Send a first-try request for every listed question not already stored, and return the requests.

    ``work`` is a new folder for the requests, where they also go as messages without ``send``.

    The result table is read when the job is built, so each run sees the
    table as it stands at its start.
    """
    qa = require_questions(tables.qa_records(spark, root)).select(
        F.col("record_no").alias("id"), F.col("question_text").alias("question"),
        F.col("best_answer_text").alias("expected"))
    pending = skip_answered(qa, tables.answered_snapshot(spark, root))
    return send_requests(to_requests(pending, run_id), work or new_work_dir(spark, "admit_unanswered_questions"), send)


UNREQUESTED_QUESTIONS_SQL = f"""
WITH requested AS (SELECT DISTINCT {dj.jid()} AS id FROM {dj.records('request_topic')} WHERE is_obj)
SELECT q.record_no, q.question_text,
       q.best_answer_text IS NOT NULL AND length({dj.strip('q.best_answer_text')}) > 0 AS has_answer
FROM qa_records q
WHERE NOT EXISTS (SELECT 1 FROM requested r WHERE r.id = q.record_no)
  AND NOT EXISTS (SELECT 1 FROM answered_snapshot s WHERE s.question = q.question_text)
"""


def unrequested_questions(spark: SparkSession, root: str) -> DataFrame:
    """The backlog: listed questions never requested and not yet stored."""
    qa = tables.qa_records(spark, root).select("record_no", "question_text", "best_answer_text")
    requested = (
        tables.topic(spark, root, "request_topic")
        .select(pl.parsed("payload").alias("v")).select(pl.json_id(F.col("v")).alias("rid"))
        .where(F.col("rid").isNotNull()).distinct()
    )
    not_requested = qa.join(requested, qa["record_no"] == requested["rid"], "left_anti")
    backlog = skip_answered(not_requested, tables.answered_snapshot(spark, root), "question_text")
    return backlog.select("record_no", "question_text", (~is_blank("best_answer_text")).alias("has_answer"))


RESULTS_COVERAGE_SQL = f"""
WITH listed AS (SELECT DISTINCT question_text AS q FROM qa_records WHERE question_text IS NOT NULL),
snap AS (SELECT question, score, {dj.loose('question')} AS lf FROM answered_snapshot),
exact AS (SELECT l.q, s.score FROM listed l JOIN snap s ON s.question = l.q),
loose_hit AS (SELECT DISTINCT l.q FROM listed l JOIN (SELECT DISTINCT lf FROM snap) s ON s.lf = {dj.loose('l.q')})
SELECT (SELECT count(*) FROM listed) AS n_listed,
       (SELECT count(*) FROM exact) AS n_exact,
       (SELECT count(*) FROM loose_hit) AS n_loose,
       CASE WHEN (SELECT count(*) FROM listed) = 0 THEN NULL
            ELSE (SELECT count(*) FROM exact) / (SELECT count(*) FROM listed) END AS share_exact,
       (SELECT avg(score) FROM exact) AS mean_score_exact
"""


def results_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of the question list the result table answers, exactly and loosely.

    Each distinct listed question is flagged once (exact match with its
    stored score, loose match), then a single aggregate counts the flags.
    """
    listed = (
        tables.qa_records(spark, root).where(F.col("question_text").isNotNull())
        .select(F.col("question_text").alias("q")).distinct()
        .withColumn("lf", loose_form("q"))
    )
    snap = tables.answered_snapshot(spark, root).select("question", "score")
    loose_keys = snap.select(loose_form("question").alias("lf")).distinct().withColumn("loose_hit", F.lit(True))
    flagged = (
        listed.join(snap, listed["q"] == snap["question"], "left")
        .join(loose_keys, "lf", "left")
    )
    exact = F.col("question").isNotNull()
    agg = flagged.agg(
        F.count(F.lit(1)).cast("long").alias("n_listed"),
        F.count_if(exact).cast("long").alias("n_exact"),
        F.count_if(F.coalesce(F.col("loose_hit"), F.lit(False))).cast("long").alias("n_loose"),
        F.avg(F.when(exact, F.col("score"))).alias("mean_score_exact"),
    )
    return agg.select(
        "n_listed", "n_exact", "n_loose",
        F.when(F.col("n_listed") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("n_exact") / F.col("n_listed")).alias("share_exact"),
        "mean_score_exact",
    )


CASE_VARIANT_QUESTIONS_SQL = f"""
SELECT q.record_no, q.question_text, s.question AS stored_question, s.score AS stored_score
FROM qa_records q JOIN answered_snapshot s ON {dj.loose('s.question')} = {dj.loose('q.question_text')}
WHERE q.question_text IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM answered_snapshot x WHERE x.question = q.question_text)
"""


def case_variant_questions(spark: SparkSession, root: str) -> DataFrame:
    """Listed questions that miss the result table only by case or spacing."""
    qa = tables.qa_records(spark, root).where(F.col("question_text").isNotNull()).select(
        "record_no", "question_text")
    snap = tables.answered_snapshot(spark, root).select("question", "score")
    missing = skip_answered(qa, snap, "question_text").withColumn("lf", loose_form("question_text"))
    stored = snap.select(F.col("question").alias("stored_question"), F.col("score").alias("stored_score"),
                         loose_form("question").alias("lf"))
    return missing.join(stored, "lf").select("record_no", "question_text", "stored_question", "stored_score")


DUPLICATE_QA_RECORDS_SQL = """
SELECT question_text, count(*) AS n_records, min(record_no) AS first_record_no,
       list(record_no ORDER BY record_no) AS record_nos, count(DISTINCT best_answer_text) AS n_distinct_answers
FROM qa_records WHERE question_text IS NOT NULL
GROUP BY question_text HAVING count(*) >= 2
"""


def duplicate_qa_records(spark: SparkSession, root: str) -> DataFrame:
    """Question texts held by two or more export records."""
    qa = tables.qa_records(spark, root).where(F.col("question_text").isNotNull())
    return qa.groupBy("question_text").agg(
        F.count(F.lit(1)).cast("long").alias("n_records"),
        F.min("record_no").alias("first_record_no"),
        F.array_sort(F.collect_list("record_no")).alias("record_nos"),
        F.count_distinct("best_answer_text").cast("long").alias("n_distinct_answers"),
    ).where(F.col("n_records") >= 2).select(
        "question_text", "n_records", "first_record_no", "record_nos", "n_distinct_answers")


QA_RECORD_VALIDATION_SQL = f"""
WITH firsts AS (SELECT question_text, min(record_no) AS first_no FROM qa_records
                WHERE question_text IS NOT NULL GROUP BY question_text),
r AS (
  SELECT q.record_no, list_filter([
      CASE WHEN q.question_text IS NULL OR length({dj.strip('q.question_text')}) = 0 THEN 'question_missing' END,
      CASE WHEN q.best_answer_text IS NULL OR length({dj.strip('q.best_answer_text')}) = 0 THEN 'answer_missing' END,
      CASE WHEN q.question_id IS NULL OR length({dj.strip('q.question_id')}) = 0 THEN 'id_missing' END,
      CASE WHEN f.first_no < q.record_no THEN 'repeated_question' END], lambda x: x IS NOT NULL) AS reasons
  FROM qa_records q LEFT JOIN firsts f ON f.question_text = q.question_text
)
SELECT record_no, len(reasons) = 0 AS valid, reasons FROM r
"""


def qa_record_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every export record with its list of problems; valid when there are none."""
    qa = tables.qa_records(spark, root)
    return validate_records(qa).select("record_no", "valid", "reasons")


def validate_records(qa: DataFrame) -> DataFrame:
    """Adds ``reasons`` (ordered problem labels) and ``valid`` to export records.

    Texts held by several records are stored first. The join then reads two
    plain shuffles, which adaptive execution can split at a very common text.
    """
    firsts = materialize(qa.where(F.col("question_text").isNotNull()).groupBy("question_text").agg(
        F.min("record_no").alias("__first_no"), F.count(F.lit(1)).alias("__n")).where("__n > 1").drop("__n"))
    j = qa.join(firsts, "question_text", "left")
    checks = F.array(
        F.when(is_blank("question_text"), F.lit("question_missing")),
        F.when(is_blank("best_answer_text"), F.lit("answer_missing")),
        F.when(is_blank("question_id"), F.lit("id_missing")),
        F.when(F.col("__first_no") < F.col("record_no"), F.lit("repeated_question")),
    )
    reasons = F.filter(checks, lambda x: x.isNotNull())
    return j.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0).drop("__first_no")


def write_validated_records(qa: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write valid records to the clean table and the rest, with reasons, to quarantine."""
    checked = validate_records(qa).persist()
    try:
        checked.where("valid").drop("valid", "reasons").write.mode("overwrite").parquet(clean_path)
        checked.where("NOT valid").drop("valid").write.mode("overwrite").parquet(quarantine_path)
    finally:
        checked.unpersist()


ORPHAN_RESULTS_SQL = f"""
WITH lf AS (SELECT DISTINCT {dj.loose('question_text')} AS lf FROM qa_records WHERE question_text IS NOT NULL)
SELECT s.question, s.score, s.retries, {dj.loose('s.question')} IN (SELECT lf FROM lf) AS loose_match
FROM answered_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM qa_records q WHERE q.question_text = s.question)
"""


def orphan_results(spark: SparkSession, root: str) -> DataFrame:
    """Stored results whose question no longer appears in the question list."""
    # Distinct texts first: a question repeated across many records collapses map-side.
    qa = tables.qa_records(spark, root).where(F.col("question_text").isNotNull()).select("question_text").distinct()
    snap = tables.answered_snapshot(spark, root).select("question", "score", "retries")
    orphans = snap.join(qa, snap["question"] == qa["question_text"], "left_anti")
    loose_keys = qa.select(loose_form("question_text").alias("lf")).distinct().withColumn("hit", F.lit(True))
    flagged = orphans.withColumn("lf", loose_form("question")).join(loose_keys, "lf", "left")
    return flagged.select("question", "score", "retries",
                          F.coalesce(F.col("hit"), F.lit(False)).alias("loose_match"))


CONVERSATION_QA_PAIRS_SQL = """
SELECT u.conv_id * 100 + u.turn + 1 AS id, u.text AS question, a.text AS expected
FROM conversations u JOIN conversations a ON a.conv_id = u.conv_id AND a.turn = u.turn + 1
WHERE u.role = 'user' AND a.role = 'assistant'
"""


def conversation_qa_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each user turn paired with the assistant reply that directly follows it."""
    conv = tables.conversations(spark, root)
    u = conv.where(F.col("role") == "user").select(
        "conv_id", (F.col("turn") + 1).alias("reply_turn"), F.col("turn").alias("u_turn"),
        F.col("text").alias("question"))
    a = conv.where(F.col("role") == "assistant").select(
        "conv_id", F.col("turn").alias("reply_turn"), F.col("text").alias("expected"))
    j = u.join(a, ["conv_id", "reply_turn"])
    return j.select((F.col("conv_id") * 100 + F.col("u_turn") + 1).alias("id"), "question", "expected")


RESCORE_RESULTS_TABLE_SQL = f"""
WITH pairs AS (
  SELECT s.question, q.record_no, s.score AS stored_score, q.best_answer_text AS a, s.llm_response AS b
  FROM answered_snapshot s JOIN qa_records q ON q.question_text = s.question
),
{dj.score_ctes('pairs', ['question', 'record_no'])}
SELECT p.question, p.record_no, p.stored_score, s.score AS new_score, s.score - p.stored_score AS delta
FROM pairs p JOIN scored s USING (question, record_no)
"""


def rescore_results_table(spark: SparkSession, root: str) -> DataFrame:
    """Re-score each stored model answer against the expected answer of its listed question."""
    qa = tables.qa_records(spark, root).select("record_no", "question_text", "best_answer_text")
    snap = tables.answered_snapshot(spark, root).select(
        "question", F.col("score").alias("stored_score"), "llm_response")
    pairs = snap.join(qa, snap["question"] == qa["question_text"], "inner")
    scored = with_score(pairs, "best_answer_text", "llm_response")
    return scored.select(
        "question", "record_no", "stored_score", F.col("score").alias("new_score"),
        (F.col("score") - F.col("stored_score")).alias("delta"),
    )



QUESTION_TEXT_VARIANTS_SQL = f"""
WITH q AS (
  SELECT record_no, question_text, {dj.loose('question_text')} AS loose_form
  FROM qa_records WHERE question_text IS NOT NULL
)
SELECT loose_form, count(DISTINCT question_text) AS n_variants, count(*) AS n_records,
       list(DISTINCT question_text ORDER BY question_text) AS variants, min(record_no) AS first_record_no
FROM q GROUP BY loose_form HAVING count(DISTINCT question_text) >= 2
"""


def question_text_variants(spark: SparkSession, root: str) -> DataFrame:
    """Listed questions that differ only by case or spacing, grouped by their loose form.

    Each group is a question the exact-text skip treats as several
    questions, so the model is asked once per variant.
    """
    qa = tables.qa_records(spark, root).where(F.col("question_text").isNotNull()).select(
        "record_no", "question_text", loose_form("question_text").alias("loose_form"))
    per_text = qa.groupBy("loose_form", "question_text").agg(
        F.count(F.lit(1)).alias("n"), F.min("record_no").alias("first_no"))
    return per_text.groupBy("loose_form").agg(
        F.count(F.lit(1)).cast("long").alias("n_variants"),
        F.sum("n").cast("long").alias("n_records"),
        F.array_sort(F.collect_list("question_text")).alias("variants"),
        F.min("first_no").alias("first_record_no"),
    ).where(F.col("n_variants") >= 2)
