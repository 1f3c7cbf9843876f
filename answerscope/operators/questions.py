"""Question admission: skip questions already answered and shape first-try requests."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerscope.operators.routing import QUALITY_BUDGET
from answerscope.sources.tables import shuffled


class EmptyQuestionList(RuntimeError):
    """Raised when the export holds no record, so nothing may be published."""


def require_questions(qa: DataFrame) -> DataFrame:
    """Stop the run before anything is published when the export is empty."""
    if qa.limit(1).count() == 0:
        raise EmptyQuestionList("the question export holds no record")
    return qa


def skip_answered(questions: DataFrame, results: DataFrame, question_col: str = "question") -> DataFrame:
    """Questions whose exact text is not stored; a null question is never stored.

    Both sides of the join are plain exchanges, which adaptive execution can
    split where one question holds many rows. Null questions stay out of it.
    """
    stored = shuffled(results.select(F.col("question").alias("__stored")))
    asked = questions.where(F.col(question_col).isNotNull())
    open_questions = asked.join(stored, asked[question_col] == stored["__stored"], "left_anti")
    return open_questions.unionByName(questions.where(F.col(question_col).isNull()))


def to_requests(questions: DataFrame, run_id: str | None = None,
                quality_budget: int = QUALITY_BUDGET, keep: Sequence[str] = ()) -> DataFrame:
    """First-try request rows: a run-unique ``request_id`` and zeroed counters, then the columns to ``keep``."""
    run_id = run_id or uuid.uuid4().hex
    return questions.select(
        F.concat(F.lit(run_id + "-"), F.col("id").cast("string")).alias("request_id"),
        "id", "question", "expected",
        F.lit(0).alias("retries"), F.lit(0).alias("quality_retries"),
        F.lit(quality_budget).alias("max_flink_retries"), *keep,
    )


# Placeholders the request producer uses when the export has no question or no
# best-answer column at all: "PREGUNTA_<id>" and "RESPUESTA_ESPERADA".
MISSING_QUESTION_PREFIX = "PREGUNTA_"
MISSING_EXPECTED = "RESPUESTA_ESPERADA"


def to_question_list(qa: DataFrame, question_col: str = "question_text",
                     expected_col: str = "best_answer_text", id_col: str = "id") -> DataFrame:
    """``id, question, expected`` from a numbered export.

    Only an absent *column* is replaced by its placeholder; an empty or null
    value in a present column is kept as it is.
    """
    question = F.col(question_col) if question_col in qa.columns else F.concat(
        F.lit(MISSING_QUESTION_PREFIX), F.col(id_col).cast("string"))
    expected = F.col(expected_col) if expected_col in qa.columns else F.lit(MISSING_EXPECTED)
    return qa.select(F.col(id_col).alias("id"), question.alias("question"), expected.alias("expected"))
