"""Routing rules of the answer loop: keyword triage, retry delays and the quality gate.

* Triage labels a request by the first rule whose keyword occurs in the
  lower-cased question; a labelled request fails without calling the model.
* A failed attempt is retried while its counter is below ``MAX_RETRIES``;
  the counter rises on failure, so a request that always fails gets five
  attempts and four retries before it becomes a dead letter.
* The retry delay depends on the error text (case-sensitive substring, first
  match first): OVERLOAD waits ``2 + retries x U(0.5, 1.5)`` seconds, with U
  drawn repeatably from the record key; QUOTA_LIMIT waits 10 s; anything else 3 s.
* The quality gate accepts a score at or above the threshold; otherwise the
  question is asked again while ``quality_retries`` is below the budget, and
  dead-lettered after that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from answerscope.functions.hashing import uniform01

# Keyword rules in priority order: (keyword in the lower-cased question, error label).
TRIAGE_RULES = (("overload", "OVERLOAD"), ("quota", "QUOTA_LIMIT"))

MAX_RETRIES = 5
QUALITY_THRESHOLD = 0.5
QUALITY_BUDGET = 2

OVERLOAD_BASE_S = 2.0
QUOTA_DELAY_S = 10.0
OTHER_DELAY_S = 3.0

ACCEPT, REASK, DEAD, RETRY = "accept", "reask", "dead", "retry"


def triage_label(question: Column, rules=TRIAGE_RULES) -> Column:
    """Label of the first rule whose keyword occurs in the lower-cased question, else null."""
    q = F.lower(question)
    out = None
    for keyword, label in rules:
        hit = q.contains(keyword)
        out = F.when(hit, F.lit(label)) if out is None else out.when(hit, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")


def delay_class(error: Column) -> Column:
    """'overload', 'quota' or 'other' by case-sensitive substring of the error text."""
    return (
        F.when(error.contains("OVERLOAD"), F.lit("overload"))
        .when(error.contains("QUOTA_LIMIT"), F.lit("quota"))
        .otherwise(F.lit("other"))
    )


def retry_route(retries: Column, max_retries: int = MAX_RETRIES) -> Column:
    """'retry' while the counter is below ``max_retries``, else 'dead'."""
    return F.when(retries < max_retries, F.lit(RETRY)).otherwise(F.lit(DEAD))


def retry_delay_s(error: Column, retries: Column, seed: int, *keys: Column) -> Column:
    """Seconds to wait before a retry, by error kind; the jitter is fixed by ``keys``."""
    jitter = F.lit(0.5) + uniform01(seed, *keys)
    return (
        F.when(error.contains("OVERLOAD"), F.lit(OVERLOAD_BASE_S) + retries * jitter)
        .when(error.contains("QUOTA_LIMIT"), F.lit(QUOTA_DELAY_S))
        .otherwise(F.lit(OTHER_DELAY_S))
    ).cast("double")


def quality_route(score: Column, quality_retries: Column, threshold: float = QUALITY_THRESHOLD,
                  budget: int | Column = QUALITY_BUDGET) -> Column:
    """'accept' at or above the threshold, 'reask' within the budget, else 'dead'."""
    return (
        F.when(score >= threshold, F.lit(ACCEPT))
        .when(quality_retries < budget, F.lit(REASK))
        .otherwise(F.lit(DEAD))
    )
