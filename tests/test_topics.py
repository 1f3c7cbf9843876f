"""Topic jobs against their DuckDB statements, and payload typing edge cases."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from answerscope.functions import payload as pl
from answerscope.plans import topics as plans
from table_compare import assert_same, sf_dir

CASES = [
    (plans.decode_request_messages, plans.DECODE_REQUEST_MESSAGES_SQL),
    (plans.decode_error_messages, plans.DECODE_ERROR_MESSAGES_SQL),
    (plans.decode_answer_messages, plans.DECODE_ANSWER_MESSAGES_SQL),
    (plans.decode_validated_messages, plans.DECODE_VALIDATED_MESSAGES_SQL),
    (plans.reject_bad_messages, plans.REJECT_BAD_MESSAGES_SQL),
    (plans.dedupe_requests, plans.DEDUPE_REQUESTS_SQL),
    (plans.duplicate_deliveries, plans.DUPLICATE_DELIVERIES_SQL),
    (plans.offset_gaps, plans.OFFSET_GAPS_SQL),
    (plans.late_records, plans.LATE_RECORDS_SQL),
    (plans.request_lifecycle, plans.REQUEST_LIFECYCLE_SQL),
    (plans.most_requested_questions, plans.MOST_REQUESTED_QUESTIONS_SQL),
    (plans.repeated_first_requests, plans.REPEATED_FIRST_REQUESTS_SQL),
    (plans.question_failure_rate, plans.QUESTION_FAILURE_RATE_SQL),
    (plans.score_by_question, plans.SCORE_BY_QUESTION_SQL),
    (plans.requests_without_outcome, plans.REQUESTS_WITHOUT_OUTCOME_SQL),
    (plans.answers_missing_expected, plans.ANSWERS_MISSING_EXPECTED_SQL),
    (plans.attempt_gaps, plans.ATTEMPT_GAPS_SQL),
    (plans.latest_answer_per_question, plans.LATEST_ANSWER_PER_QUESTION_SQL),
    (plans.question_skew_report, plans.QUESTION_SKEW_REPORT_SQL),
    (plans.daily_score_trend, plans.DAILY_SCORE_TREND_SQL),
    (plans.score_histogram, plans.SCORE_HISTOGRAM_SQL),
    (plans.score_vs_retries, plans.SCORE_VS_RETRIES_SQL),
    (plans.dead_letter_report, plans.DEAD_LETTER_REPORT_SQL),
    (plans.retry_attempt_distribution, plans.RETRY_ATTEMPT_DISTRIBUTION_SQL),
    (plans.triage_requests, plans.TRIAGE_REQUESTS_SQL),
    (plans.results_snapshot_diff, plans.RESULTS_SNAPSHOT_DIFF_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    root = sf_dir(sf)
    assert_same(job(spark, root), root, sql)


PAYLOADS = [
    ('{"id": 7, "retries": 2, "question": "q", "score": 1}', 7, 2, "q", 1.0, True),
    ('{"id": "12", "retries": "2", "question": 5, "score": "0.5"}', 12, None, None, None, True),
    ('{"id": "x1", "retries": 2.0, "score": 0.25}', None, None, None, 0.25, True),
    ('{"id": null, "retries": null}', None, None, None, None, True),
    ("{'id': 1}", None, None, None, None, False),
    ('{"id": 1', None, None, None, None, False),
    ('{"id": 1} trailing', None, None, None, None, False),
    ('  {"id": 3}\n', 3, None, None, None, True),
    ("[1, 2]", None, None, None, None, False),
    ("", None, None, None, None, False),
]


def test_payload_typing(spark):
    df = spark.createDataFrame([(i, p[0]) for i, p in enumerate(PAYLOADS)], "k int, payload string")
    v = pl.parse("payload")
    out = df.select("k", pl.json_id(v).alias("id"), pl.json_int(v, "retries").alias("retries"),
                    pl.json_string(v, "question").alias("question"), pl.json_number(v, "score").alias("score"),
                    v.isNotNull().alias("obj")).collect()
    got = {r.k: (r.id, r.retries, r.question, r.score, r.obj) for r in out}
    for i, p in enumerate(PAYLOADS):
        assert got[i] == p[1:], p[0]


def test_approx_distinct_within_error(spark):
    root = sf_dir("sf0.01")
    approx = {r.day: (r.n_records, r.approx_questions)
              for r in plans.approx_distinct_questions_daily(spark, root).collect()}
    exact_rows = plans.decode_request_messages(spark, root).where(F.col("id").isNotNull())
    exact = {r.day: (r.n, r.d) for r in exact_rows.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("d")).collect()}
    assert approx.keys() == exact.keys()
    for day, (n, d) in exact.items():
        assert approx[day][0] == n
        assert abs(approx[day][1] - d) <= round(0.05 * d)


def test_approx_quantiles_within_rank_error(spark):
    root = sf_dir("sf0.01")
    got = {r.day: r for r in plans.approx_score_quantiles_daily(spark, root).collect()}
    used = plans.decode_validated_messages(spark, root).where(F.col("score").isNotNull())
    by_day = {}
    for r in used.select(F.to_date("created_at").alias("day"), "score").collect():
        by_day.setdefault(r.day, []).append(r.score)
    assert got.keys() == by_day.keys()
    for day, scores in by_day.items():
        scores.sort()
        n = len(scores)
        tol = max(1, 0.01 * n)
        for q, value in ((0.5, got[day].p50), (0.9, got[day].p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, s in enumerate(scores) if s == value]
            assert positions and min(abs(p - target) for p in positions) <= tol
        assert got[day].n == n


SCORE_CASES = [
    (plans.score_answer_topic, plans.SCORE_ANSWER_TOPIC_SQL),
    (plans.quality_gate_summary, plans.QUALITY_GATE_SUMMARY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SCORE_CASES, ids=[c[0].__name__ for c in SCORE_CASES])
def test_scoring_job_matches_sql(spark, sf, job, sql):
    root = sf_dir(sf)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_answer_error_share_hourly_matches_sql(spark, sf):
    root = sf_dir(sf)
    assert_same(plans.answer_error_share_hourly(spark, root), root, plans.ANSWER_ERROR_SHARE_HOURLY_SQL)


def test_a_message_with_an_absurd_counter_is_listed_in_full(spark, scratch_dir):
    # Made-up messages for the test.
    rows = [(0, i, datetime(2026, 3, 1), f'{{"request_id": "r", "retries": {n}}}') for i, n in enumerate((0, 2, 2, 200_000))]
    spark.createDataFrame(rows, "topic_partition int, msg_offset long, created_at timestamp, payload string").write.parquet(
        f"{scratch_dir}/request_topic.parquet")
    found = plans.attempt_gaps(spark, scratch_dir)
    assert {r.missing_retries for r in found.collect()} == {1, *range(3, 200_000)} and found.count() == 199_998
