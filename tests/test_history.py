"""Versions of stored answers, open requests by hour, re-asks, and vocabulary at equal amounts of text."""

from __future__ import annotations

import json
import re
from datetime import datetime
from math import comb

import pytest
from pyspark.sql import functions as F

from answerscope.functions.draws import chance_missed
from answerscope.operators.intervals import open_by_hour
from answerscope.plans import followups, history, vocabulary
from table_compare import assert_same, sf_dir
from test_plans import plan_text

CASES = [
    (history.stored_answer_history, history.STORED_ANSWER_HISTORY_SQL),
    (history.open_requests_hourly, history.OPEN_REQUESTS_HOURLY_SQL),
    (followups.release_open_reasks, followups.RELEASE_OPEN_REASKS_SQL),
    (vocabulary.vocabulary_richness, vocabulary.VOCABULARY_RICHNESS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    root = sf_dir(sf)
    assert_same(job(spark, root), root, sql)


def test_versions_of_odd_records_move_each_answer_once(spark, scratch_dir):
    # Made-up answers for the test: copies, a later record with the same seq, and questions that are null or stored twice.
    def record(offset, question, seq, answer):
        payload = {"question": question, "seq": seq, "score": 0.5, "retries": 0, "answer": answer}
        return 0, offset, datetime(2026, 3, 1), json.dumps(payload)
    records = [record(1, "q", 7, "late"), record(2, "q", 3, "old"), record(2, "q", 3, "old"), record(3, "q", 3, None),
               record(4, None, 1, "lost"), record(5, "new", 5, "first"), record(6, "new", None, "lost")]
    stored = [("q", 0.1, "stored", 1), (None, 0.2, "x", 1), ("twice", 0.3, "y", None), ("twice", 0.3, "y", None)]
    spark.createDataFrame(records, "topic_partition int, msg_offset long, created_at timestamp, payload string").write.parquet(
        f"{scratch_dir}/validated_topic.parquet")
    spark.createDataFrame(stored, "question string, score double, llm_response string, retries int").write.parquet(
        f"{scratch_dir}/answered_snapshot.parquet")
    found = history.stored_answer_history(spark, scratch_dir)
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text(found))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
    assert sum("llm_response" in columns for columns in moved) == 1
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("q", 1, None, 3, 0.1, "stored", 1), ("q", 2, 3, 7, 0.5, None, 0), ("q", 3, 7, None, 0.5, "late", 0),
        ("new", 1, 5, None, 0.5, "first", 0), (None, 1, None, None, 0.2, "x", 1),
        ("twice", 1, None, None, 0.3, "y", None), ("twice", 2, None, None, 0.3, "y", None)], key=repr)


def test_open_spans_are_counted_at_each_instant(spark):
    def at(hour, minute=0):
        return datetime(2026, 3, 1, hour, minute)
    spans = [(at(1, 30), at(2)), (at(2), at(2, 30)), (at(2, 15), at(5, 30)), (at(7), at(7)), (at(9), at(8)), (None, at(9))]
    rows = open_by_hour(spark.createDataFrame(spans, "s timestamp, e timestamp"), "s", "e").collect()
    assert sorted((r.hour_start.hour, r.max_open, r.mean_open) for r in rows) == [
        (1, 1, 0.5), (2, 2, 1.25), (3, 1, 1.0), (4, 1, 1.0), (5, 1, 0.5)]


def test_chances_equal_exact_fractions(spark):
    cases = [(t, d, m) for t in (1, 7, 500, 5000) for d in (0, 1, t // 3, t) for m in (0, 1, t // 10, t // 2, t)]
    found = spark.createDataFrame(cases, "t long, d long, m long").select(
        "*", chance_missed(F.col("t"), F.col("d"), F.col("m")).alias("p")).collect()
    for r in found:
        want = comb(r.t - r.m, r.d) / comb(r.t, r.d)
        assert abs(r.p - want) <= 1e-9 * want + 1e-300, r


def test_a_poor_answer_is_asked_again_once(spark, scratch_dir):
    sent = []
    for run in (1, 2):
        rows = followups.release_open_reasks(spark, sf_dir("sf0.01"), scratch_dir, run,
                                             lambda topic, rows, batch: sent.append({r.request_id for r in rows.collect()}))
    assert sent[0] == {r.request_id for r in rows.collect()} and sent[0] and not sent[1]
