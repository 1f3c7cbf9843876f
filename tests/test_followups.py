"""Requests sent out again, and reports on retries, waits and stored answers."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from answerscope.plans import authorship, followups
from answerscope.sources.topic_io import read_published
from table_compare import assert_same, sf_dir

CASES = [
    (followups.release_open_retries, followups.RELEASE_OPEN_RETRIES_SQL),
    (followups.retry_delay_backlog, followups.RETRY_DELAY_BACKLOG_SQL),
    (followups.rescore_stored_answers_by_day, followups.RESCORE_STORED_ANSWERS_BY_DAY_SQL),
    (followups.answer_latency_daily, followups.ANSWER_LATENCY_DAILY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    root = sf_dir(sf)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_weak_results_are_asked_again(spark, sf):
    root, sent = sf_dir(sf), {}
    rows = followups.reask_weak_results(spark, root, send=lambda topic, rows, batch: sent.update({topic: rows}))
    assert_same(rows.drop("request_id"), root, followups.REASK_WEAK_RESULTS_SQL)
    assert rows.count() == rows.select("request_id").distinct().count() == sent["request_topic"].count()
    assert "old_score" not in sent["request_topic"].columns


def test_a_retry_goes_out_once_and_not_before_its_time(spark, scratch_dir):
    root = sf_dir("sf0.01")
    work, sent = f"{scratch_dir}/retries", []

    def send(topic, rows, batch):
        sent.append({r.request_id for r in rows.collect()})
    rows = followups.release_open_retries(spark, root, work, 0, send, datetime(2026, 3, 15, tzinfo=timezone.utc))
    followups.release_open_retries(spark, root, work, 1, send)
    followups.release_open_retries(spark, root, work, 2, send)
    early, late, again = sent
    assert early and late and not early & late and not again
    assert early | late == {r.request_id for r in rows.collect()}
    pending = spark.read.parquet(f"{work}/pending")
    assert pending.where(F.col("request_id").isin(*early)).agg(F.max("not_before")).first()[0] <= datetime(2026, 3, 15)
    assert spark.read.parquet(f"{work}/rejects").count() > 0


def test_retry_messages_keep_null_fields(spark, scratch_dir):
    followups.release_open_retries(spark, sf_dir("odd"), scratch_dir)
    payloads = [r.payload for r in read_published(spark, f"{scratch_dir}/request_topic").collect()]
    assert all('"expected":' in p and '"id":' in p for p in payloads)


def test_texts_are_told_apart_by_their_words(spark, scratch_dir):
    judged = authorship.human_or_model_text(spark, sf_dir("sf0.01"), scratch_dir)
    assert judged.columns == ["corpus", "source_key", "p_llm", "predicted"]
    shares = {r.corpus: r.share_right for r in spark.read.parquet(f"{scratch_dir}/share_right").collect()}
    assert min(shares.values()) >= 0.8, shares


def test_equal_texts_are_judged_alike_and_a_lone_corpus_not_at_all(spark):
    # Made-up answers for the test.
    rows = [("human", f"well I think {w}") for w in "abcdefgh"] + [("llm", f"certainly here is {w}") for w in "abcdefgh"]
    rows += [("human", "same words"), ("llm", "same words")]
    judged = authorship.judge_texts(spark.createDataFrame(rows, "corpus string, text string")).collect()
    assert len(judged) == len(rows) and len({r.p_llm for r in judged if r.text == "same words"}) == 1
    alone = authorship.judge_texts(spark.createDataFrame(rows[:8], "corpus string, text string")).collect()
    assert {(r.p_llm, r.predicted) for r in alone} == {(0.5, "llm")}


def test_a_plain_second_run_sends_nothing_again(spark, scratch_dir):
    root, sent = f"{scratch_dir}/tables", []
    for name in ("request_topic", "error_topic", "answer_topic", "qa_records"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    for _ in range(2):
        followups.release_open_retries(spark, root, send=lambda topic, rows, batch: sent.append(rows.count()))
    assert sent[0] > 0 and sent[1] == 0
