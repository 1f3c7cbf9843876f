"""Streaming jobs: final tables equal the batch statements, also across restarts and replays."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from answerscope.operators import vocabulary as voc
from answerscope.plans import streams
from answerscope.plans import topics
from answerscope.sources import tables, versioned
from answerscope.sources.topic_io import file_stream, read_published
from answerscope.streaming import jobs
from table_compare import assert_same, duck, sf_dir

CASES = [
    (streams.error_kinds_hourly, streams.ERROR_KINDS_HOURLY_SQL),
    (streams.requests_per_hour, streams.REQUESTS_PER_HOUR_SQL),
    (streams.llm_word_count_stream, streams.LLM_WORD_COUNT_STREAM_SQL),
    (streams.persist_validated_answers, streams.PERSIST_VALIDATED_ANSWERS_SQL),
    (streams.validate_answers, streams.VALIDATE_ANSWERS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, sf, job, sql):
    root = sf_dir(sf)
    assert_same(job(spark, root), root, sql)


def _split_topic(spark, root, name, target):
    """Write a topic export as two files; the copies of a record may land in both."""
    df = tables.topic(spark, root, name)
    mid = df.approxQuantile("msg_offset", [0.5], 0.0)[0]
    first = df.where(F.col("msg_offset") <= mid)
    second = df.where(F.col("msg_offset") >= mid)
    first.coalesce(1).write.parquet(f"{target}/part1")
    second.coalesce(1).write.parquet(f"{target}/part2")
    return f"{target}/part1", f"{target}/part2"


def test_report_resumes_from_checkpoint_without_double_counting(spark, scratch_dir):
    root = sf_dir("odd")
    part1, part2 = _split_topic(spark, root, "error_topic", f"{scratch_dir}/src")
    landing = f"{scratch_dir}/landing"
    paths = jobs.StreamPaths(f"{scratch_dir}/job")
    spark.read.parquet(part1).write.parquet(f"{landing}/a")
    jobs.run_report(jobs.hourly_error_counts(file_stream(spark, f"{landing}/*")),
                    ["hour_start", "error"], paths)
    spark.read.parquet(part2).write.parquet(f"{landing}/b")
    jobs.run_report(jobs.hourly_error_counts(file_stream(spark, f"{landing}/*")),
                    ["hour_start", "error"], paths)
    assert len(versioned.committed_versions(spark, paths.table)) >= 2
    table = versioned.read_latest(spark, paths.table, spark.createDataFrame([], streams.HOURLY_ERRORS_SCHEMA).schema)
    assert_same(table, root, streams.ERROR_KINDS_HOURLY_SQL)


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    root = sf_dir("sf0.01")
    paths = jobs.StreamPaths(f"{scratch_dir}/job")
    snapshot = tables.answered_snapshot(spark, root)
    jobs.persist_stream(file_stream(spark, tables.table_path(root, "validated_topic")), paths, snapshot)
    before = sorted(jobs.result_table(spark, paths, snapshot).collect())
    # The same records again, as a replay under a new checkpoint: the table must not change.
    replay = jobs.StreamPaths(f"{scratch_dir}/job")
    handler = jobs.persist_handler(replay, None)
    batch = jobs.validated_for_persist(tables.topic(spark, root, "validated_topic"))
    handler(batch, 10_000)
    after = sorted(jobs.result_table(spark, paths, snapshot).collect())
    assert before == after


def test_routed_errors(spark):
    root = sf_dir("odd")
    routed = streams.route_errors_for_retry(spark, root).collect()
    decoded = {(r.topic_partition, r.msg_offset): r for r in topics.decode_error_messages(spark, root).collect()}
    assert {(r.topic_partition, r.msg_offset) for r in routed} == set(decoded)
    for r in routed:
        d = decoded[(r.topic_partition, r.msg_offset)]
        assert (r.id, r.error, r.retries, r.request_id, r.question, r.expected) == (
            d.id, d.error, d.retries, d.request_id, d.question, d.expected)
        if r.retries >= 5:
            assert r.route == "dead" and r.delay_s is None and r.not_before is None
            continue
        assert r.route == "retry"
        if "OVERLOAD" in r.error:
            assert 2 + 0.5 * r.retries - 1e-9 <= r.delay_s <= 2 + 1.5 * r.retries + 1e-9
        elif "QUOTA_LIMIT" in r.error:
            assert r.delay_s == 10
        else:
            assert r.delay_s == 3
        lag = (r.not_before - d.created_at).total_seconds()
        assert abs(lag - r.delay_s) < 1e-5


def test_routed_errors_are_sent_when_due_and_only_once(spark, scratch_dir):
    root, work, sent = sf_dir("sf0.001"), f"{scratch_dir}/job", []

    def send(topic, rows, batch):
        sent.append([r.request_id for r in rows.collect()])
    early = datetime(2026, 3, 10, tzinfo=timezone.utc)
    routed = streams.route_errors_for_retry(spark, root, work, send, early)
    streams.route_errors_for_retry(spark, root, work, send)
    streams.route_errors_for_retry(spark, root, work, send)
    retries = routed.where("route = 'retry'")
    assert len(sent[0]) == retries.where(F.col("not_before") <= F.lit(early)).count() > 0
    assert len(sent[0]) + len(sent[1]) == retries.count() and sent[2] == []


def test_a_release_reads_no_later_hours(spark, scratch_dir):
    paths = jobs.StreamPaths(f"{scratch_dir}/job")
    jobs.retry_stream(file_stream(spark, tables.table_path(sf_dir("sf0.001"), "error_topic")), paths)
    cut = datetime(2026, 3, 10, tzinfo=timezone.utc)
    late = [f for f in glob.glob(f"{paths.pending}/*/*/*.parquet")
            if int(os.path.dirname(f).rpartition("=")[2]) > cut.timestamp() // 3600]
    for name in late:  # deliberately no Parquet any more: reading one would fail
        with open(name, "w") as damaged:
            damaged.write("not a table")
    assert late and jobs.release_due_retries(spark, paths, cut, 1).count() > 0


def test_retries_are_released_once_due(spark, scratch_dir):
    root = sf_dir("sf0.01")
    paths = jobs.StreamPaths(f"{scratch_dir}/job")
    jobs.retry_stream(file_stream(spark, tables.table_path(root, "error_topic")), paths)
    pending = jobs.read_batches(spark, paths.pending, jobs.ROUTED_SCHEMA)
    cut = pending.agg(F.percentile_approx("not_before", 0.5)).first()[0]
    first = jobs.release_due_retries(spark, paths, cut, 1).count()
    again = jobs.release_due_retries(spark, paths, cut, 2).count()
    rest = jobs.release_due_retries(spark, paths, "2100-01-01 00:00:00", 3).count()
    assert first == pending.where(F.col("not_before") <= F.lit(cut)).count()
    assert again == 0
    assert first + rest == pending.count()


def test_validate_stream_outputs(spark, scratch_dir):
    from test_scoring import brute_score
    root = sf_dir("odd")
    paths = jobs.StreamPaths(f"{scratch_dir}/job")
    jobs.validate_stream(file_stream(spark, tables.table_path(root, "answer_topic")), paths)
    rows = jobs.read_batches(spark, paths.validated_rows, jobs.VALIDATED_ROWS_SCHEMA).collect()
    decoded = {(r.topic_partition, r.msg_offset): r for r in topics.decode_answer_messages(spark, root).collect()}
    assert len(rows) == len(decoded)
    for r in rows:
        d = decoded[(r.topic_partition, r.msg_offset)]
        assert r.score == pytest.approx(brute_score(d.expected, d.answer)[3], abs=1e-9)
        route = "accept" if r.score >= 0.5 else ("reask" if d.quality_retries < 2 else "dead")
        assert r.route == route
        assert r.next_quality_retries == d.quality_retries + (1 if route == "reask" else 0)
    published = read_published(spark, paths.validated_topic)
    seqs = [r.seq for r in published.select(F.get_json_object("payload", "$.seq").cast("long").alias("seq")).collect()]
    assert len(seqs) == len(set(seqs)) == sum(r.route == "accept" for r in rows)
    reasks = read_published(spark, paths.request_topic).count()
    assert reasks == sum(r.route == "reask" for r in rows)


def test_word_count_stream_equals_batch_count(spark):
    root = sf_dir("sf0.01")
    streamed = {r.word: r["count"] for r in streams.llm_word_count_stream(spark, root).collect()}
    answers = topics.decode_answer_messages(spark, root).select(F.col("answer").alias("text")).where(
        F.col("text").isNotNull())
    stop = voc.stopword_words(tables.stopword_lines(spark, root))
    batch = {r.word: r["count"] for r in voc.word_counts(voc.tokens(answers, stop), []).collect()}
    assert streamed == batch
    assert duck(root).execute("SELECT count(*) FROM answer_topic").fetchall()[0][0] > 0


def test_admission_rereads_the_result_table_every_batch(spark, scratch_dir):
    root = sf_dir("sf0.01")
    qa = tables.qa_records(spark, root).select(
        F.col("record_no").alias("id"), F.col("question_text").alias("question"),
        F.col("best_answer_text").alias("expected"))
    landing, results_path = f"{scratch_dir}/landing", f"{scratch_dir}/results"
    paths = jobs.StreamPaths(f"{scratch_dir}/job")
    schema = qa.schema
    snapshot = tables.answered_snapshot(spark, root)
    snapshot.write.parquet(results_path)

    def read_results(s):
        return s.read.parquet(results_path)

    qa.where("id <= 250").write.parquet(f"{landing}/a")
    jobs.admit_stream(spark.readStream.schema(schema).parquet(f"{landing}/*"), read_results, paths, "run")
    # Store the second half's first question before its batch arrives.
    second = qa.where("id > 250 AND question IS NOT NULL").orderBy("id").first()
    spark.createDataFrame([(second.question, 1.0, "x", 0)], snapshot.schema).write.mode("append").parquet(
        results_path)
    qa.where("id > 250").write.parquet(f"{landing}/b")
    jobs.admit_stream(spark.readStream.schema(schema).parquet(f"{landing}/*"), read_results, paths, "run")
    published = read_published(spark, paths.request_topic).select(
        F.get_json_object("payload", "$.id").cast("long").alias("id"),
        F.get_json_object("payload", "$.request_id").alias("request_id"),
        F.get_json_object("payload", "$.question").alias("question"))
    rows = published.collect()
    stored = {r.question for r in read_results(spark).collect()}
    assert second.id not in {r.id for r in rows}
    assert not any(r.question in stored for r in rows if r.question is not None)
    assert len({r.request_id for r in rows}) == len(rows)
    want = qa.join(snapshot, qa["question"] == snapshot["question"], "left_anti").where(
        F.col("id") != second.id).count()
    assert len(rows) == want


def test_command_line_stream_job(spark, scratch_dir):
    from answerscope.__main__ import main
    root = sf_dir("odd")
    landing = f"{scratch_dir}/landing"
    tables.topic(spark, root, "error_topic").write.parquet(f"{landing}/a")
    work = f"{scratch_dir}/work"
    main(["stream", "error_kinds_hourly", "--path", f"{landing}/*", "--work", work, "--once"])
    table = versioned.read_latest(spark, f"{work}/table",
                                  spark.createDataFrame([], streams.HOURLY_ERRORS_SCHEMA).schema)
    assert_same(table.select("hour_start", "error", "n_errors", "n_dead"), root, streams.ERROR_KINDS_HOURLY_SQL)


def test_retries_of_an_hour_lie_in_few_files(spark, scratch_dir):
    # Made-up errors, spread over 40 hours.
    spark.range(2000).selectExpr(
        "0 AS topic_partition", "id AS msg_offset", "timestamp_seconds(1772409600 + 72 * id) AS created_at",
        "to_json(named_struct('request_id', string(id), 'retries', 1)) AS payload").write.parquet(f"{scratch_dir}/in/error_topic.parquet")
    rows = streams.route_errors_for_retry(spark, f"{scratch_dir}/in", f"{scratch_dir}/work")
    pending = spark.read.parquet(f"{scratch_dir}/work/pending")
    assert rows.count() == pending.count() == 2000
    assert len(pending.inputFiles()) <= 41 + int(spark.conf.get("spark.sql.shuffle.partitions"))
