"""Hand-worked edge cases of decoding, routing, skipping, upserting and the quality gate."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from answerscope.operators import messages as msg
from answerscope.operators import routing
from answerscope.operators.questions import skip_answered
from answerscope.sources import versioned
from answerscope.streaming import jobs

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _topic(spark, payloads):
    rows = [(i, 0, T0, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "msg_offset long, topic_partition int, created_at timestamp, payload string")


def test_validated_answer_key_precedence(spark):
    # Made-up validated messages for the test.
    payloads = [
        '{"seq": 1, "id": 1, "question": "q", "score": 1, "retries": 0, "generated_answer": "g", "answer": "a"}',
        '{"seq": 2, "id": 1, "question": "q", "score": 1, "retries": 0, "answer": "a"}',
        '{"seq": 3, "id": 1, "question": "q", "score": 1, "retries": 0, "generated_answer": null, "answer": "a"}',
        "{bad",
    ]
    df = _topic(spark, payloads)
    got = {r.msg_offset: r.answer for r in msg.decode_validated(df).collect()}
    assert got == {0: "g", 1: "a", 2: None}
    rejects = {r.msg_offset: r.reason for r in msg.rejects(df, "validated_topic").collect()}
    assert rejects == {3: "not_json"}


def test_error_defaults_and_delays(spark):
    # Made-up error messages for the test.
    payloads = [
        '{"id": 1, "question": "q", "error": "OVERLOAD", "retries": 1}',
        '{"id": 1, "question": "q", "error": "OVERLOAD", "retries": 4}',
        '{"id": 1, "question": "q", "error": "QUOTA_LIMIT", "retries": 2}',
        '{"id": 1, "question": "q"}',
        '{"id": 1, "question": "q", "error": "LLM_CONNECTION_FAILED", "retries": 5}',
    ]
    routed = {r.msg_offset: r for r in jobs.route_errors(_topic(spark, payloads)).collect()}
    assert 2.5 <= routed[0].delay_s <= 3.5 and routed[0].route == "retry"
    assert 4.0 <= routed[1].delay_s <= 8.0
    assert routed[2].delay_s == 10.0
    assert (routed[3].error, routed[3].retries, routed[3].delay_s) == ("Unknown", 0, 3.0)
    assert routed[4].route == "dead" and routed[4].delay_s is None and routed[4].not_before is None
    assert routed[2].not_before == T0 + dt.timedelta(seconds=10)


def test_triage_rule_order(spark):
    df = spark.createDataFrame([("quota and OVERLOAD",), ("a quotation",), ("fine",), (None,)], "q string")
    got = [r.label for r in df.select(routing.triage_label(F.col("q")).alias("label")).collect()]
    assert got == ["OVERLOAD", "QUOTA_LIMIT", None, None]


def test_skip_is_case_sensitive(spark):
    stored = spark.createDataFrame([("Why?",)], "question string")
    incoming = spark.createDataFrame([(1, "Why?"), (2, "why?"), (3, "why?"), (4, None)], "id long, question string")
    assert sorted(r.id for r in skip_answered(incoming, stored).collect()) == [2, 3, 4]


def test_upsert_keeps_latest_and_ignores_replays(spark):
    schema = "question string, score double, llm_response string, retries int, seq long, " \
             "topic_partition int, msg_offset long"
    empty = spark.createDataFrame([], schema)
    first = spark.createDataFrame([("q", 0.9, "a1", 0, 1, 0, 10)], schema)
    second = spark.createDataFrame([("q", 0.6, "a2", 1, 2, 0, 11)], schema)
    table = versioned.merge_latest(empty, first, ["question"], jobs.RESULT_ORDER)
    table = versioned.merge_latest(table, second, ["question"], jobs.RESULT_ORDER)
    replayed = versioned.merge_latest(table, first, ["question"], jobs.RESULT_ORDER)
    for t in (table, replayed):
        assert [(r.score, r.llm_response, r.seq) for r in t.collect()] == [(0.6, "a2", 2)]


@pytest.mark.parametrize("score,quality_retries,route", [
    (0.5, 0, "accept"), (0.4, 1, "reask"), (0.4, 2, "dead"), (0.49, 0, "reask"),
])
def test_quality_gate_routes(spark, score, quality_retries, route):
    df = spark.createDataFrame([(score, quality_retries)], "s double, qr int")
    assert df.select(routing.quality_route(F.col("s"), F.col("qr")).alias("route")).first().route == route


def test_gate_raises_the_reask_counter(spark):
    # Made-up answers: an exact copy scores 1, an unrelated reply scores below the threshold.
    rows = [("same words here", "same words here", 2), ("the cat sat down", "totally unrelated reply text", 0),
            ("the cat sat down", "totally unrelated reply text", 1),
            ("the cat sat down", "totally unrelated reply text", 2)]
    gated = jobs.gate_answers(spark.createDataFrame(rows, "expected string, answer string, quality_retries int"))
    got = [(r.route, r.next_quality_retries) for r in gated.collect()]
    assert got == [("accept", 2), ("reask", 1), ("reask", 2), ("dead", 2)]


def test_kafka_records_map_to_topic_records(spark):
    from answerscope.sources.topic_io import TOPIC_SCHEMA, from_kafka_records, to_messages
    # Made-up Kafka rows with the columns the Kafka source produces.
    kafka = spark.createDataFrame(
        [(b"k", bytearray('{"id": 7, "question": "q"}'.encode()), "validated_topic", 2, 41, T0, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int")
    records = from_kafka_records(kafka)
    assert records.schema.fieldNames() == ["topic_partition", "msg_offset", "created_at", "payload"]
    assert {f.name: f.dataType for f in records.schema} == {f.name: f.dataType for f in TOPIC_SCHEMA}
    row = msg.decode_validated(records).first()
    assert (row.topic_partition, row.msg_offset, row.id, row.question) == (2, 41, 7, "q")
    out = to_messages(spark.createDataFrame([(1, None)], "id long, answer string")).first().payload
    assert out == '{"id":1,"answer":null}'


def test_released_retries_keep_both_counters(spark, scratch_dir):
    # Made-up error message of a question already re-asked once.
    df = _topic(spark, ['{"request_id": "r", "id": 3, "question": "q", "error": "QUOTA_LIMIT", '
                        '"retries": 2, "quality_retries": 1, "expected": "e"}'])
    paths = jobs.StreamPaths(f"{scratch_dir}/job")
    jobs.retry_handler(paths)(jobs.route_errors(df), 0)
    jobs.release_due_retries(spark, paths, "2100-01-01 00:00:00", 1)
    out = spark.read.text(f"{paths.request_topic}/batch=000000000001")
    row = out.select(F.from_json("value", "request_id string, retries int, quality_retries int, "
                                          "max_flink_retries int").alias("m")).first().m
    assert (row.request_id, row.retries, row.quality_retries, row.max_flink_retries) == ("r", 2, 1, 2)


def test_an_update_rewrites_only_the_buckets_it_touches(spark, scratch_dir):
    path, columns = f"{scratch_dir}/table", "question string, n long"
    rows = [(f"q{k}", k) for k in range(500)] + [(None, -1)]
    schema = spark.createDataFrame([], columns).schema
    assert versioned.upsert(spark.createDataFrame(rows, schema), path, 0, ["question"])
    before = versioned.bucket_paths(spark, path)
    assert versioned.upsert(spark.createDataFrame([("q7", 1000)], schema), path, 1, ["question"])
    assert not versioned.upsert(spark.createDataFrame([("q7", 2000)], schema), path, 1, ["question"])
    after = versioned.bucket_paths(spark, path)
    assert sum(before[k] != after[k] for k in before) == 1
    assert versioned.upsert(spark.createDataFrame([], schema), path, 2, ["question"])
    want = {**dict(rows), "q7": 1000}
    got = versioned.read_latest(spark, path, schema).collect()
    assert len(got) == len(want) and dict(map(tuple, got)) == want
