"""The closed loop takes up what the topics left open, and nothing else."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from answerscope.plans import pipeline
from answerscope.streaming import jobs

START = datetime(2026, 3, 2)


def counting_factory():
    """Stub model for the tests: answers with the question itself."""
    def factory(model):
        return lambda prompt: prompt
    return factory


def _tables(spark, root, records, questions=(), stored=()):
    """Write input tables; ``records`` holds (topic, minute, payload fields), all made up for the test."""
    spark.createDataFrame(
        [(n, str(n), q, "t", a) for n, q, a in questions],
        "record_no long, question_id string, question_text string, question_title string, best_answer_text string",
    ).write.parquet(f"{root}/qa_records.parquet")
    spark.createDataFrame(list(stored), "question string, score double, llm_response string, retries int").write.parquet(
        f"{root}/answered_snapshot.parquet")
    for topic in ("request_topic", "error_topic", "answer_topic", "validated_topic"):
        rows = [(0, k, START + timedelta(minutes=minute), json.dumps(payload))
                for k, (name, minute, payload) in enumerate(records) if name == topic]
        spark.createDataFrame(rows, "topic_partition int, msg_offset long, created_at timestamp, payload string").write.parquet(
            f"{root}/{topic}.parquet")


def test_only_open_errors_are_tried_again(spark, scratch_dir):
    def record(topic, minute, request, **more):
        return topic, minute, {"request_id": request, "id": 1, "question": f"about {request}", "retries": 1, **more}
    _tables(spark, f"{scratch_dir}/in", [
        record("error_topic", 1, "answered"), record("answer_topic", 2, "answered", answer="x", expected="x y z"),
        record("error_topic", 1, "retried"), record("request_topic", 2, "retried"),
        record("request_topic", 1, "failed"), record("error_topic", 2, "failed"),
        record("error_topic", 3, "spent", retries=5),
    ], [(1, "listed", "listed")], [("listed", 1.0, "listed", 0)])
    work = f"{scratch_dir}/loop"
    pipeline.answer_loop(spark, f"{scratch_dir}/in", counting_factory(), work_dir=work)
    asked = [r.request_id for r in spark.read.parquet(f"{work}/round=0001/outcomes").collect()]
    assert sorted(asked) == ["failed", "retried"]


def test_the_newest_answer_wins_unless_a_newer_one_is_validated(spark, scratch_dir):
    def answer(minute, request, question, text):
        return "answer_topic", minute, {"request_id": request, "id": 1, "question": question, "answer": text, "expected": text}
    def validated(minute, seq, question):
        return "validated_topic", minute, {"seq": seq, "id": 1, "question": question, "generated_answer": "validated",
                                           "score": 0.9, "retries": 0}
    _tables(spark, f"{scratch_dir}/in", [
        answer(5, "a", "twice answered", "newer"), answer(1, "z", "twice answered", "older"),
        answer(1, "b", "validated later", "stale"), validated(2, 7, "validated later"),
        answer(3, "c", "validated before", "fresh"), validated(2, 8, "validated before"),
    ], [(1, "twice answered", None)], [("twice answered", 0.6, "stored", 0)])
    table = pipeline.answer_loop(spark, f"{scratch_dir}/in", counting_factory(), work_dir=f"{scratch_dir}/loop").collect()
    # "listed" texts are stored already, so the model is asked nothing here.
    assert {r.question: r.llm_response for r in table} == {
        "twice answered": "newer", "validated later": "validated", "validated before": "fresh"}


def test_a_repeated_question_is_asked_once_in_bulk(spark, scratch_dir):
    big = 9007199254740993  # not exact as a double
    _tables(spark, f"{scratch_dir}/in", [], [(big, "same", "x"), (2, "same", "y"), (3, None, "z")])
    calls = spark.sparkContext.accumulator(0)

    def factory(model):
        def reply(prompt):
            calls.add(1)
            return prompt
        return reply
    out = {r.id: (r.answer, r.error) for r in pipeline.generate_answers_batch(spark, f"{scratch_dir}/in", factory).collect()}
    assert out == {big: ("same", None), 2: ("same", None), 3: (None, "NO_QUESTION")}
    assert calls.value == 1


def test_accepted_answers_are_numbered_above_the_topic_and_budgets_travel(spark, scratch_dir):
    # Made-up answers for the test; the last payload is cut short.
    def payload(request, answer, **more):
        return json.dumps({"request_id": request, "id": 1, "question": "q", "expected": "right answer", "answer": answer, **more})
    rows = [(0, 1, START, payload("good", "right answer")), (0, 2, START, payload("poor", "no", quality_retries=2, max_flink_retries=4)),
            (0, 3, START, payload("bad", "no", quality_retries=2)), (0, 4, START, '{"id": 1')]
    schema = "topic_partition int, msg_offset long, created_at timestamp, payload string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/answers")
    sent = {}

    def send(topic, messages, batch):
        sent.setdefault(topic, []).extend(messages.collect())
    paths = jobs.StreamPaths(f"{scratch_dir}/job")
    query = jobs.start("validate_answers", spark.readStream.schema(schema).parquet(f"{scratch_dir}/answers"), paths,
                       available_now=True, last_seq=440, send=send)
    query.awaitTermination()
    assert [r.seq > 440 for r in sent["validated_topic"]] == [True]
    assert [(r.request_id, r.quality_retries, r.max_flink_retries) for r in sent["request_topic"]] == [("poor", 3, 4)]
    assert [r.request_id for r in spark.read.parquet(paths.dead_letters).collect()] == ["bad"]
    assert [r.msg_offset for r in spark.read.parquet(paths.rejects).collect()] == [4]


def test_each_request_is_asked_again_within_its_own_budget(spark, scratch_dir):
    # Made-up requests; the stub never gives the expected words, so every answer is poor.
    _tables(spark, f"{scratch_dir}/in", [
        ("request_topic", 1, {"request_id": name, "id": 1, "question": name, "expected": "other words", "max_flink_retries": budget})
        for name, budget in (("none", 0), ("three", 3))], [(1, "listed", "listed")], [("listed", 1.0, "listed", 0)])
    work = f"{scratch_dir}/loop"
    pipeline.answer_loop(spark, f"{scratch_dir}/in", counting_factory(), work_dir=work)
    asked = [r.request_id for r in spark.read.parquet(f"{work}/round=*/outcomes").collect()]
    assert sorted(asked) == ["none"] + 4 * ["three"]


def test_the_model_gets_the_prefix(spark, scratch_dir):
    _tables(spark, f"{scratch_dir}/in", [], [(1, "why", "x")])
    rows = pipeline.generate_answers_batch(spark, f"{scratch_dir}/in", counting_factory(), prefix="Briefly: ").collect()
    assert [r.answer for r in rows] == ["Briefly: why"]
