"""Model calls: one outcome per request, screening before the model, retry budget."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from answerscope.operators.inference import CONNECTION_FAILED, generate_answers
from answerscope.plans import pipeline
from answerscope.streaming import jobs
from table_compare import sf_dir


def padded_echo_factory():
    """Stub model for the tests: replies with the prompt wrapped in white space.

    Built inside a function so Spark ships it to the Python workers by value.
    """
    def factory(model):
        def reply(prompt):
            if "overload" in prompt.lower() or "quota" in prompt.lower():
                raise AssertionError("screened prompts must never reach the model")
            return "\n  " + prompt + " \t"
        return reply
    return factory


def always_down_factory():
    """Stub model for the tests: every call fails with a made-up outage."""
    def factory(model):
        def reply(prompt):
            raise ConnectionError("made-up outage for the test")
        return reply
    return factory


def test_replies_are_stripped_and_failures_captured(spark):
    df = spark.createDataFrame([(1, "why?"), (2, None)], "id long, question string")
    out = {r.id: (r.answer, r.error) for r in generate_answers(df, padded_echo_factory()).collect()}
    assert out[1] == ("why?", None)
    assert out[2][0] is None and out[2][1] is not None
    down = generate_answers(df, always_down_factory()).collect()
    assert {r.error for r in down if r.id == 1} == {CONNECTION_FAILED}


def test_screening_happens_before_the_model(spark):
    rows = [("r1", 1, "quota and OVERLOAD", "e", 0, 0), ("r2", 2, "a quotation", "e", 0, 0),
            ("r3", 3, "plain question", "e", 0, 0)]
    req = spark.createDataFrame(rows, "request_id string, id long, question string, expected string, "
                                      "retries int, quality_retries int")
    out = {r.request_id: (r.answer, r.error) for r in jobs.answer_outcomes(req, padded_echo_factory()).collect()}
    assert out == {"r1": (None, "OVERLOAD"), "r2": (None, "QUOTA_LIMIT"), "r3": ("plain question", None)}


def test_a_model_that_always_fails_gets_five_attempts(spark, scratch_dir):
    src = sf_dir("sf0.001")
    for name in ("qa_records", "answered_snapshot", "request_topic", "error_topic", "answer_topic",
                 "validated_topic"):
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if name == "qa_records":
            df = df.where("record_no = 1").withColumn("question_text", F.lit("plain question"))
        else:
            df = df.limit(0)
        df.write.parquet(f"{scratch_dir}/in/{name}.parquet")
    work = f"{scratch_dir}/loop"
    table = pipeline.answer_loop(spark, f"{scratch_dir}/in", always_down_factory(), work_dir=work)
    assert table.count() == 0
    rounds = sorted(glob.glob(os.path.join(work, "round=*")))
    attempts = sum(spark.read.parquet(f"{r}/outcomes").count() for r in rounds)
    dead = sum(spark.read.parquet(f"{r}/dead_errors").count() for r in rounds)
    errors = sum(spark.read.parquet(f"{r}/outcomes").where("error IS NOT NULL").count() for r in rounds)
    assert (attempts, errors, dead) == (5, 5, 1)
    last = spark.read.parquet(f"{rounds[-1]}/dead_errors").first()
    assert last.retries == 5 and last.error == CONNECTION_FAILED


def test_answer_stream_calls_the_model_once_per_request(spark, scratch_dir):
    from answerscope.sources import tables
    from answerscope.sources.topic_io import file_stream, read_published

    root = sf_dir("sf0.01")
    paths = jobs.StreamPaths(f"{scratch_dir}/job")
    jobs.answer_stream(file_stream(spark, tables.table_path(root, "request_topic")), padded_echo_factory(), paths)
    outcomes = spark.read.parquet(paths.outcomes)
    keys = outcomes.select("topic_partition", "msg_offset")
    assert keys.count() == keys.distinct().count()
    requests = spark.read.parquet(tables.table_path(root, "request_topic"))
    decoded = requests.select("topic_partition", "msg_offset").distinct()
    assert keys.count() <= decoded.count()
    n_answers = outcomes.where("error IS NULL").count()
    n_errors = outcomes.where("error IS NOT NULL").count()
    assert read_published(spark, paths.answer_topic).count() == n_answers
    assert read_published(spark, paths.error_topic).count() == n_errors
    # Replaying batch 0 reuses its written outcomes: a model that always fails changes nothing.
    batch = spark.read.parquet(paths.outcomes).drop("answer", "error", "batch")
    jobs.answer_handler(paths, always_down_factory())(batch, 0)
    assert spark.read.parquet(paths.outcomes).where("error IS NULL").count() == n_answers


def echo_factory():
    """Stub model for the tests: replies with the prompt itself."""
    def factory(model):
        return lambda prompt: prompt
    return factory


def test_closed_loop_fates(spark, scratch_dir):
    src = sf_dir("sf0.001")
    # Made-up export for the test: question 1 is screened by the quota rule, question 2's expected
    # answer equals the echo, question 3's expected answer never matches.
    qa = spark.createDataFrame([
        (1, "q1", "any quota left?", "t", "yes"),
        (2, "q2", "echo me back please", "t", "echo me back please"),
        (3, "q3", "short", "t", "a much longer expected answer with many other words in it"),
    ], "record_no long, question_id string, question_text string, question_title string, best_answer_text string")
    qa.write.parquet(f"{scratch_dir}/in/qa_records.parquet")
    for name in ("answered_snapshot", "request_topic", "error_topic", "answer_topic", "validated_topic"):
        spark.read.parquet(f"{src}/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    work = f"{scratch_dir}/loop"
    table = pipeline.answer_loop(spark, f"{scratch_dir}/in", echo_factory(), work_dir=work).collect()
    assert [(r.question, r.score, r.llm_response) for r in table] == [
        ("echo me back please", 1.0, "echo me back please")]
    rounds = sorted(glob.glob(os.path.join(work, "round=*")))
    gated = spark.read.parquet(*[f"{r}/gated" for r in rounds])
    short = gated.where("question = 'short'").orderBy("quality_retries").collect()
    assert [(r.quality_retries, r.route) for r in short] == [(0, "reask"), (1, "reask"), (2, "dead")]
    dead = spark.read.parquet(*[f"{r}/dead_errors" for r in rounds]).collect()
    assert [(r.question, r.error, r.retries) for r in dead] == [("any quota left?", "QUOTA_LIMIT", 5)]


def test_prompt_styles_are_scored_once_for_rows_and_report(spark, scratch_dir):
    # Made-up export for the test, with a repeated record and records that hold no question or no answer.
    qa = spark.createDataFrame([
        (1, "q1", "echo me back", "t", "echo me back"), (1, "q1", "echo me back", "t", "echo me back"),
        (2, "q2", None, "t", "an answer"), (3, "q3", "  ", "t", "an answer"), (4, "q4", "no answer?", "t", None),
    ], "record_no long, question_id string, question_text string, question_title string, best_answer_text string")
    qa.write.parquet(f"{scratch_dir}/in/qa_records.parquet")
    work = f"{scratch_dir}/styles"
    scored = pipeline.compare_prompt_styles(spark, f"{scratch_dir}/in", echo_factory(), "Briefly:", work=work)
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "regexp" not in plan  # the scores are read, not worked out again
    rows = scored.collect()
    assert sorted((r.id, r.style, r.prompt, r.answer, r.error) for r in rows) == 2 * [
        (1, "brief", "Briefly:\necho me back", "Briefly:\necho me back", None)] + 2 * [
        (1, "plain", "echo me back", "echo me back", None)]
    means = {r.style: (r.mean_score, r.n_failed) for r in spark.read.parquet(f"{work}/report").collect()}
    assert means == {r.style: (r.score, 0) for r in rows} and means["plain"] == (1.0, 0)
