"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import os
import subprocess
import sys

from answerscope.operators.attempts import newest_attempts, open_reasks, open_retries
from answerscope.operators.numbering import number_rows
from answerscope.operators.questions import skip_answered
from answerscope.plans import questions, topics, vocabulary
from answerscope.streaming import jobs
from table_compare import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_top_words_broadcasts_stopwords_and_limits_before_shuffle(spark):
    plan = plan_text(vocabulary.top_words_by_corpus(spark, sf_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert plan.count("WindowGroupLimit") >= 2
    assert "partial_count" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "ReadSchema: struct<best_answer_text:string>" in plan


def test_global_top_words_use_distributed_top_k(spark):
    plan = plan_text(vocabulary.top_words_documents(spark, sf_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_token_lists_need_no_shuffle(spark):
    plan = plan_text(vocabulary.clean_tokens_per_answer(spark, sf_dir("sf0.01")), "simple")
    assert "Exchange hashpartitioning" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_scoring_stays_in_the_jvm_and_shuffles_only_numbers(spark):
    plan = plan_text(topics.score_answer_topic(spark, sf_dir("sf0.01")), "simple")
    assert not any(node in plan for node in PYTHON_NODES)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1
    assert "payload" not in exchanges[0] and "expected" not in exchanges[0]


def test_only_model_calls_run_python(spark):
    root = sf_dir("sf0.01")
    for job in (topics.request_lifecycle, topics.late_records, questions.admit_unanswered_questions,
                vocabulary.top_bigrams_by_corpus, vocabulary.approx_top_words):
        assert not any(node in plan_text(job(spark, root)) for node in PYTHON_NODES), job.__name__


def test_id_aggregations_combine_before_the_shuffle(spark):
    plan = plan_text(topics.question_failure_rate(spark, sf_dir("sf0.01")))
    assert "partial_count" in plan


def test_the_command_line_lists_the_jobs():
    """Run as a module, the way a user does."""
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-m", "answerscope", "list"], cwd=repo, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr
    assert "top_words_by_corpus" in done.stdout.split()


def test_a_sample_moves_only_the_texts_it_draws(spark):
    plan = plan_text(questions.sample_questions(spark, sf_dir("sf0.01")), "simple")
    texts = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line]
    assert texts and not any("question_text" in line for line in texts)
    # The scan with the texts meets the drawn records before any shuffle by key.
    assert "BroadcastHashJoin [record_no" in plan


def test_admission_reads_the_result_table_without_a_shuffle(spark, scratch_dir):
    stored = spark.read.parquet(f"{sf_dir('sf0.01')}/answered_snapshot.parquet").select("question")
    known = stored.first().question
    batch = spark.createDataFrame([(1, known, "x"), (2, "never asked before", "y"), (3, None, "z")],
                                  "id long, question string, expected string")
    sent = []

    def send(topic, rows, batch_id):
        sent.append((plan_text(rows, "simple"), sorted(r.id for r in rows.collect())))
    jobs.admit_handler(jobs.StreamPaths(scratch_dir), lambda s: stored, "run", send)(batch, 0)
    (plan, ids), = sent
    assert ids == [2, 3]
    lines = plan.splitlines()
    scan = next(k for k, line in enumerate(lines) if "answered_snapshot" in line)
    join = max(k for k, line in enumerate(lines[:scan]) if "LeftSemi" in line)
    assert "BroadcastHashJoin" in lines[join] and not any("Exchange" in line for line in lines[join:scan])


def test_texts_of_a_topic_are_never_sent_whole_to_the_driver(spark, scratch_dir):
    # Made-up messages whose repeated texts take little room in files.
    spark.range(200).selectExpr(
        "0 AS topic_partition", "id AS msg_offset", "timestamp'2026-03-02 00:00:00' AS created_at",
        "to_json(named_struct('request_id', string(id), 'id', id, 'question', 'q', 'expected', repeat('x y ', 200), "
        "'answer', 'no')) AS payload").write.parquet(f"{scratch_dir}/topic")
    topic = spark.read.parquet(f"{scratch_dir}/topic")
    qa = topic.selectExpr("msg_offset AS record_no", "payload AS best_answer_text")
    for found in (open_reasks(topic, topic.limit(0), topic), open_retries(newest_attempts(topic, topic, topic), topic, qa)):
        assert "Broadcast" not in plan_text(found, "simple")
        assert found.count() == 200


def test_questions_and_numbered_rows_are_not_broadcast(spark, scratch_dir):
    spark.range(200).selectExpr("id", "concat(repeat('why ', 200), id) AS question").write.parquet(f"{scratch_dir}/listed")
    listed = spark.read.parquet(f"{scratch_dir}/listed")
    rest = skip_answered(listed, listed.where("id < 150"))
    assert "Broadcast" not in plan_text(rest, "simple") and rest.count() == 50
    numbered = number_rows(listed, [listed["id"].asc()])
    lines = plan_text(numbered, "simple").splitlines()
    sent = next(k for k, line in enumerate(lines) if "BroadcastExchange" in line)
    assert "Window" in "".join(lines[sent:sent + 4])  # the start of each range, not the rows
    assert all(r.row_no == r.id + 1 for r in numbered.collect())


def test_each_message_is_parsed_once(spark):
    """Filters on payload fields must not copy the parser: one parse for each scan of a topic."""
    root = sf_dir("sf0.001")
    for job in (topics.score_histogram, topics.daily_score_trend, topics.score_vs_retries, topics.approx_score_quantiles_daily,
                topics.score_by_question, topics.results_snapshot_diff, topics.repeated_first_requests,
                topics.question_failure_rate, topics.latest_answer_per_question, topics.approx_distinct_questions_daily,
                questions.unrequested_questions, topics.dedupe_requests, topics.attempt_gaps, topics.request_lifecycle,
                topics.requests_without_outcome, topics.dead_letter_report, topics.reject_bad_messages):
        plan = job(spark, root)._jdf.queryExecution().optimizedPlan().toString()
        assert 0 < plan.count("parseJson") <= plan.count("Generate explode(transform("), job.__name__
