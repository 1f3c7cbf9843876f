"""Question-list jobs against their DuckDB statements, and properties of sampling and admission."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from answerscope.plans import questions as plans
from answerscope.sources import tables
from table_compare import assert_same, duck, sf_dir

CASES = [
    (plans.assign_question_ids, plans.ASSIGN_QUESTION_IDS_SQL),
    (plans.question_list, plans.QUESTION_LIST_SQL),
    (plans.question_count, plans.QUESTION_COUNT_SQL),
    (plans.already_answered_questions, plans.ALREADY_ANSWERED_QUESTIONS_SQL),
    (plans.unrequested_questions, plans.UNREQUESTED_QUESTIONS_SQL),
    (plans.results_coverage, plans.RESULTS_COVERAGE_SQL),
    (plans.case_variant_questions, plans.CASE_VARIANT_QUESTIONS_SQL),
    (plans.duplicate_qa_records, plans.DUPLICATE_QA_RECORDS_SQL),
    (plans.qa_record_validation, plans.QA_RECORD_VALIDATION_SQL),
    (plans.orphan_results, plans.ORPHAN_RESULTS_SQL),
    (plans.conversation_qa_pairs, plans.CONVERSATION_QA_PAIRS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    root = sf_dir(sf)
    assert_same(job(spark, root), root, sql)


def test_sample_is_repeatable_and_in_range(spark):
    root = sf_dir("sf0.01")
    a = plans.sample_questions(spark, root).orderBy("draw").collect()
    b = plans.sample_questions(spark, root).orderBy("draw").collect()
    c = plans.sample_questions(spark, root, seed=8).orderBy("draw").collect()
    n_records = tables.qa_records(spark, root).count()
    assert [r.draw for r in a] == list(range(1000))
    assert a == b
    assert [r.id for r in a] != [r.id for r in c]
    assert all(1 <= r.id <= n_records for r in a)
    listed = {r.id: (r.question, r.expected) for r in plans.question_list(spark, root).collect()}
    assert all(listed[r.id] == (r.question, r.expected) for r in a)


def test_sample_is_roughly_uniform(spark):
    root = sf_dir("sf0.001")
    draws = plans.sample_questions(spark, root, n=20000, seed=3).groupBy("id").count().collect()
    n_records = tables.qa_records(spark, root).count()
    expected = 20000 / n_records
    chi2 = sum((r["count"] - expected) ** 2 / expected for r in draws)
    chi2 += (n_records - len(draws)) * expected
    # 49 degrees of freedom: the 99.9th percentile is about 86.
    assert chi2 < 86


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_admit_partitions_the_export_with_already_answered(spark, sf):
    root = sf_dir(sf)
    admitted = plans.admit_unanswered_questions(spark, root, run_id="run1").collect()
    answered = plans.already_answered_questions(spark, root).collect()
    ids = [r.id for r in admitted] + [r.record_no for r in answered]
    all_ids = [r.record_no for r in tables.qa_records(spark, root).select("record_no").collect()]
    assert sorted(ids) == sorted(all_ids)
    assert len({r.request_id for r in admitted}) == len(admitted)
    stored = {r.question for r in tables.answered_snapshot(spark, root).select("question").collect()}
    assert not any(r.question in stored for r in admitted if r.question is not None)
    assert all((r.retries, r.quality_retries, r.max_flink_retries) == (0, 0, 2) for r in admitted)
    want = duck(root).execute(
        "SELECT record_no, question_text, best_answer_text FROM qa_records q WHERE NOT EXISTS "
        "(SELECT 1 FROM answered_snapshot s WHERE s.question = q.question_text)").fetchall()
    assert sorted((r.id, r.question, r.expected) for r in admitted) == sorted(want)
    other_run = plans.admit_unanswered_questions(spark, root, run_id="run2").collect()
    assert not {r.request_id for r in admitted} & {r.request_id for r in other_run}


def test_empty_export_stops_admission(spark, scratch_dir):
    for name in ("qa_records", "answered_snapshot"):
        src = tables.read_table(spark, sf_dir("sf0.001"), name)
        (src.limit(0) if name == "qa_records" else src).write.parquet(f"{scratch_dir}/{name}.parquet")
    from answerscope.operators.questions import EmptyQuestionList
    with pytest.raises(EmptyQuestionList):
        plans.admit_unanswered_questions(spark, scratch_dir)


def test_rescore_matches_brute_force(spark):
    from test_scoring import brute_score
    root = sf_dir("odd")
    rows = plans.rescore_results_table(spark, root).collect()
    pairs = duck(root).execute(
        "SELECT s.question, q.record_no, s.score, q.best_answer_text, s.llm_response FROM answered_snapshot s "
        "JOIN qa_records q ON q.question_text = s.question").fetchall()
    assert len(rows) == len(pairs)
    got = {(r.question, r.record_no): r for r in rows}
    for question, record_no, stored, ref, gen in pairs:
        r = got[(question, record_no)]
        want = brute_score(ref, gen)[3]
        assert r.new_score == pytest.approx(want, abs=1e-9)
        assert r.stored_score == stored
        assert (r.delta is None) == (stored is None)


def test_validation_writes_clean_and_quarantine(spark, scratch_dir):
    qa = tables.qa_records(spark, sf_dir("odd"))
    plans.write_validated_records(qa, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine")
    clean = spark.read.parquet(f"{scratch_dir}/clean")
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert clean.count() + quarantine.count() == qa.count()
    assert quarantine.where(F.size("reasons") == 0).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rescore_matches_sql(spark, sf):
    root = sf_dir(sf)
    assert_same(plans.rescore_results_table(spark, root), root, plans.RESCORE_RESULTS_TABLE_SQL)


def test_absent_columns_get_placeholders(spark):
    from answerscope.operators.questions import to_question_list
    df = spark.createDataFrame([(1, "q", ""), (2, None, None)], "id long, question_text string, best_answer_text string")
    assert [tuple(r) for r in to_question_list(df).orderBy("id").collect()] == [(1, "q", ""), (2, None, None)]
    no_question = df.drop("question_text")
    assert [r.question for r in to_question_list(no_question).orderBy("id").collect()] == ["PREGUNTA_1", "PREGUNTA_2"]
    no_answer = df.drop("best_answer_text")
    assert {r.expected for r in to_question_list(no_answer).collect()} == {"RESPUESTA_ESPERADA"}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_question_text_variants_match_sql(spark, sf):
    root = sf_dir(sf)
    assert_same(plans.question_text_variants(spark, root), root, plans.QUESTION_TEXT_VARIANTS_SQL)
