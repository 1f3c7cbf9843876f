"""The export command writes every output for readers outside Spark."""

from __future__ import annotations

from answerscope.__main__ import main
from answerscope.plans import questions, topics, vocabulary
from table_compare import sf_dir


def test_export_writes_all_outputs(spark, scratch_dir):
    root, out = sf_dir("odd"), f"{scratch_dir}/out"
    main(["export", "--root", root, "--out", out])
    words = spark.read.text(f"{out}/top_words").where("corpus = 'llm'")
    ranked = vocabulary.top_words_by_corpus(spark, root).where("corpus = 'llm'").collect()
    assert {r.value for r in words.collect()} == {f"{r.word}\t{r['count']}" for r in ranked}
    assert {r.corpus for r in spark.read.text(f"{out}/corpora").select("corpus").distinct().collect()} == {"human", "llm"}
    checked = questions.qa_record_validation(spark, root)
    assert spark.read.parquet(f"{out}/clean").count() == checked.where("valid").count()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == checked.where("NOT valid").count() and "reasons" in quarantine.columns
    assert spark.read.parquet(f"{out}/rejects").count() == topics.reject_bad_messages(spark, root).count()


def test_a_common_question_is_split_across_tasks(spark):
    """Made-up export for the test: a third of the records hold one question."""
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        qa = spark.range(60_000, numPartitions=8).selectExpr(
            "id AS record_no", "'q' AS question_id", "'a' AS best_answer_text",
            "CASE WHEN id % 3 = 0 THEN 'hot' ELSE concat('text ', id DIV 2) END AS question_text")
        checked = questions.validate_records(qa)
        checked.collect()
        assert "skew=true" in checked._jdf.queryExecution().executedPlan().toString()
        assert checked.where("valid").count() == qa.select("question_text").distinct().count()
    finally:
        for name in ("adaptive.skewJoin.skewedPartitionThresholdInBytes", "adaptive.skewJoin.skewedPartitionFactor",
                     "adaptive.advisoryPartitionSizeInBytes", "autoBroadcastJoinThreshold"):
            spark.conf.unset(f"spark.sql.{name}")
