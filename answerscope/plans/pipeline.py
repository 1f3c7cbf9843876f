"""The question-answering loop as batch jobs: bulk generation and the closed loop.

``answer_loop`` runs the whole loop in rounds until no request is left:
admit unanswered questions, screen and ask the model, route failures back
(or to dead letters), score answers at the quality gate, re-ask poor ones
within the budget, and upsert accepted answers into the result table. Every
surviving request raises either its error counter or its re-ask counter in
each round, so the number of rounds is bounded by
``(max_retries + 1) * (budget + 1)``. Each round's tables are written to the
job's work folder, which cuts lineage between rounds.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.functions import payload as pl
from answerscope.functions.scoring import with_score
from answerscope.functions.text import is_blank
from answerscope.operators import attempts
from answerscope.operators import messages as msg
from answerscope.operators import routing
from answerscope.operators.call_groups import call_in_groups
from answerscope.operators.inference import NO_QUESTION, ClientFactory, generate_answers, with_prefix
from answerscope.operators.numbering import number_rows
from answerscope.operators.questions import require_questions, skip_answered, to_requests
from answerscope.operators.reuse import materialize
from answerscope.session import new_work_dir
from answerscope.sources import tables, versioned
from answerscope.streaming import jobs

REQUEST_COLUMNS = ["request_id", "id", "question", "expected", "retries", "quality_retries", "max_flink_retries"]


def _listed(spark: SparkSession, root: str) -> DataFrame:
    return require_questions(tables.qa_records(spark, root)).select(
        F.col("record_no").alias("id"), F.col("question_text").alias("question"),
        F.col("best_answer_text").alias("expected"))


def generate_answers_batch(spark: SparkSession, root: str, client_factory: ClientFactory,
                           concurrency: int | None = None, prefix: str = "", work: str | None = None) -> DataFrame:
    """Ask the model each unanswered question text once; every record that lists it gets the reply or the failure.

    ``prefix`` stands before each question in what the model is asked. A run
    that is given the ``work`` folder of a failed one goes on where that stopped.
    """
    client_factory = with_prefix(client_factory, prefix)
    pending = skip_answered(_listed(spark, root), tables.answered_snapshot(spark, root))
    texts = pending.where(F.col("question").isNotNull()).select("question").distinct()
    work = work or new_work_dir(spark, "generate_answers")
    replies = call_in_groups(texts, lambda part: generate_answers(part, client_factory, concurrency=concurrency),
                             f"{work}/asked", f"{work}/replies")
    # A null question finds no reply.
    return pending.join(replies, "question", "left").select(
        "id", "question", "expected", "answer",
        F.when(F.col("question").isNull(), F.lit(NO_QUESTION)).otherwise(F.col("error")).alias("error"))


BRIEF = "Responde esta pregunta de forma breve y clara:"


def compare_prompt_styles(spark: SparkSession, root: str, client_factory: ClientFactory, instruction: str = BRIEF,
                          concurrency: int | None = None, work: str | None = None) -> DataFrame:
    """Ask every listed question with and without ``instruction`` and score both replies against the human answer.

    Only records with a question and an answer are used, and each different
    prompt is sent once. Returns ``id, style, prompt, answer, error, score``
    with the styles ``plain`` and ``brief``; :func:`style_report` is stored in
    ``<work>/report``. A run that is given the ``work`` folder of a failed one
    goes on where that stopped.
    """
    work = work or new_work_dir(spark, "compare_prompt_styles")
    listed = _listed(spark, root).where(~is_blank("question") & ~is_blank("expected"))
    brief = F.concat(F.lit(instruction + "\n"), F.col("question"))
    styles = F.array(*[F.struct(F.lit(style).alias("style"), prompt.alias("prompt"))
                       for style, prompt in (("plain", F.col("question")), ("brief", brief))])
    prompts = listed.select("id", "expected", F.inline(styles))
    replies = call_in_groups(
        prompts.select("prompt").distinct(),
        lambda part: generate_answers(part, client_factory, question_col="prompt", concurrency=concurrency),
        f"{work}/asked", f"{work}/replies")
    scored = with_score(prompts.join(replies, "prompt"), "expected", "answer").select(
        "id", "style", "prompt", "answer", "error", "score")
    scored.write.mode("overwrite").parquet(f"{work}/scored")  # the report and the caller both read the scores
    scored = spark.read.parquet(f"{work}/scored")
    style_report(scored).write.mode("overwrite").parquet(f"{work}/report")
    return scored


def style_report(scored: DataFrame) -> DataFrame:
    """Mean score and number of failed calls for each prompt style."""
    return scored.groupBy("style").agg(F.avg("score").alias("mean_score"), F.count("error").alias("n_failed"))


def _open_work(spark: SparkSession, root: str, validated_at: DataFrame,
               max_retries: int) -> tuple[DataFrame, DataFrame]:
    """What the topics leave to do: requests to ask the model, and answers to put through the quality gate.

    The newest record of a request decides: an error is tried again only if
    no later attempt or answer followed. Answers from before the last
    validation of their question were judged already.
    """
    names = ("request_topic", "error_topic", "answer_topic")
    requests, errors, answers = (tables.topic(spark, root, name) for name in names)
    newest = materialize(attempts.newest_attempts(requests, errors, answers))
    v = F.col("__v")
    waiting = attempts.with_texts(newest.where(F.col("kind") == attempts.REQUEST), requests, {
        "id": pl.json_id(v), "question": pl.json_string(v, "question"), "expected": pl.json_string(v, "expected")})
    retries = attempts.open_retries(newest, errors, tables.qa_records(spark, root), max_retries)

    current = newest.where(F.col("kind") == attempts.ANSWER).select(*msg.RECORD_KEY, F.lit(True).alias("current"))
    fields = msg.answer_fields() | {"max_flink_retries": msg.request_fields()["max_flink_retries"]}
    given = msg.decoded(answers, fields).join(tables.shuffled(current), msg.RECORD_KEY, "left").where("current OR request_id IS NULL")
    given = given.join(tables.shuffled(validated_at), "question", "left").where(
        "validated_at IS NULL OR created_at > validated_at")
    return (waiting.select(*REQUEST_COLUMNS).unionByName(retries.select(*REQUEST_COLUMNS)),
            given.select(*REQUEST_COLUMNS, "answer", F.col("created_at").alias("answered_at")))


def answer_loop(spark: SparkSession, root: str, client_factory: ClientFactory,
                threshold: float = routing.QUALITY_THRESHOLD, budget: int = routing.QUALITY_BUDGET,
                max_retries: int = routing.MAX_RETRIES, run_id: str | None = None,
                work_dir: str | None = None, prefix: str = "") -> DataFrame:
    """Run the closed loop to the end and return the final result table.

    A poor answer is asked for again within the ``max_flink_retries`` that its
    request carries; new requests get ``budget``. ``prefix`` stands before
    each question in what the model is asked.

    Pending work found in the topic exports joins the first round: requests
    without an outcome, open errors within their retry budget, answers not
    yet validated, and validated answers not yet stored.
    """
    client_factory = with_prefix(client_factory, prefix)
    work = work_dir or new_work_dir(spark, "answer_loop")
    table_path = f"{work}/results"
    schema = spark.createDataFrame([], jobs.RESULT_SCHEMA).schema
    validated = jobs.validated_for_persist(tables.topic(spark, root, "validated_topic")).where(
        F.col("__reason").isNull())
    versioned.upsert(jobs.latest_per_question(validated), table_path, 0, ["question"], jobs.RESULT_ORDER,
                     jobs.unnumbered(tables.answered_snapshot(spark, root)))
    seq_base = validated.select(F.coalesce(F.max("seq"), F.lit(0))).first()[0] + 1
    validated_at = materialize(validated.groupBy("question").agg(F.max("created_at").alias("validated_at")))

    open_requests, pending_answers = _open_work(spark, root, validated_at, max_retries)
    admitted = skip_answered(_listed(spark, root), versioned.read_latest(spark, table_path, schema))
    requests = tables.spread(to_requests(admitted, run_id, budget).select(*REQUEST_COLUMNS).unionByName(open_requests))

    # Counters below 0 would only add rounds: they start at 0.
    requests = requests.withColumns({c: F.greatest(F.col(c), F.lit(0)) for c in ("retries", "quality_retries")})
    for round_no in itertools.count(1):
        rdir = f"{work}/round={round_no:04d}"
        outcomes = jobs.answer_outcomes(requests.select(*REQUEST_COLUMNS), client_factory)
        outcomes.write.mode("overwrite").parquet(f"{rdir}/outcomes")
        outcomes = tables.spread(spark.read.parquet(f"{rdir}/outcomes"))
        failed = outcomes.where(F.col("error").isNotNull()).withColumn("retries", F.col("retries") + 1)
        failed.where(F.col("retries") >= max_retries).write.mode("overwrite").parquet(f"{rdir}/dead_errors")
        retry = failed.where(F.col("retries") < max_retries).select(*REQUEST_COLUMNS)

        got = outcomes.where(F.col("error").isNull()).select(
            *REQUEST_COLUMNS, "answer", F.lit(None).cast("timestamp").alias("answered_at"))
        if round_no == 1:
            got = got.unionByName(pending_answers)
        gated = jobs.gate_answers(got, threshold, F.col("max_flink_retries"))
        gated.write.mode("overwrite").parquet(f"{rdir}/gated")
        gated = tables.spread(spark.read.parquet(f"{rdir}/gated"))
        reask = gated.where(F.col("route") == routing.REASK).select(
            "request_id", "id", "question", "expected", "retries",
            F.col("next_quality_retries").alias("quality_retries"), "max_flink_retries")
        accepted = gated.where(F.col("route") == routing.ACCEPT)
        # Answers found in the topic come before the new ones, the oldest first.
        numbered = number_rows(accepted, [F.col("answered_at").asc_nulls_last(),
                                          F.col("request_id").asc_nulls_first(), F.col("id").asc_nulls_first(),
                                          F.col("retries").asc(), F.col("quality_retries").asc(),
                                          F.col("answer").asc_nulls_first()], name="__n")
        new_rows = numbered.where(F.col("question").isNotNull()).select(
            "question", "score", F.col("answer").alias("llm_response"), "retries",
            (F.lit(seq_base) + F.lit(round_no).cast("long") * F.lit(jobs.SEQ_BATCH_SHIFT) + F.col("__n")).alias("seq"),
            F.lit(None).cast("int").alias("topic_partition"), F.lit(None).cast("bigint").alias("msg_offset"))
        versioned.upsert(jobs.latest_per_question(new_rows), table_path, round_no, ["question"], jobs.RESULT_ORDER)

        requests_next = retry.unionByName(reask)
        requests_next.write.mode("overwrite").parquet(f"{rdir}/next_requests")
        requests = tables.spread(spark.read.parquet(f"{rdir}/next_requests"))
        if requests.limit(1).count() == 0:
            break
    return versioned.read_latest(spark, table_path, schema).select(
        "question", "score", "llm_response", "retries", "seq")
