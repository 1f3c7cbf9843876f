"""Streaming jobs run over a folder of topic exports, each returning its final table.

Each job reads its topic as a file stream, processes everything available
(``availableNow``), and returns the table the stream maintains. State,
checkpoints and outputs live in a fresh folder under ``spark.checkpoint.dir``;
:func:`answerscope.streaming.jobs.run` starts the same jobs as long-running
queries over Kafka or a landing folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.functions import payload as pl
from answerscope.operators import vocabulary as voc
from answerscope.operators.inference import with_prefix
from answerscope.plans import duckdb_json as dj
from answerscope.session import new_work_dir
from answerscope.sources import tables, versioned
from answerscope.sources.topic_io import Send, file_stream
from answerscope.streaming import jobs

HOURLY_ERRORS_SCHEMA = "hour_start timestamp, error string, n_errors bigint, n_dead bigint"
HOURLY_REQUESTS_SCHEMA = (
    "hour_start timestamp, n_records bigint, n_first_tries bigint, n_retries bigint, n_reasks bigint, "
    "n_undecodable bigint"
)
WORD_COUNTS_SCHEMA = "word string, count bigint"


def _paths(spark: SparkSession, job: str) -> jobs.StreamPaths:
    return jobs.StreamPaths(new_work_dir(spark, job))


def _topic_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    return file_stream(spark, tables.table_path(root, name))


def _report(spark: SparkSession, paths: jobs.StreamPaths, ddl: str) -> DataFrame:
    schema = spark.createDataFrame([], ddl).schema
    return versioned.read_latest(spark, paths.table, schema).select(*schema.fieldNames())


ERROR_KINDS_HOURLY_SQL = f"""
WITH e AS (
  SELECT created_at, coalesce({dj.jint('retries')}, 0) AS retries, coalesce({dj.jstr('error')}, 'Unknown') AS error
  FROM {dj.records('error_topic')} WHERE is_obj
)
SELECT {dj.utc_hour('created_at')} AS hour_start, error, count(*) AS n_errors,
       count(*) FILTER (WHERE retries >= 5) AS n_dead
FROM e GROUP BY 1, 2
"""


def error_kinds_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Errors and dead letters per hour and error text, kept up to date by a stream."""
    paths = _paths(spark, "error_kinds_hourly")
    agg = jobs.hourly_error_counts(_topic_stream(spark, root, "error_topic"))
    jobs.run_report(agg, ["hour_start", "error"], paths)
    return _report(spark, paths, HOURLY_ERRORS_SCHEMA)


REQUESTS_PER_HOUR_SQL = f"""
WITH r AS (
  SELECT created_at, is_obj, coalesce({dj.jint('retries')}, 0) AS retries,
         coalesce({dj.jint('quality_retries')}, 0) AS quality_retries
  FROM {dj.records('request_topic')}
)
SELECT {dj.utc_hour('created_at')} AS hour_start, count(*) AS n_records,
       count(*) FILTER (WHERE is_obj AND retries = 0 AND quality_retries = 0) AS n_first_tries,
       count(*) FILTER (WHERE is_obj AND quality_retries <= 0 AND NOT (retries = 0 AND quality_retries = 0)) AS n_retries,
       count(*) FILTER (WHERE is_obj AND quality_retries > 0) AS n_reasks,
       count(*) FILTER (WHERE NOT is_obj) AS n_undecodable
FROM r GROUP BY 1
"""


def requests_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Request messages per hour split into first tries, retries, re-asks and undecodable."""
    paths = _paths(spark, "requests_per_hour")
    agg = jobs.hourly_request_counts(_topic_stream(spark, root, "request_topic"))
    jobs.run_report(agg, ["hour_start"], paths)
    return _report(spark, paths, HOURLY_REQUESTS_SCHEMA)


LLM_WORD_COUNT_STREAM_SQL = f"""
WITH stop AS (
  SELECT DISTINCT split_part(line, chr(9), 1) AS word FROM stopword_lines WHERE line IS NOT NULL
),
a AS (SELECT {dj.jstr('answer')} AS text FROM {dj.records('answer_topic')} WHERE is_obj),
pieces AS (SELECT unnest(regexp_split_to_array(lower(text), '[ ",()*\\r\\n]+')) AS piece FROM a WHERE text IS NOT NULL),
toks AS (SELECT regexp_replace(piece, '[^a-z]', '', 'g') AS word FROM pieces)
SELECT word, count(*) AS count FROM toks
WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop)
GROUP BY word
"""


def llm_word_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running counts of cleaned words in model answers on the answer topic."""
    paths = _paths(spark, "llm_word_count_stream")
    stop = voc.stopword_words(tables.stopword_lines(spark, root))
    agg = jobs.answer_word_counts(_topic_stream(spark, root, "answer_topic"), stop)
    jobs.run_report(agg, ["word"], paths)
    return _report(spark, paths, WORD_COUNTS_SCHEMA)


def route_errors_for_retry(spark: SparkSession, root: str, work: str | None = None,
                           send: Send | None = None, now: datetime | None = None) -> DataFrame:
    """Every error record routed to a delayed retry or to the dead letters; retries due by ``now`` are sent.

    With the same ``work`` folder a later run takes up only new records, and
    sends only what has fallen due since.
    """
    paths = jobs.StreamPaths(work) if work else _paths(spark, "route_errors_for_retry")
    jobs.retry_stream(_topic_stream(spark, root, "error_topic"), paths)
    now = now or datetime.now(timezone.utc)
    jobs.release_due_retries(spark, paths, now, jobs.run_number(), send)
    routed = jobs.read_batches(spark, paths.routed, jobs.ROUTED_SCHEMA)
    return routed.select(
        "topic_partition", "msg_offset", "request_id", "id", "question", "expected", "error", "retries",
        "route", "delay_s", "not_before")


def last_seq(validated: DataFrame) -> int:
    """The largest ``seq`` among records of the validated topic, or 0."""
    seq = pl.json_int(F.col("v"), "seq", "bigint")
    return validated.select(pl.parsed("payload").alias("v")).select(F.coalesce(F.max(seq), F.lit(0))).first()[0]


def validate_answers(spark: SparkSession, root: str) -> DataFrame:
    """Every model answer scored and routed by the quality gate."""
    paths = _paths(spark, "validate_answers")
    jobs.validate_stream(_topic_stream(spark, root, "answer_topic"), paths,
                         last_seq=last_seq(tables.topic(spark, root, "validated_topic")))
    return jobs.read_batches(spark, paths.validated_rows, jobs.VALIDATED_ROWS_SCHEMA)


def persist_validated_answers(spark: SparkSession, root: str) -> DataFrame:
    """The result table after streaming the validated topic on top of the stored snapshot."""
    paths = _paths(spark, "persist_validated_answers")
    snapshot = tables.answered_snapshot(spark, root)
    jobs.persist_stream(_topic_stream(spark, root, "validated_topic"), paths, snapshot)
    return jobs.result_table(spark, paths, snapshot)


PERSIST_VALIDATED_ANSWERS_SQL = f"""
WITH u AS (
  SELECT topic_partition, msg_offset, {dj.jint('seq', 'BIGINT')} AS seq, {dj.jstr('question')} AS question,
         {dj.jnum('score')} AS score, {dj.jint('retries')} AS retries,
         CASE WHEN {dj.jhas('generated_answer')} THEN {dj.jstr('generated_answer')} ELSE {dj.jstr('answer')} END AS answer
  FROM {dj.records('validated_topic')} WHERE is_obj
), w AS (
  SELECT question, arg_max_null(score, (seq, topic_partition, msg_offset)) AS score,
         arg_max_null(answer, (seq, topic_partition, msg_offset)) AS llm_response,
         arg_max_null(retries, (seq, topic_partition, msg_offset)) AS retries, max(seq) AS seq
  FROM u WHERE seq IS NOT NULL AND question IS NOT NULL AND score IS NOT NULL AND retries IS NOT NULL
  GROUP BY question
)
SELECT question, score, llm_response, retries, seq FROM w
UNION ALL
SELECT s.question, s.score, s.llm_response, s.retries, NULL FROM answered_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.question = s.question)
"""


VALIDATE_ANSWERS_SQL = f"""
WITH ans AS (
  SELECT topic_partition, msg_offset, {dj.jstr('request_id')} AS request_id, {dj.jid()} AS id,
         {dj.jstr('question')} AS question, {dj.jstr('expected')} AS a, {dj.jstr('answer')} AS b,
         coalesce({dj.jint('quality_retries')}, 0) AS quality_retries
  FROM {dj.records('answer_topic')} WHERE is_obj
),
{dj.score_ctes('ans', ['topic_partition', 'msg_offset'])}
, routed AS (
  SELECT a.topic_partition, a.msg_offset, a.request_id, a.id, a.question, s.score, a.quality_retries,
         CASE WHEN s.score >= 0.5 THEN 'accept' WHEN a.quality_retries < 2 THEN 'reask' ELSE 'dead' END AS route
  FROM ans a JOIN scored s USING (topic_partition, msg_offset)
)
SELECT topic_partition, msg_offset, request_id, id, question, score, route,
       CAST(CASE WHEN route = 'reask' THEN quality_retries + 1 ELSE quality_retries END AS INTEGER) AS next_quality_retries
FROM routed
"""


def answer_requests_with_model(spark: SparkSession, root: str, client_factory, prefix: str = "") -> DataFrame:
    """Stream the request topic through the model; every attempt's outcome, written once.

    Each request is screened by the keyword rules first; the rest are sent
    to the model. Answers and errors are published from the written
    outcomes, so no request is sent twice within a batch. ``prefix`` stands
    before each question in what the model is asked.
    """
    paths = _paths(spark, "answer_requests_with_model")
    jobs.answer_stream(_topic_stream(spark, root, "request_topic"), with_prefix(client_factory, prefix), paths)
    return spark.read.parquet(paths.outcomes).drop("batch", "call_group")
