"""What is left to do for the model, and how the stored answers hold up.

Jobs that send requests out again (failed ones, and stored questions with a
poor answer) store their rows first and publish from there, so a lost
executor or a second run never changes what was sent. The reports size the
release of retries, measure the wait for answers, and follow the quality of
the stored answers over time.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerscope.functions import payload as pl
from answerscope.functions.scoring import with_score
from answerscope.functions.text import is_blank
from answerscope.functions.timeparts import utc_day, utc_hour
from answerscope.operators import routing
from answerscope.operators.attempts import after, first_times, newest_attempts, open_reasks, open_retries, retryable
from answerscope.operators.questions import to_requests
from answerscope.operators.reuse import materialize
from answerscope.plans import duckdb_json as dj
from answerscope.plans.questions import send_requests
from answerscope.session import checkpoint_root, new_work_dir
from answerscope.sources import tables
from answerscope.sources.topic_io import Send
from answerscope.streaming import jobs

REQUEST_COLUMNS = ["request_id", "id", "question", "expected", "retries", "quality_retries", "max_flink_retries"]
END_OF_EXPORT = datetime(2026, 3, 29, tzinfo=timezone.utc)


def _newest(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return newest_attempts(*(tables.topic(spark, root, t) for t in ("request_topic", "error_topic", "answer_topic")),
                           as_of)


def _newest_sql(until: str = "TRUE") -> str:
    def part(topic: str, quality: str, budget: str) -> str:
        return f"""SELECT '{topic}' AS topic, topic_partition, msg_offset, created_at, {dj.jstr('request_id')} AS request_id,
      {dj.jid()} AS id, {dj.jstr('question')} AS question, {dj.jstr('error')} AS error,
      coalesce({dj.jint('retries')}, 0) AS retries, {quality} AS quality, {budget} AS budget
    FROM {dj.records(topic)} WHERE is_obj AND {until}"""
    quality = dj.jint('quality_retries')
    return f"""
WITH r AS (
  {part('request_topic', quality, dj.jint('max_flink_retries'))}
  UNION ALL {part('error_topic', 'NULL', 'NULL')}
  UNION ALL {part('answer_topic', quality, 'NULL')}
), last_errors AS (
  SELECT * FROM r WHERE topic = 'error_topic' AND request_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC, topic_partition DESC, msg_offset DESC) = 1
), open AS (
  SELECT * FROM last_errors e WHERE retries < 5 AND NOT EXISTS (
    SELECT 1 FROM r WHERE r.topic <> 'error_topic' AND r.request_id = e.request_id AND r.created_at > e.created_at)
)"""


RELEASE_OPEN_RETRIES_SQL = _newest_sql() + """, counters AS (
  SELECT request_id, max(quality) AS quality, max(budget) AS budget FROM r GROUP BY request_id
)
SELECT o.request_id, o.id, o.question, q.best_answer_text AS expected, o.retries,
       coalesce(c.quality, 0) AS quality_retries, coalesce(c.budget, 2) AS max_flink_retries
FROM open o JOIN counters c USING (request_id) LEFT JOIN qa_records q ON q.record_no = o.id
"""


def release_open_retries(spark: SparkSession, root: str, work: str | None = None, run: int | None = None,
                         send: Send | None = None, now: datetime | None = None) -> DataFrame:
    """Send failed requests that are still open back to the model; return all open ones.

    A request is open when its newest record is an error within the retry
    budget. Those whose delay has passed by ``now`` (default: the current
    time) go out as request messages through ``send``. ``work`` remembers
    what went out; by default it is a lasting folder for these tables under
    ``spark.checkpoint.dir``. A later ``run`` (a larger number, by default the
    time) sends only what no earlier one did, and a repeated number sends the
    same rows again after a failure. Errors that are no JSON object or have no string ``request_id``
    are kept in ``<work>/rejects``.
    """
    paths = jobs.StreamPaths(work or _lasting_folder(spark, root, "release_open_retries"))
    run = jobs.run_number() if run is None else run
    errors = tables.topic(spark, root, "error_topic")
    qa = tables.qa_records(spark, root).select("record_no", "best_answer_text")
    jobs.file_pending(open_retries(_newest(spark, root), errors, qa), paths, run)
    no_request = errors.select("*", pl.parsed("payload").alias("v")).where(pl.json_string(F.col("v"), "request_id").isNull())
    jobs.write_batch(no_request.drop("v").distinct(), paths.rejects, run)
    jobs.release_due_retries(spark, paths, now or datetime.now(timezone.utc), run, send)
    return jobs.read_batch(spark, paths.pending, run).select(*REQUEST_COLUMNS)


def _lasting_folder(spark: SparkSession, root: str, job: str) -> str:
    """Where ``job`` remembers between its runs what it sent for the tables under ``root``."""
    return f"{checkpoint_root(spark)}/answerscope/{job}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


RELEASE_OPEN_REASKS_SQL = f"""
WITH requests AS (
  SELECT {dj.jstr('request_id')} AS request_id, created_at, {dj.jint('max_flink_retries')} AS budget
  FROM {dj.records('request_topic')} WHERE is_obj
), errors AS (
  SELECT {dj.jstr('request_id')} AS request_id, created_at FROM {dj.records('error_topic')} WHERE is_obj
), answers AS (
  SELECT {dj.jstr('request_id')} AS request_id, created_at, {dj.jid()} AS id, {dj.jstr('question')} AS question,
         {dj.jstr('expected')} AS a, {dj.jstr('answer')} AS b, coalesce({dj.jint('retries')}, 0) AS retries,
         coalesce({dj.jint('quality_retries')}, 0) AS quality_retries
  FROM {dj.records('answer_topic')} WHERE is_obj AND {dj.jstr('request_id')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {dj.jstr('request_id')}
                             ORDER BY created_at DESC, topic_partition DESC, msg_offset DESC) = 1
),
{dj.score_ctes('answers', ['request_id'])}
SELECT l.request_id, l.id, l.question, l.a AS expected, l.retries, l.quality_retries + 1 AS quality_retries,
       coalesce(b.budget, 2) AS max_flink_retries
FROM answers l JOIN scored s USING (request_id)
LEFT JOIN (SELECT request_id, max(budget) AS budget FROM requests GROUP BY 1) b USING (request_id)
WHERE s.score < 0.5 AND l.quality_retries < coalesce(b.budget, 2)
  AND NOT EXISTS (SELECT 1 FROM requests r WHERE r.request_id = l.request_id AND r.created_at > l.created_at)
  AND NOT EXISTS (SELECT 1 FROM errors e WHERE e.request_id = l.request_id AND e.created_at > l.created_at)
"""


def release_open_reasks(spark: SparkSession, root: str, work: str | None = None, run: int | None = None,
                        send: Send | None = None) -> DataFrame:
    """Send requests whose last answer was poor and never followed up back to the model; return all of them.

    ``work``, ``run`` and ``send`` are as for :func:`release_open_retries`:
    each answer leads to one message, however often the job runs.
    """
    paths = jobs.StreamPaths(work or _lasting_folder(spark, root, "release_open_reasks"))
    run = jobs.run_number() if run is None else run
    found = open_reasks(*(tables.topic(spark, root, t) for t in ("request_topic", "error_topic", "answer_topic")))
    # A re-ask needs no delay: it is due since its answer came.
    jobs.file_pending(found.withColumn("not_before", F.col("created_at")), paths, run)
    as_of = jobs.read_batch(spark, paths.pending, run).agg(F.max("not_before")).first()[0]
    jobs.release_due_retries(spark, paths, as_of or datetime.now(timezone.utc), run, send)
    return jobs.read_batch(spark, paths.pending, run).select(*REQUEST_COLUMNS)


RETRY_DELAY_BACKLOG_SQL = _newest_sql("created_at <= TIMESTAMPTZ '2026-03-29 00:00:00+00'") + f""", due AS (
  SELECT CASE WHEN contains(error, 'OVERLOAD') THEN 'overload' WHEN contains(error, 'QUOTA_LIMIT') THEN 'quota'
              ELSE 'other' END AS error_class, retries, created_at
  FROM open
)
SELECT {dj.utc_hour("created_at + to_seconds(CASE error_class WHEN 'overload' THEN 2 + retries WHEN 'quota' THEN 10 ELSE 3 END)")}
         AS hour_start, error_class, count(*) AS n_pending
FROM due GROUP BY 1, 2
"""


def retry_delay_backlog(spark: SparkSession, root: str, as_of: datetime = END_OF_EXPORT) -> DataFrame:
    """Retries pending at ``as_of`` by the hour they fall due and error class; random delays count by their mean."""
    pending = retryable(_newest(spark, root, as_of))
    error_class = F.col("error_class")
    delay = F.when(error_class == "overload", F.lit(routing.OVERLOAD_BASE_S) + F.col("retries")).when(
        error_class == "quota", F.lit(routing.QUOTA_DELAY_S)).otherwise(F.lit(routing.OTHER_DELAY_S))
    return pending.groupBy(utc_hour(after(F.col("created_at"), delay)).alias("hour_start"), "error_class").agg(
        F.count(F.lit(1)).alias("n_pending"))


REASK_WEAK_RESULTS_SQL = f"""
WITH usable AS (
  SELECT question_text, record_no, best_answer_text FROM qa_records
  WHERE best_answer_text IS NOT NULL AND length({dj.strip('best_answer_text')}) > 0
  QUALIFY row_number() OVER (PARTITION BY question_text ORDER BY record_no) = 1
)
SELECT u.record_no AS id, s.question, u.best_answer_text AS expected, 0 AS retries, 0 AS quality_retries,
       2 AS max_flink_retries, s.score AS old_score
FROM answered_snapshot s JOIN usable u ON u.question_text = s.question
WHERE s.score IS NULL OR isnan(s.score) OR s.score < 0.5 OR s.llm_response IS NULL
   OR length({dj.strip('s.llm_response')}) = 0
"""


def reask_weak_results(spark: SparkSession, root: str, run_id: str | None = None,
                       send: Send | None = None, threshold: float = routing.QUALITY_THRESHOLD,
                       work: str | None = None) -> DataFrame:
    """Ask stored questions with a poor, unscored or missing answer again, and return them with their old score.

    Only questions with a usable expected answer in the export are sent,
    since without one every new answer would score 0; the first such record
    counts. ``work`` is a new folder for the requests, where they also go as
    messages without ``send``.
    """
    score = F.col("score")
    weak = tables.answered_snapshot(spark, root).where(
        score.isNull() | F.isnan(score) | (score < threshold) | is_blank("llm_response")).select(
        "question", score.alias("old_score"))
    usable = tables.qa_records(spark, root).where(~is_blank("best_answer_text"))
    # Numbers first: a question that fills much of the export is combined before any text moves.
    first = usable.groupBy(F.col("question_text").alias("question")).agg(F.min("record_no").alias("id"))
    expected = usable.select(F.col("record_no").alias("id"), F.col("best_answer_text").alias("expected"))
    requests = to_requests(weak.join(first, "question").join(expected, "id"), run_id, keep=["old_score"])
    return send_requests(requests, work or new_work_dir(spark, "reask_weak_results"), send, unsent=["old_score"])


RESCORE_STORED_ANSWERS_BY_DAY_SQL = f"""
WITH days AS (SELECT question, {dj.utc_day('max(written_at)')} AS day FROM result_writes
              WHERE written_at IS NOT NULL GROUP BY question),
pairs AS (
  SELECT s.question, q.record_no, q.best_answer_text AS a, s.llm_response AS b
  FROM answered_snapshot s JOIN qa_records q ON q.question_text = s.question
),
{dj.score_ctes('pairs', ['question', 'record_no'])}
SELECT day, count(*) AS n_pairs, avg(score) AS mean_score FROM scored JOIN days USING (question) GROUP BY day
"""


def rescore_stored_answers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Mean score of the stored answers against the listed expected ones, per UTC day of their last write."""
    qa = tables.qa_records(spark, root).select("question_text", "best_answer_text")
    stored = tables.answered_snapshot(spark, root).select("question", "llm_response")
    scored = with_score(stored.join(qa, stored["question"] == qa["question_text"]), "best_answer_text", "llm_response")
    per_question = scored.groupBy("question").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    days = tables.result_writes(spark, root).where(F.col("written_at").isNotNull()).groupBy("question").agg(
        utc_day(F.max("written_at")).alias("day"))
    return per_question.join(days, "question").groupBy("day").agg(
        F.sum("n").alias("n_pairs"), (F.sum("total") / F.sum("n")).alias("mean_score"))


ANSWER_LATENCY_DAILY_SQL = f"""
WITH asked AS (
  SELECT request_id, min(created_at) AS at FROM (
    SELECT created_at, {dj.jstr('request_id')} AS request_id FROM {dj.records('request_topic')} WHERE is_obj)
  WHERE request_id IS NOT NULL GROUP BY 1
), answered AS (
  SELECT request_id, min(created_at) AS at FROM (
    SELECT created_at, {dj.jstr('request_id')} AS request_id FROM {dj.records('answer_topic')} WHERE is_obj)
  WHERE request_id IS NOT NULL GROUP BY 1
), waits AS (
  SELECT {dj.utc_day('asked.at')} AS day, (epoch_us(answered.at) - epoch_us(asked.at)) / 1e6 AS wait
  FROM asked JOIN answered USING (request_id)
)
SELECT day, count(*) FILTER (WHERE wait >= 0) AS n_answered, count(*) FILTER (WHERE wait < 0) AS n_negative,
       quantile_disc(wait, 0.5) FILTER (WHERE wait >= 0) AS median_wait_s,
       quantile_disc(wait, 0.95) FILTER (WHERE wait >= 0) AS p95_wait_s,
       max(wait) FILTER (WHERE wait >= 0) AS max_wait_s
FROM waits GROUP BY day
"""


def answer_latency_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of the first request: median, 95th percentile and longest wait for the first answer.

    The percentiles are exact. Equal waits are counted first, then running
    totals over whole seconds and within each second find the waits asked
    for, so no task ever holds the waits of a day.
    """
    both = first_times(tables.topic(spark, root, "request_topic"), "asked").join(
        first_times(tables.topic(spark, root, "answer_topic"), "answered"), "request_id")
    wait = F.unix_micros("answered") - F.unix_micros("asked")
    counts = materialize(both.groupBy(utc_day("asked").alias("day"), wait.alias("wait")).agg(F.count(F.lit(1)).alias("n")))

    in_time = F.col("wait") >= 0
    days = counts.groupBy("day").agg(
        F.coalesce(F.sum(F.when(in_time, F.col("n"))), F.lit(0)).alias("n_answered"),
        F.coalesce(F.sum(F.when(~in_time, F.col("n"))), F.lit(0)).alias("n_negative"),
        _seconds(F.max(F.when(in_time, F.col("wait")))).alias("max_wait_s"))

    waits = counts.where(in_time).withColumn("second", F.floor(F.col("wait") / 1_000_000))
    seconds = waits.groupBy("day", "second").agg(F.sum("n").alias("in_second"))
    whole_day = Window.partitionBy("day")
    seconds = seconds.select(
        "day", "second", F.sum("in_second").over(whole_day).alias("total"),
        (F.sum("in_second").over(whole_day.orderBy("second")) - F.col("in_second")).alias("before"))
    up_to = F.col("before") + F.sum("n").over(Window.partitionBy("day", "second").orderBy("wait"))
    ranked = waits.join(seconds, ["day", "second"]).select("day", "wait", "total", up_to.alias("up_to"))

    def percentile(percent: int) -> Column:
        return _seconds(F.min(F.when(F.col("up_to") * 100 >= F.col("total") * percent, F.col("wait"))))
    found = ranked.groupBy("day").agg(percentile(50).alias("median_wait_s"), percentile(95).alias("p95_wait_s"))
    return days.join(found, "day", "left").select(
        "day", "n_answered", "n_negative", "median_wait_s", "p95_wait_s", "max_wait_s")


def _seconds(micros: Column) -> Column:
    return micros / F.lit(1_000_000.0)
