"""How the answering loop went over time: versions of stored answers, and requests open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.operators import messages as msg
from answerscope.operators.attempts import first_times
from answerscope.operators.intervals import open_by_hour
from answerscope.operators.numbering import number_rows
from answerscope.operators.reuse import materialize
from answerscope.plans import duckdb_json as dj
from answerscope.sources import tables
from answerscope.streaming import jobs

STORED_ANSWER_HISTORY_SQL = f"""
WITH records AS (
  SELECT {dj.jstr('question')} AS question, {dj.jint('seq', 'BIGINT')} AS seq, {dj.jnum('score')} AS score,
         CASE WHEN {dj.jhas('generated_answer')} THEN {dj.jstr('generated_answer')} ELSE {dj.jstr('answer')} END AS llm_response,
         {dj.jint('retries')} AS retries, topic_partition, msg_offset
  FROM {dj.records('validated_topic')} WHERE is_obj
), versions AS (
  SELECT question, seq, score, llm_response, retries FROM records
  WHERE question IS NOT NULL AND seq IS NOT NULL AND score IS NOT NULL AND retries IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY question, seq ORDER BY topic_partition DESC, msg_offset DESC) = 1
  UNION ALL SELECT question, NULL, score, llm_response, retries FROM answered_snapshot
)
SELECT question, row_number() OVER w AS version, seq AS valid_from, lead(seq) OVER w AS valid_to,
       score, llm_response, retries
FROM versions WINDOW w AS (PARTITION BY question ORDER BY seq NULLS FIRST)
"""


def stored_answer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every answer that a question had in the result table, with the ``seq`` span in which it stood.

    The stored table is version 1 of its questions; validated answers follow
    by ``seq``. Of two records with the same question and ``seq`` the one
    furthest on in the topic counts, so replayed records change nothing. The
    versions of one question are numbered by many tasks. Only their keys are
    compared and numbered; the answers join them at the end.
    """
    answer = ["score", "llm_response", "retries"]
    records = jobs.validated_for_persist(tables.topic(spark, root, "validated_topic")).where(F.col("__reason").isNull())
    stored = tables.answered_snapshot(spark, root).select("question", F.lit(None).cast("long").alias("seq"), *answer)
    given = stored.unionByName(records.select("question", "seq", *answer, *msg.RECORD_KEY), allowMissingColumns=True)
    given = materialize(given.withColumn("row", F.monotonically_increasing_id()))
    newest = given.where("seq IS NOT NULL").groupBy("question", "seq").agg(
        F.max_by("row", F.struct(*msg.RECORD_KEY)).alias("row"))
    keys = given.where("seq IS NULL").select("question", "seq", "row").unionByName(newest)
    versions = number_rows(keys, [F.col("seq").asc_nulls_first()], ["question"], "version")
    following = versions.select("question", (F.col("version") - 1).alias("version"), F.col("seq").alias("valid_to"))
    spans = versions.join(following, ["question", "version"], "left").select("row", "version", "valid_to")
    return tables.shuffled(given).join(spans, "row").select(
        "question", "version", F.col("seq").alias("valid_from"), "valid_to", *answer)


OPEN_REQUESTS_HOURLY_SQL = f"""
WITH asked AS (
  SELECT {dj.jstr('request_id')} AS request_id, min(timezone('UTC', created_at)) AS s
  FROM {dj.records('request_topic')} WHERE is_obj GROUP BY 1
), answered AS (
  SELECT {dj.jstr('request_id')} AS request_id, min(timezone('UTC', created_at)) AS e
  FROM {dj.records('answer_topic')} WHERE is_obj GROUP BY 1
), spans AS (
  SELECT s, e, unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h
  FROM asked JOIN answered USING (request_id) WHERE s < e
), moments AS (SELECT DISTINCT h, greatest(h, s) AS t FROM spans),
counts AS (
  SELECT m.h, m.t, count(*) AS n FROM moments m JOIN spans x ON x.h = m.h AND x.s <= m.t AND x.e > m.t GROUP BY ALL
), means AS (
  SELECT h, sum(epoch_us(least(e, h + INTERVAL 1 HOUR)) - epoch_us(greatest(s, h))) / 3.6e9 AS mean_open FROM spans GROUP BY h
)
SELECT h AS hour_start, max(n) AS max_open, any_value(mean_open) AS mean_open FROM counts JOIN means USING (h) GROUP BY h
"""


def open_requests_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour, how many requests wait for the model at once: at most and on average.

    A request waits from its first request message to its first answer.
    """
    asked = first_times(tables.topic(spark, root, "request_topic"), "asked")
    answered = first_times(tables.topic(spark, root, "answer_topic"), "answered")
    return open_by_hour(asked.join(answered, "request_id"), "asked", "answered")
