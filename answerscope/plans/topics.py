"""Jobs over the four message topics: decoding, quarantine and traffic reports.

Every job reads whole topic exports. Records repeated under the same
``(topic_partition, msg_offset)`` count once. Aggregations by question id run
as partial + final hash aggregates, so a question carrying a large share of
the traffic is combined map-side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerscope.functions import payload as pl
from answerscope.functions.scoring import with_score
from answerscope.functions.text import is_blank
from answerscope.functions.timeparts import seconds_between, utc_day, utc_hour
from answerscope.operators import messages as msg
from answerscope.operators import routing
from answerscope.operators.ordered_scan import offset_gaps as _offset_gaps
from answerscope.operators.ordered_scan import prior_max
from answerscope.operators.reuse import materialize
from answerscope.operators.vocabulary import top_k
from answerscope.plans import duckdb_json as dj
from answerscope.sources import tables

TOPICS = tables.TOPICS


def _topic(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.topic(spark, root, name)


def _parsed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``topic_partition, msg_offset, created_at, v`` for JSON-object payloads (copies kept)."""
    df = _topic(spark, root, name)
    return df.select(*msg.RECORD_COLUMNS, pl.parsed("payload").alias("v")).where(F.col("v").isNotNull())


def _fields(spark: SparkSession, root: str, name: str, **fields) -> DataFrame:
    """Distinct records of JSON-object payloads with the given typed fields."""
    base = _parsed(spark, root, name)
    v = F.col("v")
    cols = {k: f(v) for k, f in fields.items()}
    return msg.unique_records(base.select(*msg.RECORD_COLUMNS, *[c.alias(k) for k, c in cols.items()]))


def _requests_by_request_id(spark: SparkSession, root: str, *names: str) -> DataFrame:
    """Distinct requests with a string request_id and the fields ``names``, hash-partitioned by request_id.

    Copies are removed after the single shuffle, so a following aggregation
    keyed by request_id runs in place.
    """
    fields = {name: column for name, column in msg.request_fields().items() if name in ("request_id", *names)}
    rows = msg.decoded(_topic(spark, root, "request_topic"), fields, dedupe=False)
    return msg.unique_records(rows.where(F.col("request_id").isNotNull()).repartition("request_id"))


# ------------------------------------------------------------------ decoding

DECODE_REQUEST_MESSAGES_SQL = f"""
SELECT topic_partition, msg_offset, created_at,
       {dj.jstr('request_id')} AS request_id, {dj.jid()} AS id,
       {dj.jstr('question')} AS question, {dj.jstr('expected')} AS expected,
       coalesce({dj.jint('retries')}, 0) AS retries,
       coalesce({dj.jint('quality_retries')}, 0) AS quality_retries,
       coalesce({dj.jint('max_flink_retries')}, 2) AS max_flink_retries
FROM {dj.records('request_topic')} WHERE is_obj
"""


def decode_request_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed request rows with defaults for missing keys."""
    return msg.decode_requests(_topic(spark, root, "request_topic"))


DECODE_ERROR_MESSAGES_SQL = f"""
SELECT topic_partition, msg_offset, created_at,
       {dj.jstr('request_id')} AS request_id, {dj.jid()} AS id,
       {dj.jstr('question')} AS question, {dj.jstr('expected')} AS expected,
       coalesce({dj.jstr('error')}, 'Unknown') AS error,
       coalesce({dj.jint('retries')}, 0) AS retries,
       TRY_CAST({dj.jstr('ts')} AS TIMESTAMPTZ) AS ts
FROM {dj.records('error_topic')} WHERE is_obj
"""


def decode_error_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed error rows with the error-kind and retry-count defaults."""
    return msg.decode_errors(_topic(spark, root, "error_topic"))


DECODE_ANSWER_MESSAGES_SQL = f"""
SELECT topic_partition, msg_offset, created_at,
       {dj.jstr('request_id')} AS request_id, {dj.jid()} AS id,
       {dj.jstr('question')} AS question, {dj.jstr('answer')} AS answer, {dj.jstr('expected')} AS expected,
       coalesce({dj.jint('retries')}, 0) AS retries,
       coalesce({dj.jint('quality_retries')}, 0) AS quality_retries
FROM {dj.records('answer_topic')} WHERE is_obj
"""


def decode_answer_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed answer rows: question, model answer, expected answer and counters."""
    return msg.decode_answers(_topic(spark, root, "answer_topic"))


DECODE_VALIDATED_MESSAGES_SQL = f"""
SELECT topic_partition, msg_offset, created_at,
       {dj.jint('seq', 'BIGINT')} AS seq, {dj.jid()} AS id, {dj.jstr('question')} AS question,
       CASE WHEN {dj.jhas('generated_answer')} THEN {dj.jstr('generated_answer')} ELSE {dj.jstr('answer')} END AS answer,
       {dj.jnum('score')} AS score, {dj.jint('retries')} AS retries
FROM {dj.records('validated_topic')} WHERE is_obj
"""


def decode_validated_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed validated rows; ``generated_answer`` wins over the older ``answer`` key."""
    return msg.decode_validated(_topic(spark, root, "validated_topic"))


def _reject_sql(topic: str) -> str:
    req = msg.REQUIRED_KEYS[topic]
    missing = " OR ".join(f"NOT {dj.jpresent(k)}" for k in req)
    bad = [f"{dj.jid()} IS NULL", f"{dj.jstr('question')} IS NULL"]
    if "seq" in req:
        bad.append(f"{dj.jint('seq', 'BIGINT')} IS NULL")
    if "retries" in req:
        bad.append(f"{dj.jint('retries')} IS NULL")
    if "score" in req:
        bad.append(f"{dj.jnum('score')} IS NULL")
    return f"""
SELECT '{topic}' AS topic, topic_partition, msg_offset,
       CASE WHEN NOT is_obj THEN 'not_json' WHEN {missing} THEN 'missing_key'
            WHEN {' OR '.join(bad)} THEN 'bad_type' END AS reason, payload
FROM {dj.records(topic)}
"""


REJECT_BAD_MESSAGES_SQL = "SELECT * FROM (" + " UNION ALL ".join(_reject_sql(t) for t in TOPICS) + ") WHERE reason IS NOT NULL"


def reject_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records of any topic that no stage can use, with the first failing check."""
    parts = [msg.rejects(_topic(spark, root, t), t) for t in TOPICS]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------------ delivery health

DEDUPE_REQUESTS_SQL = f"""
WITH used AS (
  SELECT topic_partition, msg_offset, created_at, {dj.jstr('request_id')} AS request_id,
         coalesce({dj.jint('retries')}, 0) AS retries, coalesce({dj.jint('quality_retries')}, 0) AS quality_retries,
         {dj.jid()} AS id, {dj.jstr('question')} AS question
  FROM {dj.records('request_topic')} WHERE is_obj
)
SELECT request_id, retries, quality_retries,
       arg_min_null(id, (created_at, topic_partition, msg_offset)) AS id,
       arg_min_null(question, (created_at, topic_partition, msg_offset)) AS question,
       min(created_at) AS created_at, count(*) AS copies
FROM used WHERE request_id IS NOT NULL
GROUP BY request_id, retries, quality_retries
"""


def dedupe_requests(spark: SparkSession, root: str) -> DataFrame:
    """One row per attempt ``(request_id, retries, quality_retries)``, keeping the earliest record."""
    req = _requests_by_request_id(spark, root, "id", "question", "retries", "quality_retries")
    order = F.struct("created_at", "topic_partition", "msg_offset")
    kept = F.min_by(F.struct("id", "question", "created_at"), order)
    return req.groupBy("request_id", "retries", "quality_retries").agg(
        kept.alias("k"), F.count(F.lit(1)).alias("copies")
    ).select("request_id", "retries", "quality_retries", "k.id", "k.question", "k.created_at", "copies")


def _duplicate_deliveries_sql(topic: str) -> str:
    return f"""
SELECT '{topic}' AS topic,
  (SELECT count(*) FROM {topic}) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT topic_partition, msg_offset FROM {topic})) AS n_records,
  (SELECT count(*) FROM (SELECT topic_partition, msg_offset FROM {topic} GROUP BY 1, 2 HAVING count(*) > 1)) AS n_redelivered,
  (SELECT count(*) FROM (SELECT payload FROM (SELECT DISTINCT topic_partition, msg_offset, payload FROM {topic})
                         GROUP BY payload HAVING count(*) >= 2)) AS n_resent_payloads,
  (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM (SELECT DISTINCT topic_partition, msg_offset, payload FROM {topic})
                         GROUP BY payload HAVING count(*) >= 2)) AS n_resent_records
"""


DUPLICATE_DELIVERIES_SQL = " UNION ALL ".join(_duplicate_deliveries_sql(t) for t in TOPICS)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: rows, records, redelivered records and payloads resent under new offsets.

    One aggregation chain: rows -> records (partition, offset) -> payloads
    -> topic. Every figure is a sum at the payload level, so nothing is
    computed twice. Payloads are grouped by their SHA-256 digest and length,
    so the shuffles carry 40 bytes per record instead of the message text.
    """
    parts = []
    for t in TOPICS:
        df = _topic(spark, root, t)
        parts.append(df.groupBy("topic_partition", "msg_offset").agg(
            F.count(F.lit(1)).alias("rows"),
            F.first(F.sha2("payload", 256)).alias("digest"),
            F.first(F.length("payload")).alias("size"),
        ).withColumn("topic", F.lit(t)))
    per_record = reduce(DataFrame.unionByName, parts)
    per_payload = per_record.groupBy("topic", "digest", "size").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("rows").alias("rows"),
        F.count_if(F.col("rows") > 1).alias("redelivered"),
    )
    per_topic = per_payload.groupBy("topic").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("pairs").alias("n_records"),
        F.sum("redelivered").alias("n_redelivered"),
        F.count_if(F.col("pairs") >= 2).alias("n_resent_payloads"),
        F.sum(F.when(F.col("pairs") >= 2, F.col("pairs")).otherwise(0)).alias("n_resent_records"),
    )
    names = spark.createDataFrame([(t,) for t in TOPICS], "topic string")
    out = F.broadcast(names).join(per_topic, "topic", "left")
    return out.select(
        "topic", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
            "n_rows", "n_records", "n_redelivered", "n_resent_payloads", "n_resent_records")])


def _offset_gaps_sql(topic: str) -> str:
    return f"""
SELECT '{topic}' AS topic, topic_partition, prev + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - prev - 1 AS n_missing
FROM (
  SELECT topic_partition, msg_offset, lag(msg_offset) OVER (PARTITION BY topic_partition ORDER BY msg_offset) AS prev
  FROM (SELECT DISTINCT topic_partition, msg_offset FROM {topic})
) WHERE msg_offset - prev > 1
"""


OFFSET_GAPS_SQL = " UNION ALL ".join(_offset_gaps_sql(t) for t in TOPICS)


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    parts = []
    for t in TOPICS:
        gaps = _offset_gaps(_topic(spark, root, t), ["topic_partition"])
        parts.append(gaps.select(F.lit(t).alias("topic"), "topic_partition", "first_missing",
                                 "last_missing", "n_missing"))
    return reduce(DataFrame.unionByName, parts)


def _late_records_sql(topic: str) -> str:
    return f"""
SELECT '{topic}' AS topic, topic_partition, msg_offset, created_at,
       (epoch_us(pm) - epoch_us(created_at)) / 1e6 AS lateness_s
FROM (
  SELECT topic_partition, msg_offset, created_at,
         max(created_at) OVER (PARTITION BY topic_partition ORDER BY msg_offset
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM (SELECT DISTINCT topic_partition, msg_offset, created_at FROM {topic})
) WHERE pm > created_at + INTERVAL 1 HOUR
"""


LATE_RECORDS_SQL = " UNION ALL ".join(_late_records_sql(t) for t in TOPICS)


def late_records(spark: SparkSession, root: str) -> DataFrame:
    """Records whose producer time lags over an hour behind earlier records of their partition."""
    parts = []
    for t in TOPICS:
        rows = _topic(spark, root, t).select("topic_partition", "msg_offset", "created_at")
        scanned = prior_max(rows, ["topic_partition"], "created_at")
        late = scanned.where(F.col("prior_max") > F.col("created_at") + F.expr("INTERVAL 1 HOUR"))
        parts.append(msg.unique_records(late).select(
            F.lit(t).alias("topic"), "topic_partition", "msg_offset", "created_at",
            seconds_between(F.col("prior_max"), F.col("created_at")).alias("lateness_s"),
        ))
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------------ per request and per question

def _request_id_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records of the request, error and answer topics that carry a string request_id.

    The three topics are hash-partitioned once by request_id; removing copies
    and any later aggregation by request_id then run without another
    shuffle. A request has a handful of records, so no partition runs hot.
    """
    def part(name: str, kind: str) -> DataFrame:
        v = F.col("v")
        return _parsed(spark, root, name).select(
            *msg.RECORD_COLUMNS,
            pl.json_string(v, "request_id").alias("request_id"), pl.json_id(v).alias("id"),
            pl.int_or(v, "retries", 0).alias("retries"),
            pl.string_or(v, "error", msg.DEFAULT_ERROR).alias("error"),
        ).where(F.col("request_id").isNotNull()).withColumn("kind", F.lit(kind))
    rows = part("request_topic", "req").unionByName(part("error_topic", "err")).unionByName(
        part("answer_topic", "ans"))
    return msg.unique_records(rows.repartition("request_id"))


REQUEST_LIFECYCLE_SQL = f"""
WITH r AS (
  SELECT 'req' AS kind, topic_partition, msg_offset, created_at, {dj.jstr('request_id')} AS request_id,
         coalesce({dj.jint('retries')}, 0) AS retries, NULL AS error
  FROM {dj.records('request_topic')} WHERE is_obj
  UNION ALL
  SELECT 'err', topic_partition, msg_offset, created_at, {dj.jstr('request_id')},
         coalesce({dj.jint('retries')}, 0), coalesce({dj.jstr('error')}, 'Unknown')
  FROM {dj.records('error_topic')} WHERE is_obj
  UNION ALL
  SELECT 'ans', topic_partition, msg_offset, created_at, {dj.jstr('request_id')},
         coalesce({dj.jint('retries')}, 0), NULL
  FROM {dj.records('answer_topic')} WHERE is_obj
)
SELECT request_id,
       count(*) FILTER (WHERE kind = 'req') AS n_requests,
       count(*) FILTER (WHERE kind = 'err') AS n_errors,
       count(*) FILTER (WHERE kind = 'ans') AS n_answers,
       CAST(max(retries) AS INTEGER) AS max_retries,
       arg_max_null(error, (created_at, topic_partition, msg_offset)) FILTER (WHERE kind = 'err') AS last_error,
       min(created_at) AS first_seen, max(created_at) AS last_seen,
       count(*) FILTER (WHERE kind = 'ans') > 0 AS answered
FROM r WHERE request_id IS NOT NULL
GROUP BY request_id
"""


def request_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Each request across the request, error and answer topics."""
    rows = _request_id_rows(spark, root)
    is_err = F.col("kind") == "err"
    return rows.groupBy("request_id").agg(
        F.count_if(F.col("kind") == "req").alias("n_requests"),
        F.count_if(is_err).alias("n_errors"),
        F.count_if(F.col("kind") == "ans").alias("n_answers"),
        F.max("retries").cast("int").alias("max_retries"),
        F.max_by(F.when(is_err, F.col("error")),
                 F.when(is_err, F.struct("created_at", "topic_partition", "msg_offset"))).alias("last_error"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    ).withColumn("answered", F.col("n_answers") > 0).select(
        "request_id", F.col("n_requests").cast("long"), F.col("n_errors").cast("long"),
        F.col("n_answers").cast("long"), "max_retries", "last_error", "first_seen", "last_seen", "answered",
    )


def _id_rows(spark: SparkSession, root: str, name: str, **extra) -> DataFrame:
    """Distinct records of one topic whose payload id is an integer."""
    fields = {"id": lambda v: pl.json_id(v)}
    fields.update(extra)
    return _fields(spark, root, name, **fields).where(F.col("id").isNotNull())


MOST_REQUESTED_QUESTIONS_SQL = f"""
WITH c AS (
  SELECT id, count(*) AS n_requests FROM (
    SELECT {dj.jid()} AS id FROM {dj.records('request_topic')} WHERE is_obj
  ) WHERE id IS NOT NULL GROUP BY id
),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, id) AS INTEGER) AS rank, id, n_requests FROM c
  QUALIFY rank <= 20
)
SELECT top.rank, top.id, top.n_requests, q.question_text
FROM top LEFT JOIN qa_records q ON q.record_no = top.id
"""


def most_requested_questions(spark: SparkSession, root: str) -> DataFrame:
    """The 20 questions with the most request messages, with their listed text."""
    counts = _id_rows(spark, root, "request_topic").groupBy("id").agg(F.count(F.lit(1)).alias("n_requests"))
    top = counts.orderBy(F.col("n_requests").desc(), F.col("id").asc()).limit(20)
    # Twenty rows, computed once: they are both the output and the filter on the export.
    ranked = materialize(top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n_requests").desc(), F.col("id").asc())).cast("int")))
    # At most 20 ids: broadcast them into the export scan, then attach the (<= 20) texts.
    ids = F.broadcast(ranked.select(F.col("id").alias("record_no")))
    texts = tables.qa_records(spark, root).select("record_no", "question_text").join(ids, "record_no")
    out = ranked.join(F.broadcast(texts), ranked["id"] == texts["record_no"], "left")
    return out.select("rank", "id", F.col("n_requests").cast("long"), "question_text")


REPEATED_FIRST_REQUESTS_SQL = f"""
WITH f AS (
  SELECT {dj.jid()} AS id, {dj.jstr('request_id')} AS request_id, created_at,
         coalesce({dj.jint('retries')}, 0) AS retries, coalesce({dj.jint('quality_retries')}, 0) AS quality_retries
  FROM {dj.records('request_topic')} WHERE is_obj
)
SELECT id, count(*) AS n_first_tries, count(DISTINCT request_id) AS n_request_ids,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM f WHERE id IS NOT NULL AND retries = 0 AND quality_retries = 0
GROUP BY id HAVING count(*) >= 2
"""


def repeated_first_requests(spark: SparkSession, root: str) -> DataFrame:
    """Questions sent as new requests more than once."""
    rows = _id_rows(
        spark, root, "request_topic",
        request_id=lambda v: pl.json_string(v, "request_id"),
        retries=lambda v: pl.int_or(v, "retries", 0),
        quality_retries=lambda v: pl.int_or(v, "quality_retries", 0),
    ).where((F.col("retries") == 0) & (F.col("quality_retries") == 0))
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_first_tries"),
        F.count_distinct("request_id").alias("n_request_ids"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
    ).where(F.col("n_first_tries") >= 2).select(
        "id", F.col("n_first_tries").cast("long"), F.col("n_request_ids").cast("long"), "first_at", "last_at")


QUESTION_FAILURE_RATE_SQL = f"""
WITH r AS (
  SELECT 'req' AS kind, {dj.jid()} AS id FROM {dj.records('request_topic')} WHERE is_obj
  UNION ALL SELECT 'err', {dj.jid()} FROM {dj.records('error_topic')} WHERE is_obj
  UNION ALL SELECT 'ans', {dj.jid()} FROM {dj.records('answer_topic')} WHERE is_obj
), c AS (
  SELECT id, count(*) FILTER (WHERE kind = 'req') AS n_requests, count(*) FILTER (WHERE kind = 'err') AS n_errors,
         count(*) FILTER (WHERE kind = 'ans') AS n_answers
  FROM r WHERE id IS NOT NULL GROUP BY id
)
SELECT id, n_requests, n_errors, n_answers,
       CASE WHEN n_errors + n_answers = 0 THEN NULL ELSE n_errors / (n_errors + n_answers) END AS error_share
FROM c
"""


def question_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per question id: requests, failures, answers and the failure share."""
    rows = (
        _id_rows(spark, root, "request_topic").withColumn("kind", F.lit("req"))
        .unionByName(_id_rows(spark, root, "error_topic").withColumn("kind", F.lit("err")))
        .unionByName(_id_rows(spark, root, "answer_topic").withColumn("kind", F.lit("ans")))
    )
    agg = rows.groupBy("id").agg(
        F.count_if(F.col("kind") == "req").cast("long").alias("n_requests"),
        F.count_if(F.col("kind") == "err").cast("long").alias("n_errors"),
        F.count_if(F.col("kind") == "ans").cast("long").alias("n_answers"),
    )
    outcomes = F.col("n_errors") + F.col("n_answers")
    return agg.withColumn(
        "error_share", F.when(outcomes == 0, F.lit(None).cast("double")).otherwise(F.col("n_errors") / outcomes))


def _used_validated(spark: SparkSession, root: str, *required: str) -> DataFrame:
    """Distinct validated records where the ``required`` fields are non-null; no other field is shuffled."""
    fields = {name: column for name, column in msg.validated_fields().items() if name in required}
    df = msg.decoded(_topic(spark, root, "validated_topic"), fields)
    for c in required:
        df = df.where(F.col(c).isNotNull())
    return df


SCORE_BY_QUESTION_SQL = f"""
WITH u AS (
  SELECT topic_partition, msg_offset, {dj.jint('seq', 'BIGINT')} AS seq, {dj.jstr('question')} AS question,
         {dj.jnum('score')} AS score
  FROM {dj.records('validated_topic')} WHERE is_obj
)
SELECT question, count(*) AS n_validations, arg_max_null(score, (seq, topic_partition, msg_offset)) AS latest_score,
       max(score) AS max_score, avg(score) AS mean_score
FROM u WHERE seq IS NOT NULL AND question IS NOT NULL AND score IS NOT NULL
GROUP BY question
"""


def score_by_question(spark: SparkSession, root: str) -> DataFrame:
    """Validation count, latest, best and mean score per question text."""
    used = _used_validated(spark, root, "seq", "question", "score")
    return used.groupBy("question").agg(
        F.count(F.lit(1)).cast("long").alias("n_validations"),
        F.max_by("score", F.struct("seq", "topic_partition", "msg_offset")).alias("latest_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("mean_score"),
    )


REQUESTS_WITHOUT_OUTCOME_SQL = f"""
WITH req AS (
  SELECT {dj.jstr('request_id')} AS request_id, {dj.jid()} AS id, created_at, topic_partition, msg_offset
  FROM {dj.records('request_topic')} WHERE is_obj
), outcome AS (
  SELECT {dj.jstr('request_id')} AS request_id FROM {dj.records('error_topic')} WHERE is_obj
  UNION ALL SELECT {dj.jstr('request_id')} FROM {dj.records('answer_topic')} WHERE is_obj
)
SELECT request_id, arg_min_null(id, (created_at, -topic_partition, -msg_offset)) AS id, count(*) AS n_requests,
       min(created_at) AS first_at
FROM req
WHERE request_id IS NOT NULL AND request_id NOT IN (SELECT request_id FROM outcome WHERE request_id IS NOT NULL)
GROUP BY request_id
"""


def requests_without_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Requests that never produced an error or an answer record."""
    rows = _request_id_rows(spark, root)
    is_req = F.col("kind") == "req"
    per_request = rows.groupBy("request_id").agg(
        F.count_if(is_req).alias("n_requests"),
        F.count_if(~is_req).alias("n_outcomes"),
        F.min_by(F.when(is_req, F.col("id")),
                 F.when(is_req, F.struct(F.col("created_at"), -F.col("topic_partition"), -F.col("msg_offset")))
                 ).alias("id"),
        F.min(F.when(is_req, F.col("created_at"))).alias("first_at"),
    )
    return per_request.where((F.col("n_requests") > 0) & (F.col("n_outcomes") == 0)).select(
        "request_id", "id", F.col("n_requests").cast("long"), "first_at")


ANSWERS_MISSING_EXPECTED_SQL = f"""
WITH a AS (
  SELECT coalesce({dj.jint('retries')}, 0) AS retries, coalesce({dj.jint('quality_retries')}, 0) AS quality_retries,
         {dj.jstr('expected')} AS expected
  FROM {dj.records('answer_topic')} WHERE is_obj
)
SELECT retries, quality_retries, count(*) AS n,
       count(*) FILTER (WHERE expected IS NULL OR length({dj.strip('expected')}) = 0) AS n_missing_expected,
       count(*) FILTER (WHERE expected IS NULL OR length({dj.strip('expected')}) = 0) / count(*) AS share_missing
FROM a GROUP BY retries, quality_retries
"""


def answers_missing_expected(spark: SparkSession, root: str) -> DataFrame:
    """Answers without a usable expected answer, by retry and re-ask count."""
    ans = _fields(
        spark, root, "answer_topic",
        retries=lambda v: pl.int_or(v, "retries", 0), quality_retries=lambda v: pl.int_or(v, "quality_retries", 0),
        missing=lambda v: is_blank(pl.json_string(v, "expected")),
    )
    agg = ans.groupBy("retries", "quality_retries").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_if("missing").cast("long").alias("n_missing_expected"),
    )
    return agg.withColumn("share_missing", F.col("n_missing_expected") / F.col("n"))


ATTEMPT_GAPS_SQL = f"""
WITH u AS (
  SELECT {dj.jstr('request_id')} AS request_id, coalesce({dj.jint('retries')}, 0) AS retries,
         coalesce({dj.jint('quality_retries')}, 0) AS quality_retries
  FROM {dj.records('request_topic')} WHERE is_obj
), s AS (
  SELECT request_id, list(DISTINCT retries) AS seen, max(retries) AS max_retries
  FROM u WHERE request_id IS NOT NULL AND quality_retries = 0 GROUP BY request_id
)
SELECT request_id, CAST(m AS INTEGER) AS missing_retries, max_retries
FROM (SELECT request_id, seen, max_retries, unnest(range(0, max_retries + 1)) AS m FROM s WHERE max_retries >= 0)
WHERE NOT list_contains(seen, m)
"""


def attempt_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose retry attempts skip a number, one row for each number skipped.

    Each attempt is compared with the one before it, and a gap is listed in
    blocks, so a message with an absurd counter can't fill up a row.
    """
    attempts = _requests_by_request_id(spark, root, "retries", "quality_retries").where(
        (F.col("quality_retries") == 0) & (F.col("retries") >= 0)).select("request_id", F.col("retries").cast("long")).distinct()
    request = Window.partitionBy("request_id")
    gaps = attempts.select(
        "request_id", F.max("retries").over(request).alias("max_retries"), (F.col("retries") - 1).alias("last"),
        F.coalesce(F.lag("retries").over(request.orderBy("retries")) + 1, F.lit(0)).alias("first")).where("first <= last")
    block = 1 << 16
    blocks = gaps.select("*", F.explode(F.sequence("first", "last", F.lit(block).cast("long"))).alias("start"))
    missing = F.sequence("start", F.least(F.col("start") + (block - 1), F.col("last")))
    return blocks.select("request_id", F.explode(missing.cast("array<int>")).alias("missing_retries"),
                         F.col("max_retries").cast("int").alias("max_retries"))


LATEST_ANSWER_PER_QUESTION_SQL = f"""
WITH a AS (
  SELECT {dj.jid()} AS id, created_at, topic_partition, msg_offset,
         {dj.jstr('question')} AS question, {dj.jstr('answer')} AS answer
  FROM {dj.records('answer_topic')} WHERE is_obj
)
SELECT id, max(created_at) AS created_at,
       arg_max_null(question, (created_at, topic_partition, msg_offset)) AS question,
       arg_max_null(answer, (created_at, topic_partition, msg_offset)) AS answer,
       count(*) AS n_answers
FROM a WHERE id IS NOT NULL GROUP BY id
"""


def latest_answer_per_question(spark: SparkSession, root: str) -> DataFrame:
    """The most recent model answer per question id."""
    rows = _id_rows(
        spark, root, "answer_topic",
        question=lambda v: pl.json_string(v, "question"), answer=lambda v: pl.json_string(v, "answer"),
    )
    winner = F.max_by(F.struct("created_at", "question", "answer"),
                      F.struct("created_at", "topic_partition", "msg_offset"))
    return rows.groupBy("id").agg(winner.alias("w"), F.count(F.lit(1)).cast("long").alias("n_answers")).select(
        "id", "w.created_at", "w.question", "w.answer", "n_answers")


def _skew_sql(topic: str) -> str:
    return f"""
SELECT '{topic}' AS topic, sum(c) AS n_records, count(*) AS n_ids,
       arg_max_null(id, (c, -id)) AS top_id, max(c) / sum(c) AS top_share,
       sum(c) FILTER (WHERE rk <= 10) / sum(c) AS top10_share
FROM (
  SELECT id, c, row_number() OVER (ORDER BY c DESC, id) AS rk
  FROM (SELECT id, count(*) AS c FROM (SELECT {dj.jid()} AS id FROM {dj.records(topic)} WHERE is_obj)
        WHERE id IS NOT NULL GROUP BY id)
)
"""


QUESTION_SKEW_REPORT_SQL = " UNION ALL ".join(_skew_sql(t) for t in TOPICS)


def question_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """How concentrated each topic's traffic is on single question ids."""
    parts = []
    for t in TOPICS:
        per_id = _id_rows(spark, root, t).groupBy("id").agg(F.count(F.lit(1)).alias("c"))
        parts.append(per_id.withColumn("topic", F.lit(t)))
    # One row per topic and id, computed once; totals and the top ten both read it.
    per_id = materialize(reduce(DataFrame.unionByName, parts))
    totals = per_id.groupBy("topic").agg(F.sum("c").alias("n_records"), F.count(F.lit(1)).alias("n_ids"))
    top10 = top_k(per_id, 10, ["topic"], value="c", key="id")
    head = top10.groupBy("topic").agg(
        F.max_by("id", F.struct(F.col("c"), -F.col("id"))).alias("top_id"),
        F.max("c").alias("top_c"), F.sum("c").alias("top10_c"),
    )
    names = spark.createDataFrame([(t,) for t in TOPICS], "topic string")
    out = F.broadcast(names).join(totals, "topic", "left").join(head, "topic", "left")
    n = F.col("n_records")
    return out.select(
        "topic", F.coalesce(n, F.lit(0)).cast("long").alias("n_records"),
        F.coalesce(F.col("n_ids"), F.lit(0)).cast("long").alias("n_ids"), "top_id",
        (F.col("top_c") / n).alias("top_share"), (F.col("top10_c") / n).alias("top10_share"),
    )


# ------------------------------------------------------------------ validation scores

DAILY_SCORE_TREND_SQL = f"""
WITH u AS (SELECT created_at, {dj.jnum('score')} AS score FROM {dj.records('validated_topic')} WHERE is_obj)
SELECT {dj.utc_day('created_at')} AS day, count(*) AS n_validations, avg(score) AS mean_score,
       min(score) AS min_score, max(score) AS max_score, count(*) FILTER (WHERE score >= 0.5) AS n_accepted
FROM u WHERE score IS NOT NULL GROUP BY 1
"""


def daily_score_trend(spark: SparkSession, root: str) -> DataFrame:
    """Validations and their mean, lowest and highest score per UTC day."""
    used = _used_validated(spark, root, "score")
    return used.groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("n_validations"),
        F.avg("score").alias("mean_score"), F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.count_if(F.col("score") >= routing.QUALITY_THRESHOLD).cast("long").alias("n_accepted"),
    )


SCORE_HISTOGRAM_SQL = f"""
WITH u AS (SELECT {dj.jnum('score')} AS score FROM {dj.records('validated_topic')} WHERE is_obj),
b AS (SELECT CAST(least(floor(score * 10), 9) AS INTEGER) AS bucket FROM u WHERE score BETWEEN 0 AND 1),
c AS (SELECT bucket, count(*) AS n FROM b GROUP BY bucket),
t AS (SELECT count(*) AS total FROM b)
SELECT CAST(g.bucket AS INTEGER) AS bucket, g.bucket / 10 AS lower_bound, coalesce(c.n, 0) AS n,
       CASE WHEN t.total = 0 THEN 0.0 ELSE coalesce(c.n, 0) / t.total END AS share
FROM (SELECT unnest(range(0, 10)) AS bucket) g LEFT JOIN c ON c.bucket = g.bucket, t
"""


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Validation scores in ten equal-width buckets, all buckets present."""
    used = _used_validated(spark, root, "score").where(F.col("score").between(0.0, 1.0))
    bucket = F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int")
    counts = used.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    buckets = spark.range(10).select(F.col("id").cast("int").alias("bucket"))
    out = buckets.join(F.broadcast(counts), "bucket", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    # Ten rows: the total is a window over them, not a second pass over the topic.
    total = F.sum(n).over(Window.partitionBy())
    return out.select(
        "bucket", (F.col("bucket") / 10.0).alias("lower_bound"), n.alias("n"),
        F.when(total == 0, F.lit(0.0)).otherwise(n / total).alias("share"),
    )


SCORE_VS_RETRIES_SQL = f"""
WITH u AS (SELECT {dj.jnum('score')} AS score, {dj.jint('retries')} AS retries
           FROM {dj.records('validated_topic')} WHERE is_obj)
SELECT retries, count(*) AS n, avg(score) AS mean_score,
       count(*) FILTER (WHERE score >= 0.5) / count(*) AS share_accepted
FROM u WHERE score IS NOT NULL AND retries IS NOT NULL GROUP BY retries
"""


def score_vs_retries(spark: SparkSession, root: str) -> DataFrame:
    """Answer quality against the number of failed attempts before it."""
    used = _used_validated(spark, root, "score", "retries")
    return used.groupBy("retries").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("score").alias("mean_score"),
        (F.count_if(F.col("score") >= routing.QUALITY_THRESHOLD) / F.count(F.lit(1))).alias("share_accepted"),
    )


def approx_distinct_questions_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact request count and a HyperLogLog estimate of distinct question ids."""
    rows = _id_rows(spark, root, "request_topic")
    return rows.groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("n_records"),
        F.approx_count_distinct("id", rsd).cast("long").alias("approx_questions"),
    )


def approx_score_quantiles_daily(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: median and 90th percentile of validation scores from a quantile sketch."""
    used = _used_validated(spark, root, "score")
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return used.groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("n"), q.alias("q")
    ).select("day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


_ANSWER_PAIRS_SQL_CTE = f"""
WITH ans AS (
  SELECT topic_partition, msg_offset, {dj.jid()} AS id, {dj.jstr('expected')} AS a, {dj.jstr('answer')} AS b,
         coalesce({dj.jint('quality_retries')}, 0) AS quality_retries
  FROM {dj.records('answer_topic')} WHERE is_obj
),
{dj.score_ctes('ans', ['topic_partition', 'msg_offset'])}
"""

SCORE_ANSWER_TOPIC_SQL = _ANSWER_PAIRS_SQL_CTE + """
SELECT a.topic_partition, a.msg_offset, a.id, s.cosine, s.jaccard, s.length_ratio, s.score
FROM ans a JOIN scored s USING (topic_partition, msg_offset)
"""

QUALITY_GATE_SUMMARY_SQL = _ANSWER_PAIRS_SQL_CTE + """
, routed AS (
  SELECT s.score, CASE WHEN s.score >= 0.5 THEN 'accept' WHEN a.quality_retries < 2 THEN 'reask' ELSE 'dead' END AS route
  FROM ans a JOIN scored s USING (topic_partition, msg_offset)
)
SELECT r.route, count(x.score) AS n, avg(x.score) AS mean_score
FROM (SELECT unnest(['accept', 'reask', 'dead']) AS route) r LEFT JOIN routed x ON x.route = r.route
GROUP BY r.route
"""


def _scored_answers(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Distinct answer records with their score components.

    Scoring is row-wise and copies are equal, so rows are scored where they
    are read and copies are removed afterwards: the shuffle then carries a
    few numbers per record instead of two texts.
    """
    ans = msg.decode_answers(_topic(spark, root, "answer_topic"), dedupe=False)
    scored = with_score(ans, "expected", "answer")
    return msg.unique_records(scored.select("topic_partition", "msg_offset", *columns))


def score_answer_topic(spark: SparkSession, root: str) -> DataFrame:
    """Cosine, bigram Jaccard, length ratio and score of every model answer."""
    return _scored_answers(spark, root, "id", "cosine", "jaccard", "length_ratio", "score")


def quality_gate_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many answers the quality gate accepts, sends back or gives up, and their mean score."""
    scored = _scored_answers(spark, root, "score", "quality_retries").withColumn(
        "route", routing.quality_route(F.col("score"), F.col("quality_retries")))
    agg = scored.groupBy("route").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"))
    routes = spark.createDataFrame([(routing.ACCEPT,), (routing.REASK,), (routing.DEAD,)], "route string")
    out = routes.join(F.broadcast(agg), "route", "left")
    return out.select("route", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean_score")


# ------------------------------------------------------------------ errors

DEAD_LETTER_REPORT_SQL = f"""
WITH e AS (
  SELECT coalesce({dj.jint('retries')}, 0) AS retries, coalesce({dj.jstr('error')}, 'Unknown') AS error,
         {dj.jid()} AS id, {dj.jstr('request_id')} AS request_id
  FROM {dj.records('error_topic')} WHERE is_obj
)
SELECT error, count(*) AS n_dead, count(DISTINCT id) AS n_questions, count(DISTINCT request_id) AS n_requests
FROM e WHERE retries >= 5 GROUP BY error
"""


def dead_letter_report(spark: SparkSession, root: str) -> DataFrame:
    """Failures out of retries, by error text, with the questions and requests they affect."""
    err = _fields(
        spark, root, "error_topic",
        error=lambda v: pl.string_or(v, "error", msg.DEFAULT_ERROR), retries=lambda v: pl.int_or(v, "retries", 0),
        id=pl.json_id, request_id=lambda v: pl.json_string(v, "request_id"),
    ).where(F.col("retries") >= routing.MAX_RETRIES)
    return err.groupBy("error").agg(
        F.count(F.lit(1)).cast("long").alias("n_dead"),
        F.count_distinct("id").cast("long").alias("n_questions"),
        F.count_distinct("request_id").cast("long").alias("n_requests"),
    )


RETRY_ATTEMPT_DISTRIBUTION_SQL = f"""
WITH e AS (
  SELECT coalesce({dj.jint('retries')}, 0) AS retries, coalesce({dj.jstr('error')}, 'Unknown') AS error
  FROM {dj.records('error_topic')} WHERE is_obj
), c AS (
  SELECT retries, CASE WHEN contains(error, 'OVERLOAD') THEN 'overload'
                       WHEN contains(error, 'QUOTA_LIMIT') THEN 'quota' ELSE 'other' END AS delay_class
  FROM e
)
SELECT retries, delay_class, count(*) AS n, count(*) / (SELECT count(*) FROM c) AS share
FROM c GROUP BY retries, delay_class
"""


def retry_attempt_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Error records per retry count and delay class."""
    err = _fields(
        spark, root, "error_topic", retries=lambda v: pl.int_or(v, "retries", 0),
        delay_class=lambda v: routing.delay_class(pl.json_string(v, "error")),
    )
    counts = err.groupBy("retries", "delay_class").agg(F.count(F.lit(1)).cast("long").alias("n"))
    # One row per retry count and delay class: a window over them gives the total.
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


TRIAGE_REQUESTS_SQL = f"""
WITH r AS (SELECT topic_partition, msg_offset, {dj.jid()} AS id, lower({dj.jstr('question')}) AS q
           FROM {dj.records('request_topic')} WHERE is_obj)
SELECT topic_partition, msg_offset, id,
       CASE WHEN contains(q, 'overload') THEN 'OVERLOAD' WHEN contains(q, 'quota') THEN 'QUOTA_LIMIT' END AS label
FROM r
"""


def triage_requests(spark: SparkSession, root: str) -> DataFrame:
    """Label requests that keyword rules fail without calling the model."""
    req = _fields(spark, root, "request_topic", id=pl.json_id,
                  label=lambda v: routing.triage_label(pl.json_string(v, "question")))
    return req.select("topic_partition", "msg_offset", "id", "label")


# ------------------------------------------------------------------ result table

RESULTS_SNAPSHOT_DIFF_SQL = f"""
WITH u AS (
  SELECT topic_partition, msg_offset, {dj.jint('seq', 'BIGINT')} AS seq, {dj.jstr('question')} AS question,
         {dj.jnum('score')} AS score, {dj.jint('retries')} AS retries
  FROM {dj.records('validated_topic')} WHERE is_obj
), w AS (
  SELECT question, arg_max_null(score, (seq, topic_partition, msg_offset)) AS new_score, count(*) AS n_messages
  FROM u WHERE seq IS NOT NULL AND question IS NOT NULL AND score IS NOT NULL AND retries IS NOT NULL
  GROUP BY question
)
SELECT coalesce(w.question, s.question) AS question,
       CASE WHEN s.question IS NULL THEN 'new' WHEN w.question IS NULL THEN 'unchanged' ELSE 'updated' END AS status,
       s.score AS old_score,
       CASE WHEN w.question IS NULL THEN s.score ELSE w.new_score END AS new_score,
       coalesce(w.n_messages, 0) AS n_messages
FROM w FULL OUTER JOIN answered_snapshot s ON s.question = w.question
"""


def results_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """What persisting the validated topic changes in the result table."""
    used = _used_validated(spark, root, "seq", "question", "score", "retries")
    winners = used.groupBy("question").agg(
        F.max_by("score", F.struct("seq", "topic_partition", "msg_offset")).alias("new_score"),
        F.count(F.lit(1)).cast("long").alias("n_messages"),
    )
    snap = tables.answered_snapshot(spark, root).select(
        F.col("question").alias("s_question"), F.col("score").alias("old_score"))
    j = winners.join(snap, winners["question"] == snap["s_question"], "full_outer")
    return j.select(
        F.coalesce("question", "s_question").alias("question"),
        F.when(F.col("s_question").isNull(), "new").when(F.col("question").isNull(), "unchanged")
        .otherwise("updated").alias("status"),
        "old_score",
        F.when(F.col("question").isNull(), F.col("old_score")).otherwise(F.col("new_score")).alias("new_score"),
        F.coalesce("n_messages", F.lit(0)).cast("long").alias("n_messages"),
    )


ANSWER_ERROR_SHARE_HOURLY_SQL = f"""
WITH o AS (
  SELECT created_at, 'answer' AS kind FROM {dj.records('answer_topic')} WHERE is_obj
  UNION ALL
  SELECT created_at, 'error' FROM {dj.records('error_topic')} WHERE is_obj
)
SELECT {dj.utc_hour('created_at')} AS hour_start,
       count(*) FILTER (WHERE kind = 'answer') AS n_answers,
       count(*) FILTER (WHERE kind = 'error') AS n_errors,
       count(*) FILTER (WHERE kind = 'error') / count(*) AS error_share
FROM o GROUP BY 1
"""


def answer_error_share_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour: model answers, model errors and the share of attempts that failed."""
    def kind(name: str, label: str) -> DataFrame:
        return _fields(spark, root, name).select("created_at").withColumn("kind", F.lit(label))
    rows = kind("answer_topic", "answer").unionByName(kind("error_topic", "error"))
    agg = rows.groupBy(utc_hour("created_at").alias("hour_start")).agg(
        F.count_if(F.col("kind") == "answer").cast("long").alias("n_answers"),
        F.count_if(F.col("kind") == "error").cast("long").alias("n_errors"),
    )
    return agg.withColumn("error_share", F.col("n_errors") / (F.col("n_answers") + F.col("n_errors")))

