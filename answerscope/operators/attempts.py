"""Where each request stands, judged by its newest record over three topics.

A request leaves one record per step: a request message, then an error or an
answer. The newest of them tells whether it still waits for the model, failed
and may be tried again, or was answered. Only keys, counters and times are
aggregated; texts are fetched afterwards for the requests that need them.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerscope.functions import payload as pl
from answerscope.functions.scoring import with_score
from answerscope.operators import messages as msg
from answerscope.operators import routing
from answerscope.sources.tables import shuffled

REQUEST, ERROR, ANSWER = "request", "error", "answer"


def newest_attempts(requests: DataFrame, errors: DataFrame, answers: DataFrame,
                    as_of: datetime | None = None) -> DataFrame:
    """One row per ``request_id`` with its newest record and its quality counters.

    Takes records of the three topics. An error beats other records of the
    same time, then the larger partition and offset count. Records without a
    string ``request_id`` and records created after ``as_of`` are left out.
    Repeated records change nothing, since only maxima are taken.
    """
    v = F.col("v")

    def part(topic: DataFrame, kind: str) -> DataFrame:
        if as_of is not None:
            topic = topic.where(F.col("created_at") <= F.lit(as_of))
        nothing = F.lit(None).cast("int")
        return topic.select(*msg.RECORD_COLUMNS, pl.parsed("payload").alias("v")).select(
            pl.json_string(v, "request_id").alias("request_id"),
            F.struct("created_at", F.lit(kind == ERROR).alias("failed"), *msg.RECORD_KEY, F.lit(kind).alias("kind"),
                     pl.int_or(v, "retries", 0).alias("retries"),
                     routing.delay_class(pl.json_string(v, "error")).alias("error_class")).alias("newest"),
            (nothing if kind == ERROR else pl.json_int(v, "quality_retries")).alias("quality_retries"),
            (pl.json_int(v, "max_flink_retries") if kind == REQUEST else nothing).alias("max_flink_retries"),
        ).where(F.col("request_id").isNotNull())

    rows = reduce(DataFrame.unionByName, [part(requests, REQUEST), part(errors, ERROR), part(answers, ANSWER)])
    return rows.groupBy("request_id").agg(
        F.max("newest").alias("newest"),
        F.coalesce(F.max("quality_retries"), F.lit(0)).alias("quality_retries"),
        F.coalesce(F.max("max_flink_retries"), F.lit(msg.DEFAULT_QUALITY_BUDGET)).alias("max_flink_retries"),
    ).select("request_id", "newest.*", "quality_retries", "max_flink_retries").drop("failed")


def retryable(newest: DataFrame, max_retries: int = routing.MAX_RETRIES) -> DataFrame:
    """Requests whose newest record is an error within the retry budget."""
    return newest.where((F.col("kind") == ERROR) & (F.col("retries") < max_retries))


def with_texts(attempts: DataFrame, topic: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Add payload ``fields`` of the records that ``attempts`` point to in ``topic``."""
    texts = msg.decoded(topic, fields, keep=msg.RECORD_KEY, dedupe=False)
    # The join has brought the copies of a record together, so removing them needs no other shuffle.
    return attempts.join(shuffled(texts), msg.RECORD_KEY).distinct()


def open_retries(newest: DataFrame, errors: DataFrame, qa: DataFrame,
                 max_retries: int = routing.MAX_RETRIES, seed: int = 17) -> DataFrame:
    """Failed requests to try again, with the listed expected answer and the time they may go out.

    Returns the request fields, ``error``, ``not_before`` and the columns of
    the error record. ``expected`` is the best answer of the record that
    ``id`` names in the export, or null.
    """
    v = F.col("__v")
    failed = with_texts(retryable(newest, max_retries), errors, {
        "id": pl.json_id(v), "question": pl.json_string(v, "question"),
        "error": pl.string_or(v, "error", msg.DEFAULT_ERROR)})
    expected = qa.select(F.col("record_no").alias("id"), F.col("best_answer_text").alias("expected"))
    delay = routing.retry_delay_s(F.col("error"), F.col("retries"), seed, *map(F.col, msg.RECORD_KEY))
    return failed.join(shuffled(expected), "id", "left").select(
        "request_id", "id", "question", "expected", "retries", "quality_retries", "max_flink_retries", "error",
        after(F.col("created_at"), delay).alias("not_before"), *msg.RECORD_COLUMNS)


def open_reasks(requests: DataFrame, errors: DataFrame, answers: DataFrame,
                threshold: float = routing.QUALITY_THRESHOLD) -> DataFrame:
    """Requests whose last answer was poor and has no later request or error, with the re-ask counter raised.

    Only requests within their own quality budget are returned, as request
    fields with the columns of the answer record. Texts are fetched and scored
    for those alone.
    """
    v = F.col("v")

    def part(topic: DataFrame, kind: str) -> DataFrame:
        newest = F.struct(*(F.col(c) for c in ("created_at", *msg.RECORD_KEY)),
                          pl.int_or(v, "quality_retries", 0).alias("quality_retries"))
        return topic.select(*msg.RECORD_COLUMNS, pl.parsed("payload").alias("v")).select(
            pl.json_string(v, "request_id").alias("request_id"),
            F.when(F.lit(kind == ANSWER), newest).alias("answered"),
            F.when(F.lit(kind != ANSWER), F.col("created_at")).alias("followed_at"),
            F.when(F.lit(kind == REQUEST), pl.json_int(v, "max_flink_retries")).alias("budget"),
        ).where(F.col("request_id").isNotNull())

    rows = reduce(DataFrame.unionByName, [part(requests, REQUEST), part(errors, ERROR), part(answers, ANSWER)])
    last = rows.groupBy("request_id").agg(
        F.max("answered").alias("answered"), F.max("followed_at").alias("followed_at"),
        F.coalesce(F.max("budget"), F.lit(msg.DEFAULT_QUALITY_BUDGET)).alias("max_flink_retries"),
    ).select("request_id", "answered.*", "followed_at", "max_flink_retries")
    waiting = last.where((F.col("quality_retries") < F.col("max_flink_retries"))
                         & (F.col("followed_at").isNull() | (F.col("followed_at") <= F.col("created_at"))))
    fields = msg.answer_fields()
    given = with_texts(waiting.drop("followed_at"), answers,
                       {name: fields[name] for name in ("id", "question", "expected", "answer", "retries")})
    return with_score(given, "expected", "answer").where(F.col("score") < threshold).select(
        "request_id", "id", "question", "expected", "retries", (F.col("quality_retries") + 1).alias("quality_retries"),
        "max_flink_retries", *msg.RECORD_COLUMNS)


def first_times(topic: DataFrame, name: str) -> DataFrame:
    """``request_id`` and, as ``name``, when its first record in ``topic`` was written."""
    found = topic.select("created_at", pl.parsed("payload").alias("v")).select(
        pl.json_string(F.col("v"), "request_id").alias("request_id"), F.col("created_at").alias(name))
    return found.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(F.min(name).alias(name))


def after(time: Column, seconds: Column) -> Column:
    """The time ``seconds`` later, to the microsecond."""
    return F.timestamp_micros(F.unix_micros(time) + (seconds * 1_000_000).cast("long"))
