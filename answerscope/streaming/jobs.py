"""Structured Streaming jobs of the answer loop and its live reports.

Every job reads topic records as a stream, removes records delivered twice
(state keyed by ``(topic_partition, msg_offset)``, kept in the RocksDB state
store), and writes through ``foreachBatch`` so that each micro-batch's output
replaces any output of the same batch id: together with the checkpoint this
gives exactly-once results across restarts and task retries. Model calls and
sleeps never happen inside these jobs except in :func:`answer_stream`, whose
outcomes are written once and then split.

Aggregating reports keep running totals in streaming state (update mode)
and upsert the changed keys into a versioned table
(:mod:`answerscope.sources.versioned`); no watermark is used, so a record
counts in its own hour however late it arrives.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from answerscope.functions import payload as pl
from answerscope.functions.scoring import with_score
from answerscope.functions.text import candidate_words
from answerscope.functions.timeparts import hour_number, utc_hour
from answerscope.operators import messages as msg
from answerscope.operators import routing
from answerscope.operators.call_groups import call_in_groups
from answerscope.operators.numbering import number_in_place
from answerscope.operators.questions import skip_answered, to_requests
from answerscope.sources import versioned
from answerscope.sources.tables import gathered, shuffled
from answerscope.sources.topic_io import Send, to_folders

SEQ_BATCH_SHIFT = 1 << 40


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming job: checkpoint and outputs, on shared storage."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root.rstrip('/')}/{name}"


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
        output_mode: str = "append", available_now: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    """Start ``stream`` into ``handler`` via ``foreachBatch``.

    With ``available_now`` the query processes what is available and stops
    (the caller may ``awaitTermination``); otherwise it keeps running on a
    ``processing_time`` trigger.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> None:
    """Process everything available now and wait for the query to stop."""
    q = run(stream, handler, checkpoint, output_mode)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def unique_stream(records: DataFrame) -> DataFrame:
    """Drop records delivered twice under the same partition and offset."""
    return records.dropDuplicates(msg.RECORD_KEY)


def run_number() -> int:
    """A number for this run of a batch job that is larger than those of earlier runs: the time in milliseconds."""
    return time.time_ns() // 1_000_000


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id:012d}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write what one batch gives under ``path``; a repeated batch replaces its own rows."""
    df.write.mode("overwrite").parquet(_batch_path(path, batch_id))


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """What one batch wrote under ``path``."""
    return spark.read.parquet(_batch_path(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batch outputs written under ``path`` (without the ``batch`` column)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    if schema and not versioned.exists(spark, path):
        return spark.createDataFrame([], schema)
    return reader.parquet(path).drop("batch")


def upsert_sink(path: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler: updated rows replace rows with the same key."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch is read several times (key check, anti join, union): compute it once.
        batch = batch.persist()
        try:
            versioned.upsert(batch, path, batch_id, keys)
        finally:
            batch.unpersist()
    return handle


# ------------------------------------------------------------------ live reports

def hourly_error_counts(errors: DataFrame) -> DataFrame:
    """Streaming aggregate: errors and dead letters per UTC hour and error text."""
    rows = unique_stream(errors).select("created_at", pl.parsed("payload").alias("v")).where(
        F.col("v").isNotNull())
    rows = rows.select(
        utc_hour("created_at").alias("hour_start"),
        pl.string_or(F.col("v"), "error", msg.DEFAULT_ERROR).alias("error"),
        pl.int_or(F.col("v"), "retries", 0).alias("retries"),
    )
    return rows.groupBy("hour_start", "error").agg(
        F.count(F.lit(1)).alias("n_errors"),
        F.count_if(F.col("retries") >= routing.MAX_RETRIES).alias("n_dead"),
    )


def hourly_request_counts(requests: DataFrame) -> DataFrame:
    """Streaming aggregate: requests per UTC hour by kind (first try, retry, re-ask, undecodable)."""
    rows = unique_stream(requests).select("created_at", pl.parsed("payload").alias("v"))
    v = F.col("v")
    retries, quality = pl.int_or(v, "retries", 0), pl.int_or(v, "quality_retries", 0)
    obj = v.isNotNull()
    rows = rows.select(
        utc_hour("created_at").alias("hour_start"),
        obj.alias("obj"),
        (obj & (retries == 0) & (quality == 0)).alias("first"),
        (obj & (quality > 0)).alias("reask"),
    )
    return rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if("first").alias("n_first_tries"),
        F.count_if(F.col("obj") & ~F.col("first") & ~F.col("reask")).alias("n_retries"),
        F.count_if("reask").alias("n_reasks"),
        F.count_if(~F.col("obj")).alias("n_undecodable"),
    )


def answer_word_counts(answers: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Streaming aggregate: running count of cleaned, stopword-free words in model answers."""
    rows = unique_stream(answers).select(pl.parsed("payload").alias("v")).select(
        pl.json_string(F.col("v"), "answer").alias("text"))
    words = rows.select(F.explode(candidate_words("text")).alias("word"))
    kept = words.join(stopwords.select("word"), "word", "left_anti")
    return kept.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def run_report(aggregate: DataFrame, keys: list[str], paths: StreamPaths) -> None:
    """Keep the report table under ``paths.table`` up to date with the aggregate."""
    run_to_end(aggregate, upsert_sink(paths.table, keys), paths.checkpoint, output_mode="update")


# ------------------------------------------------------------------ error routing

ROUTED_SCHEMA = (
    "topic_partition int, msg_offset bigint, created_at timestamp, request_id string, id bigint, "
    "question string, expected string, error string, retries int, quality_retries int, max_flink_retries int, "
    "route string, delay_s double, not_before timestamp"
)


def _budget(v: Column) -> Column:
    """The request's own re-ask budget, which its messages carry along."""
    return pl.int_or(v, "max_flink_retries", msg.DEFAULT_QUALITY_BUDGET).alias("max_flink_retries")


def route_errors(errors: DataFrame, seed: int = 17, max_retries: int = routing.MAX_RETRIES) -> DataFrame:
    """Decide for each error record: retry after a delay, or dead letter.

    Input: topic records of the error topic; output adds ``route``,
    ``delay_s`` and ``not_before`` (null on dead rows) to the decoded fields;
    non-object payloads keep ``route`` = ``reject``.
    """
    v = F.col("v")
    rows = errors.select(*msg.RECORD_COLUMNS, "payload", pl.parsed("payload").alias("v"))
    retries = pl.int_or(v, "retries", 0)
    error = pl.string_or(v, "error", msg.DEFAULT_ERROR)
    decoded = rows.select(
        *msg.RECORD_COLUMNS, "payload",
        pl.json_string(v, "request_id").alias("request_id"), pl.json_id(v).alias("id"),
        pl.json_string(v, "question").alias("question"), pl.json_string(v, "expected").alias("expected"),
        error.alias("error"), retries.alias("retries"),
        pl.int_or(v, "quality_retries", 0).alias("quality_retries"), _budget(v), v.isNotNull().alias("__obj"),
    )
    route = F.when(~F.col("__obj"), F.lit("reject")).otherwise(routing.retry_route(F.col("retries"), max_retries))
    delay = routing.retry_delay_s(F.col("error"), F.col("retries"), seed,
                                  F.col("topic_partition"), F.col("msg_offset"))
    routed = decoded.withColumn("route", route).withColumn(
        "delay_s", F.when(F.col("route") == routing.RETRY, delay))
    return routed.withColumn(
        "not_before",
        F.timestamp_micros(F.unix_micros("created_at") + (F.col("delay_s") * 1_000_000).cast("long")),
    ).drop("__obj")


def file_pending(retries: DataFrame, paths: StreamPaths, batch_id: int) -> None:
    """Store retries in ``paths.pending`` by the hour in which they fall due; a repeated batch replaces its own."""
    filed = gathered(retries.withColumn("due_hour", hour_number("not_before")), "due_hour", "not_before")
    filed.write.mode("overwrite").partitionBy("due_hour").parquet(_batch_path(paths.pending, batch_id))


def retry_handler(paths: StreamPaths) -> Callable[[DataFrame, int], None]:
    """Write routed rows, pending retries, dead letters and rejects for one batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good = batch.where(F.col("route") != "reject").drop("payload")
            write_batch(good, paths.routed, batch_id)
            file_pending(good.where(F.col("route") == routing.RETRY), paths, batch_id)
            write_batch(good.where(F.col("route") == routing.DEAD), paths.dead_letters, batch_id)
            write_batch(batch.where(F.col("route") == "reject").select(
                "topic_partition", "msg_offset", "payload"), paths.rejects, batch_id)
        finally:
            batch.unpersist()
    return handle


def retry_stream(errors: DataFrame, paths: StreamPaths, seed: int = 17) -> None:
    """Route every error record once; retries wait in ``paths.pending`` until released."""
    run_to_end(route_errors(unique_stream(errors), seed), retry_handler(paths), paths.checkpoint)


RELEASED_COLUMNS = ["request_id", "id", "question", "expected", "retries", "quality_retries", "max_flink_retries"]


def release_due_retries(spark: SparkSession, paths: StreamPaths, as_of, release_id: int,
                        send: Send | None = None) -> DataFrame:
    """Send pending retries whose ``not_before`` has passed as request messages.

    What is due is stored in ``paths.released`` before it is sent, so each
    retry goes out under one ``release_id`` only; repeating that release
    sends the same rows again. Only hours that have begun by ``as_of`` are
    read. Returns the released request rows.
    """
    if not versioned.is_committed(spark, _batch_path(paths.released, release_id)):
        until = F.lit(as_of).cast("timestamp")
        pending = read_batches(spark, paths.pending, f"{ROUTED_SCHEMA}, due_hour long").where(
            (F.col("due_hour") <= hour_number(until)) & (F.col("not_before") <= until))
        released = read_batches(spark, paths.released, "topic_partition int, msg_offset bigint")
        due = pending.join(shuffled(released), msg.RECORD_KEY, "left_anti").select(*msg.RECORD_KEY, *RELEASED_COLUMNS)
        # The same failure can be pending from several runs.
        write_batch(due.dropDuplicates(msg.RECORD_KEY), paths.released, release_id)
    rows = read_batch(spark, paths.released, release_id).select(*RELEASED_COLUMNS)
    (send or to_folders(paths.root))("request_topic", rows, release_id)
    return rows


def release_handler(paths: StreamPaths, send: Send | None = None) -> Callable[[DataFrame, int], None]:
    """Release what is due whenever a batch arrives; the batch only keeps the time."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        release_due_retries(batch.sparkSession, paths, datetime.now(timezone.utc), batch_id, send)
    return handle


# ------------------------------------------------------------------ quality gate

VALIDATED_ROWS_SCHEMA = (
    "topic_partition int, msg_offset bigint, request_id string, id bigint, question string, "
    "score double, route string, next_quality_retries int"
)


def gate_answers(answers: DataFrame, threshold: float = routing.QUALITY_THRESHOLD,
                 budget: int | Column = routing.QUALITY_BUDGET) -> DataFrame:
    """Score decoded answer rows and route them: accept, re-ask or dead letter."""
    scored = with_score(answers, "expected", "answer")
    route = routing.quality_route(F.col("score"), F.col("quality_retries"), threshold, budget)
    return scored.withColumn("route", route).withColumn(
        "next_quality_retries",
        F.when(F.col("route") == routing.REASK, F.col("quality_retries") + 1).otherwise(F.col("quality_retries")),
    )


def _first_seq(spark: SparkSession, paths: StreamPaths, last_seq: int) -> int:
    """Where the job's numbering starts; stored once, so a restarted stream goes on with it."""
    if not versioned.is_committed(spark, paths.first_seq):
        spark.createDataFrame([(last_seq + 1,)], "seq long").write.mode("overwrite").parquet(paths.first_seq)
    return spark.read.parquet(paths.first_seq).first()[0]


def validate_handler(paths: StreamPaths, last_seq: int = 0,
                     send: Send | None = None) -> Callable[[DataFrame, int], None]:
    """Write gated rows, then publish accepted answers and re-asks; keep dead letters and undecodable records.

    ``last_seq`` is the largest ``seq`` on the validated topic before the
    first batch; accepted answers get larger ones, which rise from batch to batch.
    """
    send = send or to_folders(paths.root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = _keep_rejects(batch, paths, batch_id)
            write_batch(rows.select(*VALIDATED_ROWS_SCHEMA_COLUMNS), paths.validated_rows, batch_id)
            write_batch(rows.where(F.col("route") == routing.ACCEPT).select(
                "id", "question", "answer", "score", "retries"), paths.accepted, batch_id)
            numbered = number_in_place(read_batch(batch.sparkSession, paths.accepted, batch_id), "__n")
            start = _first_seq(batch.sparkSession, paths, last_seq) + batch_id * SEQ_BATCH_SHIFT
            send("validated_topic", numbered.select(
                (F.lit(start) + F.col("__n")).alias("seq"),
                "id", "question", F.col("answer").alias("generated_answer"), "score", "retries"), batch_id)
            send("request_topic", rows.where(F.col("route") == routing.REASK).select(
                "request_id", "id", "question", "expected", "retries",
                F.col("next_quality_retries").alias("quality_retries"), "max_flink_retries"), batch_id)
            write_batch(rows.where(F.col("route") == routing.DEAD), paths.dead_letters, batch_id)
        finally:
            batch.unpersist()
    return handle


def _keep_rejects(batch: DataFrame, paths: StreamPaths, batch_id: int) -> DataFrame:
    """Store records whose payload is no JSON object and return the others."""
    write_batch(batch.where(F.col("undecodable").isNotNull()).select(
        *msg.RECORD_KEY, F.col("undecodable").alias("payload")), paths.rejects, batch_id)
    return batch.where(F.col("undecodable").isNull()).drop("undecodable")


def _typed_stream(records: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Distinct records with typed fields, the re-ask budget, and the payload where it can't be decoded."""
    v = F.col("__v")
    rows = unique_stream(records).select(*msg.RECORD_COLUMNS, "payload", pl.parsed("payload").alias("__v"))
    return rows.select(
        *msg.RECORD_COLUMNS, *[c.alias(n) for n, c in fields.items() if n != "max_flink_retries"], _budget(v),
        F.when(v.isNull(), F.coalesce("payload", F.lit(""))).alias("undecodable"))


VALIDATED_ROWS_SCHEMA_COLUMNS = [c.split()[0] for c in VALIDATED_ROWS_SCHEMA.split(", ")]


def gated_stream(answers: DataFrame, threshold: float = routing.QUALITY_THRESHOLD) -> DataFrame:
    """Answer topic records scored and routed, each within the re-ask budget it carries."""
    return gate_answers(_typed_stream(answers, msg.answer_fields()), threshold, F.col("max_flink_retries"))


def validate_stream(answers: DataFrame, paths: StreamPaths, threshold: float = routing.QUALITY_THRESHOLD,
                    last_seq: int = 0, send: Send | None = None) -> None:
    """Score answers as they arrive; publish accepted ones and re-asks, keep dead letters."""
    run_to_end(gated_stream(answers, threshold), validate_handler(paths, last_seq, send), paths.checkpoint)


# ------------------------------------------------------------------ result table

RESULT_SCHEMA = (
    "question string, score double, llm_response string, retries int, seq bigint, "
    "topic_partition int, msg_offset bigint"
)
RESULT_ORDER = ["seq", "topic_partition", "msg_offset"]


def latest_per_question(rows: DataFrame) -> DataFrame:
    """The result row with the largest ``seq`` of each question."""
    return rows.groupBy("question").agg(F.max_by(
        F.struct("score", "llm_response", "retries", *RESULT_ORDER), F.struct(*RESULT_ORDER)).alias("w")
    ).select("question", "w.*")


def unnumbered(snapshot: DataFrame) -> DataFrame:
    """A stored result table as rows that any validated answer replaces."""
    return snapshot.select(
        "question", "score", "llm_response", "retries", F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("int").alias("topic_partition"), F.lit(None).cast("bigint").alias("msg_offset"))


def persist_handler(paths: StreamPaths, base: DataFrame | None) -> Callable[[DataFrame, int], None]:
    """Upsert the batch's latest row per question into the result table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.where(F.col("__reason").isNotNull()).select(
                "topic_partition", "msg_offset", F.col("__reason").alias("reason"), "payload"),
                paths.rejects, batch_id)
            used = batch.where(F.col("__reason").isNull())
            versioned.upsert(latest_per_question(used), paths.table, batch_id, ["question"], RESULT_ORDER, base)
        finally:
            batch.unpersist()
    return handle


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def validated_for_persist(validated: DataFrame) -> DataFrame:
    """Validated topic records with result-table columns and a reject reason (null when usable)."""
    v = F.col("__v")
    rows = validated.select(*msg.RECORD_COLUMNS, "payload", pl.parsed("payload").alias("__v"))
    f = msg.validated_fields()
    usable = (f["seq"].isNotNull() & f["question"].isNotNull() & f["score"].isNotNull()
              & f["retries"].isNotNull())
    reason = F.when(v.isNull(), F.lit("not_json")).when(~usable, F.lit("incomplete"))
    return rows.select(
        *msg.RECORD_COLUMNS, "payload", reason.alias("__reason"),
        f["question"].alias("question"), f["score"].alias("score"), f["answer"].alias("llm_response"),
        f["retries"].alias("retries"), f["seq"].alias("seq"),
    )


def persist_stream(validated: DataFrame, paths: StreamPaths, snapshot: DataFrame | None = None) -> None:
    """Keep the result table keyed by question up to date with validated answers.

    ``snapshot`` is the table before the first batch (question, score,
    llm_response, retries); without it the table starts empty. Replayed
    records leave the table unchanged.
    """
    base = None if snapshot is None else unnumbered(snapshot)
    run_to_end(validated_for_persist(validated), persist_handler(paths, base), paths.checkpoint)


def result_table(spark: SparkSession, paths: StreamPaths, snapshot: DataFrame | None = None) -> DataFrame:
    """The current result table: ``question, score, llm_response, retries, seq``."""
    if versioned.committed_versions(spark, paths.table):
        table = versioned.read_latest(spark, paths.table, _schema(spark, RESULT_SCHEMA))
    elif snapshot is not None:
        table = snapshot.withColumn("seq", F.lit(None).cast("bigint"))
    else:
        table = spark.createDataFrame([], RESULT_SCHEMA)
    return table.select("question", "score", "llm_response", "retries", "seq")


# ------------------------------------------------------------------ model calls

ERROR_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def answer_outcomes(requests: DataFrame, client_factory, rules=routing.TRIAGE_RULES,
                    concurrency: int | None = None) -> DataFrame:
    """One outcome per request: screened by keyword rules first, then sent to the model.

    Adds ``answer`` and ``error``; exactly one of them is set.
    """
    from answerscope.operators.inference import generate_answers

    labelled = requests.withColumn("__label", routing.triage_label(F.col("question"), rules))
    screened = labelled.where(F.col("__label").isNotNull()).select(
        *requests.columns, F.lit(None).cast("string").alias("answer"), F.col("__label").alias("error"))
    asked = generate_answers(labelled.where(F.col("__label").isNull()).drop("__label"), client_factory,
                             concurrency=concurrency)
    return screened.unionByName(asked)


def to_answer_messages(outcomes: DataFrame) -> DataFrame:
    """Successful attempts as answer messages."""
    return outcomes.where(F.col("error").isNull()).select(
        "request_id", "id", "question", "answer", "expected", "retries", "quality_retries", "max_flink_retries")


def to_error_messages(outcomes: DataFrame) -> DataFrame:
    """Failed attempts with the counter raised by one and the failure time."""
    return outcomes.where(F.col("error").isNotNull()).select(
        "request_id", "id", "question", "error", (F.col("retries") + 1).alias("retries"), "expected",
        "quality_retries", "max_flink_retries", F.date_format(F.current_timestamp(), ERROR_TS_FORMAT).alias("ts"))


def answer_handler(paths: StreamPaths, client_factory, rules=routing.TRIAGE_RULES,
                   concurrency: int | None = None, send: Send | None = None) -> Callable[[DataFrame, int], None]:
    """Call the model once per request and batch, then publish answers and errors; keep undecodable records.

    Outcomes are stored in groups, so a batch repeated after a failure calls the model only for what is left.
    """
    send = send or to_folders(paths.root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        asked = _batch_path(paths.asked, batch_id)
        batch = batch.persist()
        try:
            is_new = not versioned.is_committed(batch.sparkSession, asked)
            outcomes = call_in_groups(
                _keep_rejects(batch, paths, batch_id) if is_new else batch,
                lambda part: answer_outcomes(part, client_factory, rules, concurrency),
                asked, _batch_path(paths.outcomes, batch_id))
        finally:
            batch.unpersist()
        send("answer_topic", to_answer_messages(outcomes), batch_id)
        send("error_topic", to_error_messages(outcomes), batch_id)
    return handle


def answer_stream(requests: DataFrame, client_factory, paths: StreamPaths, rules=routing.TRIAGE_RULES,
                  concurrency: int | None = None, send: Send | None = None) -> None:
    """Answer requests as they arrive; each attempt goes to exactly one of answers or errors."""
    run_to_end(_typed_stream(requests, msg.request_fields()),
               answer_handler(paths, client_factory, rules, concurrency, send), paths.checkpoint)


# ------------------------------------------------------------------ admission

def admit_handler(paths: StreamPaths, read_results: Callable[[SparkSession], DataFrame],
                  run_id: str, send: Send | None = None) -> Callable[[DataFrame, int], None]:
    """Publish first-try requests for the batch's questions not yet stored.

    The batch's texts first pick their rows of the result table, which is read
    but not shuffled for a small batch; only those rows are subtracted.

    The result table is read again for every micro-batch, so answers stored
    while the stream runs stop later copies of their question.
    """
    send = send or to_folders(paths.root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("id", "question", "expected").persist()
        asked = batch.select("question").distinct().persist()
        try:
            asked.count()  # its size tells Spark whether to broadcast it
            results = read_results(batch.sparkSession).join(asked, "question", "left_semi")
            send("request_topic", to_requests(skip_answered(batch, results), f"{run_id}-{batch_id}"), batch_id)
        finally:
            asked.unpersist()
            batch.unpersist()
    return handle


def admit_stream(questions: DataFrame, read_results: Callable[[SparkSession], DataFrame],
                 paths: StreamPaths, run_id: str) -> None:
    """Turn a stream of listed questions (``id, question, expected``) into request messages."""
    run_to_end(questions, admit_handler(paths, read_results, run_id), paths.checkpoint)


# ------------------------------------------------------------------ long-running queries

# Each job and the topic whose records it reads; ``release_retries`` reads what ``route_errors`` left pending.
JOB_TOPICS = {
    "error_kinds_hourly": "error_topic", "requests_per_hour": "request_topic", "llm_word_counts": "answer_topic",
    "answer_requests": "request_topic", "route_errors": "error_topic", "release_retries": None,
    "validate_answers": "answer_topic", "persist_validated": "validated_topic",
}
STREAM_JOBS = (*JOB_TOPICS, "admit_questions")


def start(job: str, records: DataFrame, paths: StreamPaths, stopwords: DataFrame | None = None,
          snapshot: DataFrame | None = None, available_now: bool = False, processing_time: str | None = "1 minute",
          send: Send | None = None, client_factory=None, last_seq: int = 0,
          read_results: Callable[[SparkSession], DataFrame] | None = None, run_id: str = "run") -> StreamingQuery:
    """Start one streaming job over a stream of topic records and return the running query.

    ``records`` has the topic record columns (see ``sources.topic_io``); for
    ``admit_questions`` it has ``id, question, expected``, and for
    ``release_retries`` any stream that ticks. Messages go out through
    ``send``, by default to folders under ``paths``. ``llm_word_counts``
    needs ``stopwords``, ``answer_requests`` a ``client_factory`` and
    ``admit_questions`` ``read_results``; ``snapshot`` seeds
    ``persist_validated`` and ``last_seq`` ``validate_answers``.
    """
    needed = {"llm_word_counts": stopwords, "answer_requests": client_factory, "admit_questions": read_results}
    if job not in STREAM_JOBS:
        raise ValueError(f"unknown streaming job {job!r}; one of {STREAM_JOBS}")
    if job in needed and needed[job] is None:
        raise ValueError(f"{job} lacks an argument it needs")
    mode, checkpoint = "append", paths.checkpoint
    if job == "error_kinds_hourly":
        rows, handler, mode = hourly_error_counts(records), upsert_sink(paths.table, ["hour_start", "error"]), "update"
    elif job == "requests_per_hour":
        rows, handler, mode = hourly_request_counts(records), upsert_sink(paths.table, ["hour_start"]), "update"
    elif job == "llm_word_counts":
        rows, handler, mode = answer_word_counts(records, stopwords), upsert_sink(paths.table, ["word"]), "update"
    elif job == "answer_requests":
        rows = _typed_stream(records, msg.request_fields())
        handler = answer_handler(paths, client_factory, send=send)
    elif job == "route_errors":
        rows, handler = route_errors(unique_stream(records)), retry_handler(paths)
    elif job == "release_retries":  # shares its folder with route_errors
        rows, handler, checkpoint = records, release_handler(paths, send), paths.release_checkpoint
    elif job == "validate_answers":
        rows, handler = gated_stream(records), validate_handler(paths, last_seq, send)
    elif job == "persist_validated":
        base = None if snapshot is None else unnumbered(snapshot)
        rows, handler = validated_for_persist(records), persist_handler(paths, base)
    else:
        rows, handler = records, admit_handler(paths, read_results, run_id, send)
    return run(rows, handler, checkpoint, mode, available_now, processing_time)
