"""Topic records: de-duplication, typed decoding and quarantine.

A record is identified by ``(topic_partition, msg_offset)``; an export or a
replay may hold the same record several times, always with equal content.
Decoders parse the payload and project typed fields *before* removing the
copies, so the de-duplicating shuffle carries typed columns instead of raw
JSON text. The shuffle is keyed by ``(topic_partition, msg_offset)``, which
spreads evenly no matter how hot a single question is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerscope.functions import payload as pl

RECORD_KEY = ["topic_partition", "msg_offset"]
RECORD_COLUMNS = ["topic_partition", "msg_offset", "created_at"]

DEFAULT_ERROR = "Unknown"
DEFAULT_QUALITY_BUDGET = 2


# A full ISO 8601 date and time, and its zone if it names one; a time without a zone is UTC.
_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_ZONE = r"(Z|:\d{2}(\.\d+)?[+-]\d{2}(:?\d{2})?)$"


def unique_records(df: DataFrame) -> DataFrame:
    """One row per ``(topic_partition, msg_offset)``.

    Copies of a record are equal in every column (the payload is the same),
    so removing whole-row duplicates keeps exactly one row per key. Unlike a
    key-only ``dropDuplicates``, which must carry the other columns through a
    sort-based ``first()`` aggregate, this plans as a hash aggregate with a
    map-side partial step.
    """
    return df.distinct()


def decoded(df: DataFrame, fields: dict[str, Column], keep: list[str] | None = None,
            dedupe: bool = True) -> DataFrame:
    """Rows of JSON-object payloads with ``fields`` computed from the parsed payload.

    ``fields`` are expressions over the parsed payload column (see the
    ``*_fields`` builders). With ``dedupe=False`` copies are kept, so the
    caller can run further row-wise work first and remove copies once its
    rows are narrow.
    """
    keep = list(RECORD_COLUMNS if keep is None else keep)
    parsed = df.select(*keep, pl.parsed("payload").alias("__v")).where(F.col("__v").isNotNull())
    rows = parsed.select(*keep, *[c.alias(n) for n, c in fields.items()])
    return unique_records(rows) if dedupe else rows


def _v() -> Column:
    return F.col("__v")


def request_fields() -> dict[str, Column]:
    """Typed request fields: counters default to 0, the re-ask budget to 2."""
    v = _v()
    return {
        "request_id": pl.json_string(v, "request_id"),
        "id": pl.json_id(v),
        "question": pl.json_string(v, "question"),
        "expected": pl.json_string(v, "expected"),
        "retries": pl.int_or(v, "retries", 0),
        "quality_retries": pl.int_or(v, "quality_retries", 0),
        "max_flink_retries": pl.int_or(v, "max_flink_retries", DEFAULT_QUALITY_BUDGET),
    }


def error_fields() -> dict[str, Column]:
    """Typed error fields: ``error`` defaults to 'Unknown', ``retries`` to 0; ``ts`` read as UTC time."""
    v = _v()
    ts_text = pl.json_string(v, "ts")
    return {
        "request_id": pl.json_string(v, "request_id"),
        "id": pl.json_id(v),
        "question": pl.json_string(v, "question"),
        "expected": pl.json_string(v, "expected"),
        "error": pl.string_or(v, "error", DEFAULT_ERROR),
        "retries": pl.int_or(v, "retries", 0),
        "ts": F.when(ts_text.rlike(_DATE_TIME), F.try_to_timestamp(
            F.when(ts_text.rlike(_ZONE), ts_text).otherwise(F.concat(ts_text, F.lit("Z"))))),
    }


def answer_fields() -> dict[str, Column]:
    """Typed answer fields: texts kept exactly, counters default to 0."""
    v = _v()
    return {
        "request_id": pl.json_string(v, "request_id"),
        "id": pl.json_id(v),
        "question": pl.json_string(v, "question"),
        "answer": pl.json_string(v, "answer"),
        "expected": pl.json_string(v, "expected"),
        "retries": pl.int_or(v, "retries", 0),
        "quality_retries": pl.int_or(v, "quality_retries", 0),
    }


def validated_fields() -> dict[str, Column]:
    """Typed validated fields; ``generated_answer`` wins over ``answer`` when present, even if null."""
    v = _v()
    answer = F.when(pl.has_key(v, "generated_answer"), pl.json_string(v, "generated_answer")).otherwise(
        pl.json_string(v, "answer")
    )
    return {
        "seq": pl.json_int(v, "seq", "bigint"),
        "id": pl.json_id(v),
        "question": pl.json_string(v, "question"),
        "answer": answer,
        "score": pl.json_number(v, "score"),
        "retries": pl.json_int(v, "retries"),
    }


def decode_requests(df: DataFrame) -> DataFrame:
    """Distinct request records with typed fields."""
    return decoded(df, request_fields())


def decode_errors(df: DataFrame) -> DataFrame:
    """Distinct error records with typed fields."""
    return decoded(df, error_fields())


def decode_answers(df: DataFrame, dedupe: bool = True) -> DataFrame:
    """Answer records with typed fields; copies removed unless ``dedupe`` is false."""
    return decoded(df, answer_fields(), dedupe=dedupe)


def decode_validated(df: DataFrame) -> DataFrame:
    """Distinct validated records with typed fields (no defaults)."""
    return decoded(df, validated_fields())


# Keys every stage needs, per topic, and the typed keys among them.
REQUIRED_KEYS = {
    "request_topic": ["id", "question"],
    "error_topic": ["id", "question"],
    "answer_topic": ["id", "question"],
    "validated_topic": ["id", "question", "seq", "score", "retries"],
}


def reject_reason(v: Column, required: list[str]) -> Column:
    """First failing check: not_json, missing_key, bad_type; null for a usable record."""
    missing = None
    for key in required:
        cond = ~pl.is_present(v, key)
        missing = cond if missing is None else (missing | cond)
    bad = pl.json_id(v).isNull() | pl.json_string(v, "question").isNull()
    if "seq" in required:
        bad = bad | pl.json_int(v, "seq", "bigint").isNull()
    if "retries" in required:
        bad = bad | pl.json_int(v, "retries").isNull()
    if "score" in required:
        bad = bad | pl.json_number(v, "score").isNull()
    return (
        F.when(v.isNull(), F.lit("not_json"))
        .when(missing, F.lit("missing_key"))
        .when(bad, F.lit("bad_type"))
    )


def rejects(df: DataFrame, topic_name: str) -> DataFrame:
    """Records of one topic that no stage can use: ``topic, topic_partition, msg_offset, reason, payload``.

    The payload is parsed once per row and classified where it is read;
    only the (few) rejected rows are shuffled to remove copies, which carry
    the same payload and so the same reason.
    """
    parsed = df.select("topic_partition", "msg_offset", "payload", pl.parsed("payload").alias("__v"))
    classified = parsed.select(
        F.lit(topic_name).alias("topic"), "topic_partition", "msg_offset",
        reject_reason(F.col("__v"), REQUIRED_KEYS[topic_name]).alias("reason"), "payload",
    )
    return unique_records(classified.where(F.col("reason").isNotNull()))
