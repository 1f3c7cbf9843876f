"""Readers for the input tables of a run, stored as Parquet under one root folder.

Every reader selects an explicit column list, so the Parquet scan reads only
those columns (``ReadSchema`` in the plan) and later filters are pushed into
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QA_RECORDS = ["record_no", "question_id", "question_text", "question_title", "best_answer_text"]
STOPWORD_LINES = ["line_no", "line"]
ANSWERED_SNAPSHOT = ["question", "score", "llm_response", "retries"]
TOPIC = ["topic_partition", "msg_offset", "created_at", "payload"]
RESULT_WRITES = ["question", "written_at"]
CONVERSATIONS = ["conv_id", "turn", "role", "text"]
DOCUMENTS = ["doc_id", "text", "lang", "source", "n_chars"]

TOPICS = ("request_topic", "error_topic", "answer_topic", "validated_topic")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over the cluster's cores when it has fewer input partitions.

    A table stored as one small file is read by one task, which would also
    run every row-wise step (JSON parsing, scoring) before the first shuffle.
    Large tables have many files and splits and pass through unchanged;
    filters and column pruning still reach the scan below the repartition.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def shuffled(df: DataFrame) -> DataFrame:
    """Keep ``df`` from being sent whole to the driver and every executor when it is joined.

    Spark judges a scan by the size of its files. Compressed texts take many
    times that in memory, so a table can pass for a small one at any size.
    """
    return df.hint("merge")


def gathered(df: DataFrame, folder: str, order: str | None = None) -> DataFrame:
    """Bring rows together that are written to one folder per value of ``folder``, so that each gets few files.

    Adaptive execution also splits large folders. Streams with state run
    without it and would ignore that hint, so every task would write into
    every folder; there the rows are dealt by ranges of ``order``, which rises
    with ``folder``, or else by ``folder``.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return df.hint("rebalance", folder)
    return df.repartitionByRange(order) if order else df.repartition(folder)


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table, optionally projected, spreading a single small file over the cores."""
    df = spark.read.parquet(table_path(root, name))
    return spread(df.select(*columns) if columns else df)


def qa_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "qa_records", QA_RECORDS)


def stopword_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stopword_lines", STOPWORD_LINES)


def answered_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "answered_snapshot", ANSWERED_SNAPSHOT)


def result_writes(spark: SparkSession, root: str) -> DataFrame:
    """The write log of the result table: one row per write of a question."""
    return read_table(spark, root, "result_writes", RESULT_WRITES)


def topic(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One topic export: ``topic_partition, msg_offset, created_at, payload``."""
    if name not in TOPICS:
        raise ValueError(f"unknown topic {name!r}")
    return read_table(spark, root, name, TOPIC)


def conversations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "conversations", CONVERSATIONS)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents", DOCUMENTS)
