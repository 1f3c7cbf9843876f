"""Reading and publishing topic records, in batch and as streams.

A topic record has the columns ``topic_partition, msg_offset, created_at,
payload``. Two transports are supported:

* ``kafka``: ``readStream.format("kafka")``; the connector must be on the
  class path (``org.apache.spark:spark-sql-kafka-0-10``). The request and
  error topics are read from the latest offsets, the validated topic from the
  earliest, as the answer loop expects.
* files: a folder (or file) of Parquet or JSON records with the same columns,
  as exported from a broker or written by :func:`publish`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

TOPIC_SCHEMA = StructType([
    StructField("msg_offset", LongType()),
    StructField("topic_partition", IntegerType()),
    StructField("created_at", TimestampType()),
    StructField("payload", StringType()),
])

# Where a fresh subscription starts, per topic role.
STARTING_OFFSETS = {
    "request_topic": "latest",
    "error_topic": "latest",
    "answer_topic": "latest",
    "validated_topic": "earliest",
}


def file_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records arriving as files under the folder ``path``.

    A single file (one exported table) is streamed by watching its folder
    with a file-name filter, since file streams watch folders.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.load(path).select("topic_partition", "msg_offset", "created_at", "payload")


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str | None = None, role: str | None = None) -> DataFrame:
    """Topic records from Kafka, renamed to the topic record columns.

    ``role`` is what the topic serves as (a key of ``STARTING_OFFSETS``), where its name differs.
    """
    df = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets or STARTING_OFFSETS.get(role or topic, "latest"))
        .load()
    )
    return from_kafka_records(df)


def from_kafka_records(df: DataFrame) -> DataFrame:
    """Kafka source rows (``partition, offset, timestamp, value``) as topic records."""
    return df.select(
        F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("created_at"), F.col("value").cast("string").alias("payload"),
    )


def to_messages(df: DataFrame) -> DataFrame:
    """One JSON object per row in ``payload``; null fields are kept as JSON nulls."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("payload"))


def publish(df: DataFrame, path: str, batch_id: int | None = None,
            bootstrap_servers: str | None = None, topic: str | None = None) -> None:
    """Publish rows as JSON messages.

    With ``bootstrap_servers`` the messages go to Kafka; otherwise they are
    written as text files of one JSON message per line under ``path`` (into ``batch=<id>`` when a stream
    batch id is given, replacing a replayed batch's output).
    """
    messages = to_messages(df)
    if bootstrap_servers:
        (messages.withColumnRenamed("payload", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
        return
    target = path if batch_id is None else f"{path.rstrip('/')}/batch={batch_id:012d}"
    messages.write.mode("overwrite").text(target)


# Takes a topic name, rows to send as messages, and the number of the batch they belong to.
Send = Callable[[str, DataFrame, int], None]


def to_folders(root: str) -> Send:
    """Messages go to text files in one folder per topic; a repeated batch replaces its own."""
    return lambda topic, rows, batch_id: publish(rows, f"{root.rstrip('/')}/{topic}", batch_id)


def to_kafka(bootstrap_servers: str) -> Send:
    """Messages go to Kafka, at least once: a batch repeated after a failure is sent again."""
    return lambda topic, rows, batch_id: publish(rows, "", batch_id, bootstrap_servers, topic)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Messages written by :func:`publish` to files: one ``payload`` column."""
    return spark.read.text(path).select(F.col("value").alias("payload"))
