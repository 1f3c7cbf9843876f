"""Cleans a document collection for training, one stored stage after the other.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder with the
tables, and returns a DataFrame. What a stage returns is written as Parquet
and read again for the next one, so a lost executor costs at most one stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from answerscope.llm import ngram_join, packing, personal_data, quality, repeats
from answerscope.session import new_work_dir
from answerscope.sources.tables import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the quality model, learned from ``labels``, doesn't reject."""
    return quality.keep_good(docs, read_table(spark, root, "labels", ["doc_id", "quality"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return ngram_join.keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too."""
    return repeats.without_repeated_passages(docs, window=50)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the kind in place of addresses and numbers of persons."""
    return personal_data.without_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the token ids of all documents into training sequences, whose pieces follow each other in the files."""
    packed = packing.pack_documents(docs, packing.read_tokenizer())
    return packed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")


STAGES = [
    ("quality", drop_poor_texts),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over ``documents`` and return what the last one gives."""
    work = new_work_dir(spark, "corpus_pipeline")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
