"""Files and tables for readers outside Spark: corpora, word rankings, checked records, rejected messages."""

from __future__ import annotations

from pyspark.sql import SparkSession

from answerscope.plans import questions, topics, vocabulary
from answerscope.sources import tables, text_files


def write_all(spark: SparkSession, root: str, out: str) -> None:
    """Write the outputs below ``out``, a new folder.

    ``corpora`` and ``top_words`` hold text files per corpus, ``clean`` the
    valid export records, ``quarantine`` the others with their reasons, and
    ``rejects`` the topic records that no stage can use.
    """
    text_files.write_corpora(vocabulary.extract_answer_corpora(spark, root), f"{out}/corpora")
    text_files.write_top_words(vocabulary.top_words_by_corpus(spark, root), f"{out}/top_words")
    questions.write_validated_records(tables.qa_records(spark, root), f"{out}/clean", f"{out}/quarantine")
    topics.reject_bad_messages(spark, root).write.parquet(f"{out}/rejects")
