"""Plain-text inputs and outputs of the vocabulary jobs.

* Corpus files: one text per line; a text that contains line breaks simply
  continues on new lines, as line-oriented tools expect.
* Stopword files: one word per line; only the part before the first tab
  counts, taken exactly.
* Ranked word lists: ``word<TAB>count`` lines in rank order, one folder per
  corpus; writing refuses to replace an existing output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, path: str, corpus: str) -> DataFrame:
    """One row per line of the files at ``path``: ``corpus, text`` (tabs stay in the line)."""
    return spark.read.text(path).select(F.lit(corpus).alias("corpus"), F.col("value").alias("text"))


def read_stopword_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stopword file lines as ``line_no, line`` (line numbers follow file order within each file)."""
    from answerscope.operators.numbering import number_rows
    lines = spark.read.text(path).select(
        F.input_file_name().alias("__file"), F.monotonically_increasing_id().alias("__pos"),
        F.col("value").alias("line"))
    numbered = number_rows(lines, [F.col("__file").asc(), F.col("__pos").asc()], name="line_no")
    return numbered.select(F.col("line_no").cast("int"), "line")


def write_corpora(corpora: DataFrame, path: str) -> None:
    """Replace the text output of each corpus under ``path/corpus=<name>/``.

    Only the corpora present in ``corpora`` are replaced (dynamic partition
    overwrite); each text becomes one or more lines.
    """
    (corpora.select("corpus", "text")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("corpus").text(path))


def write_top_words(ranked: DataFrame, path: str) -> None:
    """Write ``word<TAB>count`` lines per corpus in rank order; fail if ``path`` exists.

    ``ranked`` holds ``corpus, word, count, rank`` with a bounded number of
    rows per corpus (a top-k list), so each corpus is written by one task.
    """
    lines = ranked.select(
        "corpus", "rank", F.concat_ws("\t", F.col("word"), F.col("count").cast("string")).alias("value"))
    (lines.repartition("corpus").sortWithinPartitions("corpus", "rank").drop("rank")
     .write.mode("errorifexists").partitionBy("corpus").text(path))
