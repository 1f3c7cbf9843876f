"""How distinct human and model answers are: a classifier learns to tell them apart by their words."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.functions.text import strip_ws
from answerscope.operators.reuse import materialize
from answerscope.session import new_work_dir
from answerscope.sources import tables

FOLDS = 3
FEATURES = 1 << 16


def judge_texts(texts: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``p_llm``, the probability that ``text`` comes from the corpus ``llm``, and ``predicted``.

    ``texts`` has ``corpus`` ('human' or 'llm') and ``text``, not null. Each
    text is judged by a logistic regression over its distinct words that
    learned from the other folds; equal texts share a fold, so none is judged
    by itself. Both corpora weigh the same whatever their sizes. Where a
    corpus has no text to learn from, ``p_llm`` is 0.5.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), 1))
    texts = texts.withColumns({"fold": F.pmod(F.xxhash64("text"), F.lit(folds)), "words": words})
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features").transform(texts)
    hashed = materialize(hashed.drop("words").withColumn("label", (F.col("corpus") == "llm").cast("double")))
    sizes = {(r["fold"], r["label"]): r["n"] for r in hashed.groupBy("fold", "label").agg(F.count("*").alias("n")).collect()}

    judged = []
    for fold in range(folds):
        others = {label: sum(n for (f, x), n in sizes.items() if f != fold and x == label) for label in (0.0, 1.0)}
        rows = hashed.where(F.col("fold") == fold)
        if all(others.values()):
            weight = F.when(F.col("label") == 1, 1 / others[1.0]).otherwise(1 / others[0.0]) * sum(others.values()) / 2
            model = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=50).fit(
                hashed.where(F.col("fold") != fold).withColumn("weight", weight))
            rows = model.transform(rows).withColumn("p_llm", vector_to_array("probability")[1])
        else:
            rows = rows.withColumn("p_llm", F.lit(0.5))
        judged.append(rows.select(*[c for c in texts.columns if c not in ("fold", "words")], "p_llm"))
    return reduce(DataFrame.unionByName, judged).withColumn(
        "predicted", F.when(F.col("p_llm") >= 0.5, "llm").otherwise("human"))


def share_right(judged: DataFrame) -> DataFrame:
    """Texts of each corpus and the share of them that was predicted rightly."""
    return judged.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("n_texts"), F.avg((F.col("predicted") == F.col("corpus")).cast("double")).alias("share_right"))


def human_or_model_text(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Judge every human and every stored model answer by its wording.

    The judged answers are stored in ``<work>/judged``, and the share judged
    rightly per corpus in ``<work>/share_right``.
    """
    work = work or new_work_dir(spark, "human_or_model_text")
    human = tables.qa_records(spark, root).select(
        F.lit("human").alias("corpus"), F.col("record_no").cast("string").alias("source_key"),
        strip_ws(F.col("best_answer_text")).alias("text"))
    model = tables.answered_snapshot(spark, root).select(
        F.lit("llm").alias("corpus"), F.col("question").alias("source_key"), strip_ws(F.col("llm_response")).alias("text"))
    texts = human.unionByName(model).where(F.length("text") > 0)
    judge_texts(texts).drop("text").write.parquet(f"{work}/judged")
    judged = spark.read.parquet(f"{work}/judged")
    share_right(judged).write.parquet(f"{work}/share_right")
    return judged
