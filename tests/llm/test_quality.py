"""Quality scores on texts held out from training, and on odd rows."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from answerscope.llm.quality import document_quality, fit, keep_good, score
from table_compare import sf_dir


def test_held_out_texts_are_told_apart(spark):
    rows = document_quality(spark, sf_dir("sf0.1")).collect()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_dir('sf0.1')}/labels.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{sf_dir('sf0.1')}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    judged = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    good, poor = (np.array([s for s, y in judged if y == k]) for k in (1, 0))
    assert (good[:, None] > poor).mean() > 0.99
    assert (good >= 0.3).mean() > 0.98 and (poor < 0.3).mean() > 0.9


def test_odd_rows_get_scores(spark):
    docs = spark.read.parquet(f"{sf_dir('odd')}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir('odd')}/labels.parquet")
    odd = spark.createDataFrame([(None, None, "a"), (1, "", "b"), (1, " ", None), (2, "x" * 200_000, "c")],
                                "doc_id long, text string, score string")
    model = fit(docs, labels)
    assert len(score(odd, model).collect()) == 4
    assert score(odd.limit(0), model).count() == 0
    kept = keep_good(docs.withColumn("quality", docs.source), labels)
    assert kept.columns == [*docs.columns, "quality"] and 0 < kept.count() < docs.count()


def test_one_label_is_not_enough(spark):
    docs = spark.createDataFrame([(k, "some text") for k in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1) for k in range(20)], "doc_id long, quality int")
    with pytest.raises(ValueError, match="good and poor"):
        fit(docs, labels)


@pytest.mark.parametrize("n_docs, n_labels", [(0, 0), (0, 20), (20, 0), (20, 20)])
def test_tables_without_both_labels(spark, scratch_dir, n_docs, n_labels):
    docs = spark.createDataFrame([(k, "some text") for k in range(n_docs)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, 0) for k in range(n_labels)], "doc_id long, quality int")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    assert [r.score for r in document_quality(spark, scratch_dir).collect()] == [0.5] * n_docs
    assert keep_good(docs, labels).count() == n_docs


def test_words_outside_the_labelled_texts_have_vectors(spark):
    rows = [(k, f"good plain text {k}" if k % 2 else f"BUY now!!! {k}") for k in range(40)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, quality int")
    more = [(100, "zebra quagga okapi " * 20_000), (101, "tapir saiga dugong"), (102, None), (103, "")]
    seen = [fit(spark.createDataFrame(r, "doc_id long, text string").repartition(3), labels).vectors["word"].any(axis=1).sum()
            for r in (rows, rows + more)]
    assert seen[1] == seen[0] + 6


def test_long_texts_alone_can_be_learned_from(spark):
    """All labelled texts have above 40,000 characters; made up for the test."""
    rows = [(k, (f"good plain text {k} " if k % 2 else f"BUY now!!! {k} ") * 4000) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score(docs, fit(docs, labels)).collect()}
    assert min(s for k, s in scores.items() if k % 2) > 0.5 > max(s for k, s in scores.items() if k % 2 == 0)
