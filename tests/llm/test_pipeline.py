"""The cleaning pipeline: what each stage keeps, over one stored run."""

from __future__ import annotations

import os
import sys

from table_compare import sf_dir

sys.path.append(os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


def test_stages_pass_documents_on(spark, scratch_dir):
    import corpus_pipeline

    root = sf_dir("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, root).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        if name != "packing":
            assert docs.columns == columns
            counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] == counts[4]
    assert docs.select("doc_id").distinct().count() == counts[4]
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    assert docs.where("ids IS NULL OR octet_length(ids) <> 4 * length").count() == 0
