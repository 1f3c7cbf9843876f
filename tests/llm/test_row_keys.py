"""Row keys: when the documents are stored for them, and what order they keep."""

from __future__ import annotations

import pytest

from answerscope.llm.ngram_join import keep_one_per_group
from answerscope.llm.repeats import without_repeated_passages
from answerscope.llm.row_keys import ROW, with_row_keys


@pytest.mark.parametrize("clean", [keep_one_per_group, without_repeated_passages])
def test_documents_with_ids_of_their_own_are_not_stored_again(spark, scratch_dir, clean):
    spark.createDataFrame([(k, f"{k} a b c d e f g") for k in range(20)], "doc_id int, text string").write.parquet(f"{scratch_dir}/docs")
    docs = spark.read.parquet(f"{scratch_dir}/docs")
    assert set(clean(docs).inputFiles()) == set(docs.inputFiles())


@pytest.mark.parametrize("ids", [[3, -1, 2], [3, None, 2], [3, 2, 3, None, None]])
def test_keys_are_distinct_and_follow_the_ids(spark, ids):
    rows = with_row_keys(spark.createDataFrame([(i,) for i in ids], "doc_id long").repartition(3)).orderBy(ROW).collect()
    assert [r.doc_id for r in rows] == sorted(ids, key=lambda i: (i is None, i or 0))
    assert len({r[ROW] for r in rows}) == len(ids)
