"""Text outputs of the vocabulary jobs and the stopword file reader."""

from __future__ import annotations

import glob
import os
import re

import pytest
from pyspark.errors import AnalysisException

from answerscope.operators import vocabulary as voc
from answerscope.plans import vocabulary as plans
from answerscope.sources import tables
from answerscope.sources.text_files import read_corpus, read_stopword_lines, write_corpora, write_top_words
from table_compare import sf_dir


def _lines(folder: str) -> list[str]:
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8", newline="") as fh:
            out.extend(fh.read().split("\n"))
    return [x for x in out if x != ""]


def test_top_words_files_in_rank_order_and_never_overwritten(spark, scratch_dir):
    root = sf_dir("sf0.01")
    top = plans.top_words_by_corpus(spark, root)
    out = os.path.join(scratch_dir, "top")
    write_top_words(top, out)
    for corpus in ("human", "llm"):
        lines = _lines(os.path.join(out, f"corpus={corpus}"))
        want = [f"{r.word}\t{r['count']}" for r in sorted(
            top.where(f"corpus = '{corpus}'").collect(), key=lambda r: r["rank"])]
        assert lines == want
    with pytest.raises(AnalysisException):
        write_top_words(top, out)


def test_corpora_files_replace_earlier_output(spark, scratch_dir):
    root = sf_dir("odd")
    corpora = plans.extract_answer_corpora(spark, root)
    out = os.path.join(scratch_dir, "corpora")
    write_corpora(corpora.limit(3), out)
    write_corpora(corpora, out)
    back = read_corpus(spark, os.path.join(out, "corpus=human"), "human")
    texts = [r.text for r in corpora.where("corpus = 'human'").collect()]
    want = sorted(line for t in texts for line in re.split(r"\r\n|\r|\n", t))
    assert sorted(r.text for r in back.collect()) == want


def test_stopword_file_reader(spark, scratch_dir):
    path = os.path.join(scratch_dir, "stopwords.txt")
    lines = [r.line for r in tables.stopword_lines(spark, sf_dir("sf0.01")).orderBy("line_no").collect()]
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")
    read = read_stopword_lines(spark, path)
    got = sorted((r.word, r.first_line_no) for r in voc.stopword_set(read).collect())
    want = sorted((r.word, r.first_line_no) for r in voc.stopword_set(
        tables.stopword_lines(spark, sf_dir("sf0.01"))).collect())
    assert got == want


def test_command_line_runs_a_job(spark, scratch_dir):
    from answerscope.__main__ import jobs, main
    names = jobs()
    assert {"top_words_by_corpus", "request_lifecycle", "persist_validated_answers", "answer_loop"} <= set(names)
    out = os.path.join(scratch_dir, "cli_out")
    main(["run", "stopword_set", "--root", sf_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_top_words_from_a_stopword_file(spark, scratch_dir):
    root = sf_dir("sf0.01")
    path = os.path.join(scratch_dir, "stopwords.txt")
    lines = [r.line for r in tables.stopword_lines(spark, root).orderBy("line_no").collect()]
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")
    from_file = sorted(tuple(r) for r in plans.top_words_by_corpus(spark, root, stopword_file=path).collect())
    from_table = sorted(tuple(r) for r in plans.top_words_by_corpus(spark, root).collect())
    assert from_file == from_table


def test_command_line_passes_a_stopword_file(spark, scratch_dir):
    from answerscope.__main__ import main
    root = sf_dir("sf0.001")
    path = os.path.join(scratch_dir, "stopwords.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("the\nand\n")
    out = os.path.join(scratch_dir, "top")
    main(["run", "top_words_by_corpus", "--root", root, "--out", out, "--stopword-file", path])
    words = {r.word for r in spark.read.parquet(out).collect()}
    assert "the" not in words and words
    with pytest.raises(SystemExit):
        main(["run", "request_lifecycle", "--root", root, "--out", out + "2", "--stopword-file", path])
