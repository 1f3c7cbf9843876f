"""CSV export reader: quoting, multi-line fields, byte-order mark and the three layouts."""

from __future__ import annotations

import os

from answerscope.sources.qa_csv import read_qa

# A small export made up for the test: quoted commas and quotes, a field
# spanning lines, short and long records, blank and empty answers.
SAMPLE = (
    "\ufeffid,question,title,best_answer\r\n"
    '1,q1,t,"say ""hi"",\r\nthere"\r\n'
    "2,q2,t,\r\n"
    "3,q3\r\n"
    "4,q4,t,ans,extra\r\n"
    '5,q5,t,"  "\r\n'
    '6,q6,t,""\r\n'
    '7,"tab\there",t,"line\nbreak"\r\n'
)

EXPECTED = [
    (1, "1", "q1", "t", 'say "hi",\r\nthere'),
    (2, "2", "q2", "t", None),
    (3, "3", "q3", None, None),
    (4, "4", "q4", "t", "ans"),
    (5, "5", "q5", "t", "  "),
    (6, "6", "q6", "t", None),
    (7, "7", "tab\there", "t", "line\nbreak"),
]


def _write(folder: str, text: str) -> str:
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_positional_layout(spark, scratch_dir):
    path = _write(scratch_dir, SAMPLE)
    rows = sorted(tuple(r) for r in read_qa(spark, path, "positional").collect())
    assert rows == EXPECTED


def test_named_layout(spark, scratch_dir):
    path = _write(scratch_dir, SAMPLE)
    rows = sorted(tuple(r) for r in read_qa(spark, path, "named").collect())
    assert rows == EXPECTED


def test_headerless_layout_strips_the_byte_order_mark(spark, scratch_dir):
    body = SAMPLE.split("\r\n", 1)[1]
    path = _write(scratch_dir, "\ufeff" + body)
    rows = sorted(tuple(r) for r in read_qa(spark, path, "headerless").collect())
    assert rows == EXPECTED


def test_answers_usable_by_extraction(spark, scratch_dir):
    from answerscope.functions.text import is_blank
    path = _write(scratch_dir, SAMPLE)
    kept = read_qa(spark, path).where(~is_blank("best_answer_text")).select("record_no")
    assert sorted(r.record_no for r in kept.collect()) == [1, 4, 7]
