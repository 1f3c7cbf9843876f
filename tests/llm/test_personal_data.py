"""Patterns against plain regular expressions, and what the CRF adds. All addresses and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from answerscope.llm.personal_data import documents_personal_data, find_personal_data, fit, pattern_spans, without_personal_data
from table_compare import sf_dir


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed([int(c) for c in digits])):
        total += d if k % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def expected(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    find = lambda pattern, ok: [m.span() for m in re.finditer(pattern, text) if ok(m)]
    found = [
        find(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        find(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        find(r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        find(r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    return [(k, a, b) for k, spans in enumerate(found) for a, b in spans]


def test_patterns_equal_plain_expressions():
    rng = random.Random(6)
    parts = ["a", "é", "@", "@b.c", "x.y@", ".", "-", " ", "+", "1", "0012", "255", "256", "4111111111111111", "4111 1111 1111 1111",
             "+1 (017) 555-7713", "10.0.0.1", "(", ")", "\n", "🙂", "%"]
    for _ in range(30_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 12)))
        assert pattern_spans(text) == expected(text), text


def test_long_runs_are_no_trap():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "@a" * 100_000, "+1(" * 50_000, "1." * 100_000, "1 " * 100_000):
        pattern_spans(text)


def test_a_number_is_found_again_in_another_form(spark):
    lines = [f"call +1 ({k:03}) 555-{k * 37 % 10000:04} or mail u{k}@h.example.com, item 10000{k:03}" for k in range(300)]
    model = fit(lines)
    text = "Ring +1 (017) 555-7713 now. Again: 017 555-7713. Item 10000042."
    docs = spark.createDataFrame([(1, text, "x"), (2, "Item 10000042, 017 555-7713", "y"), (3, None, None), (None, "", "")],
                                 "doc_id int, text string, spans string")
    rows = {r.doc_id: r.spans for r in find_personal_data(docs, model).collect()}
    assert [(text[s.start:s.end], s.kind, s.pattern) for s in sorted(rows[1], key=lambda s: s.start)] == [
        ("+1 (017) 555-7713", "phone", True), ("017 555-7713", "phone", False)]
    assert rows[2] == rows[3] == rows[None] == []
    kept = without_personal_data(docs, model)
    assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts[1] == "Ring <phone> now. Again: <phone>. Item 10000042." and texts[3] is None


def test_spans_of_a_text_do_not_depend_on_its_neighbours():
    model = fit([f"pay 4111 1111 1111 1111 or call +1 ({k:03}) 555-{k * 37 % 10000:04}, item 10000{k:03}" for k in range(300)])
    texts = ["card 4111 1111 1111 1112", "+1 (017) 555-7713, again 017 555-7713", "item 10000042", "no number"]
    found = [pattern_spans(text) for text in texts]
    alone = [model.added([text], [spans])[0] for text, spans in zip(texts, found)]
    assert model.added(texts, found) == alone
    assert alone[0] == [(2, 5, 24)] and alone[1] == [(3, 25, 37)] and alone[2] == alone[3] == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, folder):
    names = ("email", "ip", "card", "phone")
    docs = spark.read.parquet(f"{sf_dir(folder)}/documents.parquet").select("doc_id", "text").collect()
    want = []
    for i, text in docs:
        spans = expected(text or "")
        listed = ",".join(f"{names[k]}:{a}:{b}" for k, a, b in spans)
        want.append((i, *(sum(s[0] == k for s in spans) for k in range(4)), hashlib.sha256(listed.encode()).hexdigest()))
    rows = documents_personal_data(spark, sf_dir(folder)).collect()
    assert sorted(tuple(r)[:6] for r in rows) == sorted(want)
    assert all(r.spans.count(":") // 2 >= r.n_email + r.n_ip + r.n_card + r.n_phone for r in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_personal_data(docs).count() == 0
