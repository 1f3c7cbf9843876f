"""Payload parsing and time stamps on hand-written messages, made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from answerscope.functions.payload import parse
from answerscope.operators.messages import decoded, error_fields


@pytest.mark.parametrize("payload, is_object", [
    ('{"id": 1}', True), (' {"id": 1}\n', True), ("{}", True),
    ('{"id": 1} junk}', False), ('{"id": 1} {"x": 2}', False), ('{"id": 1}, {"x": 2}', False),
    ('[{"id": 1}]', False), ('{"id": 1', False), ("{'id': 1}", False), ("", False), (None, False), ("7", False),
])
def test_a_payload_is_one_object(spark, payload, is_object):
    df = spark.createDataFrame([(payload,)], "payload string")
    assert df.select(parse("payload").isNotNull()).first()[0] == is_object


def test_times_need_a_full_date_and_are_utc(spark):
    texts = {"2026-03-02T10:00:00Z": 1772445600, "2026-03-02T10:00:00": 1772445600, "2026-03-02T10:00:00+02:00": 1772438400,
             "2026-03-02 10:00": None, "12:30": None, "2026": None, "2026-03-02": None, "soon": None}
    rows = [(0, k, None, f'{{"ts": "{t}"}}') for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "topic_partition int, msg_offset long, created_at timestamp, payload string")
    got = decoded(df, error_fields()).orderBy("msg_offset").select(F.unix_timestamp("ts")).collect()
    assert [r[0] for r in got] == list(texts.values())
