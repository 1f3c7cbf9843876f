"""Model calls survive a killed worker with few repeated."""

from __future__ import annotations

import os
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle

from answerscope.operators.call_groups import call_in_groups
from answerscope.operators.inference import generate_answers

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_a_killed_worker_repeats_only_its_group(spark, scratch_dir):
    log, killed = f"{scratch_dir}/calls", f"{scratch_dir}/killed"

    def client(prompt):
        with open(log, "a") as calls:
            calls.write(prompt + "\n")
        if prompt == "question 999" and not os.path.exists(killed):
            open(killed, "w").close()
            os._exit(1)
        return prompt.upper()

    def run():
        asked = spark.range(1000).selectExpr("id", "'question ' || id AS question")
        return call_in_groups(asked, lambda part: generate_answers(part, lambda model: client),
                              f"{scratch_dir}/asked", f"{scratch_dir}/replies", 100)
    with pytest.raises(Exception):
        run()
    got = run().collect()
    assert {r.id: r.answer for r in got} == {i: f"QUESTION {i}" for i in range(1000)} and len(got) == 1000
    with open(log) as calls:
        times = Counter(calls.read().split("\n")[:-1])
    assert len(times) == 1000 and sum(times.values()) - 1000 <= 110
    run()
    with open(log) as calls:
        assert len(calls.readlines()) == sum(times.values())


def test_no_rows_need_no_calls(spark, scratch_dir):
    none = spark.createDataFrame([], "id long, question string")
    out = call_in_groups(none, lambda part: generate_answers(part, lambda model: None),
                         f"{scratch_dir}/asked", f"{scratch_dir}/replies")
    assert out.columns == ["id", "question", "answer", "error"] and out.count() == 0
