"""Formatted chats read back to their turns, control strings included."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from answerscope.llm.chat import format_chats, read_back
from table_compare import sf_dir


def expected(rows):
    chats = defaultdict(list)
    for conv, turn, role, text in rows:
        chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in chats.items():
        turns.sort()
        loss = "".join(t[3] for t in turns if t[2] == "assistant")
        whole = "".join(f"{t[2]}\n{t[3]}\n" for t in turns)
        out[conv] = (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


def result(df):
    return {r.conv_id: tuple(r)[1:5] for r in df.collect()}


def test_control_strings_come_back(spark):
    # Invented turns that imitate and break the template.
    rng = random.Random(4)
    parts = ["<s>", "</s>", "<s", "\\", ">", "</s\\>", "<s\\\\>", "user\n", "\n", "[INST]", "a b", "é🙂", "$1", "%0A", ""]
    roles = ["user", "assistant", "system", None, "", "<s>", "a\nb", "%0A", "50%25"]
    rows = [(k % 60, rng.choice([0, 1, 2, 3, None]), rng.choice(roles), "".join(rng.choice(parts) for _ in range(rng.randint(0, 7))))
            for k in range(700)]
    rows += [(None, 0, "user", None), (1000, 1, "assistant", "</s>"), (1000, 1, "assistant", "</s>")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, segments string")
    chats = format_chats(df)
    assert result(read_back(chats)) == expected(rows)
    for r in chats.collect():
        assert r.formatted == "".join(s.text for s in r.segments)
        assert r.formatted.count("</s>") == r.formatted.count("<s>") == len(r.segments) // 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conversations(spark, folder):
    df = spark.read.parquet(f"{sf_dir(folder)}/conversations.parquet").select("conv_id", "turn", "role", "text")
    assert result(read_back(format_chats(df))) == expected([tuple(r) for r in df.collect()])


def test_empty_table(spark):
    assert read_back(format_chats(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))).count() == 0
