"""Where the test tables lie, and comparison of a Spark result with a DuckDB statement.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and ``odd``, a small copy with nulls and repeats).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = (
    "qa_records", "stopword_lines", "answered_snapshot", "request_topic", "error_topic",
    "answer_topic", "validated_topic", "result_writes", "conversations", "documents", "events",
)


def sf_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: repr(r))


def spark_rows(df) -> list:
    return normalize(df.collect())


def duck_rows(root: str, sql: str) -> list:
    return normalize(duck(root).execute(sql).fetchall())


def assert_same(df, root: str, sql: str):
    """Spark result and DuckDB result hold the same rows (order ignored, doubles to 1e-6)."""
    got = spark_rows(df)
    want = duck_rows(root, sql)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= 1e-6 * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
