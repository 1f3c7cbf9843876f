"""Distributed calls to a language model.

Each partition opens one client and sends one single-turn prompt per row;
the reply is stripped of outer white space. A failed call does not fail the
task: its row carries the ``error`` text instead of an answer, so every
request yields exactly one outcome. ``concurrency`` partitions with
``in_flight`` calls each bound how many run at once across the cluster.

Model calls are side effects: callers write the outcomes once and split the
written table, so answers and errors never trigger a second call.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

CONNECTION_FAILED = "LLM_CONNECTION_FAILED"
NO_QUESTION = "NO_QUESTION"
DEFAULT_MODEL = "mistral"

# A client is any callable taking a prompt and returning the reply text.
Client = Callable[[str], str]
ClientFactory = Callable[[str], Client]


class ChatClient:
    """Client for a chat server speaking the ``/api/chat`` JSON protocol (for example Ollama)."""

    def __init__(self, host: str, model: str = DEFAULT_MODEL, timeout_s: float = 120.0):
        self.url = host.rstrip("/") + "/api/chat"
        self.model = model
        self.timeout_s = timeout_s

    def __call__(self, prompt: str) -> str:
        body = json.dumps({
            "model": self.model,
            "messages": [{"role": "user", "content": prompt}],
            "stream": False,
        }).encode("utf-8")
        req = urllib.request.Request(self.url, data=body, headers={"Content-Type": "application/json"})
        with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
            reply = json.loads(resp.read().decode("utf-8"))
        return reply["message"]["content"]


def chat_client_factory(host: str) -> ClientFactory:
    """A client factory for a chat server at ``host`` (one client per partition and model)."""
    return lambda model: ChatClient(host, model)


def with_prefix(client_factory: ClientFactory, prefix: str) -> ClientFactory:
    """Clients that put ``prefix``, such as instructions on style, before each prompt."""
    if not prefix:
        return client_factory

    def factory(model: str) -> Client:
        client = client_factory(model)
        return lambda prompt: client(prefix + prompt)
    return factory


def generate_answers(df: DataFrame, client_factory: ClientFactory, question_col: str = "question",
                     model: str = DEFAULT_MODEL, concurrency: int | None = None,
                     in_flight: int = 8) -> DataFrame:
    """Add ``answer`` (stripped reply, or null) and ``error`` (null on success) to every row.

    Each partition keeps up to ``in_flight`` calls open at a time, so a
    client must allow calls from several threads. Other columns pass through
    as they are.
    """
    schema = StructType(list(df.schema.fields) + [
        StructField("answer", StringType()), StructField("error", StringType()),
    ])

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory(model)

        def ask(question: str | None) -> tuple[str | None, str | None]:
            if question is None:
                return None, NO_QUESTION
            try:
                return str(client(question)).strip(), None
            except Exception:
                return None, CONNECTION_FAILED

        with ThreadPoolExecutor(in_flight) as calls:
            for batch in batches:
                outcomes = list(calls.map(ask, batch.column(question_col).to_pylist()))
                columns = [pa.array([o[k] for o in outcomes], pa.string()) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "answer", "error"])

    if concurrency:
        df = df.repartition(concurrency)
    return df.mapInArrow(call, schema)
