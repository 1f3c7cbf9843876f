"""Personal data in texts: fixed patterns, and a skip-chain CRF for what they miss.

The patterns find well-formed addresses and numbers. The same number often
comes again in another form, such as a phone number without its country code,
which no pattern takes. The CRF labels these doubtful tokens: neighbours in a
text share a potential, and so do distant tokens that look alike. Messages
pass over both kinds of links until the labels of a text agree. Tokens that a
pattern took keep their label.
"""

from __future__ import annotations

import re
import string
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.llm.words import slices
from answerscope.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
SAMPLE_ROWS = 4000  # texts that the CRF is fitted on, at most
SAMPLE_CHARS = 40_000
SPANS = "array<struct<kind:string,start:int,end:int,pattern:boolean>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = string.ascii_letters + string.digits + "._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DOUBTFUL = re.compile(r"\+?[0-9](?:[().\x20-]{0,3}[0-9])+|[^\s@]{1,64}@[^\s@]{1,255}")
_ANY = re.compile("[0-9@]")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(token: str) -> str:
    return re.sub("[^0-9]", "", token)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind (its place in KINDS), start and end of all well-formed addresses and numbers, by kind and place."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            found.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _tokens(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Pattern spans and doubtful tokens beside them (kind -1), in text order."""
    taken = sorted((a, b) for _, a, b in found)
    tokens, k = [(kind, a, b) for kind, a, b in found], 0
    for m in _DOUBTFUL.finditer(text):
        a, b = m.span()
        while k < len(taken) and taken[k][1] <= a:
            k += 1
        if (k == len(taken) or b <= taken[k][0]) and ("@" in m[0] or len(_digits(m[0])) >= 7):
            tokens.append((-1, a, b))
    return sorted(tokens, key=lambda t: t[1:])


def _shape(token: str) -> tuple:
    """What a token looks like: marks, number of digits and of groups."""
    digits = _digits(token)
    return "@" in token, token[0] == "+", min(token.count("."), 4), min(len(digits), 20), min(len(re.findall("[0-9]+", token)), 6)


def _likeness(token: str) -> str:
    """Tokens with the same last seven digits, or the same name before the @, look alike."""
    return token.lower().split("@")[0] if "@" in token else _digits(token)[-7:]


@dataclass
class SkipChain:
    """Log potentials: of a shape's label, of neighbouring labels, and of equal labels at lookalikes."""

    shapes: dict
    unknown: np.ndarray
    chain: np.ndarray
    same: float
    rounds: int = 8

    def added(self, texts: list[str], found: list[list]) -> list[list[tuple[int, int, int]]]:
        """Spans that no pattern took, for each text, by passing messages over all texts at once."""
        unary, free, links, skips = [], [], [], []
        for k, (text, spans) in enumerate(zip(texts, found)):
            if not _ANY.search(text):
                continue
            tokens = _tokens(text, spans)
            if all(kind >= 0 for kind, _, _ in tokens):
                continue
            last = {}
            for n, (kind, a, b) in enumerate(tokens):
                node, key = len(unary), _likeness(text[a:b])
                if kind < 0:
                    free.append((node, k, a, b))
                    unary.append(self.shapes.get(_shape(text[a:b]), self.unknown))
                else:
                    unary.append(np.where(np.arange(NONE + 1) == kind, 0.0, -30.0))
                if n:
                    links.append((node - 1, node))
                if key in last:
                    skips.append((last[key], node))
                last[key] = node
        out = [[] for _ in texts]
        if free:
            belief = self._beliefs(np.array(unary), np.array(links, int).reshape(-1, 2), np.array(skips, int).reshape(-1, 2))
            for node, k, a, b in free:
                kind = int(belief[node].argmax())
                if kind != NONE and belief[node, kind] > 0.5:
                    out[k].append((kind, a, b))
        return out

    def _beliefs(self, unary: np.ndarray, links: np.ndarray, skips: np.ndarray) -> np.ndarray:
        """Loopy belief propagation: the label probabilities of all tokens."""
        skip = np.eye(NONE + 1) * self.same
        source = np.concatenate([links[:, 0], links[:, 1], skips[:, 0], skips[:, 1]])
        target = np.concatenate([links[:, 1], links[:, 0], skips[:, 1], skips[:, 0]])
        n, m = len(links), len(skips)
        potential = np.concatenate([np.repeat(p[None], k, axis=0) for p, k in (
            (self.chain, n), (self.chain.T, n), (skip, m), (skip, m))])
        back = np.concatenate([np.arange(n, 2 * n), np.arange(n), 2 * n + np.arange(m, 2 * m), 2 * n + np.arange(m)])
        messages = np.zeros((len(source), NONE + 1))
        for _ in range(self.rounds):
            total = unary.copy()
            np.add.at(total, target, messages)
            sent = np.logaddexp.reduce((total[source] - messages[back])[:, :, None] + potential, axis=1)
            messages = sent - np.logaddexp.reduce(sent, axis=1, keepdims=True)
        total = unary.copy()
        np.add.at(total, target, messages)
        return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))


def fit(texts: list[str]) -> SkipChain:
    """Potentials from how the patterns label the tokens of some texts, with one added to every count.

    Lookalikes are taken to agree 50 times to 1 before any are seen.

    A doubtful token counts as no personal data, except where it looks like a
    labelled token of its text: what it is then is for the links to say.
    """
    shapes, labels, pairs, same, differ = {}, np.ones(NONE + 1), np.ones((NONE + 1, NONE + 1)), 50, 1
    for text in filter(_ANY.search, texts):
        tokens = _tokens(text, pattern_spans(text))
        known = {}
        for kind, a, b in tokens:
            if kind >= 0:
                known.setdefault(_likeness(text[a:b]), Counter())[kind] += 1
        kinds = []
        for kind, a, b in tokens:
            alike = known.get(_likeness(text[a:b]), {})
            if kind >= 0:
                same, differ = same + alike[kind] - 1, differ + sum(alike.values()) - alike[kind]
            if kind < 0 and alike:
                continue
            kinds.append(NONE if kind < 0 else kind)
            shapes.setdefault(_shape(text[a:b]), np.ones(NONE + 1))[kinds[-1]] += 1
            labels[kinds[-1]] += 1
        np.add.at(pairs, (kinds[:-1], kinds[1:]), 1)
    share = labels / labels.sum()
    chain = np.log(pairs / pairs.sum()) - np.log(share[:, None] * share[None])
    return SkipChain({s: np.log(n / n.sum()) for s, n in shapes.items()}, np.log(share), np.clip(chain, -1, 1),
                     max(2.0, float(np.log(NONE * same / differ))))


def fit_on(docs: DataFrame, rows: int = SAMPLE_ROWS) -> SkipChain:
    """Fit on up to ``rows`` texts with a digit or an @, drawn by a hash of the text."""
    some = docs.where(F.length("text") <= SAMPLE_CHARS).where(F.col("text").rlike("[0-9@]")).select("text")
    some = some.withColumn("mark", F.xxhash64("text"))
    # Only the hashes are ordered; each text drawn comes once, however many copies it has.
    marks = some.select("mark").distinct().orderBy("mark").limit(rows)
    drawn = some.join(marks, "mark").groupBy("mark").agg(F.min("text").alias("text")).orderBy("mark").toArrow()
    return fit(drawn.column("text").to_pylist())


def _found(part: pa.RecordBatch, model: SkipChain) -> tuple[list[str], list[list[tuple[int, int, int, bool]]]]:
    texts = part.column("text").fill_null("").to_pylist()
    spans = [pattern_spans(t) if _ANY.search(t) else [] for t in texts]
    return texts, [sorted([(*s, True) for s in a] + [(*s, False) for s in b]) for a, b in zip(spans, model.added(texts, spans))]


def find_personal_data(docs: DataFrame, model: SkipChain) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: ``kind``, ``start``, ``end`` and ``pattern``.

    Places are code points, the end exclusive; spans are ordered as in KINDS,
    then by start. ``pattern`` is false for what the CRF added. Null and empty
    texts have no spans. One row per row; other columns are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [[{"kind": KINDS[k], "start": a, "end": b, "pattern": p} for k, a, b, p in spans]
                        for spans in _found(part, shared.value)[1]]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, spans {SPANS}")


def masked(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with ``<kind>`` in place of each span; spans that overlap become one."""
    out, at = [], 0
    for kind, a, b, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += [text[at:a], f"<{KINDS[kind]}>"]
        at = max(at, b)
    return "".join(out) + text[at:]


def without_personal_data(docs: DataFrame, model: SkipChain | None = None) -> DataFrame:
    """The rows with personal data masked in ``text``; ``n_chars``, if present, follows the new text."""
    shared = docs.sparkSession.sparkContext.broadcast(model or fit_on(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, spans = _found(part, shared.value)
                new = [masked(t, s) if s else t for t, s in zip(texts, spans)]
                new = pa.array([n if valid else None for n, valid in zip(new, part.column("text").is_valid().to_pylist())],
                               part.column("text").type)
                yield part.set_column(part.schema.get_field_index("text"), "text", new)
    cleaned = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def documents_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all ``documents``: counts and a digest of what patterns found, and all spans as text."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = find_personal_data(docs, fit_on(docs)).withColumn("base", F.filter("spans", lambda s: s["pattern"]))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"size(filter(base, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
