r"""Chat formatting with a template that reads back to the same turns.

A turn is ``<s>role``, a new line, the text and ``</s>``. ``parse`` is the
deterministic parser of this template. A text that the parser doesn't give
back as it was holds a control string; it gets a backslash inside
(``</s>`` becomes ``</s\>``, ``</s\>`` becomes ``</s\\>``), which the parser
takes away again. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def escape(text: Column) -> Column:
    """Break every control string, broken ones included, with one more backslash."""
    return F.regexp_replace(text, r"(</?s\\*)>", r"$1\\>")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"(</?s\\*)\\>", "$1>")


def _role_mark(role: Column) -> Column:
    """A role on one line and free of control strings."""
    for char, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(char), F.lit(code))
    return role


def _role(mark: Column) -> Column:
    for char, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        mark = F.replace(mark, F.lit(code), F.lit(char))
    return mark


def parse(formatted: Column) -> Column:
    """Turns (``role``, ``text``) of a formatted chat, unescaped.

    A turn runs from ``<s>`` to the next ``<s>``, its role to the first new
    line and its text to the first ``</s>``.
    """
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring_index(F.substring(piece, F.length(role) + 2, F.length(piece)), "</s>", 1)
        return F.struct(_role(role).alias("role"), unescape(text).alias("text"))
    pieces = F.split(formatted, "<s>", -1)
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def _segments(role: Column, text: Column) -> Column:
    """The parts of a turn in order, each with its loss flag: only what the assistant says is learned."""
    def part(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))
    return F.array(part(F.concat(F.lit("<s>"), _role_mark(role), F.lit("\n")), F.lit(False)),
                   part(text, role == "assistant"), part(F.lit("</s>"), F.lit(False)))


def _joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def format_chats(chats: DataFrame) -> DataFrame:
    """One row per chat: ``conv_id``, ``formatted`` and ``segments``.

    Takes one row per turn: ``conv_id``, ``turn``, ``role``, ``text``; other
    columns are ignored. Turns are ordered by turn, rows of the same turn by
    role and text; repeated rows stay. Null roles and texts are empty, a null
    conv_id is a chat of its own. ``segments`` are the parts of ``formatted``
    in order, each with ``loss``, true for the texts of the assistant.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = chats.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = parse(_joined(_segments(F.col("role"), F.col("text"))))
    source = F.array(F.struct("role", "text"))
    turns = turns.withColumn("safe", F.when(plain == source, F.col("text")).otherwise(escape(F.col("text"))))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "safe"))).alias("turns"))
    written = grouped.select("conv_id", "turns", F.flatten(
        F.transform("turns", lambda t: _segments(t["role"], t["safe"]))).alias("segments"))
    written = written.withColumn("formatted", _joined(F.col("segments")))
    same = parse(F.col("formatted")) == F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    checked = F.when(same, F.col("formatted")).otherwise(F.raise_error(F.lit("a formatted chat does not read back to its turns")))
    return written.select("conv_id", checked.alias("formatted"), "segments")


def read_back(formatted: DataFrame) -> DataFrame:
    """Turn counts, text lengths and digests of formatted chats, all taken from the formatted text and its segments."""
    chats = formatted.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), F.array_join(F.transform(
        F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(F.array_join(lines, ""), "UTF-8"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.encode("learned", "UTF-8"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
