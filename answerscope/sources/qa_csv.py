"""Reader for the question/answer CSV export in its three layouts.

The export is UTF-8 CSV with double-quoted fields (inner quotes doubled) that
may span lines; a byte-order mark may lead the file. Three layouts occur:

* ``positional``: a header line, then records read by position as
  ``question_id, question_text, question_title, best_answer_text``;
  the first record is skipped whatever it holds.
* ``named``: records read by the header names ``id, question, title,
  best_answer``; other columns are ignored.
* ``headerless``: no header; the four fixed names apply to every record.

Every layout returns ``record_no`` (1-based position among data records, in
file order) and the four text fields; an empty field reads as null. A
multi-line CSV file cannot be split, so each file is read by one task: large
exports should be converted to Parquet once and read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.operators.numbering import number_rows

FIELDS = ["question_id", "question_text", "question_title", "best_answer_text"]
HEADER_NAMES = {"id": "question_id", "question": "question_text", "title": "question_title",
                "best_answer": "best_answer_text"}
BOM = "\ufeff"
LAYOUTS = ("positional", "named", "headerless")


def _reader(spark: SparkSession, header: bool, line_sep: str):
    # An explicit record separator keeps line breaks inside quoted fields
    # exactly as written (CRLF stays CRLF, a lone LF stays LF).
    return (
        spark.read.option("header", str(header).lower())
        .option("multiLine", "true").option("quote", '"').option("escape", '"')
        .option("encoding", "UTF-8").option("mode", "PERMISSIVE").option("lineSep", line_sep)
    )


def _numbered(df: DataFrame) -> DataFrame:
    """Add ``record_no`` in file order (file name, then position within the file)."""
    with_pos = df.withColumn("__file", F.input_file_name()).withColumn("__pos", F.monotonically_increasing_id())
    return number_rows(with_pos, [F.col("__file").asc(), F.col("__pos").asc()], name="record_no").drop(
        "__file", "__pos")


def _strip_bom(col: str) -> F.Column:
    return F.regexp_replace(F.col(col), "^" + BOM, "")


def read_qa(spark: SparkSession, path: str, layout: str = "positional", line_sep: str = "\r\n") -> DataFrame:
    """Read the export at ``path``: ``record_no, question_id, question_text, question_title, best_answer_text``.

    ``line_sep`` is the record separator of the file (CRLF for the export).
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    if layout == "named":
        raw = _reader(spark, True, line_sep).csv(path)
        renamed = raw.toDF(*[c.lstrip(BOM) for c in raw.columns])
        cols = [F.col(src).alias(dst) if src in renamed.columns else F.lit(None).cast("string").alias(dst)
                for src, dst in HEADER_NAMES.items()]
        numbered = _numbered(renamed.select(*cols))
    else:
        schema = ", ".join(f"{c} string" for c in FIELDS)
        raw = _reader(spark, False, line_sep).schema(schema).csv(path)
        numbered = _numbered(raw)
        if layout == "positional":
            numbered = numbered.where(F.col("record_no") > 1).withColumn("record_no", F.col("record_no") - 1)
        else:
            numbered = numbered.withColumn(
                "question_id", F.when(F.col("record_no") == 1, _strip_bom("question_id"))
                .otherwise(F.col("question_id")))
    empty_to_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in FIELDS]
    return numbered.select(F.col("record_no").cast("long"), *empty_to_null)
