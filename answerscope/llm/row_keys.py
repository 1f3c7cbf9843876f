"""Keys for single rows, where a doc_id may be missing or stand on many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerscope.session import new_work_dir

ROW = "_row_key"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The rows with a long of their own in ``ROW``, in the order of doc_id with nulls last.

    Where every row has a doc_id of its own, that is the key, and ``docs`` is
    read again whenever the result is; store it first if it is costly.
    Otherwise the rows are stored in the session's shared folder, so every
    read sees the same keys. Ties are broken by place, which also spreads a
    frequent doc_id over the tasks of the sort.
    """
    number, place = F.col("doc_id").cast("long"), F.monotonically_increasing_id()
    rows, ids = docs.agg(F.count("*"), F.count_distinct(number)).first()
    if rows == ids:
        return docs.withColumn(ROW, number)
    path = new_work_dir(docs.sparkSession, "row_keys")
    ordered = docs.withColumn(ROW, place).orderBy(number.asc_nulls_last(), ROW)
    ordered.withColumn(ROW, place).write.parquet(path)
    return docs.sparkSession.read.parquet(path)
