"""Order-dependent scans over topic partitions, split into bounded blocks.

A topic partition can hold billions of records, so a window over a whole
partition would sort it in one task. Offsets are integers, so rows are cut
into blocks of ``block_size`` consecutive offsets: each block is scanned by
its own window (at most ``block_size`` distinct offsets per task), and a
per-block summary, one row per block, carries the state across blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


BLOCK_SIZE = 1 << 20
_BLK = "__block"


def _blocked(df: DataFrame, offset_col: str, block_size: int) -> DataFrame:
    return df.withColumn(_BLK, F.floor(F.col(offset_col) / F.lit(block_size)).cast("long"))


def offset_gaps(df: DataFrame, group_cols: list[str], offset_col: str = "msg_offset",
                block_size: int = BLOCK_SIZE) -> DataFrame:
    """Maximal runs of missing offsets strictly between the smallest and largest present one.

    Returns ``*group_cols, first_missing, last_missing, n_missing``. Repeated
    offsets are harmless: they differ from their neighbour by zero.
    """
    off = F.col(offset_col)
    rows = _blocked(df.select(*group_cols, offset_col), offset_col, block_size)
    w_in = Window.partitionBy(*group_cols, _BLK).orderBy(off)
    inner = (
        rows.withColumn("__prev", F.lag(off).over(w_in))
        .where(off - F.col("__prev") > 1)
        .select(*group_cols, (F.col("__prev") + 1).alias("first_missing"), (off - 1).alias("last_missing"))
    )
    blocks = rows.groupBy(*group_cols, _BLK).agg(F.min(off).alias("__lo"), F.max(off).alias("__hi"))
    w_blk = Window.partitionBy(*group_cols).orderBy(_BLK)
    across = (
        blocks.withColumn("__prev_hi", F.lag("__hi").over(w_blk))
        .where(F.col("__lo") - F.col("__prev_hi") > 1)
        .select(*group_cols, (F.col("__prev_hi") + 1).alias("first_missing"),
                (F.col("__lo") - 1).alias("last_missing"))
    )
    gaps = inner.unionByName(across)
    return gaps.withColumn("n_missing", (F.col("last_missing") - F.col("first_missing") + 1).cast("long"))


def prior_max(df: DataFrame, group_cols: list[str], value_col: str, out_col: str = "prior_max",
              offset_col: str = "msg_offset", block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows of the group with a smaller offset."""
    off = F.col(offset_col)
    rows = _blocked(df, offset_col, block_size)
    w_in = Window.partitionBy(*group_cols, _BLK).orderBy(off).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("__in_block", F.max(value_col).over(w_in))
    blocks = rows.groupBy(*group_cols, _BLK).agg(F.max(value_col).alias("__blk_max"))
    w_prev = Window.partitionBy(*group_cols).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*[F.col(c).alias(f"__c_{c}") for c in group_cols], F.col(_BLK).alias("__c_blk"),
                          F.max("__blk_max").over(w_prev).alias("__before"))
    cond = F.col(_BLK) == F.col("__c_blk")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__c_{c}"))
    joined = rows.join(carry, cond, "left")
    return joined.withColumn(out_col, F.greatest("__in_block", "__before")).drop(
        _BLK, "__in_block", "__before", "__c_blk", *[f"__c_{c}" for c in group_cols])
