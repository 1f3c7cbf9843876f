"""Materialize an intermediate result that several parts of one job read.

Spark plans every use of a DataFrame separately; a scalar subquery or a
second aggregation over the same intermediate would rerun its scan and
shuffles. Writing it once as a reliable checkpoint under
``spark.checkpoint.dir`` computes it once, cuts the lineage, and survives
the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from answerscope.session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and return a frame reading the checkpointed rows."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
