"""Connected components of a graph whose edges lie in a DataFrame.

Alternates two local steps until nothing changes: every node hangs its larger
neighbours, then its smaller ones, onto the smallest node it knows. Each step
is a grouped minimum and a join, so nodes with very many edges are combined
before the shuffle and split after it, and no part of the graph reaches the
driver. Rounds end with a checkpoint in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerscope.session import ensure_checkpoint_dir


def cut(df: DataFrame) -> DataFrame:
    """Store an intermediate table in the shared checkpoint folder, so lost executors cost no rerun."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _onto_smallest(edges: DataFrame) -> DataFrame:
    """For every node ``a`` with neighbours ``b``: the smallest of them all, as ``low``."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of the edges ``a``, ``b`` (longs).

    The component is the smallest node reachable. Null ends and loops are
    ignored; repeated edges count once; no edges give no rows.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    edges = cut(edges.distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = both.join(_onto_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = hung.distinct()
        low = _onto_smallest(hung)
        rest = hung.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut(rest.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
