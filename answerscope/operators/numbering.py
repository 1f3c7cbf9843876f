"""Dense row numbers over a total order, computed without a single-task window.

``row_number() OVER (ORDER BY ...)`` without ``PARTITION BY`` moves every row
into one task. Here the rows are range-partitioned on the ordering key (Spark
samples the key to balance the ranges), sorted within each range, and
numbered locally; a second, tiny aggregate gives every range its offset. The
locally numbered table is checkpointed into ``spark.checkpoint.dir`` so the
offsets and the rows always come from the same materialization, also when
executors are lost and tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answerscope.session import ensure_checkpoint_dir

_PID = "__range_id"
_LOCAL = "__local_no"


def number_rows(df: DataFrame, order: list[Column], group_cols: list[str] | None = None,
                name: str = "row_no", num_ranges: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, 3 ... following ``order`` within each ``group_cols`` group.

    ``order`` together with ``group_cols`` must be a total order (a unique
    key), which makes the numbering deterministic.
    """
    group_cols = list(group_cols or [])
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if num_ranges is None:
        num_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_exprs = [F.col(c).asc() for c in group_cols] + list(order)
    local = (
        df.repartitionByRange(num_ranges, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(
            _LOCAL,
            F.monotonically_increasing_id()
            - F.shiftleft(F.spark_partition_id().cast("long"), 33),
        )
        .checkpoint(eager=True)
    )
    stats = local.groupBy(_PID, *group_cols).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_LOCAL).alias("__first")
    )
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = stats.select(
        _PID, *group_cols, "__first",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
    )
    small = offsets.select(
        F.col(_PID).alias("__o_pid"), *[F.col(c).alias(f"__o_{c}") for c in group_cols], "__first", "__offset")
    if not group_cols:  # one row for each range; the numbered rows themselves must not be broadcast
        small = F.broadcast(small)
    cond = F.col(_PID) == F.col("__o_pid")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__o_{c}"))
    joined = local.join(small, cond, "inner")
    return joined.withColumn(
        name, (F.col("__offset") + F.col(_LOCAL) - F.col("__first") + 1).cast("long")
    ).drop(_PID, _LOCAL, "__first", "__offset", "__o_pid", *[f"__o_{c}" for c in group_cols])


def number_in_place(stored: DataFrame, name: str = "row_no") -> DataFrame:
    """Add ``name`` = 1, 2, 3 ... to rows read from files, in the order in which they lie there.

    Nothing is sorted or shuffled: the rows of each input partition are
    counted, and each partition starts after those before it. ``stored`` must
    be a plain read of files that no longer change, so that every pass meets
    the same partitions.
    """
    part = F.spark_partition_id()
    placed = stored.withColumn(_PID, part).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33))
    sizes = placed.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col(_PID).alias("__o_pid"), F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    joined = placed.join(F.broadcast(offsets), F.col(_PID) == F.col("__o_pid"))  # one row for each partition
    return joined.withColumn(name, F.col("__offset") + F.col(_LOCAL) + 1).drop(_PID, _LOCAL, "__o_pid", "__offset")


def number_by_numeric_key(df: DataFrame, key: str, name: str = "row_no",
                          num_buckets: int | None = None, relative_error: float | None = None) -> DataFrame:
    """Add ``name`` = 1..N in ascending order of a unique numeric ``key``.

    Bucket boundaries come from ``approxQuantile`` over the key (one narrow
    pass; at most ``num_buckets`` numbers reach the driver), and Spark's
    ``Bucketizer`` assigns every row its bucket by binary search. The bucket
    is a monotone function of the key, so rows are numbered within their
    bucket and shifted by the sizes of the buckets before it. Unlike
    :func:`number_rows` nothing is checkpointed: every pass recomputes the
    same buckets from the data.
    """
    from pyspark.ml.feature import Bucketizer

    spark = df.sparkSession
    if num_buckets is None:
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if relative_error is None:
        # A tenth of a bucket's share, so no bucket grows far beyond N / num_buckets rows.
        relative_error = min(0.001, 0.1 / num_buckets)
    probs = [i / num_buckets for i in range(1, num_buckets)]
    cuts = sorted(set(df.approxQuantile(key, probs, relative_error))) if probs else []
    if cuts:
        splits = [float("-inf"), *[float(c) for c in cuts], float("inf")]
        keyed = df.withColumn("__key_d", F.col(key).cast("double"))
        bucketed = Bucketizer(splits=splits, inputCol="__key_d", outputCol="__bucket").transform(keyed)
        bucketed = bucketed.drop("__key_d")
    else:
        bucketed = df.withColumn("__bucket", F.lit(0.0))
    sizes = bucketed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("__bucket").alias("__o_bucket"),
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("__bucket").orderBy(F.col(key).asc())
    numbered = bucketed.withColumn("__rn", F.row_number().over(within))
    joined = numbered.join(offsets, F.col("__bucket") == F.col("__o_bucket"))
    return joined.withColumn(name, (F.col("__offset") + F.col("__rn")).cast("long")).drop(
        "__bucket", "__o_bucket", "__offset", "__rn")
