"""Slow calls made in groups that are stored one by one, so that a failure repeats few of them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerscope.sources.tables import spread
from answerscope.sources.versioned import is_committed

PER_GROUP = 20_000
_GROUP = "call_group"


def call_in_groups(rows: DataFrame, call: Callable[[DataFrame], DataFrame], asked: str, outcomes: str,
                   per_group: int = PER_GROUP) -> DataFrame:
    """What ``call`` gives for ``rows``, at most about ``per_group`` of them at a time.

    ``rows`` are stored in ``asked`` first, dealt into groups, then each
    group's outcome in ``outcomes``. Called again with the same folders after
    a failure, it goes on with the groups that have no outcome yet and takes
    no notice of ``rows``. So a lost executor repeats its share of one group,
    and a lost driver one group.
    """
    spark = rows.sparkSession
    if not is_committed(spark, asked):
        rows = rows.persist()
        try:
            groups = max(1, -(-rows.count() // per_group))
            dealt = rows.withColumn(_GROUP, F.pmod(F.monotonically_increasing_id(), F.lit(groups)).cast("int"))
            dealt.write.mode("overwrite").partitionBy(_GROUP).parquet(asked)
        finally:
            rows.unpersist()
    found = spark.read.schema(f"{_GROUP} int").parquet(asked)
    numbers = sorted(r[0] for r in found.select(_GROUP).distinct().collect())  # one for each group
    if not numbers:  # leaves an empty outcome
        call(rows.limit(0)).write.mode("overwrite").parquet(f"{outcomes}/{_GROUP}=0")
        return spark.read.parquet(f"{outcomes}/{_GROUP}=0")
    stored = spark.read.parquet(asked)
    for number in numbers:
        done = f"{outcomes}/{_GROUP}={number}"
        if not is_committed(spark, done):
            group = stored.where(F.col(_GROUP) == number).drop(_GROUP)
            call(spread(group)).write.mode("overwrite").parquet(done)
    return spark.read.parquet(*[f"{outcomes}/{_GROUP}={number}" for number in numbers])
