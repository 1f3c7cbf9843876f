"""How many time spans overlap, hour by hour.

Starts and ends become changes of one running count. The count is taken in
three steps, within each second, over the seconds of an hour and over the
hours, so a busy hour is shared by many tasks. Only the last step sees the
whole time line, as one row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SECOND_US, _HOUR_US = 1_000_000, 3_600_000_000


def open_by_hour(spans: DataFrame, start: str, end: str) -> DataFrame:
    """``hour_start, max_open, mean_open`` for each UTC hour that a span touches.

    A span holds its ``start`` but not its ``end``; one that doesn't end after
    it starts is left out. ``max_open`` is the largest number of spans open at
    one instant of the hour, ``mean_open`` their number averaged over the hour.
    """
    ends = F.array(F.struct(F.unix_micros(start).alias("at"), F.lit(1).alias("change")),
                   F.struct(F.unix_micros(end).alias("at"), F.lit(-1).alias("change")))
    changes = spans.where(F.col(start) < F.col(end)).select(F.inline(ends))
    moments = changes.groupBy("at").agg(F.sum("change").alias("change")).withColumns({
        "second": F.floor(F.col("at") / _SECOND_US), "hour": F.floor(F.col("at") / _HOUR_US)})

    def total(step: str, within: str):
        return F.sum("change").over(Window.partitionBy(within).orderBy(step))
    left = (F.col("hour") + 1) * _HOUR_US - F.col("at")
    seconds = moments.withColumn("open", total("at", "second")).groupBy("hour", "second").agg(
        F.sum("change").alias("change"), F.max("open").alias("peak"), F.min("at").alias("first"),
        F.sum(F.col("change") * left.cast("decimal(38,0)")).alias("open_us"))
    hours = seconds.withColumn("peak", F.col("peak") + total("second", "hour") - F.col("change")).groupBy("hour").agg(
        F.sum("change").alias("change"), F.max("peak").alias("peak"), F.min("first").alias("first"),
        F.sum("open_us").alias("open_us"))

    line = Window.orderBy("hour")  # one row per hour
    hours = hours.withColumns({"after": F.sum("change").over(line), "next": F.lead("hour").over(line)})
    before = F.col("after") - F.col("change")
    at_start = F.when(F.col("first") > F.col("hour") * _HOUR_US, before)
    changed = hours.select("hour", F.greatest(before + F.col("peak"), at_start).alias("max_open"),
                           (before + F.col("open_us").cast("double") / _HOUR_US).alias("mean_open"))
    quiet = hours.where((F.col("after") > 0) & (F.col("next") > F.col("hour") + 1)).select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"),
        F.col("after").alias("max_open"), F.col("after").cast("double").alias("mean_open"))
    return changed.unionByName(quiet).where(F.col("max_open") > 0).select(
        F.timestamp_micros(F.col("hour") * _HOUR_US).alias("hour_start"), "max_open", "mean_open")
