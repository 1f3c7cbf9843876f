"""Chances in random draws without replacement, exact also for very large numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FEW = 100  # up to so many factors are multiplied one by one


def chance_missed(total: Column, drawn: Column, marked: Column) -> Column:
    """The chance that ``drawn`` of ``total`` items hold none of the ``marked`` ones.

    It is a product of as many factors as the smaller of ``drawn`` and
    ``marked`` says. For long products Stirling's series gives its logarithm,
    written so that no two large numbers are subtracted.
    """
    t = total.cast("double")
    few, many = F.least(drawn, marked).cast("double"), F.greatest(drawn, marked).cast("double")
    steps = F.sequence(F.lit(0), F.least(few, F.lit(_FEW)).cast("int"))
    product = F.aggregate(steps, F.lit(1.0), lambda p, i: F.when(i < few, p * (t - many - i) / (t - i)).otherwise(p))

    def rest(x: Column) -> Column:
        x = F.greatest(x, F.lit(1.0))
        return 1 / (12 * x) - 1 / (360 * x * x * x)
    left = t - many
    log = (few * F.log1p(-many / t) - (left - few + 0.5) * F.log1p(-few / left) + (t - few + 0.5) * F.log1p(-few / t)
           + rest(left) - rest(left - few) - rest(t) + rest(t - few))
    return F.when(left < few, 0.0).when(few <= _FEW, product).otherwise(F.coalesce(F.exp(log), F.lit(0.0)))
