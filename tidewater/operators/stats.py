"""Exact order statistics per key without holding a whole group in one task.

Spark's exact ``median`` / ``percentile`` keeps every distinct value of a group in
its aggregation buffer, so one heavy key puts all of its values into one task.
:func:`exact_median` counts values instead, in two passes:

1. A ``percentile_approx`` sketch per key (partial aggregates, memory fixed by
   ``accuracy``) brackets the median: its rank error is at most ``n / accuracy``, so
   the approximate quantiles at ``0.5 -+ 2 / accuracy`` lie below and above the two
   middle ranks.
2. One aggregation counts the rows below the bracket and those of each value inside it,
   copies of a value collapsing before the shuffle.  Running sums over these counts
   (sorted, so they may spill) tell which values hold the middle ranks.

A key whose bracket would miss the middle ranks (never expected given the sketch's
guarantee) is counted again without a bracket, so the result is always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000


def _middle(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The median of each key's ``__v`` between its ``__lo`` and ``__hi``; null if a middle rank (of ``__n``) lies elsewhere."""
    inside = F.col("__v") >= F.col("__lo")
    counts = rows.where(F.col("__v") <= F.col("__hi")).groupBy(*keys, "__n", inside.alias("__in"), F.when(inside, F.col("__v")).alias("__v")).agg(F.count("*").alias("__c"))
    upto = F.sum("__c").over(Window.partitionBy(*keys).orderBy("__in", "__v").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("__upto", upto)
    holds = lambda rank: F.max(F.when(F.col("__in") & (F.col("__upto") > rank) & (F.col("__upto") - F.col("__c") <= rank), F.col("__v")))
    return ranked.groupBy(*keys).agg(((holds(F.floor((F.col("__n") - 1) / 2)) + holds(F.floor(F.col("__n") / 2))) / 2).alias(name))


def exact_median(df: DataFrame, keys, value: str, accuracy: int = DEFAULT_ACCURACY,
                 name: str = "median") -> DataFrame:
    """Per key: the exact median of the non-null, non-NaN ``value`` column.

    An even count gives the mean of the two middle values.  Keys without such values
    give no row.  Returns ``keys + [name]``.
    """
    keys = list(keys)
    rows = df.select(*keys, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull() & ~F.isnan("__v"))
    eps = 2.0 / accuracy
    sketch = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx("__v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("__q"),
    ).select(*keys, "__n", F.col("__q")[0].alias("__lo"), F.col("__q")[1].alias("__hi"))
    picked = _middle(rows.join(sketch, keys), keys, name)
    missed = sketch.join(picked.where(F.col(name).isNull()).select(*keys), keys).withColumns(
        {"__lo": F.lit(float("-inf")), "__hi": F.lit(float("inf"))})
    return picked.where(F.col(name).isNotNull()).unionByName(_middle(rows.join(missed, keys), keys, name))
