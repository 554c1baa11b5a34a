"""Exact medians of integer values with memory bounded per task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
in-memory map, so a group holding a large share of all rows (one model
version with a third of all runs) would need that share in one task.
Here the middle positions are found in two refinements, each bounded by a
range of values rather than by rows:

1. Values are counted per (group, coarse bucket) with map-side partial
   aggregation; running counts over a group's non-empty buckets locate the
   one or two buckets holding the middle positions.
2. Only those buckets are looked at value by value: distinct values with
   their counts (merged map-side), at most 2^BUCKET_BITS per bucket, whose
   running counts give the exact middle values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Coarse buckets span 2^20 consecutive integers (about a second of microseconds).
BUCKET_BITS = 20


def exact_median(df: DataFrame, by: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """One row per group of ``by`` with a non-NULL ``value`` (an integer column):
    ``name`` = the middle value as a double, or the mean of the two middle values
    for an even count. Every row counts, repeats included.
    """
    by = list(by)
    v = df.select(*by, F.col(value).cast("bigint").alias("__v")).where(F.col("__v").isNotNull())
    v = v.withColumn("__b", F.shiftright("__v", BUCKET_BITS))

    per_bucket = v.groupBy(*by, "__b").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_bucket.select(*by, "__b", "__c", F.sum("__c").over(w).alias("__upto"))
    n = per_bucket.groupBy(*by).agg(F.sum("__c").alias("__n"))
    # 0-based positions of the middle values: equal for an odd count.
    lo_k, hi_k = F.floor((F.col("__n") - 1) / 2), F.floor(F.col("__n") / 2)
    before = F.col("__upto") - F.col("__c")

    def holds(k):
        return (before <= k) & (k < F.col("__upto"))

    targets = (running.join(n, [running[c].eqNullSafe(n[c]) for c in by]).select(running["*"], "__n")
               .where(holds(lo_k) | holds(hi_k))
               .select(*by, "__b",
                       F.when(holds(lo_k), lo_k - before).alias("__r_lo"),
                       F.when(holds(hi_k), hi_k - before).alias("__r_hi")))

    per_value = v.groupBy(*by, "__b", "__v").agg(F.count(F.lit(1)).alias("__c"))
    cond = [per_value[c].eqNullSafe(targets[c]) for c in [*by, "__b"]]
    inside = per_value.join(targets, cond).select(per_value["*"], "__r_lo", "__r_hi")
    wv = Window.partitionBy(*by, "__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("__upto", F.sum("__c").over(wv))
    at_lo = (F.col("__upto") - F.col("__c") <= F.col("__r_lo")) & (F.col("__r_lo") < F.col("__upto"))
    at_hi = (F.col("__upto") - F.col("__c") <= F.col("__r_hi")) & (F.col("__r_hi") < F.col("__upto"))
    picked = inside.groupBy(*by).agg(F.max(F.when(at_lo, F.col("__v"))).alias("__lo"),
                                     F.max(F.when(at_hi, F.col("__v"))).alias("__hi"))
    return picked.select(*by, ((F.col("__lo").cast("double") + F.col("__hi").cast("double")) / 2).alias(name))
