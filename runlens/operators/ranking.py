"""Ranking and row selection that stay partitioned under skew.

A window partitioned by a hot key sends that whole key to one task, and an
unpartitioned window sends everything to one task. These operators express
the same results with partial aggregation and equi-joins instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Distinct values a small fixed-point decimal can take are bounded, so a
# table keyed by them may be broadcast.
_BROADCAST_MAX_PRECISION = 5


def top_with_ties(df: DataFrame, by: Sequence[str], value: str, highest: bool = True) -> DataFrame:
    """Every row whose `value` equals the extreme of its group (ties kept).

    The extreme is found by partial aggregation, and rows are matched back on
    (group, value), so a hot group is spread over its distinct values instead
    of landing in one task.
    """
    agg = F.max(value) if highest else F.min(value)
    best = df.groupBy(*by).agg(agg.alias("__best"))
    cond = [df[c].eqNullSafe(best[c]) for c in by] + [df[value] == best["__best"]]
    return df.join(best, cond, "left_semi")


def _value_domain_is_small(df: DataFrame, value: str) -> bool:
    dt = df.schema[value].dataType
    return isinstance(dt, T.DecimalType) and dt.precision <= _BROADCAST_MAX_PRECISION


def global_rank(df: DataFrame, value: str, name: str = "rank", descending: bool = True) -> DataFrame:
    """Adds `name` = 1 + number of rows with a strictly better `value` (SQL RANK).

    Rows are counted per distinct value; only that value table is ordered in
    one place and joined back. It is broadcast when the value type bounds its
    size (a decimal of at most five digits has at most 199,999 values), and
    otherwise joined by key, leaving the choice to adaptive execution. Counts
    are bounded too: k distinct counts sum to at least k(k+1)/2, so counts
    totalling N take at most sqrt(2N) values.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = counts.select(
        value, (F.sum("__n").over(w) - F.col("__n") + 1).cast("int").alias(name)
    )
    if _value_domain_is_small(df, value):
        ranks = F.broadcast(ranks)
    return df.join(ranks, value)


def centred_ranks(counts: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """Ranks within groups where equal values share their mean rank, as distance from the middle.

    ``counts`` has one row per group and value, with the number of such values in ``n``; no
    column is NULL. Adds ``name``: twice the mean rank less the group's size and one, a whole
    number. Values are dealt out by range and the ranges' sums scanned, so a large
    group is ordered by many tasks. Needs the session's checkpoint folder.
    """
    dealt = counts.repartitionByRange(*by, value).withColumn("__range", F.spark_partition_id()).checkpoint()
    sums = dealt.groupBy(*by, "__range").agg(F.sum("n").alias("__in"))
    group = Window.partitionBy(*by)
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    ranges = sums.select(*by, "__range", F.sum("__in").over(group).alias("__size"),
                         F.coalesce(F.sum("__in").over(earlier(group.orderBy("__range"))), F.lit(0)).alias("__before"))
    within = earlier(Window.partitionBy(*by, "__range").orderBy(value))
    before = F.col("__before") + F.coalesce(F.col("__lower"), F.lit(0))
    return (dealt.withColumn("__lower", F.sum("n").over(within)).join(ranges, [*by, "__range"])
            .select(*counts.columns, (2 * before + F.col("n") - F.col("__size")).alias(name)))


def first_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                    payload: Sequence[str]) -> DataFrame:
    """Exactly one row per group: the smallest by `order`, ties broken by `order` itself.

    Uses min_by over a struct ordering key, an aggregate with a map-side
    partial step, so a group of any size never has to be sorted in one task.
    Callers negate numeric keys to take the largest.
    """
    key = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)])
    picked = F.min_by(F.struct(*[F.col(p) for p in payload]), key).alias("__row")
    return df.groupBy(*by).agg(picked).select(*by, *[F.col(f"__row.{p}").alias(p) for p in payload])
