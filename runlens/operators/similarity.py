"""Pairs of sets that share most of their members, found without comparing all with all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_sets(sets: DataFrame, within: Sequence[str], name: str, members: str, percent: int) -> DataFrame:
    """All pairs of sets whose shared members make up at least ``percent`` percent of their members together.

    ``sets`` has one row per ``within`` and ``name``; ``members`` is an array without NULLs or repeats. Only sets
    with equal ``within`` are compared. Members are ordered from rare to frequent. Two sets that are similar enough
    share one of the first few in that order (the prefix), so sets meet through their rarest members only, and a pair
    is verified where its first common one brings it together. Returns ``within``, ``<name>_a``,
    ``<name>_b`` (a before b) and similarity.
    """
    size = F.size(members)
    single = sets.where(size > 0).select(*within, name, size.alias("n"), F.explode(members).alias("member"))
    uses = single.groupBy(*within, "member").agg(F.count(F.lit(1)).alias("uses"))
    ordered = single.join(uses, [*within, "member"]).groupBy(*within, name, "n").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("uses", "member"))), lambda m: m["member"]).alias("ordered"))
    needed = F.ceil(F.col("n") * percent / 100).cast("int")  # members that a similar set must share at least
    prefixed = ordered.withColumn("prefix", F.slice("ordered", F.lit(1), F.col("n") - needed + 1))
    entries = prefixed.withColumn("first", F.explode("prefix"))
    side = lambda s: entries.select(*within, "first", *[F.col(c).alias(f"{c}_{s}") for c in (name, "n", "ordered", "prefix")])
    shared = F.size(F.array_intersect("ordered_a", "ordered_b"))
    together = F.col("n_a") + F.col("n_b") - F.col("shared")
    return (side("a").join(side("b"), [*within, "first"])
            .where(F.col(f"{name}_a") < F.col(f"{name}_b"))
            .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            .where(F.get(F.array_intersect("prefix_a", "prefix_b"), F.lit(0)) == F.col("first"))
            .withColumn("shared", shared).where(100 * F.col("shared") >= percent * together)
            .select(*within, f"{name}_a", f"{name}_b", (F.col("shared") / together).alias("similarity")))
