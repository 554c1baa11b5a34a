"""Whether one deployment's scores beat another's by more than chance.

Snapshots of one training run are alike, so runs, not snapshots, are what a repeated
experiment would draw anew. The Poisson bootstrap does so: each replicate gives every run a
random weight of mean one. Weights come from a hash of the run's id, so reruns agree, and
a run that stands on both sides has the same weight there.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import exp, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.plans import facts

Tables = Mapping[str, DataFrame]

REPLICATES = 2000
FEWEST_RUNS = 5


def poisson_weight(*key: str) -> Column:
    """A whole number of Poisson distribution and mean one, the same for equal keys."""
    chances = [exp(-1) / factorial(k) for k in range(13)]
    limits = [round((sum(chances[:k + 1]) - 0.5) * 2 ** 64) for k in range(13)]
    above = [F.when(F.xxhash64(*key) > F.lit(limit), 1).otherwise(0) for limit in limits if limit < 2 ** 63 - 1]
    return sum(above[1:], above[0])


def deployment_ab_intervals(t: Tables) -> DataFrame:
    """The F1 lead of every challenger deployment over its baseline, with its 95% interval and a verdict.

    A side's runs are the completed ones of its model version that have snapshots. The lead is the difference
    of the mean F1 over all their snapshots. With fewer than five runs on a side there is no interval, and the verdict is
    'insufficient_data'. Runs are reweighted as whole numbers, so results don't depend on the order of sums.
    """
    version = ["model_id", "version_number"]
    d = t["deployment"].select("deployment_id", *version, "compared_with").distinct()
    baseline = d.select(F.col("deployment_id").alias("compared_with"), F.struct(*version).alias("baseline"))
    pairs = (d.join(baseline, "compared_with").join(t["model"].select("model_id").distinct(), "model_id", "left_semi")
             .select("deployment_id", F.struct(*version).alias("challenger"), "baseline"))
    sides = pairs.select(F.explode(F.array("challenger", "baseline")).alias("side")).distinct()
    runs = facts.run_metric_sums(t).select(
        F.struct("model_id", F.col("version_no").alias("version_number")).alias("side"), "run_id",
        (F.col("f1_sum") * 10_000).cast("bigint").alias("units"), F.col("f1_n").alias("n")).join(sides, "side", "left_semi")
    totals = runs.groupBy("side").agg(F.count(F.lit(1)).alias("runs"), (F.sum("units") / F.sum("n") / 10_000).alias("f1"))
    drawn = (runs.join(totals.where(F.col("runs") >= FEWEST_RUNS), "side", "left_semi")
             .withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(REPLICATES)))).withColumn("weight", poisson_weight("run_id", "replicate"))
             .where("weight > 0").groupBy("side", "replicate").agg((F.sum(F.col("weight") * F.col("units")) / F.sum(F.col("weight") * F.col("n")) / 10_000).alias("f1")))
    of = lambda side, figures: figures.select(*[F.col(c).alias(side if c == "side" else c if c == "replicate" else f"{side}_{c}") for c in figures.columns])
    leads = (pairs.join(of("challenger", drawn), "challenger").join(of("baseline", drawn), ["baseline", "replicate"])
             .groupBy("deployment_id").agg(F.sort_array(F.collect_list(F.col("challenger_f1") - F.col("baseline_f1"))).alias("leads")))
    tail = F.floor(F.size("leads") * 0.025).cast("int") + 1
    bounds = leads.select("deployment_id", F.element_at("leads", tail).alias("low"), F.element_at("leads", -tail).alias("high"))
    count = lambda side: F.coalesce(F.col(f"{side}_runs"), F.lit(0)).alias(f"{side}_runs")
    verdict = (F.when(F.col("low").isNull(), "insufficient_data").when(F.col("low") > 0, "challenger_wins")
               .when(F.col("high") < 0, "baseline_wins").otherwise("no_significant_diff"))
    return (pairs.join(of("challenger", totals), "challenger", "left").join(of("baseline", totals), "baseline", "left")
            .join(bounds, "deployment_id", "left").select(
                "deployment_id", count("challenger"), count("baseline"), (F.col("challenger_f1") - F.col("baseline_f1")).alias("f1_difference"),
                "low", "high", verdict.alias("verdict")))
