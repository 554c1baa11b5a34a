"""Shared fact tables the reports are built from.

A *completed snapshot* is an evaluation_metric row whose run has status
exactly 'Completed'. Exact re-deliveries count once everywhere.

Most reports only need per-run sums of the metrics, so the snapshot table
(the largest one) is aggregated to one row per run before it meets any
other table; the join then runs at run grain, and a run holding a large
share of all snapshots costs no more than any other run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.schema import TABLES
from runlens.sources.tables import distinct_rows

COMPLETED = "Completed"

Tables = Mapping[str, DataFrame]

SUM_COLUMNS = ["f1_sum", "f1_n", "acc_sum", "acc_n", "loss_sum", "loss_n", "snapshots"]


def runs(t: Tables, *columns: str) -> DataFrame:
    """Distinct runs; with ``columns``, only run_id and those columns are read."""
    return distinct_rows(t, "training_run", columns or None)


def completed_runs(t: Tables, *columns: str) -> DataFrame:
    """Distinct runs with status exactly 'Completed' (run_id and ``columns`` if given)."""
    if not columns:
        return runs(t).where(F.col("status") == COMPLETED)
    r = runs(t, "status", *columns).where(F.col("status") == COMPLETED)
    return r if "status" in columns else r.drop("status")


def snapshots(t: Tables, *columns: str) -> DataFrame:
    """Distinct snapshots; with ``columns``, only the key and those columns are read."""
    return distinct_rows(t, "evaluation_metric", columns or None)


def snapshot_rows(t: Tables, *columns: str) -> DataFrame:
    """The key and ``columns`` of every snapshot row with copies not yet merged, for
    consumers that merge exact copies themselves (sets, extremes). Falls back to
    distinct rows where rows agreeing on the key need not be copies.
    """
    if TABLES["evaluation_metric"].key_names_copies:
        return t["evaluation_metric"].select(*dict.fromkeys([*TABLES["evaluation_metric"].key, *columns]))
    return snapshots(t, *columns)


def completed_snapshots(t: Tables) -> DataFrame:
    """Every completed snapshot with its run, model version and model attributes.

    Snapshots whose run, version or model is missing drop out. Runs are described
    first, so the snapshots meet one table instead of three.
    """
    described = (completed_runs(t, "model_id", "version_no", "user_id")
                 .join(t["model_version"].select("model_id", "version_no", "algorithm"), ["model_id", "version_no"])
                 .join(t["model"].select("model_id", "model_name", "category", "problem_type"), "model_id"))
    return snapshots(t).join(described, "run_id").select(
        "run_id", "snapshot_id", "model_id", "version_no", "user_id", "model_name",
        "category", "problem_type", "algorithm", "f1_score", "accuracy",
        "precision_score", "recall", "validation_loss", "recorded_at")


def metric_sums():
    return [
        F.sum("f1_score").alias("f1_sum"), F.count("f1_score").alias("f1_n"),
        F.sum("accuracy").alias("acc_sum"), F.count("accuracy").alias("acc_n"),
        F.sum("validation_loss").alias("loss_sum"), F.count("validation_loss").alias("loss_n"),
        F.count(F.lit(1)).alias("snapshots"),
    ]


# Name under which a job may supply run_metric_sums already computed, so
# several reports built in one job share a single pass over the snapshots.
RUN_METRIC_SUMS = "run_metric_sums"


def run_metric_sums(t: Tables) -> DataFrame:
    """One row per completed run with snapshots: its model version and metric sums.

    Snapshots are deduplicated and summed per run (map-side partial
    aggregation) before the join with the runs. A copy supplied in ``t``
    under RUN_METRIC_SUMS is used as it is. From run summaries supplied there, a long
    run has several rows, of which one counts it in ``runs``.
    """
    if RUN_METRIC_SUMS in t:
        return t[RUN_METRIC_SUMS]
    if RUN_SUMMARIES in t:
        return t[RUN_SUMMARIES].select("run_id", "model_id", "version_no", *SUM_COLUMNS, "runs")
    per_run = (snapshots(t, "f1_score", "accuracy", "validation_loss")
               .groupBy("run_id").agg(*metric_sums()))
    r = completed_runs(t, "model_id", "version_no")
    return per_run.join(r, "run_id")


def combine_sums(df: DataFrame, by: list[str]) -> DataFrame:
    """Adds up per-run metric sums to a coarser grain, with the number of runs."""
    return df.groupBy(*by).agg(
        *[F.sum(c).alias(c) for c in SUM_COLUMNS],
        (F.sum("runs") if "runs" in df.columns else F.count(F.lit(1))).alias("runs"),
    )


# Name under which a job may supply run_summaries already written, so that
# all its reports share a single pass over the snapshots.
RUN_SUMMARIES = "run_summaries"

#: A run's snapshots are summarised by blocks of so many numbers, which spreads a long run over many tasks.
SNAPSHOT_BLOCK = 1024


def run_summaries(t: Tables) -> DataFrame:
    """All that the reports need of the snapshots: a row per completed run and block of snapshot numbers.

    Holds the block's metric sums, its F1 ``scores`` and its ``leaders``, the snapshots with its
    highest F1. ``runs`` is 1 in a run's last block, whose ``final`` has the metrics of the run's
    last snapshot, else 0. ``known`` is true where the run's version and model exist, and NULL elsewhere.
    The snapshots are shuffled once, and the runs are described before they meet the summaries.
    """
    metrics = ["f1_score", "accuracy", "precision_score", "recall", "validation_loss"]
    block = F.floor(F.col("snapshot_id") / SNAPSHOT_BLOCK).alias("block")
    top = F.max("f1_score").over(Window.partitionBy("run_id", "block"))
    rows = (t["evaluation_metric"].select("run_id", "snapshot_id", *metrics, block).repartition("run_id", "block").distinct()
            .withColumn("leads", F.coalesce(F.col("f1_score") == top, F.lit(True))))
    blocks = rows.groupBy("run_id", "block").agg(
        *metric_sums(), F.max_by(F.struct("f1_score", "accuracy", "validation_loss"), "snapshot_id").alias("final"),
        F.collect_list(F.when(F.col("leads"), F.struct("snapshot_id", *metrics))).alias("leaders"),
        F.collect_list(F.struct("f1_score")).alias("scores"))
    versions = (t["model_version"].select("model_id", "version_no", "algorithm")
                .join(t["model"].select("model_id", "model_name", "category", "problem_type"), "model_id"))
    described = completed_runs(t, "model_id", "version_no").join(
        versions.withColumn("known", F.lit(True)), ["model_id", "version_no"], "left")
    last = F.max("block").over(Window.partitionBy("run_id"))
    return (blocks.join(described, "run_id")
            .withColumn("runs", F.col("block").eqNullSafe(last).cast("int")).drop("block"))


def leading_snapshots(summaries: DataFrame) -> DataFrame:
    """The snapshots that lead a block of their run, with what describes the run."""
    return summaries.select("run_id", "model_id", "version_no", "algorithm", "model_name", "category", "problem_type",
                            F.explode("leaders").alias("s")).select("*", "s.*").drop("s")


def described_sums(t: Tables) -> DataFrame:
    """run_metric_sums with the names of model and algorithm, for runs whose version and model exist."""
    if RUN_SUMMARIES in t:
        return t[RUN_SUMMARIES].where("known").select(
            "run_id", "version_no", "algorithm", "model_name", "problem_type", *SUM_COLUMNS, "runs")
    mv = t["model_version"].select("model_id", "version_no", "algorithm")
    m = t["model"].select("model_id", "model_name", "problem_type")
    return run_metric_sums(t).join(mv, ["model_id", "version_no"]).join(m, "model_id")


def number_of_runs(sums: DataFrame) -> Column:
    """Counts the runs of a group of metric sums, each once."""
    return F.sum("runs") if "runs" in sums.columns else F.count_distinct("run_id")


def final_results(t: Tables) -> DataFrame:
    """The metrics of each completed run's last snapshot, with the names of model and algorithm."""
    if RUN_SUMMARIES in t:
        return t[RUN_SUMMARIES].where("known AND runs = 1").select("run_id", "model_name", "algorithm", "final.*")
    mv = t["model_version"].select("model_id", "version_no", "algorithm")
    m = t["model"].select("model_id", "model_name")
    return (completed_runs(t, "model_id", "version_no").join(mv, ["model_id", "version_no"]).join(m, "model_id")
            .join(final_snapshots(t, with_count=False), "run_id"))


def final_snapshots(t: Tables, with_count: bool = True) -> DataFrame:
    """The highest-numbered snapshot of every run, optionally with the run's snapshot count.

    max_by is an aggregate with a partial step, so a run with a large share
    of all rows is reduced on the map side rather than sorted in one task.
    Copies of a row share its snapshot_id, so the pick needs no
    deduplication; only the count does.
    """
    payload = F.struct("snapshot_id", "f1_score", "accuracy", "validation_loss", "recorded_at")
    if not with_count:
        return (t["evaluation_metric"].groupBy("run_id").agg(F.max_by(payload, "snapshot_id").alias("s"))
                .select("run_id", "s.snapshot_id", "s.f1_score", "s.accuracy", "s.validation_loss",
                        "s.recorded_at"))
    return (
        snapshots(t, "f1_score", "accuracy", "validation_loss", "recorded_at")
        .groupBy("run_id")
        .agg(F.max_by(payload, "snapshot_id").alias("s"),
             F.count(F.lit(1)).alias("snapshot_count"))
        .select("run_id", "s.snapshot_id", "s.f1_score", "s.accuracy", "s.validation_loss",
                "s.recorded_at", "snapshot_count")
    )


def score_histogram(t: Tables) -> DataFrame:
    """Distinct snapshots folded to one row per (run, F1 value), with metric sums.

    One shuffle on (run_id, f1_score) both removes re-delivered copies and
    groups the run's snapshots by score, so a run holding many snapshots is
    spread over its score values and shrinks to at most one row per value.
    """
    return (t["evaluation_metric"].select("run_id", "snapshot_id", "f1_score", "accuracy", "validation_loss")
            .repartition("run_id", "f1_score").distinct()
            .groupBy("run_id", "f1_score")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("accuracy").alias("acc_sum"), F.count("accuracy").alias("acc_n"),
                 F.sum("validation_loss").alias("loss_sum"), F.count("validation_loss").alias("loss_n")))
