"""Reports kept current from changes, without reading the snapshots again.

The state behind the reports has one row per run with the sums of its metrics, the snapshots that
hold its highest F1, and which of its snapshots have been counted. Added snapshots are summed
and merged into their runs' rows, and a withdrawn run's rows are dropped. Every change writes a
new state, small next to the snapshots, and leaves the old one as it was.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.plans import facts, reports

Tables = Mapping[str, DataFrame]

SUMS = ("run_id string, f1_sum decimal(28,4), f1_n bigint, acc_sum decimal(28,4), acc_n bigint, "
        "loss_sum decimal(28,4), loss_n bigint, snapshots bigint")
BEST = ("run_id string, snapshot_id bigint, f1_score decimal(5,4), accuracy decimal(5,4), precision_score decimal(5,4), "
        "recall decimal(5,4)")
#: Snapshot numbers are marked as bits of one number per run and group of 64.
COUNTED = "run_id string, numbers bigint, marks bigint"
STATE = {"sums": SUMS, "best": BEST, "counted": COUNTED}


def empty_state(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame([], schema) for name, schema in STATE.items()}


def changed_state(state: Mapping[str, DataFrame], out: str, added: DataFrame | None = None, withdrawn: DataFrame | None = None) -> dict[str, DataFrame]:
    """Writes the state after a change to ``out`` and returns it.

    ``added`` holds snapshots, ``withdrawn`` the run_ids whose snapshots go (those just added too). Snapshots that
    were counted before, or come twice, change nothing, so a change may be applied again.
    """
    spark = state["sums"].sparkSession
    parts = dict(state)
    if added is not None:
        columns = ["run_id", "snapshot_id", "f1_score", "accuracy", "precision_score", "recall", "validation_loss"]
        group, bit = F.floor(F.col("snapshot_id") / 64).cast("bigint"), F.pmod("snapshot_id", F.lit(64)).cast("int")
        # Dealt out once by run and group of numbers, which serves copies, counted snapshots and the groups' highest scores.
        rows = added.select(*columns).withColumns({"numbers": group, "bit": bit}).repartition("run_id", "numbers").distinct()
        new = (rows.join(state["counted"], ["run_id", "numbers"], "left")
               .where(F.coalesce(F.getbit("marks", "bit"), F.lit(0)) == 0).drop("marks")
               .withColumn("leads", F.col("f1_score") == F.max("f1_score").over(Window.partitionBy("run_id", "numbers"))))
        new.write.parquet(f"{out}/_added")  # read three times below
        new = spark.read.schema(new.schema).parquet(f"{out}/_added")
        sums = new.groupBy("run_id").agg(*facts.metric_sums())
        marks = new.groupBy("run_id", "numbers").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks"))
        names = [c for c in sums.columns if c != "run_id"]
        parts["sums"] = state["sums"].unionByName(sums).groupBy("run_id").agg(*[F.sum(c).alias(c) for c in names])
        parts["counted"] = state["counted"].unionByName(marks).groupBy("run_id", "numbers").agg(F.bit_or("marks").alias("marks"))
        candidates = state["best"].unionByName(new.where("leads").select(*state["best"].columns))
        highest = candidates.groupBy("run_id").agg(F.max("f1_score").alias("f1_score"))
        parts["best"] = candidates.join(highest, ["run_id", "f1_score"], "left_semi")
    for name, schema in STATE.items():
        rows = parts[name] if withdrawn is None else parts[name].join(withdrawn.select("run_id").distinct(), "run_id", "left_anti")
        declared = spark.createDataFrame([], schema).schema
        rows.select(*[F.col(f.name).cast(f.dataType) for f in declared]).write.parquet(f"{out}/{name}")
        parts[name] = spark.read.schema(declared).parquet(f"{out}/{name}")
    return parts


def reports_from_state(state: Mapping[str, DataFrame], t: Tables, out: str) -> dict[str, DataFrame]:
    """Writes the model leaderboard and the best version per problem type from the state and the small tables.

    A run's best snapshots stand for all of them on the leaderboard, and its sums in the means.
    """
    sums = state["sums"].join(facts.completed_runs(t, "model_id", "version_no"), "run_id")
    tables = {**{name: t[name] for name in ("training_run", "model_version", "model")},
              "evaluation_metric": state["best"], facts.RUN_METRIC_SUMS: sums}
    written = {}
    for name, report in (("model_leaderboard", reports.model_leaderboard), ("best_per_problem_type", reports.best_per_problem_type)):
        report(tables).write.parquet(f"{out}/{name}")
        written[name] = sums.sparkSession.read.parquet(f"{out}/{name}")
    return written
