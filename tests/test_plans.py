"""Report plans stay on the JVM: no Python UDFs and no Cartesian products."""

import contextlib
import io

import pytest

from runlens import jobs
from runlens.plans import facts
from runlens.sources.tables import load_tables

PLANNED = ["model_leaderboard", "version_deltas", "dataset_size_performance", "user_scorecard", "category_stats",
           "deployment_ab", "monthly_activity", "best_per_problem_type", "lr_sensitivity", "model_lifecycle_summary",
           "snapshot_deltas", "best_epoch_per_run"]


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf_or_cartesian_product(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scans_prune_columns_and_push_filters(spark, data_root):
    plan = _plan(jobs.lr_sensitivity(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(parameter_name), IsNotNull(data_type), EqualTo(parameter_name,learning_rate)" in plan
    assert "ReadSchema: struct<run_id:string,parameter_name:string,data_type:string,value:string>" in plan
    plan = _plan(jobs.monthly_activity(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<run_id:string,status:string,start_time:timestamp_ntz,user_id:string,model_id:string>" in plan
    plan = _plan(jobs.version_deltas(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(status,Completed)" in plan
    assert ("ReadSchema: struct<run_id:string,snapshot_id:bigint,accuracy:decimal(5,4),"
            "validation_loss:decimal(10,4),f1_score:decimal(5,4)>") in plan


def test_results_do_not_depend_on_partition_count(spark, data_root):
    base = f"{data_root}/sf0.001"
    before = sorted(jobs.model_leaderboard(spark, base).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert sorted(jobs.model_leaderboard(spark, base).collect()) == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_monthly_users_need_no_sketch_per_run(spark, data_root):
    plan = _plan(jobs.approx_distinct_users_monthly(spark, f"{data_root}/sf0.001"))
    keyed_by_run = [line for line in plan.splitlines() if line.startswith("Keys") and "run_id" in line]
    assert keyed_by_run
    for part in plan.split("\n\n"):
        assert not ("approx_count_distinct" in part and "run_id" in part), part


def test_completed_snapshots_meet_one_table(spark, data_root):
    joins = facts.completed_snapshots(load_tables(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    depth = {name: next(line for line in joins.splitlines() if "Relation" in line and name in line) for name in ("snapshot_id", "problem_type")}
    assert depth["snapshot_id"].index("Relation") < depth["problem_type"].index("Relation")


def test_clusters_do_not_read_the_snapshots_again(spark, data_root):
    assert jobs.model_metric_clusters(spark, f"{data_root}/sf0.001").inputFiles() == []
