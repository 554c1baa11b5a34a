"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

These are the entry points a scheduler calls. They read the tables under
their declared schemas and hand them to the library functions, which do all
of the work as lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.plans import analytics, deletes, experiments, integrity, learning, loading, matching, patterns, publishing, reports, significance, summaries, writes
from runlens.schema import TABLES
from runlens.session import new_output_dir, stable_output_dir, work_root
from runlens.streaming import ingest as streams
from runlens.sources.tables import load_tables, table_path


def _t(spark: SparkSession, base: str):
    return load_tables(spark, base)


def model_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return reports.model_leaderboard(_t(spark, base))


def version_deltas(spark: SparkSession, base: str) -> DataFrame:
    return reports.version_deltas(_t(spark, base))


def version_deltas_numeric_order(spark: SparkSession, base: str) -> DataFrame:
    return reports.version_deltas(_t(spark, base), version_order_by="numeric")


def dataset_size_performance(spark: SparkSession, base: str) -> DataFrame:
    return reports.dataset_size_performance(_t(spark, base))


def user_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return reports.user_scorecard(_t(spark, base))


def user_scorecard_actual_storage(spark: SparkSession, base: str) -> DataFrame:
    return reports.user_scorecard(_t(spark, base), storage="actual")


def category_stats(spark: SparkSession, base: str) -> DataFrame:
    return reports.category_stats(_t(spark, base))


def deployment_ab(spark: SparkSession, base: str) -> DataFrame:
    return reports.deployment_ab(_t(spark, base))


def deployment_ab_no_placeholders(spark: SparkSession, base: str) -> DataFrame:
    return reports.deployment_ab(_t(spark, base), placeholders=False)


def monthly_activity(spark: SparkSession, base: str) -> DataFrame:
    return reports.monthly_activity(_t(spark, base))


def best_per_problem_type(spark: SparkSession, base: str) -> DataFrame:
    return reports.best_per_problem_type(_t(spark, base))


def lr_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    return reports.lr_sensitivity(_t(spark, base))


def lr_sensitivity_strict(spark: SparkSession, base: str) -> DataFrame:
    return reports.lr_sensitivity(_t(spark, base), strict=True)


def model_lifecycle_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.model_lifecycle_summary(_t(spark, base))


# Audits ----------------------------------------------------------------------

def audit_not_null(spark: SparkSession, base: str) -> DataFrame:
    return integrity.audit_not_null(_t(spark, base))


def audit_primary_key(spark: SparkSession, base: str) -> DataFrame:
    return integrity.audit_primary_key(_t(spark, base))


def audit_unique(spark: SparkSession, base: str) -> DataFrame:
    return integrity.audit_unique(_t(spark, base))


def audit_foreign_key(spark: SparkSession, base: str) -> DataFrame:
    return integrity.audit_foreign_key(_t(spark, base))


def audit_enum(spark: SparkSession, base: str) -> DataFrame:
    return integrity.audit_enum(_t(spark, base))


def audit_range(spark: SparkSession, base: str) -> DataFrame:
    return integrity.audit_range(_t(spark, base))


def audit_cross_column(spark: SparkSession, base: str) -> DataFrame:
    return integrity.audit_cross_column(_t(spark, base))


def audit_types(spark: SparkSession, base: str) -> DataFrame:
    return integrity.audit_types(_t(spark, base))


# Analytics -------------------------------------------------------------------

def _analytic(name: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return getattr(analytics, name)(_t(spark, base))
    job.__name__ = name
    job.__doc__ = getattr(analytics, name).__doc__
    return job


hyperparameter_type_check = _analytic("hyperparameter_type_check")
hyperparameter_wide = _analytic("hyperparameter_wide")
best_config_per_model = _analytic("best_config_per_model")
lr_bucket_summary = _analytic("lr_bucket_summary")
dataset_usage_by_split = _analytic("dataset_usage_by_split")
artifact_storage_by_file_type = _analytic("artifact_storage_by_file_type")
model_access_summary = _analytic("model_access_summary")
deployment_server_fields = _analytic("deployment_server_fields")
deployment_timeline = _analytic("deployment_timeline")
shared_model_names = _analytic("shared_model_names")
duplicate_user_emails = _analytic("duplicate_user_emails")
stale_models = _analytic("stale_models")
stuck_runs = _analytic("stuck_runs")
dataset_model_lineage = _analytic("dataset_model_lineage")
dataset_drift_between_versions = _analytic("dataset_drift_between_versions")
model_version_promotion_gate = _analytic("model_version_promotion_gate")
user_activity_sessions = _analytic("user_activity_sessions")
run_duration_stats = _analytic("run_duration_stats")
failure_rate_by_algorithm = _analytic("failure_rate_by_algorithm")
run_status_by_version = _analytic("run_status_by_version")
daily_runs_rolling = _analytic("daily_runs_rolling")
user_monthly_activity = _analytic("user_monthly_activity")
top_users_by_completed_runs = _analytic("top_users_by_completed_runs")
runs_without_metrics = _analytic("runs_without_metrics")
final_snapshot_per_run = _analytic("final_snapshot_per_run")
snapshot_deltas = _analytic("snapshot_deltas")
best_epoch_per_run = _analytic("best_epoch_per_run")
snapshot_time_disorder = _analytic("snapshot_time_disorder")
dataset_size_correlation = _analytic("dataset_size_correlation")
approx_distinct_users_monthly = _analytic("approx_distinct_users_monthly")
approx_runs_per_dataset = _analytic("approx_runs_per_dataset")
approx_f1_quantiles_by_category = _analytic("approx_f1_quantiles_by_category")
approx_heavy_runs = _analytic("approx_heavy_runs")


def hyperparameter_grid_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return experiments.hyperparameter_grid_outcomes(_t(spark, base))


def hyperparameter_f1_correlation(spark: SparkSession, base: str) -> DataFrame:
    work_root(spark)
    return experiments.hyperparameter_f1_correlation(_t(spark, base))


def repeated_experiments(spark: SparkSession, base: str) -> DataFrame:
    return experiments.repeated_experiments(_t(spark, base))


def deployment_provenance(spark: SparkSession, base: str) -> DataFrame:
    return experiments.deployment_provenance(_t(spark, base))


def deployment_live_time_by_environment(spark: SparkSession, base: str) -> DataFrame:
    return experiments.deployment_live_time_by_environment(_t(spark, base))


def live_deployments_at_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return experiments.live_deployments_at_snapshot(_t(spark, base))


def deployment_ab_intervals(spark: SparkSession, base: str) -> DataFrame:
    return significance.deployment_ab_intervals(_t(spark, base))


def month_span_figures(spark: SparkSession, base: str) -> DataFrame:
    """Writes the monthly summaries, then answers every span of months from them."""
    return summaries.month_span_figures(summaries.write_month_summaries(_t(spark, base), new_output_dir(spark, "month_summaries")))


def similar_names(spark: SparkSession, base: str) -> DataFrame:
    return matching.similar_names(_t(spark, base))


def failure_patterns(spark: SparkSession, base: str) -> DataFrame:
    return patterns.failure_patterns(_t(spark, base), new_output_dir(spark, "run_traits"))


def model_f1_change_points(spark: SparkSession, base: str) -> DataFrame:
    return patterns.model_f1_change_points(_t(spark, base))


def deployment_baseline_root(spark: SparkSession, base: str) -> DataFrame:
    work_root(spark)
    return analytics.deployment_baseline_root(_t(spark, base))


def collaborator_components(spark: SparkSession, base: str) -> DataFrame:
    work_root(spark)
    return analytics.collaborator_components(_t(spark, base))


# Write paths -----------------------------------------------------------------

RETENTION_CUTOFF = "2024-01-01 00:00:00"
OFFBOARDED_ROLE = "Surfer"


def load_typed_tables(spark: SparkSession, base: str) -> DataFrame:
    return writes.load_typed_tables(spark, base, new_output_dir(spark, "load_typed_tables"))


def dedupe_raw_rows(spark: SparkSession, base: str) -> DataFrame:
    return writes.dedupe_raw_rows(_t(spark, base), new_output_dir(spark, "dedupe_raw_rows"))


def completed_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return writes.write_completed_snapshots(_t(spark, base), new_output_dir(spark, "completed_snapshots"))


def integrity_audit(spark: SparkSession, base: str) -> DataFrame:
    return writes.write_integrity_audit(_t(spark, base), new_output_dir(spark, "integrity_audit"))


def partitioned_metric_store(spark: SparkSession, base: str) -> DataFrame:
    return writes.write_partitioned_metric_store(_t(spark, base), stable_output_dir(spark, "metric_store", base))


def reports_refresh(spark: SparkSession, base: str) -> DataFrame:
    return writes.refresh_reports(_t(spark, base), stable_output_dir(spark, "reports", base))


def report_csv_export(spark: SparkSession, base: str) -> DataFrame:
    summary = reports.model_lifecycle_summary(_t(spark, base))
    return writes.export_csv(summary, new_output_dir(spark, "report_csv_export"))


def validated_load_all_tables(spark: SparkSession, base: str) -> DataFrame:
    """Loads the valid rows of every table into this source's store; returns what was rejected and why."""
    out = stable_output_dir(spark, "validated_load", base)
    return loading.load_validated(_t(spark, base), f"{out}/store", f"{out}/quarantine")


def publish_declared_schema(spark: SparkSession, base: str) -> DataFrame:
    """Validates the tables from scratch and publishes the accepted rows as the declared tables."""
    store = new_output_dir(spark, "accepted_rows")
    loading.load_validated(_t(spark, base), f"{store}/store", f"{store}/quarantine")
    accepted = {name: spark.read.schema(table.schema).parquet(f"{store}/store/{name}") for name, table in TABLES.items()}
    return publishing.publish_declared_schema(accepted, stable_output_dir(spark, "declared_schema", base))


def model_registry_documents(spark: SparkSession, base: str) -> DataFrame:
    return publishing.model_registry_documents(_t(spark, base), new_output_dir(spark, "model_registry_documents"))


def delete_model_cascade(spark: SparkSession, base: str) -> DataFrame:
    """Retention purge of models created before the cutoff, written to a new location."""
    t = _t(spark, base)
    doomed = t["model"].where(F.col("created_at") < F.lit(RETENTION_CUTOFF).cast("timestamp_ntz"))
    return deletes.delete_rows(t, {"model": doomed}, new_output_dir(spark, "delete_model_cascade"))


def delete_dataset_cascade(spark: SparkSession, base: str) -> DataFrame:
    """Retires deprecated datasets, written to a new location."""
    t = _t(spark, base)
    doomed = t["dataset"].where(F.col("status") == "Deprecated")
    return deletes.delete_rows(t, {"dataset": doomed}, new_output_dir(spark, "delete_dataset_cascade")).drop("refs_cleared")


def delete_run_cascade(spark: SparkSession, base: str) -> DataFrame:
    """Cleans up failed and cancelled runs, written to a new location."""
    t = _t(spark, base)
    doomed = t["training_run"].where(F.col("status").isin("Failed", "Cancelled"))
    return deletes.delete_rows(t, {"training_run": doomed}, new_output_dir(spark, "delete_run_cascade")).drop("refs_cleared")


def delete_user_set_null(spark: SparkSession, base: str) -> DataFrame:
    """Offboards every user with the offboarded role, written to a new location."""
    t = _t(spark, base)
    doomed = t["users"].where(F.col("role") == OFFBOARDED_ROLE)
    return deletes.delete_rows(t, {"users": doomed}, new_output_dir(spark, "delete_user_set_null"))


# Streams ---------------------------------------------------------------------

def _stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table as a stream, stored as one file or as a folder of files: the pattern matches both."""
    return streams.table_stream(spark, f"{table_path(base, name)[:-1]}[t]", name)


def stream_run_ingest(spark: SparkSession, base: str) -> DataFrame:
    out = stable_output_dir(spark, "stream_run_ingest", base)
    return streams.ingest_deduplicated(_stream(spark, base, "training_run"), ["run_id"],
                                       f"{out}/sink", f"{out}/checkpoint")


def stream_metric_ingest(spark: SparkSession, base: str) -> DataFrame:
    out = stable_output_dir(spark, "stream_metric_ingest", base)
    return streams.ingest_deduplicated(_stream(spark, base, "evaluation_metric"), ["run_id", "snapshot_id"],
                                       f"{out}/sink", f"{out}/checkpoint")


def stream_hourly_run_status(spark: SparkSession, base: str) -> DataFrame:
    out = stable_output_dir(spark, "stream_hourly_run_status", base)
    return streams.hourly_run_status(_stream(spark, base, "training_run"), f"{out}/sink", f"{out}/checkpoint")


def stream_live_best_f1(spark: SparkSession, base: str) -> DataFrame:
    out = stable_output_dir(spark, "stream_live_best_f1", base)
    completed = analytics.facts.completed_runs(_t(spark, base))
    return streams.live_best_f1(_stream(spark, base, "evaluation_metric"), completed,
                                f"{out}/sink", f"{out}/checkpoint")


# Learned models --------------------------------------------------------------

def run_failure_classifier(spark: SparkSession, base: str) -> DataFrame:
    work_root(spark)
    return learning.run_failure_classifier(_t(spark, base))


def final_f1_regression(spark: SparkSession, base: str) -> DataFrame:
    work_root(spark)
    return learning.final_f1_regression(_t(spark, base))


def model_metric_clusters(spark: SparkSession, base: str) -> DataFrame:
    work_root(spark)
    return learning.model_metric_clusters(_t(spark, base))


def metric_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    return learning.metric_anomaly_scores(_t(spark, base))
