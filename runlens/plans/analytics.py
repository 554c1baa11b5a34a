"""Operational analytics over runs, snapshots, hyperparameters, datasets,
artifacts, deployments and users.

Every function takes the tables and returns a lazy DataFrame. Exact
re-deliveries count once throughout. Per-group selections use aggregates
(max_by, min_by, partial counts) rather than windows wherever a single group
could be large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.numeric import DECIMAL_TEXT, avg4, bytes_to_gib, dec, mean4, parse_decimal, ratio
from runlens.functions.text import month_label, normalized
from runlens.operators.graph import connected_components, follow_chains
from runlens.operators.median import exact_median
from runlens.operators.ranking import first_per_group, global_rank
from runlens.operators.sequence import with_previous
from runlens.plans import facts
from runlens.plans.facts import Tables
from runlens.plans.reports import learning_rates, lr_bucket
from runlens.sources.tables import distinct_rows

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def _micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds between two wall-clock timestamps, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", start, end)


def _minutes_between(start: Column | str, end: Column | str) -> Column:
    return _micros_between(start, end) / MICROS_PER_MINUTE


def _latest_start(t: Tables) -> Column:
    """The latest start_time of any run, as a scalar subquery."""
    return t["training_run"].select(F.max("start_time")).scalar()


# Hyperparameters ------------------------------------------------------------

INT_TEXT = r"^-?[0-9]+\z"
FLOAT_TEXT = DECIMAL_TEXT
BOOL_VALUES = ("true", "false")
PARAMETER_NAMES = ("learning_rate", "batch_size", "optimizer", "epochs", "dropout",
                   "weight_decay", "early_stop", "random_state")


def hyperparameter_type_check(t: Tables) -> DataFrame:
    """Hyperparameter rows whose value does not parse as their declared type.

    No surrounding blanks are allowed. 'unknown_type' when the type tag is
    not one of int, float, string, bool (case counts), else 'bad_value'.
    """
    hp = distinct_rows(t, "hyperparameter")
    dt, v = F.col("data_type"), F.col("value")
    valid = (F.when(dt == "int", v.rlike(INT_TEXT))
             .when(dt == "float", v.rlike(FLOAT_TEXT))
             .when(dt == "bool", v.isin(*BOOL_VALUES))
             .when(dt == "string", F.lit(True)))
    return (hp.where(~F.coalesce(valid, F.lit(False)))
            .select("run_id", "parameter_name", "data_type", "value",
                    F.when(valid.isNull(), "unknown_type").otherwise("bad_value").alias("problem")))


def hyperparameter_wide(t: Tables) -> DataFrame:
    """One row per run with the value text of each known parameter name (exact names)."""
    hp = distinct_rows(t, "hyperparameter", ["value"])
    return hp.groupBy("run_id").agg(*[
        F.max(F.when(F.col("parameter_name") == n, F.col("value"))).alias(n) for n in PARAMETER_NAMES
    ])


def best_config_per_model(t: Tables) -> DataFrame:
    """Hyperparameters of each model's best completed run, judged by its final snapshot.

    Ties in final F1 go to the lowest run_id.
    """
    fs = facts.final_snapshots(t, with_count=False).select("run_id", F.col("f1_score").alias("final_f1"))
    r = facts.completed_runs(t, "model_id")
    best = first_per_group(fs.join(r, "run_id"), ["model_id"],
                           [-F.col("final_f1"), F.col("run_id")], ["run_id", "final_f1"])
    hp = distinct_rows(t, "hyperparameter", ["value"]).join(best.select("run_id"), "run_id", "left_semi")
    wide = hp.groupBy("run_id").agg(
        F.max(F.when(F.col("parameter_name") == "learning_rate", parse_decimal(F.col("value"))))
        .alias("learning_rate"),
        F.max(F.when((F.col("parameter_name") == "batch_size") & F.col("value").rlike(r"^[0-9]+\z"),
                     F.col("value").try_cast("bigint"))).alias("batch_size"),
        F.max(F.when(F.col("parameter_name") == "optimizer", F.col("value"))).alias("optimizer"),
    )
    return best.join(wide, "run_id", "left").select(
        "model_id", "run_id", "final_f1", F.col("learning_rate").cast("decimal(38,18)"),
        "batch_size", "optimizer")


def lr_bucket_summary(t: Tables) -> DataFrame:
    """Failure rate and mean final F1 of runs per learning-rate bucket."""
    r = facts.runs(t, "status")
    fs = facts.final_snapshots(t, with_count=False).select("run_id", "f1_score")
    rows = learning_rates(t).join(r, "run_id").join(fs, "run_id", "left")
    finished = F.col("status").isin("Completed", "Failed")
    g = rows.groupBy(lr_bucket(F.col("lr")).alias("lr_bucket")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(finished).alias("finished"),
        F.count_if(F.col("status") == "Failed").alias("failed"),
        avg4(F.when(F.col("status") == "Completed", F.col("f1_score"))).alias("mean_final_f1"),
    )
    return g.select("lr_bucket", "runs", "finished", "failed",
                    ratio(F.col("failed"), F.col("finished")).alias("failure_rate"), "mean_final_f1")


# Datasets, artifacts, access ------------------------------------------------

SPLIT_COLUMNS = (("Train", "train"), ("Validation", "validation"), ("Test", "test"), ("Full", "full"))


def dataset_drift_between_versions(t: Tables) -> DataFrame:
    """How models trained on each dataset version score, against the dataset's previous version.

    Per dataset version that completed runs trained on (split exactly
    'Train'): the runs and models, the exact mean of each run's final F1 and
    validation loss (highest snapshot_id), rounded half away from zero to four
    places, and the change from the previous such version of the dataset, in
    created_at order with ties broken by version text. A dataset used by a
    large share of runs is reduced by partial aggregation at run grain; the
    only window orders a dataset's few versions.
    """
    used = (distinct_rows(t, "dataset_used", ["split_type"]).where(F.col("split_type") == "Train")
            .select("run_id", "dataset_id", "version_no").distinct())
    final = facts.final_snapshots(t, with_count=False).select("run_id", "f1_score", "validation_loss")
    per_run = used.join(facts.completed_runs(t, "model_id"), "run_id").join(final, "run_id")
    per_version = per_run.groupBy("dataset_id", "version_no").agg(
        F.count_distinct("run_id").alias("runs"), F.count_distinct("model_id").alias("models"),
        F.sum("f1_score").alias("f1_sum"), F.count("f1_score").alias("f1_n"),
        F.sum("validation_loss").alias("loss_sum"), F.count("validation_loss").alias("loss_n"))
    dv = distinct_rows(t, "dataset_version", ["num_rows", "created_at"])
    d = t["dataset"].select("dataset_id", "dataset_name")
    j = (per_version.join(dv, ["dataset_id", "version_no"]).join(d, "dataset_id", "left")
         .select("dataset_id", "dataset_name", "version_no", "created_at", "num_rows", "runs", "models",
                 mean4(F.col("f1_sum"), F.col("f1_n")).alias("mean_f1"),
                 mean4(F.col("loss_sum"), F.col("loss_n")).alias("mean_vloss")))
    w = Window.partitionBy("dataset_id").orderBy("created_at", "version_no")
    return j.select(
        "dataset_id", "dataset_name", "version_no", "created_at", "num_rows", "runs", "models", "mean_f1",
        "mean_vloss", F.lag("version_no").over(w).alias("prev_version_no"),
        (F.col("num_rows") - F.lag("num_rows").over(w)).alias("rows_added"),
        (F.col("mean_f1") - F.lag("mean_f1").over(w)).cast("decimal(11,4)").alias("f1_delta"),
        (F.col("mean_vloss") - F.lag("mean_vloss").over(w)).cast("decimal(11,4)").alias("vloss_delta"),
    )


PROMOTION_F1_MARGIN = "0.0100"


def model_version_promotion_gate(t: Tables, margin: str = PROMOTION_F1_MARGIN) -> DataFrame:
    """Versions that beat the version a model serves in production.

    The serving version is that of the model's latest deployment with status
    'Production' (latest deployed_at, NULL last, ties to the lowest deployment_id). Every
    other existing version of the model with completed runs is compared on the exact
    mean of its runs' final F1 and validation loss (highest snapshot_id),
    rounded half away from zero to four places: 'promote' when its F1 is at
    least ``margin`` higher and its loss no higher, else 'hold'. Means are
    partial aggregates at run grain; the latest deployment is a min_by pick.
    """
    final = facts.final_snapshots(t, with_count=False).select("run_id", "f1_score", "validation_loss")
    versions = t["model_version"].select("model_id", "version_no").distinct()
    per_version = (facts.completed_runs(t, "model_id", "version_no").join(final, "run_id")
                   .join(versions, ["model_id", "version_no"], "left_semi")
                   .groupBy("model_id", "version_no").agg(
                       F.count_distinct("run_id").alias("runs"),
                       mean4(F.sum("f1_score"), F.count("f1_score")).alias("mean_f1"),
                       mean4(F.sum("validation_loss"), F.count("validation_loss")).alias("mean_vloss")))
    live = first_per_group(
        t["deployment"].where(F.col("status") == "Production"), ["model_id"],
        [F.col("deployed_at").isNull(), -F.unix_micros(F.col("deployed_at").cast("timestamp")), F.col("deployment_id")],
        ["deployment_id", "version_number"])
    prod = (live.join(per_version.withColumnRenamed("version_no", "version_number"), ["model_id", "version_number"])
            .select("model_id", "deployment_id", F.col("version_number").alias("production_version"),
                    F.col("mean_f1").alias("production_f1"), F.col("mean_vloss").alias("production_vloss")))
    cand = per_version.withColumnRenamed("version_no", "candidate_version")
    j = (prod.join(cand, "model_id").where(F.col("candidate_version") != F.col("production_version"))
         .join(t["model"].select("model_id", "model_name"), "model_id", "left"))
    f1_gain = (F.col("mean_f1") - F.col("production_f1")).cast("decimal(11,4)")
    vloss_change = (F.col("mean_vloss") - F.col("production_vloss")).cast("decimal(11,4)")
    verdict = F.when((f1_gain >= dec(margin)) & (vloss_change <= dec("0")), "promote").otherwise("hold")
    return j.select("model_id", "model_name", "deployment_id", "production_version", "candidate_version",
                    F.col("runs").alias("candidate_runs"), "production_f1", F.col("mean_f1").alias("candidate_f1"),
                    f1_gain.alias("f1_gain"), "production_vloss", F.col("mean_vloss").alias("candidate_vloss"),
                    vloss_change.alias("vloss_change"), verdict.alias("verdict"))


SESSION_GAP_MINUTES = 60


def _wall_micros(c: str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, independent of the session time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {c})")


def user_activity_sessions(t: Tables, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each user's runs grouped into working sessions by gaps in start time.

    A run opens a new session when the user's previous run started more than
    ``gap_minutes`` earlier; runs starting together share a session. Time is
    cut into buckets one gap wide, so two runs in one bucket are always less
    than a gap apart: only the first run of a (user, bucket) can open a
    session, and it does unless the user's last run in the bucket before is
    within the gap. Both come from per-(user, bucket) aggregates, so a user
    with a large share of all runs is reduced map-side; the one window orders
    a user's non-empty buckets, whose number is bounded by the time span over
    the gap, not by the runs.
    """
    gap = gap_minutes * 60_000_000
    r = (facts.runs(t, "user_id", "start_time", "status", "model_id")
         .where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
         .withColumn("__us", _wall_micros("start_time"))
         # Exact floor division, also for times before 1970.
         .withColumn("__b", F.expr(f"(__us - pmod(__us, {gap})) div {gap}"))
         # Stated here so that both uses of these rows share one scan.
         .where(F.col("__b").isNotNull()))
    buckets = r.groupBy("user_id", "__b").agg(F.min("__us").alias("__first"), F.max("__us").alias("__last"),
                                                F.min("start_time").alias("__first_at"))
    w = Window.partitionBy("user_id").orderBy("__b")
    prev_b, prev_last = F.lag("__b").over(w), F.lag("__last").over(w)
    opens = prev_b.isNull() | (prev_b < F.col("__b") - 1) | (F.col("__first") - prev_last > gap)
    until_now = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = (buckets.withColumn("__opens", opens)
              .select("user_id", "__b",
                      F.last(F.when(F.col("__opens"), F.col("__first_at")), ignorenulls=True)
                      .over(until_now).alias("session_start")))
    s = r.join(starts, ["user_id", "__b"])
    return s.groupBy("user_id", "session_start").agg(
        F.max("start_time").alias("last_start"),
        F.count("run_id").alias("runs"),  # each run has one row
        F.count_if(F.col("status") == "Completed").alias("completed_runs"),
        F.count_distinct("model_id").alias("models"),
    ).select("user_id", "session_start", "last_start",
             ((_wall_micros("last_start") - _wall_micros("session_start")) / MICROS_PER_MINUTE)
             .alias("span_minutes"), "runs", "completed_runs", "models")


def dataset_usage_by_split(t: Tables) -> DataFrame:
    """Distinct runs per dataset and split type; unused datasets get zeros."""
    split = F.col("split_type")
    marks = {c: split == s for s, c in SPLIT_COLUMNS} | {"other_split": ~split.isin(*[s for s, _ in SPLIT_COLUMNS])}
    # A run may use several versions of a dataset: one row per dataset and run, whose marks then add up.
    per_run = (t["dataset_used"].where(F.col("run_id").isNotNull()).groupBy("dataset_id", "run_id")
               .agg(*[F.max(mark).alias(c) for c, mark in marks.items()]))
    counts = per_run.groupBy("dataset_id").agg(*[F.count_if(c).alias(c) for c in marks], F.count(F.lit(1)).alias("runs"))
    cols = [c for _, c in SPLIT_COLUMNS] + ["other_split", "runs"]
    return (t["dataset"].select("dataset_id", "dataset_name").join(counts, "dataset_id", "left")
            .select("dataset_id", "dataset_name",
                    *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in cols]))


def artifact_storage_by_file_type(t: Tables) -> DataFrame:
    """Artifact count and stored bytes per file type (exact text), each artifact once per type."""
    a = t["model_artifact"].select("artifact_id", "file_size",
                                   F.explode(F.array_distinct("file_types")).alias("file_type"))
    g = (a.where(F.col("file_type").isNotNull()).groupBy("file_type")
         .agg(F.count_distinct("artifact_id").alias("artifacts"),
              F.sum(F.col("file_size").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_bytes")))
    return g.select("file_type", "artifacts", "total_bytes", bytes_to_gib(F.col("total_bytes"), 3).alias("total_gib"))


def model_access_summary(t: Tables) -> DataFrame:
    """Owner, editor and viewer counts per model; models without links get zeros."""
    ul = t["user_link"].where(F.col("link_type") == "model")
    role = F.col("link_role")
    counts = ul.groupBy(F.col("target_id").alias("model_id")).agg(
        F.count_distinct(F.when(role == "Owner", F.col("user_id"))).alias("owners"),
        F.count_distinct(F.when(role == "Editor", F.col("user_id"))).alias("editors"),
        F.count_distinct(F.when(role == "Viewer", F.col("user_id"))).alias("viewers"),
        F.count_distinct("user_id").alias("users_total"),
    )
    zero = F.lit(0).cast("bigint")
    j = t["model"].select("model_id").join(counts, "model_id", "left")
    cols = ["owners", "editors", "viewers", "users_total"]
    return j.select("model_id", *[F.coalesce(F.col(c), zero).alias(c) for c in cols],
                    (F.coalesce(F.col("owners"), zero) == 0).alias("no_owner"))


# Deployments ----------------------------------------------------------------

def _json_field(v: Column, key: str, kind: str, spark_type: str) -> Column:
    field = F.variant_get(v, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(field) == kind, F.variant_get(v, f"$.{key}", spark_type))


def deployment_server_fields(t: Tables) -> DataFrame:
    """The JSON server description of each deployment as typed columns.

    A field is NULL when its key is missing, holds another JSON type, or the
    text is not one JSON object.
    """
    text = F.regexp_replace("server_info", r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    # As an array's only element: a parser that stops after the first value then rejects whatever follows it.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    v = F.variant_get(listed, "$[0]", "variant")
    ok = (text.startswith("{") & text.endswith("}") & F.variant_get(listed, "$[1]", "variant").isNull()
          & F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)))
    parsed = F.when(ok, v)
    return t["deployment"].select(
        "deployment_id", ok.alias("parse_ok"),
        _json_field(parsed, "provider", "STRING", "string").alias("provider"),
        _json_field(parsed, "instance", "STRING", "string").alias("instance"),
        _json_field(parsed, "region", "STRING", "string").alias("region"),
        _json_field(parsed, "replicas", "BIGINT", "bigint").alias("replicas"),
        _json_field(parsed, "autoscale", "BOOLEAN", "boolean").alias("autoscale"),
    )


def deployment_timeline(t: Tables) -> DataFrame:
    """Each model's deployments in order, with when each stopped serving.

    Ordering within a model needs the model's deployments together; a model
    has few deployments, so a window per model is used here.
    """
    w = Window.partitionBy("model_id").orderBy("deployed_at", "deployment_id")
    d = t["deployment"].select(
        "deployment_id", "model_id", "status", "deployed_at", "retired_at",
        F.row_number().over(w).cast("int").alias("seq"),
        F.lead("deployment_id").over(w).alias("next_deployment_id"),
        F.lead("deployed_at").over(w).alias("__next_at"),
    )
    until = F.coalesce(F.col("retired_at"), F.col("__next_at"))
    return d.select(
        "deployment_id", "model_id", "seq", "status", "deployed_at", "next_deployment_id",
        until.alias("live_until"),
        (_micros_between("deployed_at", until) / MICROS_PER_DAY).alias("live_days"),
    )


# Names and emails -----------------------------------------------------------

def shared_model_names(t: Tables) -> DataFrame:
    """Model names held by several models once blanks and case are ignored."""
    m = t["model"].select("model_id", "model_name", normalized("model_name").alias("name_key"))
    exact = (m.groupBy("name_key", "model_name").agg(F.count_distinct("model_id").alias("__n"))
             .groupBy("name_key").agg((F.max("__n") >= 2).alias("exact_clash")))
    g = (m.groupBy("name_key").agg(F.count_distinct("model_id").alias("models"),
                                   F.array_sort(F.collect_set("model_name")).alias("spellings"))
         .where(F.col("models") >= 2))
    return g.join(exact, "name_key").select("name_key", "models", "spellings", "exact_clash")


def duplicate_user_emails(t: Tables) -> DataFrame:
    """Users whose emails match once surrounding blanks and case are ignored."""
    u = t["users"].select("user_id", normalized("email").alias("email_key")).where(F.col("email_key").isNotNull())
    return (u.groupBy("email_key").agg(F.count_distinct("user_id").alias("users"),
                                       F.array_sort(F.collect_set("user_id")).alias("user_ids"))
            .where(F.col("users") >= 2))


# Runs -----------------------------------------------------------------------

STALE_AFTER_DAYS = 180
STUCK_AFTER_DAYS = 7


def stale_models(t: Tables) -> DataFrame:
    """Models without a completed run in the last 180 days of data, or never trained."""
    last = (facts.completed_runs(t, "model_id", "start_time").groupBy("model_id")
            .agg(F.max("start_time").alias("last_completed")))
    horizon = _latest_start(t) - F.expr(f"INTERVAL {STALE_AFTER_DAYS} DAYS")
    j = t["model"].select("model_id", "model_name").join(last, "model_id", "left")
    state = (F.when(F.col("last_completed").isNull(), "never_trained")
             .when(F.col("last_completed") < horizon, "stale"))
    return (j.select("model_id", "model_name", "last_completed", state.alias("state"))
            .where(F.col("state").isNotNull()))


def stuck_runs(t: Tables) -> DataFrame:
    """Runs still pending or running more than seven days before the latest start."""
    latest = _latest_start(t)
    r = facts.runs(t, "status", "start_time").where(F.col("status").isin("Pending", "Running")
                            & (F.col("start_time") < latest - F.expr(f"INTERVAL {STUCK_AFTER_DAYS} DAYS")))
    age = F.floor(_micros_between("start_time", latest) / MICROS_PER_DAY).cast("bigint")
    return r.select("run_id", "status", "start_time", age.alias("age_days")).dropDuplicates(["run_id"])


def dataset_model_lineage(t: Tables) -> DataFrame:
    """Which models were trained from which dataset versions, with run counts and dates."""
    du = distinct_rows(t, "dataset_used", ["split_type"])
    dv = t["dataset_version"].select("dataset_id", "version_no")
    ds = t["dataset"].select("dataset_id", "dataset_name")
    r = facts.runs(t, "status", "start_time", "model_id")
    m = t["model"].select("model_id", "model_name")
    j = du.join(dv, ["dataset_id", "version_no"]).join(ds, "dataset_id").join(r, "run_id").join(m, "model_id")
    return j.groupBy("dataset_id", "version_no", "model_id").agg(
        F.first("dataset_name").alias("dataset_name"), F.first("model_name").alias("model_name"),
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct(F.when(F.col("status") == "Completed", F.col("run_id"))).alias("completed_runs"),
        F.array_sort(F.collect_set("split_type")).alias("splits"),
        F.min("start_time").alias("first_used"), F.max("start_time").alias("last_used"),
    )


def run_duration_stats(t: Tables) -> DataFrame:
    """Duration in minutes of completed runs per model version: mean, median, max.

    Durations are exact microsecond counts. The median comes from the bounded
    exact-median operator, so a version holding a large share of all runs
    never has its durations gathered in one task.
    """
    r = facts.completed_runs(t, "model_id", "version_no", "start_time", "end_time").where(F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time")))
    micros = _micros_between("start_time", "end_time")
    # The non-NULL duration is stated here so that both uses of these rows share one scan.
    d = (r.select("model_id", "version_no", "run_id", micros.alias("us"), (micros / MICROS_PER_MINUTE).alias("m"))
         .where(F.col("us").isNotNull()))
    key = ["model_id", "version_no"]
    g = d.groupBy(*key).agg(
        F.count_distinct("run_id").alias("completed_runs"),
        (F.sum(F.col("us").cast("decimal(38,0)")).cast("double") / F.count(F.lit(1)) / MICROS_PER_MINUTE)
        .alias("mean_minutes"),
        F.max("m").alias("max_minutes"),
    )
    med = exact_median(d, key, "us", "__median_us")
    return g.join(med, [g[c].eqNullSafe(med[c]) for c in key]).select(
        g["model_id"], g["version_no"], "completed_runs", "mean_minutes",
        (F.col("__median_us") / MICROS_PER_MINUTE).alias("median_minutes"), "max_minutes")


def failure_rate_by_algorithm(t: Tables) -> DataFrame:
    """Share of finished runs (completed, failed or cancelled) that failed, per algorithm."""
    r = facts.runs(t, "status", "model_id", "version_no").where(F.col("status").isin("Completed", "Failed", "Cancelled"))
    mv = t["model_version"].select("model_id", "version_no", "algorithm")
    g = r.join(mv, ["model_id", "version_no"]).groupBy("algorithm").agg(
        F.count(F.lit(1)).alias("finished_runs"), F.count_if(F.col("status") == "Failed").alias("failed_runs"))
    return g.select("algorithm", "finished_runs", "failed_runs",
                    ratio(F.col("failed_runs"), F.col("finished_runs")).alias("failure_rate"))


STATUS_COLUMNS = (("Pending", "pending"), ("Running", "running"), ("Completed", "completed"),
                  ("Failed", "failed"), ("Cancelled", "cancelled"))


def run_status_by_version(t: Tables) -> DataFrame:
    """Run counts by status for every model version, zeros included."""
    r = facts.runs(t, "status", "model_id", "version_no")
    known = F.col("status").isin(*[s for s, _ in STATUS_COLUMNS])
    counts = r.groupBy("model_id", "version_no").agg(
        *[F.count_if(F.col("status") == s).alias(c) for s, c in STATUS_COLUMNS], F.count_if(~known).alias("other"),
    )
    cols = [c for _, c in STATUS_COLUMNS] + ["other"]
    zero = F.lit(0).cast("bigint")
    j = t["model_version"].select("model_id", "version_no").join(counts, ["model_id", "version_no"], "left")
    filled = [F.coalesce(F.col(c), zero).alias(c) for c in cols]
    total = sum((F.coalesce(F.col(c), zero) for c in cols), F.lit(0).cast("bigint"))
    return j.select("model_id", "version_no", *filled, total.alias("total"))


def daily_runs_rolling(t: Tables) -> DataFrame:
    """Runs started per day over the whole date span, with a trailing seven-day total.

    Each day's count is sent to itself and the six days after it and summed
    per receiving day, so the trailing total needs no window and no single
    partition; the day series is one row per calendar day of the span.
    """
    r = facts.runs(t, "start_time").select("run_id", F.to_date("start_time").alias("day"))
    per_day = r.groupBy("day").agg(F.count(F.lit(1)).alias("runs"))
    bounds = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    j = days.join(per_day, "day", "left").select("day", F.coalesce("runs", F.lit(0).cast("bigint")).alias("runs"))
    trailing = (per_day.select("day", "runs", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("__k"))
                .groupBy(F.date_add("day", F.col("__k")).alias("day")).agg(F.sum("runs").alias("runs_7d")))
    return j.join(trailing, "day", "left").select(
        "day", "runs", F.coalesce("runs_7d", F.lit(0)).cast("bigint").alias("runs_7d"))


def user_monthly_activity(t: Tables) -> DataFrame:
    """Each user's runs, completed runs and models per start month."""
    r = facts.runs(t, "user_id", "start_time", "status", "model_id").where(F.col("user_id").isNotNull())
    return r.groupBy("user_id", month_label("start_time").alias("year_month")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == "Completed").alias("completed"),
        F.count_distinct("model_id").alias("models"),
    )


TOP_USERS = 10


def top_users_by_completed_runs(t: Tables, top: int = TOP_USERS) -> DataFrame:
    """Users with the most completed runs: every user ranked within the top ``top``, ties kept."""
    users = t["users"].select("user_id", "email")
    counts = (facts.completed_runs(t, "user_id").join(users.select("user_id"), "user_id", "left_semi")
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("completed_runs")))
    ranked = global_rank(counts, "completed_runs", "rank").where(F.col("rank") <= top)
    return ranked.join(users, "user_id").select("user_id", "email", "completed_runs", "rank")


def runs_without_metrics(t: Tables) -> DataFrame:
    """Completed runs that recorded no evaluation snapshot."""
    em = t["evaluation_metric"].select("run_id").distinct()  # a long run then counts once in the join
    return (facts.completed_runs(t, "model_id", "version_no", "user_id", "start_time").join(em, "run_id", "left_anti")
            .select("run_id", "model_id", "version_no", "user_id", "start_time"))


# Snapshots ------------------------------------------------------------------

def final_snapshot_per_run(t: Tables) -> DataFrame:
    """The highest-numbered snapshot of every run, with the run's snapshot count."""
    return facts.final_snapshots(t)


def snapshot_deltas(t: Tables) -> DataFrame:
    """Change in F1 and loss from each run's previous snapshot (by snapshot_id)."""
    em = facts.snapshot_rows(t, "f1_score", "validation_loss")
    p = with_previous(em, "run_id", "snapshot_id", ["f1_score", "validation_loss"])
    return p.select("run_id", "snapshot_id", "f1_score", "validation_loss",
                    (F.col("f1_score") - F.col("prev_f1_score")).cast("decimal(6,4)").alias("f1_delta"),
                    (F.col("validation_loss") - F.col("prev_validation_loss")).cast("decimal(11,4)")
                    .alias("loss_delta"))


# Snapshot numbers are grouped in blocks of 2^10 to count the ones after a run's best.
SNAPSHOT_BLOCK_BITS = 10


def best_epoch_per_run(t: Tables) -> DataFrame:
    """Per run, the snapshot with the lowest loss (ties to the lowest id) and how many followed it.

    Snapshots are counted per (run, block of numbers), each block keeping its
    at most 2^10 numbers; the count after the best adds whole later blocks
    and the numbers above the best within its own block. Snapshot rows thus
    meet the run's best only at block grain, which spreads a long run over
    its blocks instead of joining all of its rows in one task.
    """
    em = facts.snapshots(t, "validation_loss", "f1_score")
    best = em.groupBy("run_id").agg(
        F.min_by(F.struct("snapshot_id", "validation_loss", "f1_score"),
                 F.struct("validation_loss", "snapshot_id")).alias("b"),
        F.max("snapshot_id").alias("last_snapshot_id"))
    best = best.select("run_id", F.col("b.snapshot_id").alias("best_snapshot_id"),
                       F.col("b.validation_loss").alias("best_loss"), F.col("b.f1_score").alias("best_f1"),
                       "last_snapshot_id")
    blocks = (em.withColumn("__k", F.shiftright("snapshot_id", SNAPSHOT_BLOCK_BITS))
              .groupBy("run_id", "__k").agg(F.count(F.lit(1)).alias("__c"), F.collect_list("snapshot_id").alias("__ids")))
    best_k = F.shiftright("best_snapshot_id", SNAPSHOT_BLOCK_BITS)
    later = (F.when(F.col("__k") > best_k, F.col("__c"))
             .when(F.col("__k") == best_k, F.size(F.filter("__ids", lambda i: i > F.col("best_snapshot_id"))))
             .otherwise(F.lit(0)))
    after = (blocks.join(best.select("run_id", "best_snapshot_id"), "run_id")
             .groupBy("run_id").agg(F.sum(later).cast("bigint").alias("snapshots_after_best")))
    return best.join(after, "run_id").select("run_id", "best_snapshot_id", "best_loss", "best_f1",
                                             "last_snapshot_id", "snapshots_after_best")


def snapshot_time_disorder(t: Tables) -> DataFrame:
    """Runs where a later snapshot was recorded strictly before the one preceding it."""
    em = facts.snapshot_rows(t, "recorded_at")
    p = with_previous(em, "run_id", "snapshot_id", ["recorded_at"])
    back = _minutes_between("recorded_at", "prev_recorded_at")
    g = p.groupBy("run_id").agg(
        F.count_distinct("snapshot_id").alias("snapshots"),
        F.count_if(F.col("recorded_at") < F.col("prev_recorded_at")).alias("inversions"),
        F.max(F.when(F.col("recorded_at") < F.col("prev_recorded_at"), back)).alias("worst_gap_minutes"))
    return g.where(F.col("inversions") > 0)


# Statistics -----------------------------------------------------------------

def dataset_size_correlation(t: Tables) -> DataFrame:
    """Pearson correlation and slope of F1 on log10(training rows) per problem type.

    A pair is a completed snapshot and a 'Train' dataset version its run used.
    Moments are summed per run first and then per problem type, so the pair
    fan-out never materialises at snapshot grain.
    """
    em = facts.snapshots(t, "f1_score").select("run_id", F.col("f1_score").cast("double").alias("y"))
    per_run = em.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy"),
                                       F.sum(F.col("y") * F.col("y")).alias("syy"))
    r = facts.completed_runs(t, "model_id")
    m = t["model"].select("model_id", "problem_type")
    du = (distinct_rows(t, "dataset_used", ["split_type"]).where(F.col("split_type") == "Train")
          .join(t["dataset_version"].select("dataset_id", "version_no", "num_rows"), ["dataset_id", "version_no"])
          .where(F.col("num_rows") > 0)
          .select("run_id", F.log10(F.col("num_rows").cast("double")).alias("x")))
    j = per_run.join(r, "run_id").join(m, "model_id").join(du, "run_id")
    x, n = F.col("x"), F.col("n")
    g = j.groupBy("problem_type").agg(
        F.sum(n).alias("pairs"), F.sum(n * x).alias("sx"), F.sum(n * x * x).alias("sxx"),
        F.sum("sy").alias("sy"), F.sum(x * F.col("sy")).alias("sxy"), F.sum("syy").alias("syy"),
    ).where(F.col("pairs") >= 3)
    N = F.col("pairs").cast("double")
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / N
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / N
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / N
    eps = 1e-12
    vx_ok = cxx > eps * F.greatest(F.col("sxx"), F.lit(1.0))
    vy_ok = cyy > eps * F.greatest(F.col("syy"), F.lit(1.0))
    return g.select(
        "problem_type", F.col("pairs").cast("bigint").alias("pairs"),
        F.when(vx_ok & vy_ok, cxy / F.sqrt(cxx * cyy)).alias("pearson_r"),
        F.when(vx_ok, cxy / cxx).alias("slope"),
    )


# Approximate aggregates -----------------------------------------------------

APPROX_RSD = 0.01


def approx_distinct_users_monthly(t: Tables) -> DataFrame:
    """Per start month: exact distinct runs and a HyperLogLog++ estimate of distinct users.

    The two are counted apart: together, every single run would carry a sketch of its own.
    """
    r = t["training_run"].select(month_label("start_time").alias("year_month"), "run_id", "user_id")
    runs = r.groupBy("year_month").agg(F.count_distinct("run_id").alias("runs"))
    users = r.groupBy(F.col("year_month").alias("month")).agg(
        F.approx_count_distinct("user_id", APPROX_RSD).cast("double").alias("approx_users"))
    return runs.join(users, F.col("year_month").eqNullSafe(F.col("month"))).select("year_month", "runs", "approx_users")


def approx_runs_per_dataset(t: Tables) -> DataFrame:
    """HyperLogLog++ estimate of distinct runs per dataset."""
    return t["dataset_used"].groupBy("dataset_id").agg(
        F.approx_count_distinct("run_id", APPROX_RSD).cast("double").alias("approx_runs"))


QUANTILE_ACCURACY = 10_000


def approx_f1_quantiles_by_category(t: Tables) -> DataFrame:
    """Approximate p50, p90, p99 of completed-snapshot F1 per category and problem type."""
    em = facts.snapshots(t, "f1_score")
    r = facts.completed_runs(t, "model_id")
    m = t["model"].select("model_id", "category", "problem_type")
    j = em.join(r, "run_id").join(m, "model_id")
    q = F.percentile_approx(F.col("f1_score").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return j.groupBy("category", "problem_type").agg(F.count(F.lit(1)).alias("snapshots"), q.alias("q")).select(
        "category", "problem_type", "snapshots",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


HEAVY_SHARE = 0.01


def approx_heavy_runs(t: Tables, share: float = HEAVY_SHARE) -> DataFrame:
    """Runs holding at least ``share`` of all distinct snapshots: the skew check before joins.

    Counts per run are exact (partial aggregation keeps a hot run cheap); the
    threshold comes from a scalar subquery over the same counts.
    """
    per_run = facts.snapshots(t, "snapshot_id").groupBy("run_id").agg(F.count(F.lit(1)).alias("c"))
    total = per_run.select(F.sum("c")).scalar()
    return (per_run.where(F.col("c") >= total * F.lit(share))
            .select("run_id", F.col("c").cast("double").alias("approx_rows")))


# Graphs ---------------------------------------------------------------------

def deployment_baseline_root(t: Tables) -> DataFrame:
    """Each deployment's chain of baselines followed to its original baseline.

    The walk ends at a deployment without a baseline ('root'), at a
    baseline that does not exist ('missing') or before revisiting a
    deployment ('cycle'). Needs the session's checkpoint folder.
    """
    return follow_chains(t["deployment"], "deployment_id", "compared_with")


COLLABORATION_LINKS = ("model", "deployment")


def collaborator_components(t: Tables) -> DataFrame:
    """Groups of users connected by links to the same models or deployments.

    Needs the session's checkpoint folder.
    """
    links = t["user_link"].where(F.col("link_type").isin(*COLLABORATION_LINKS))
    return connected_components(links, "user_id", ["link_type", "target_id"])
