"""The ten standard reports, plus their corrected variants.

Each report takes a mapping of table name to DataFrame and returns a lazy
DataFrame. Defaults reproduce the established figures; where those carry a
known defect (inflated storage, invented deployment scores, text-ordered
versions, aborting on a malformed rate) an option gives the corrected form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.numeric import (
    DECIMAL_TEXT, avg4, bytes_to_gib, dec, exact_mean, mean4, parse_decimal, round_double, round_double_to_decimal,
    round_half_up,
)
from runlens.functions.text import full_name, month_label, version_order
from runlens.operators.ranking import first_per_group, global_rank, top_with_ties
from runlens.plans import facts
from runlens.plans.facts import Tables
from runlens.sources.tables import distinct_rows

MEANS = ["avg_f1", "avg_acc", "avg_vloss"]


def _means(prefix: str = "avg_", names=("f1", "acc", "vloss")):
    f1, acc, loss = (prefix + n for n in names)
    return [mean4(F.col("f1_sum"), F.col("f1_n")).alias(f1),
            mean4(F.col("acc_sum"), F.col("acc_n")).alias(acc),
            mean4(F.col("loss_sum"), F.col("loss_n")).alias(loss)]


# R1 -------------------------------------------------------------------------

def _best_snapshots(t: Tables) -> DataFrame:
    """Every completed snapshot that holds its model's highest F1, with its version and model."""
    # Highest F1 per run (max ignores re-delivered copies), then per model.
    # Runs whose version or model does not exist drop out before the best is chosen.
    run_best = (t["evaluation_metric"].groupBy("run_id").agg(F.max("f1_score").alias("f1_score"))
                .join(facts.completed_runs(t, "model_id", "version_no"), "run_id")
                .join(t["model_version"].select("model_id", "version_no"), ["model_id", "version_no"], "left_semi")
                .join(t["model"].select("model_id"), "model_id", "left_semi"))
    winners = top_with_ties(run_best, ["model_id"], "f1_score")
    # The snapshots holding it: joined on (run_id, f1_score), which spreads a
    # long run over its score values; copies collapse on the small result.
    em = t["evaluation_metric"].select("run_id", "snapshot_id", "f1_score", "accuracy", "precision_score", "recall")
    mv = t["model_version"].select("model_id", "version_no", "algorithm")
    m = t["model"].select("model_id", "model_name", "category", "problem_type")
    return (em.join(winners, ["run_id", "f1_score"]).distinct()
            .join(mv, ["model_id", "version_no"]).join(m, "model_id"))


def model_leaderboard(t: Tables) -> DataFrame:
    """Best completed snapshot of each model, ranked across models by F1.

    Every snapshot tying for its model's highest F1 is kept, so a model can
    appear more than once. Ranks leave gaps after ties (5, 5, 7).
    """
    if facts.RUN_SUMMARIES in t:
        led = facts.leading_snapshots(t[facts.RUN_SUMMARIES].where("known"))
        best = top_with_ties(led, ["model_id"], "f1_score")
    else:
        best = _best_snapshots(t)
    rows = best.select(
        "model_name", "category", "problem_type",
        F.col("version_no").alias("best_version"), F.col("algorithm").alias("best_algorithm"),
        F.col("f1_score").alias("best_f1"), F.col("accuracy").alias("best_accuracy"),
        F.col("precision_score").alias("best_precision"), F.col("recall").alias("best_recall"),
    )
    ranked = global_rank(rows, "best_f1", "global_rank")
    return ranked.select(
        "model_name", "category", "problem_type", "best_version", "best_algorithm", "best_f1",
        "best_accuracy", "best_precision", "best_recall", "global_rank",
    ).orderBy("global_rank", "model_name", "best_version")


# R2 -------------------------------------------------------------------------

def version_means(t: Tables) -> DataFrame:
    """Rounded means and run count of completed snapshots per existing model version."""
    per_version = facts.combine_sums(facts.run_metric_sums(t), ["model_id", "version_no"])
    mv = t["model_version"].select("model_id", "version_no", "algorithm")
    m = t["model"].select("model_id", "model_name")
    return (per_version.join(mv, ["model_id", "version_no"]).join(m, "model_id")
            .select("model_id", "model_name", "version_no", "algorithm", *_means(),
                    F.col("runs").alias("run_count")))


def version_deltas(t: Tables, version_order_by: str = "text") -> DataFrame:
    """Mean metrics per model version and the change from the model's previous version.

    Deltas are taken on the already rounded means. Versions order as binary
    text by default ('v1.10.0' before 'v1.4.0'); ``version_order_by='numeric'``
    compares their integer parts instead. Models sharing a name stay apart.
    """
    vm = version_means(t)
    if version_order_by == "numeric":
        keys = version_order("version_no")
        vm = vm.withColumns({f"__k{i}": k for i, k in enumerate(keys)})
        w = Window.partitionBy("model_id").orderBy(*[f"__k{i}" for i in range(len(keys))])
    elif version_order_by == "text":
        w = Window.partitionBy("model_id").orderBy("version_no")
    else:
        raise ValueError(f"unknown version order {version_order_by!r}")
    out = vm.select(
        "model_name", "version_no", "algorithm", "avg_f1", "avg_acc", "avg_vloss", "run_count",
        (F.col("avg_f1") - F.lag("avg_f1").over(w)).cast("decimal(11,4)").alias("f1_delta_vs_prev"),
        (F.col("avg_vloss") - F.lag("avg_vloss").over(w)).cast("decimal(11,4)")
        .alias("loss_delta_vs_prev"),
    )
    return out.orderBy("model_name", "version_no")


# R3 -------------------------------------------------------------------------

def dataset_size_performance(t: Tables) -> DataFrame:
    """Mean metrics of completed runs against the size of the dataset version they trained on.

    Only the 'Train' split counts. Groups are by dataset and model *names*,
    so datasets or models sharing a name merge; a run trained on several
    datasets counts under each. Metric sums are taken per run first, so the
    fan-out to datasets happens at run grain.
    """
    du = (distinct_rows(t, "dataset_used", ["split_type"]).where(F.col("split_type") == "Train")
          .select("run_id", "dataset_id", "version_no", "split_type"))
    dv = t["dataset_version"].select("dataset_id", "version_no", "num_rows", "num_features")
    ds = t["dataset"].select("dataset_id", "dataset_name")
    per_run = facts.described_sums(t).select("run_id", "model_name", "algorithm", *facts.SUM_COLUMNS)
    used = du.join(dv, ["dataset_id", "version_no"]).join(ds, "dataset_id")
    keys = ["dataset_name", "dataset_version", "num_rows", "num_features", "split_type",
            "model_name", "algorithm"]
    joined = used.withColumnRenamed("version_no", "dataset_version").join(per_run, "run_id")
    return (joined.groupBy(*keys)
            .agg(*[F.sum(c).alias(c) for c in facts.SUM_COLUMNS],
                 F.count_distinct("run_id").alias("runs_using_this_dataset"))
            .select(*keys, *_means(names=("f1", "accuracy", "vloss")),
                    "runs_using_this_dataset")
            .orderBy(F.col("num_rows").desc(), "dataset_name", "dataset_version", "model_name",
                     "algorithm"))


# R4 -------------------------------------------------------------------------

def user_scorecard(t: Tables, storage: str = "inflated") -> DataFrame:
    """Activity and artifact storage per user; idle users get zeros.

    ``storage='inflated'`` (default) reproduces the established figure, which
    multiplies each user's bytes by their run, model-link, dataset-link and
    deployment-link row counts, as a five-way join product would. It is
    computed from per-user counts, never by building the product.
    ``storage='actual'`` counts each artifact once.
    """
    if storage not in ("inflated", "actual"):
        raise ValueError(f"unknown storage mode {storage!r}")
    users = t["users"]
    r = facts.runs(t, "user_id").where(F.col("user_id").isNotNull())
    links = distinct_rows(t, "user_link")
    arts = t["model_artifact"].where(F.col("user_id").isNotNull())
    deps = t["deployment"].select(F.col("deployment_id").alias("target_id")).distinct()

    run_counts = r.groupBy("user_id").agg(F.count_distinct("run_id").alias("runs_triggered"),
                                          F.count(F.lit(1)).alias("run_rows"))
    link_counts = links.groupBy("user_id").agg(
        F.count_distinct(F.when((F.col("link_type") == "model") & (F.col("link_role") == "Owner"),
                                F.col("target_id"))).alias("models_owned"),
        F.count_distinct(F.when(F.col("link_type") == "dataset", F.col("target_id")))
        .alias("datasets_contributed"),
        F.count_if(F.col("link_type") == "model").alias("model_links"),
        F.count_if(F.col("link_type") == "dataset").alias("dataset_links"),
        F.count_if(F.col("link_type") == "deployment").alias("deployment_links"),
    )
    involved = (links.where(F.col("link_type") == "deployment").join(deps, "target_id", "left_semi")
                .groupBy("user_id").agg(F.count_distinct("target_id").alias("deployments_involved")))
    art_counts = arts.groupBy("user_id").agg(
        F.count_distinct("artifact_id").alias("artifacts_uploaded"),
        F.sum(F.col("file_size").cast("decimal(38,0)")).alias("bytes"),
    )
    j = (users.join(run_counts, "user_id", "left").join(link_counts, "user_id", "left")
         .join(involved, "user_id", "left").join(art_counts, "user_id", "left"))
    zero = F.lit(0).cast("bigint")

    def n(c):
        return F.coalesce(F.col(c), zero)

    def at_least_one(c):
        return F.greatest(n(c), F.lit(1).cast("bigint")).cast("decimal(20,0)")

    total = F.coalesce(F.col("bytes"), F.lit(0).cast("decimal(38,0)"))
    if storage == "inflated":
        total = (total * at_least_one("run_rows") * at_least_one("model_links")
                 * at_least_one("dataset_links") * at_least_one("deployment_links"))
    return j.select(
        full_name("first_name", "middle_name", "last_name").alias("full_name"),
        "role", "email",
        n("runs_triggered").alias("runs_triggered"), n("models_owned").alias("models_owned"),
        n("datasets_contributed").alias("datasets_contributed"),
        n("artifacts_uploaded").alias("artifacts_uploaded"),
        bytes_to_gib(total, 3).alias("total_storage_gb"),
        n("deployments_involved").alias("deployments_involved"),
    ).orderBy(F.col("runs_triggered").desc(), "email")


# R5 -------------------------------------------------------------------------

def category_stats(t: Tables) -> DataFrame:
    """F1 distribution of completed snapshots per category and problem type.

    The median is exact (interpolated for an even count); its per-group state
    is a value histogram, bounded by the 199,999 values a decimal(5,4) holds.
    Run attributes are joined at run grain, so the per-run score histogram
    crosses the network once; run and model counts are taken at run grain
    (runs with any snapshot) rather than as distinct aggregates over it.
    """
    group = ["category", "problem_type"]
    if facts.RUN_SUMMARIES in t:
        known = t[facts.RUN_SUMMARIES].where("known")
        sums = ["acc_sum", "acc_n", "loss_sum", "loss_n"]
        # A block's sums go with its first score alone, so that they are added up once.
        h = known.select(*group, *sums, F.posexplode("scores").alias("at", "score")).select(
            *group, "score.f1_score", F.lit(1).cast("bigint").alias("n"), *[F.when(F.col("at") == 0, F.col(c)).alias(c) for c in sums])
        counts = (known.groupBy(*group, "model_id").agg(F.sum("runs").alias("runs"))
                  .groupBy(*group).agg(F.sum("runs").alias("total_runs"), F.count("model_id").alias("model_count")))
    else:
        runs = (facts.completed_runs(t, "model_id", "version_no")
                .join(t["model_version"].select("model_id", "version_no"), ["model_id", "version_no"])
                .join(t["model"].select("model_id", *group), "model_id")
                .select("run_id", "model_id", *group))
        h = facts.score_histogram(t).join(runs, "run_id")
        with_snapshots = t["evaluation_metric"].select("run_id").distinct()
        counts = (runs.join(with_snapshots, "run_id", "left_semi").groupBy(*group).agg(
            F.count_distinct("run_id").alias("total_runs"), F.count_distinct("model_id").alias("model_count")))
    f1, n = F.col("f1_score"), F.col("n")
    units = (f1 * 10_000).cast("bigint")  # scores have four decimals
    g = h.groupBy(*group).agg(
        F.sum(n).alias("N"), F.sum(f1 * n).alias("S"), F.sum(units * n).cast("decimal(19,0)").alias("U"),
        F.sum((units * units).cast("decimal(19,0)") * n).cast("decimal(28,0)").alias("Q"),
        F.sum("acc_sum").alias("acc_sum"), F.sum("acc_n").alias("acc_n"),
        F.sum("loss_sum").alias("loss_sum"), F.sum("loss_n").alias("loss_n"),
        F.min(f1).alias("min_f1"), F.max(f1).alias("max_f1"),
        F.percentile(f1, F.lit(0.5), n).alias("median"),
    )
    g = g.join(counts, [g[c].eqNullSafe(counts[c]) for c in group]).select(g["*"], "total_runs", "model_count")
    N = F.col("N").cast("decimal(18,0)")  # N * Q stays below 10^38 up to 10^15 snapshots
    # Sample variance from whole ten-thousandths: (N*Q - U^2) / (N * (N - 1)).
    pairs = F.nullif(N.cast("double") * (N.cast("double") - 1), F.lit(0.0))
    spread = (N * F.col("Q") - F.col("U") * F.col("U")).cast("double") / pairs / 1e8
    g = g.select(
        "category", "problem_type", "total_runs", "model_count",
        mean4(F.col("acc_sum"), F.col("acc_n")).alias("avg_accuracy"),
        mean4(F.col("S"), F.col("N")).alias("avg_f1"),
        mean4(F.col("loss_sum"), F.col("loss_n")).alias("avg_vloss"),
        round_double(F.when(F.col("N") > 1, F.sqrt(F.greatest(spread, F.lit(0.0)))), 4).alias("f1_std_dev"),
        "min_f1", "max_f1",
        round_double_to_decimal(F.col("median"), 4).alias("median_f1"),
    )
    return g.orderBy(F.col("avg_f1").desc(), "category", "problem_type")


# R6 -------------------------------------------------------------------------

# Scores assumed for a side without any completed snapshot (F1, accuracy, loss).
CHALLENGER_PLACEHOLDER = ("0.85", "0.86", "0.12")
BASELINE_PLACEHOLDER = ("0.72", "0.74", "0.65")
VERDICT_MARGIN = "0.02"


def deployment_scores(t: Tables) -> DataFrame:
    """Rounded F1, accuracy and loss for every deployment, NULL where nothing is known.

    Each metric comes from the deployment's own model version when that has
    a value, else from all completed runs of its model.
    """
    per_run = facts.run_metric_sums(t)
    by_version = facts.combine_sums(per_run, ["model_id", "version_no"]).select(
        "model_id", F.col("version_no").alias("version_number"), *_means("v_"))
    by_model = facts.combine_sums(per_run, ["model_id"]).select("model_id", *_means("m_"))
    d = t["deployment"]
    return (d.join(by_version, ["model_id", "version_number"], "left")
            .join(by_model, "model_id", "left")
            .select("deployment_id", "model_id", "version_number", "status", "environment",
                    "compared_with",
                    F.coalesce("v_f1", "m_f1").alias("f1"),
                    F.coalesce("v_acc", "m_acc").alias("acc"),
                    F.coalesce("v_vloss", "m_vloss").alias("vloss")))


def deployment_ab(t: Tables, placeholders: bool = True) -> DataFrame:
    """Challenger deployments against their baseline, with deltas and a verdict.

    With ``placeholders=True`` (default) a side lacking any completed snapshot
    takes fixed scores (challenger 0.85/0.86/0.12, baseline 0.72/0.74/0.65),
    as the established report does; this invents a 0.13 win when neither side
    has data. ``placeholders=False`` leaves those metrics NULL and gives the
    verdict 'insufficient_data'. No significance test is made.
    """
    s = deployment_scores(t)
    c = s.alias("c")
    b = s.alias("b")
    m = t["model"].select("model_id", "model_name")
    pairs = c.join(b, F.col("c.compared_with") == F.col("b.deployment_id")).join(
        m, F.col("c.model_id") == m["model_id"])

    def side(alias, metric, i, const):
        v = F.col(f"{alias}.{metric}")
        return F.coalesce(v, dec(const[i])) if placeholders else v

    cf, ca, cl = (side("c", x, i, CHALLENGER_PLACEHOLDER) for i, x in enumerate(["f1", "acc", "vloss"]))
    bf, ba, bl = (side("b", x, i, BASELINE_PLACEHOLDER) for i, x in enumerate(["f1", "acc", "vloss"]))
    f1_delta = (cf - bf).cast("decimal(11,4)")
    margin = dec(VERDICT_MARGIN)
    verdict = (F.when(f1_delta > margin, "challenger_wins")
               .when(f1_delta < -margin, "baseline_wins"))
    verdict = (verdict.otherwise("no_significant_diff") if placeholders else
               verdict.when(f1_delta.isNull(), "insufficient_data").otherwise("no_significant_diff"))
    out = pairs.select(
        "model_name",
        F.col("c.version_number").alias("challenger_version"),
        F.col("c.status").alias("challenger_status"),
        F.col("c.environment").alias("environment"),
        cf.cast("decimal(10,4)").alias("challenger_f1"),
        F.col("b.version_number").alias("baseline_version"),
        bf.cast("decimal(10,4)").alias("baseline_f1"),
        f1_delta.alias("f1_improvement"),
        (ca - ba).cast("decimal(11,4)").alias("acc_improvement"),
        (bl - cl).cast("decimal(11,4)").alias("vloss_reduction"),
        verdict.alias("ab_verdict"),
    )
    return out.orderBy(F.abs("f1_improvement").desc_nulls_last(), "model_name", "challenger_version")


# R7 -------------------------------------------------------------------------

def monthly_activity(t: Tables) -> DataFrame:
    """Run outcomes, success rate, active users and models trained per start month.

    Pending, Running and off-list statuses count only in the total.
    """
    r = facts.runs(t, "status", "start_time", "user_id", "model_id")
    g = r.groupBy(month_label("start_time").alias("year_month")).agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("status") == "Completed").alias("completed"),
        F.count_if(F.col("status") == "Failed").alias("failed"),
        F.count_if(F.col("status") == "Cancelled").alias("cancelled"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("model_id").alias("models_trained"),
    )
    rate = (F.col("completed").cast("decimal(20,0)") * F.lit(100).cast("decimal(5,0)")
            / F.col("total_runs").cast("decimal(20,0)"))
    return g.select(
        "year_month", "total_runs", "completed", "failed", "cancelled",
        round_half_up(rate, 1, 5).alias("success_rate_pct"), "active_users", "models_trained",
    ).orderBy("year_month")


# R8 -------------------------------------------------------------------------

def best_per_problem_type(t: Tables) -> DataFrame:
    """The best model version per problem type by exact (unrounded) mean F1, ties kept.

    Groups are by model *name*, version and algorithm, so models sharing a
    name merge.
    """
    keys = ["problem_type", "model_name", "version_no", "algorithm"]
    sums = facts.described_sums(t)
    g = (sums.groupBy(*keys)
         .agg(*[F.sum(c).alias(c) for c in facts.SUM_COLUMNS],
              facts.number_of_runs(sums).alias("run_count")))
    g = g.withColumn("__mean", exact_mean(F.col("f1_sum"), F.col("f1_n")))
    best = top_with_ties(g, ["problem_type"], "__mean")
    return best.select(*keys, *_means(), "run_count").orderBy(*keys)


# R9 -------------------------------------------------------------------------

LR_BUCKETS = (("0.001", "very_low"), ("0.01", "low"), ("0.05", "medium"), ("0.1", "high"))


def lr_bucket(rate) -> "F.Column":
    """Learning-rate bucket with exclusive upper bounds; 'very_high' from 0.1 up."""
    expr = None
    for bound, label in LR_BUCKETS:
        cond = rate < dec(bound, 38, 18)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("very_high")


def learning_rates(t: Tables, strict: bool = False) -> DataFrame:
    """run_id and its float-tagged learning rate: ``lr`` to compare by, ``shown`` to six places.

    ``lr`` is decimal(38,18); rates of 10^20 and more, which that cannot hold,
    stand at its limit. ``shown`` is NULL from 10^32 up. Malformed values are
    skipped, or with ``strict=True`` make the job fail, as a plain numeric cast would.
    """
    hp = distinct_rows(t, "hyperparameter", ["data_type", "value"]).where(
        (F.col("parameter_name") == "learning_rate") & (F.col("data_type") == "float"))
    if strict:
        # The check is a filter, not a projected column, so it runs for every
        # float-tagged rate even when a consumer reads no rate (count, exists).
        bad = F.col("value").isNotNull() & ~F.trim("value").rlike(DECIMAL_TEXT)
        fail = F.raise_error(F.concat(F.lit("malformed learning_rate for run "), F.col("run_id"),
                                      F.lit(": '"), F.col("value"), F.lit("'")))
        hp = hp.where(F.when(bad, fail.cast("boolean")).otherwise(F.lit(True)))
    value, limit = F.trim("value"), "99999999999999999999"
    exact = parse_decimal(F.col("value"))
    beyond = F.when(value.startswith("-"), dec(f"-{limit}", 38, 18)).otherwise(dec(limit, 38, 18))
    return hp.where(value.rlike(DECIMAL_TEXT)).select(
        "run_id", F.coalesce(exact, beyond).alias("lr"),
        F.coalesce(round_half_up(exact, 6, 38), value.try_cast("decimal(38,6)")).alias("shown"))


def lr_sensitivity(t: Tables, strict: bool = False) -> DataFrame:
    """Final metrics of each completed run against its learning rate, bucketed.

    'Final' is the highest snapshot_id, whatever recorded_at says. Buckets
    and ordering use the unrounded rate; six places are shown.
    """
    rows = learning_rates(t, strict).join(facts.final_results(t), "run_id")
    return rows.select(
        "model_name", "algorithm",
        F.col("shown").alias("learning_rate"),
        F.col("f1_score").alias("final_f1"), F.col("accuracy").alias("final_accuracy"),
        F.col("validation_loss").alias("final_vloss"),
        lr_bucket(F.col("lr")).alias("lr_bucket"),
        "lr", "run_id",
    ).orderBy("lr", "learning_rate", "model_name", "run_id").drop("lr", "run_id")


# R10 ------------------------------------------------------------------------

LIFECYCLE_LABELS = ("LIVE & HIGH PERFORMING", "LIVE - NEEDS ATTENTION",
                    "TRAINED - NOT DEPLOYED", "NO COMPLETED RUNS")
HIGH_PERFORMANCE_F1 = "0.80"


def model_lifecycle_summary(t: Tables) -> DataFrame:
    """One lifecycle row per model: best completed snapshot, datasets used,
    latest deployment and a status label.

    The best snapshot is the highest F1, ties to the lowest run_id then
    snapshot_id; the latest deployment is the latest deployed_at, ties to the
    lowest deployment_id. Both are chosen by aggregates, not by sorting a
    model's rows in one task.
    """
    order = [-F.col("f1_score"), F.col("run_id"), F.col("snapshot_id")]
    if facts.RUN_SUMMARIES in t:
        per_run = facts.leading_snapshots(t[facts.RUN_SUMMARIES]).withColumnRenamed("version_no", "best_version")
    else:
        # Best per run first (copies pick the same row), then per model at run grain.
        r = facts.completed_runs(t, "model_id", "version_no").withColumnRenamed("version_no", "best_version")
        per_run = first_per_group(t["evaluation_metric"], ["run_id"], order,
                                  ["snapshot_id", "f1_score", "accuracy", "validation_loss"]).join(r, "run_id")
    best = first_per_group(
        per_run, ["model_id"], order,
        ["best_version", "f1_score", "accuracy", "validation_loss"],
    ).select("model_id", "best_version", F.col("f1_score").alias("best_f1"),
             F.col("accuracy").alias("best_accuracy"), F.col("validation_loss").alias("best_vloss"))
    mv = t["model_version"].select("model_id", F.col("version_no").alias("best_version"),
                                   F.col("algorithm").alias("best_algorithm"))
    best = best.join(mv, ["model_id", "best_version"], "left")

    d = t["deployment"]
    latest_at = d.groupBy("model_id").agg(F.max("deployed_at").alias("deployed_at"))
    latest = first_per_group(
        d.join(latest_at, ["model_id", "deployed_at"], "left_semi"), ["model_id"],
        [F.col("deployment_id")], ["status", "environment", "server_info", "deployed_at"],
    ).select("model_id", F.col("status").alias("deploy_status"),
             F.col("environment").alias("deploy_env"), F.col("server_info").alias("deploy_server"),
             "deployed_at")

    # Names are collected as a set, so copies of uses and runs need no merging.
    completed = t["training_run"].where(F.col("status") == facts.COMPLETED).select("run_id", "model_id")
    used = (t["dataset_used"].select("run_id", "dataset_id").join(completed, "run_id")
            .join(t["dataset"].select("dataset_id", "dataset_name"), "dataset_id")
            .groupBy("model_id")
            .agg(F.array_join(F.array_sort(F.collect_set("dataset_name")), " | ")
                 .alias("datasets_used")))

    j = (t["model"].join(best, "model_id", "left").join(used, "model_id", "left")
         .join(latest, "model_id", "left"))
    live = F.col("deploy_status") == "Production"
    priority = (F.when(live & (F.col("best_f1") >= dec(HIGH_PERFORMANCE_F1)), 1)
                .when(live, 2).when(F.col("best_f1").isNotNull(), 3).otherwise(4))
    label = F.element_at(F.array(*[F.lit(x) for x in LIFECYCLE_LABELS]), priority)
    return j.select(
        "model_name", "category", "problem_type", "license_type", "is_public", "best_version",
        "best_algorithm", "best_f1", "best_accuracy", "best_vloss", "datasets_used",
        "deploy_status", "deploy_env", "deploy_server", "deployed_at",
        label.alias("lifecycle_status"), priority.alias("__priority"), "model_id",
    ).orderBy("__priority", F.col("best_f1").desc_nulls_last(), "model_name", "model_id"
              ).drop("__priority", "model_id")
