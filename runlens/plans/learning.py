"""Models learned from run history with Spark ML.

Features come only from a run's configuration (hyperparameters, model
version, model) and, for the F1 regression, from the targets of training
runs. Training and scoring are distributed Spark ML jobs; nothing is
collected to the driver except the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.numeric import parse_decimal
from runlens.plans import facts
from runlens.plans.facts import Tables
from runlens.sources.tables import distinct_rows

SPLIT_AT = "2026-01-01 00:00:00"
CATEGORICAL = ("optimizer", "problem_type", "category", "algorithm")
NUMERIC = ("log_lr", "log_lr_sq", "lr_missing", "log_batch", "epochs", "dropout", "weight_decay", "early_stop")
# Prior weight (in runs) pulling a model's mean target towards the global mean.
TARGET_PRIOR_RUNS = 5.0


def _param(name: str, value: Column) -> Column:
    return F.max(F.when(F.col("parameter_name") == name, value))


def run_features(t: Tables) -> DataFrame:
    """One row per run with numeric and categorical configuration features."""
    hp = distinct_rows(t, "hyperparameter", ["value"])
    v = F.col("value")
    num = parse_decimal(v).cast("double")
    params = hp.groupBy("run_id").agg(
        _param("learning_rate", num).alias("lr"),
        _param("batch_size", num).alias("batch_size"),
        _param("epochs", num).alias("epochs"),
        _param("dropout", num).alias("dropout"),
        _param("weight_decay", num).alias("weight_decay"),
        _param("early_stop", F.lower(F.trim(v)).isin("true", "1").cast("double")).alias("early_stop"),
        _param("optimizer", F.lower(F.trim(v))).alias("optimizer"),
    )
    runs = facts.runs(t, "status", "start_time", "model_id", "version_no")
    mv = t["model_version"].select("model_id", "version_no", "algorithm")
    m = t["model"].select("model_id", "problem_type", "category")
    lr_ok = (F.col("lr") > 0) & ~F.isnan("lr")
    log_lr = F.when(lr_ok, F.log10("lr"))
    j = (runs.join(params, "run_id", "left").join(mv, ["model_id", "version_no"], "left")
         .join(m, "model_id", "left"))
    return j.select(
        "run_id", "status", "start_time", "model_id", "version_no",
        F.coalesce(log_lr, F.lit(-3.0)).alias("log_lr"),
        F.coalesce(log_lr * log_lr, F.lit(9.0)).alias("log_lr_sq"),
        F.when(lr_ok, 0.0).otherwise(1.0).alias("lr_missing"),
        F.coalesce(F.log2(F.when(F.col("batch_size") > 0, F.col("batch_size"))), F.lit(5.0)).alias("log_batch"),
        F.coalesce(F.col("epochs"), F.lit(0.0)).alias("epochs"),
        F.coalesce(F.col("dropout"), F.lit(0.0)).alias("dropout"),
        F.coalesce(F.col("weight_decay"), F.lit(0.0)).alias("weight_decay"),
        F.coalesce(F.col("early_stop"), F.lit(0.0)).alias("early_stop"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
    )


def _encoders(extra_numeric: tuple[str, ...] = ()) -> list:
    stages = [StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                                outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[*NUMERIC, *extra_numeric, *[f"{c}_oh" for c in CATEGORICAL]],
                                  outputCol="raw_features"))
    stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True))
    return stages


def _is_training(c: str = "start_time") -> Column:
    return F.col(c) < F.lit(SPLIT_AT).cast("timestamp_ntz")


def run_failure_classifier(t: Tables) -> DataFrame:
    """Probability that a run fails, learned from runs started before the split date.

    Examples are completed or failed runs; later runs are scored. Learning
    rate enters through log10 and its square, since failure odds rise at
    both extremes.
    """
    f = (run_features(t).where(F.col("status").isin("Completed", "Failed"))
         .withColumn("label", (F.col("status") == "Failed").cast("int")).checkpoint())  # every fitted stage reads it
    train = f.where(_is_training())
    score = f.where(~_is_training())
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=200)
    model = Pipeline(stages=[*_encoders(), lr]).fit(train)
    scored = model.transform(score)
    return scored.select("run_id", "label", vector_to_array("probability")[1].alias("p_failed"))


def final_f1_regression(t: Tables) -> DataFrame:
    """Predicts a completed run's final F1 from its configuration and its model's history.

    The model's history is the shrunk mean final F1 of its training runs
    (leave-one-out for the training runs themselves), so no example sees
    its own target.
    """
    final = facts.final_snapshots(t, with_count=False).select("run_id", F.col("f1_score").cast("double").alias("y"))
    f = run_features(t).where(F.col("status") == "Completed").join(final, "run_id")
    train = f.where(_is_training())
    prior = train.select(F.avg("y")).scalar()
    hist = train.groupBy("model_id").agg(F.sum("y").alias("__s"), F.count(F.lit(1)).alias("__n"))
    k = F.lit(TARGET_PRIOR_RUNS)
    f = f.join(hist, "model_id", "left").withColumns({
        "__s": F.coalesce("__s", F.lit(0.0)), "__n": F.coalesce("__n", F.lit(0))})
    own = F.when(_is_training(), F.col("y")).otherwise(F.lit(0.0))
    own_n = F.when(_is_training(), F.lit(1)).otherwise(F.lit(0))
    f = f.withColumn("model_history", (F.col("__s") - own + k * prior) / (F.col("__n") - own_n + k)).checkpoint()
    reg = LinearRegression(featuresCol="features", labelCol="y", regParam=0.0001, maxIter=100)
    model = Pipeline(stages=[*_encoders(("model_history",)), reg]).fit(f.where(_is_training()))
    return model.transform(f.where(~_is_training())).select("run_id", "y", F.col("prediction").alias("y_hat"))


CLUSTERS = 4
CLUSTER_SEED = 7


def model_metric_clusters(t: Tables, k: int = CLUSTERS) -> DataFrame:
    """Groups models by their completed-snapshot profile into ``k`` clusters (k-means).

    Profile: mean F1, mean accuracy, mean validation loss and F1 spread,
    standardised before clustering.
    """
    em = facts.snapshots(t, "f1_score", "accuracy", "validation_loss")
    r = facts.completed_runs(t, "model_id")
    prof = (em.join(r, "run_id").groupBy("model_id").agg(
        F.avg(F.col("f1_score").cast("double")).alias("mean_f1"),
        F.avg(F.col("accuracy").cast("double")).alias("mean_accuracy"),
        F.avg(F.col("validation_loss").cast("double")).alias("mean_vloss"),
        F.coalesce(F.stddev_samp(F.col("f1_score").cast("double")), F.lit(0.0)).alias("f1_spread"))
        .join(t["model"].select("model_id", "model_name"), "model_id"))
    # A row per model, kept because every fitted stage reads it: the snapshots are gone through once.
    prof = prof.withColumn("mean_accuracy", F.coalesce("mean_accuracy", "mean_f1")).checkpoint()
    cols = ["mean_f1", "mean_accuracy", "mean_vloss", "f1_spread"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=CLUSTER_SEED),
    ])
    out = pipe.fit(prof).transform(prof)
    return out.select("model_id", "model_name", F.col("cluster").cast("int").alias("cluster"), *cols)


def metric_anomaly_scores(t: Tables) -> DataFrame:
    """How unusual each snapshot is against its own run and against its model.

    z-scores of F1 and validation loss relative to the run's and the model's
    mean and sample deviation; the score is the largest absolute z. Snapshots
    are summed per run with map-side partial aggregation, model moments are
    summed from the run rows, and the snapshots meet the run-grained result in
    a single join, so a very long run or a model with many runs costs no more
    than its rows.
    """
    em = facts.snapshots(t, "f1_score", "validation_loss").select(
        "run_id", "snapshot_id", F.col("f1_score").cast("double").alias("f1"),
        F.col("validation_loss").cast("double").alias("loss"))
    metrics = ("f1", "loss")
    per_run = em.groupBy("run_id").agg(*[e for v in metrics for e in (
        F.avg(v).alias(f"run_{v}_mean"), F.stddev_samp(v).alias(f"run_{v}_sd"),
        F.count(v).alias(f"__n_{v}"), F.sum(v).alias(f"__s_{v}"), F.sum(F.col(v) * F.col(v)).alias(f"__q_{v}"))])
    per_run = per_run.join(facts.runs(t, "model_id"), "run_id", "left")

    def model_moments(v: str) -> list[Column]:
        n, s, q = (F.sum(f"__{k}_{v}") for k in "nsq")
        var = (q - s * s / n) / (n - 1)
        return [(s / n).alias(f"model_{v}_mean"),
                F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias(f"model_{v}_sd")]

    per_model = (per_run.where(F.col("model_id").isNotNull()).groupBy("model_id")
                 .agg(*[c for v in metrics for c in model_moments(v)]))
    run_side = per_run.join(per_model, "model_id", "left").drop(*[f"__{k}_{v}" for k in "nsq" for v in metrics])

    def z(v: str, p: str) -> Column:
        sd = F.col(f"{p}_{v}_sd")
        return F.when(sd > 0, (F.col(v) - F.col(f"{p}_{v}_mean")) / sd)

    j = em.join(run_side, "run_id")
    zs = {"z_run_f1": z("f1", "run"), "z_run_loss": z("loss", "run"),
          "z_model_f1": z("f1", "model"), "z_model_loss": z("loss", "model")}
    return j.select("run_id", "snapshot_id", "model_id", F.col("f1").alias("f1_score"),
                    F.col("loss").alias("validation_loss"), *[c.alias(n) for n, c in zs.items()],
                    F.greatest(*[F.abs(c) for c in zs.values()]).alias("anomaly_score"))
