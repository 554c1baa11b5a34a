"""Publishing the store: as the tables of its declared relational schema, and as one document per model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.plans import facts
from runlens.plans.facts import Tables
from runlens.schema import TABLES

# Bridge tables that the feed delivers as one table of links: name, columns for target and role.
BRIDGES = {"model": ("model_created", "model_id", "access_level"), "dataset": ("registers", "dataset_id", "contribution_type"),
           "deployment": ("deploys", "deployment_id", "deployment_role")}


def declared_tables(accepted: Tables) -> dict[str, DataFrame]:
    """The fifteen declared tables, from rows that keep all rules.

    User links become one table for each link type, and the file types of an artifact a table of their own.
    """
    tables = {name: accepted[name] for name in TABLES if name != "user_link"}
    tables["model_artifact"] = accepted["model_artifact"].drop("file_types")
    tables["files"] = accepted["model_artifact"].select(
        "artifact_id", F.explode(F.array_distinct("file_types")).alias("file_type")).where("file_type IS NOT NULL")
    for kind, (name, target, role) in BRIDGES.items():
        tables[name] = accepted["user_link"].where(F.col("link_type") == kind).select(
            "user_id", F.col("target_id").alias(target), F.col("link_role").alias(role))
    return tables


def publish_declared_schema(accepted: Tables, out: str) -> DataFrame:
    """Writes the declared tables, replacing earlier ones, and returns the number of rows in each."""
    counts = []
    for name, rows in declared_tables(accepted).items():
        rows.write.mode("overwrite").parquet(f"{out}/{name}")
        counts.append(rows.sparkSession.read.schema(rows.schema).parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def _sorted_ids(rows: DataFrame, by: list[str], column: str, name: str) -> DataFrame:
    """The distinct values of a column per group, sorted. Copies are merged before they are gathered."""
    return rows.select(*by, column).where(F.col(column).isNotNull()).distinct().groupBy(*by).agg(F.sort_array(F.collect_list(column)).alias(name))


def model_registry_documents(t: Tables, out: str) -> DataFrame:
    """One nested document per model: owners, and versions with their runs, best F1, datasets and deployments.

    Everything is reduced to one row per version before it is nested, so lists are as long as a model has
    versions, datasets or deployments, never runs. Lists are sorted, and empty rather than missing. Written as JSON,
    one document a line, and read back.
    """
    version = ["model_id", "version_no"]
    runs = facts.runs(t, "status", *version)
    completed = runs.where(F.col("status") == facts.COMPLETED).select("run_id", *version)
    counts = runs.groupBy(*version).agg(F.count(F.lit(1)).alias("runs"))
    best = (t["evaluation_metric"].groupBy("run_id").agg(F.max("f1_score").alias("f1")).join(completed, "run_id")
            .groupBy(*version).agg(F.max("f1").alias("best_f1")))
    data = _sorted_ids(t["dataset_used"].select("run_id", "dataset_id").distinct().join(completed, "run_id"), version, "dataset_id", "datasets")
    deployed = _sorted_ids(t["deployment"].withColumnRenamed("version_number", "version_no"), version, "deployment_id", "deployments")
    owners = _sorted_ids(t["user_link"].where((F.col("link_type") == "model") & (F.col("link_role") == "Owner"))
                         .withColumnRenamed("target_id", "model_id"), ["model_id"], "user_id", "owners")
    listed = lambda name, kind="string": F.coalesce(F.col(name), F.array().cast(f"array<{kind}>")).alias(name)
    rows = reduce(lambda left, right: left.join(right, version, "left"), [counts, best, data, deployed],
                  t["model_version"].select(*version, "algorithm", "status").distinct())
    element: Column = F.struct("version_no", "algorithm", "status", F.coalesce("runs", F.lit(0).cast("bigint")).alias("runs"), "best_f1",
                               listed("datasets"), listed("deployments"))
    nested = rows.groupBy("model_id").agg(F.sort_array(F.collect_list(element)).alias("versions"))
    documents = (t["model"].select("model_id", "model_name").distinct().join(owners, "model_id", "left").join(nested, "model_id", "left")
                 .select("model_id", "model_name", listed("owners"), F.coalesce("versions", F.array().cast(nested.schema["versions"].dataType)).alias("versions")))
    documents.write.option("ignoreNullFields", "false").json(out)
    return documents.sparkSession.read.schema(documents.schema).json(out)
