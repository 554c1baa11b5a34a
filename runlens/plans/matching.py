"""Finding users and models that may have been entered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.text import normalized
from runlens.operators.similarity import similar_sets
from runlens.plans.facts import Tables

PIECE = 3
LEAST_PERCENT = 70


def similar_names(t: Tables) -> DataFrame:
    """Pairs of different names that share at least 70% of their three-character pieces.

    Case and surplus white space don't count. Returns, for users and models apart, both names, how many
    ids bear each, and the similarity.
    """
    users = t["users"].select(F.lit("user").alias("kind"), F.concat_ws(" ", "first_name", "last_name").alias("name"), F.col("user_id").alias("id"))
    models = t["model"].select(F.lit("model").alias("kind"), F.col("model_name").alias("name"), F.col("model_id").alias("id"))
    names = (users.unionByName(models).withColumn("name", F.regexp_replace(normalized("name"), r"(?U)\s+", " ")).where("name != ''")
             .groupBy("kind", "name").agg(F.count_distinct("id").alias("ids")))
    padded = F.concat(F.lit(" "), "name", F.lit(" "))
    pieces = F.transform(F.sequence(F.lit(1), F.length("name") + 3 - PIECE), lambda at: F.substring(padded, at, F.lit(PIECE)))
    pairs = similar_sets(names.withColumn("pieces", F.array_distinct(pieces)), ["kind"], "name", "pieces", LEAST_PERCENT)
    ids = lambda side: names.select("kind", F.col("name").alias(f"name_{side}"), F.col("ids").alias(f"ids_{side}"))
    return (pairs.join(ids("a"), ["kind", "name_a"]).join(ids("b"), ["kind", "name_b"])
            .select("kind", "name_a", "name_b", "ids_a", "ids_b", "similarity"))
