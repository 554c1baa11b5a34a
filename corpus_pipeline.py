"""From raw documents to a training mixture, one stage after the other.

Every stage takes what the one before it kept. Its result is written as Parquet
and read again, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import decontamination, jobs, mixing, quality_classifier, secrets, simhash
from runlens.llm.tables import read_table, written


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_classifier.learn(docs, read_table(spark, base, "labels"))
    scored = quality_classifier.with_quality(docs, model, "__score")
    return scored.where(F.col("__score") >= jobs.GOOD_FROM).drop("__score")


def distinct_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_per_group(docs, jobs.SIMHASH_SHINGLE, jobs.SIMHASH_RADIUS)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, base, "benchmark"))


def free_of_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with secrets in their texts masked and their lengths brought up to date."""
    masked = secrets.redacted(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_mixture(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Each document's text, its slots in the training run and how many words they take from it."""
    return mixing.mixed_texts(docs, jobs.SOURCE_WEIGHTS, jobs.MOST_REPEATS)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("secret masking", free_of_secrets),
    ("source mixing", training_mixture),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages to the documents in ``base`` and returns the mixture."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base), name.replace(" ", "_"))
    return docs
