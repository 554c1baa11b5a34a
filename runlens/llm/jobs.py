"""Corpus jobs: each takes a SparkSession and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import (decontamination, hard_negatives, importance, mixing, personal_data, quality_classifier, quality_rules,
                         secrets, simhash, toxicity, url_filter, vector_duplicates)
from runlens.llm.tables import held_out, read_table

SOURCE_WEIGHTS = [5, 2, 1]
MOST_REPEATS = 3
SIMHASH_SHINGLE = 4
SIMHASH_RADIUS = 4
GOOD_FROM = 0.3
TOXIC_FROM = 0.5
DRAWN_PERCENT = 5
LEAST_WORDS = 20
DRAW_SEED = 42
SAME_VECTOR_FROM = 0.95
COMPONENT_SCALE = 256
POSITIVES = NEGATIVES = 5
NEGATIVE_FROM_PERCENT = 80
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicate_groups(read_table(spark, base, "documents"), SIMHASH_SHINGLE, SIMHASH_RADIUS)
    return found.select("doc_id", simhash.as_hex("fingerprint").alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Words the training mixture takes from every document, with its source's target."""
    mixed = mixing.mixed_documents(read_table(spark, base, "documents"), SOURCE_WEIGHTS, MOST_REPEATS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "slots")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document by the classifier, and whether it counts as good."""
    docs = read_table(spark, base, "documents")
    model = quality_classifier.learn(docs, read_table(spark, base, "labels"))
    return quality_classifier.with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and where it stands."""
    return decontamination.leaked_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the known kinds, and all spans."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = secrets.with_secrets(docs, secrets.acceptance_levels(docs))
    known = F.filter("secrets", lambda s: s["kind"] != secrets.RANDOM)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in secrets.PATTERNS],
                        F.sha2(secrets.described(known), 256).alias("base_sha256"),
                        secrets.described(F.col("secrets")).alias("spans"))


def quality_rule_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Size, symbols and repetition of every document, and whether the quality rules keep it."""
    return quality_rules.with_quality_rules(read_table(spark, base, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_covered_words", "longest_repeat")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document by the clause grammar."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    lexicon = toxicity.learn(docs, read_table(spark, base, "labels"))
    return toxicity.with_toxicity(docs, lexicon).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether to keep each page by its address: fixed rules first, then its host's record."""
    return url_filter.judged_urls(read_table(spark, base, "pages"), URL_RULES)


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the known patterns, and all spans."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(docs, personal_data.learn(docs))
    names = F.array(*[F.lit(k) for k in personal_data.KINDS])
    described = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda k, kind: F.size(F.filter("known", lambda s: s["kind"] == k)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k, kind) for k, kind in enumerate(personal_data.KINDS)],
                        F.sha2(described("known"), 256).alias("base_sha256"),
                        described(F.array_sort(F.concat("known", "added"))).alias("spans"))


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark texts, with the weight and score of all."""
    drawn = importance.resampled(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"),
                                 DRAWN_PERCENT, LEAST_WORDS, DRAW_SEED)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the embeddings."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, base, "embeddings"), SAME_VECTOR_FROM)


def mined_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, after a seventh of all rows moved on to the next of the ten labels."""
    rows = read_table(spark, base, "embeddings").withColumn(
        "label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    whole = hard_negatives.prepared(rows, COMPONENT_SCALE)
    return hard_negatives.hard_negatives(whole, whole.where("vec_id % 100 = 0"), POSITIVES, NEGATIVES, NEGATIVE_FROM_PERCENT)
