"""The document pipeline: what each stage keeps, changes and passes on."""

import corpus_pipeline
from pyspark.sql import functions as F

from runlens.llm import decontamination, secrets, simhash
from runlens.llm.tables import read_table


def test_each_stage_takes_effect(spark, data_root):
    base = f"{data_root}/sf0.01"  # the smaller sample has too few labelled texts to learn from
    docs = read_table(spark, base, "documents")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.written(stage(spark, docs, base), "tested_stage")
        kept.append((name, before, docs))
    (_, all_, good), (_, _, distinct), (_, _, clean), (_, unmasked, masked), (_, _, mixed) = kept
    assert all(after.columns == columns for _, _, after in kept[:-1])
    labels = read_table(spark, base, "labels")
    wrong = lambda df, quality: df.join(labels.where(F.col("quality") == quality), "doc_id", "left_semi").count()
    assert wrong(good, 1) >= 0.95 * wrong(all_, 1) and wrong(good, 0) <= 0.1 * wrong(all_, 0)
    groups = simhash.near_duplicate_groups(good, 4, 4)
    assert distinct.count() == groups.select("component_id").distinct().count()
    assert decontamination.leaked_items(clean, read_table(spark, base, "benchmark")).isEmpty()
    assert masked.count() == unmasked.count()
    assert masked.where(F.size(secrets.known_secrets(F.coalesce("text", F.lit("")))) > 0).isEmpty()
    assert masked.where(F.col("n_chars") != F.length("text")).isEmpty()
    assert sorted((r.doc_id, r.text) for r in mixed.collect()) == sorted((r.doc_id, r.text) for r in masked.collect())


def test_texts_of_repeated_and_missing_ids_stay_with_their_rows(documents):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (1, "c", "t"), (None, "a b", "s"), (None, None, None), (None, None, "s"), (2, "", "s")]
    mixed = corpus_pipeline.training_mixture(None, documents(rows), "").collect()
    key = lambda r: tuple((x is None, x or "") for x in map(lambda v: v if v is None else str(v), r))
    assert sorted(((r.doc_id, r.text, r.source) for r in mixed), key=key) == sorted(rows, key=key)


def test_an_empty_table_passes_through(spark, data_root, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, f"{data_root}/sf0.001", name).where(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
