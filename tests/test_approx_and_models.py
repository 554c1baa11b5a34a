"""Approximate aggregates stay within their error bounds; learned models meet their quality bars."""

import pytest
from pyspark.sql import functions as F

from runlens import jobs
from runlens.plans import facts
from runlens.sources.tables import load_tables


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_within_five_percent(spark, base):
    t = load_tables(spark, base)
    exact = {r.year_month: r.n for r in t["training_run"].groupBy(F.date_format("start_time", "yyyy-MM").alias("year_month"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in jobs.approx_distinct_users_monthly(spark, base).collect():
        assert abs(r.approx_users - exact[r.year_month]) <= 0.05 * exact[r.year_month]
    exact = {r.dataset_id: r.n for r in t["dataset_used"].groupBy("dataset_id").agg(F.count_distinct("run_id").alias("n")).collect()}
    for r in jobs.approx_runs_per_dataset(spark, base).collect():
        assert abs(r.approx_runs - exact[r.dataset_id]) <= 0.05 * exact[r.dataset_id]


def test_approx_quantiles_rank_error_within_one_percent(spark, base):
    t = load_tables(spark, base)
    cs = (facts.snapshots(t).join(facts.completed_runs(t, "model_id"), "run_id")
          .join(t["model"].select("model_id", "category", "problem_type"), "model_id"))
    groups = {}
    for r in cs.select("category", "problem_type", F.col("f1_score").cast("double").alias("f")).collect():
        groups.setdefault((r.category, r.problem_type), []).append(r.f)
    for r in jobs.approx_f1_quantiles_by_category(spark, base).collect():
        values = sorted(groups[(r.category, r.problem_type)])
        n = len(values)
        assert r.snapshots == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_runs_threshold(spark, base):
    t = load_tables(spark, base)
    counts = {r.run_id: r.c for r in facts.snapshots(t).groupBy("run_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(counts.values())
    got = {r.run_id: r.approx_rows for r in jobs.approx_heavy_runs(spark, base).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.009 * total and abs(v - counts[k]) <= 0.001 * total for k, v in got.items())


def _auc(labels, scores):
    pairs = sorted(zip(scores, labels))
    pos = sum(labels)
    neg = len(labels) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + 1 + j) / 2
        rank_sum += avg_rank * sum(lbl for _, lbl in pairs[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_failure_classifier_quality(spark, base):
    rows = jobs.run_failure_classifier(spark, base).collect()
    labels = [r.label for r in rows]
    scores = [r.p_failed for r in rows]
    assert all(0 <= s <= 1 for s in scores)
    assert _auc(labels, scores) >= 0.60
    assert abs(sum(scores) / len(scores) - sum(labels) / len(labels)) <= 0.05


def test_final_f1_regression_beats_the_mean(spark, base):
    t = load_tables(spark, base)
    train_mean = (facts.final_snapshots(t).join(facts.completed_runs(t, "start_time"), "run_id")
                  .where(F.col("start_time") < F.lit("2026-01-01").cast("timestamp_ntz"))
                  .select(F.avg(F.col("f1_score").cast("double"))).first()[0])
    rows = jobs.final_f1_regression(spark, base).collect()
    mae = sum(abs(r.y - r.y_hat) for r in rows) / len(rows)
    base_mae = sum(abs(r.y - train_mean) for r in rows) / len(rows)
    assert mae <= 0.85 * base_mae


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_anomaly_scores_match_brute_force(spark, data_root, folder):
    import math

    import pandas as pd

    base = f"{data_root}/{folder}"
    em = pd.read_parquet(f"{base}/evaluation_metric.parquet",
                         columns=["run_id", "snapshot_id", "f1_score", "validation_loss"]).drop_duplicates()
    em["f1"] = em["f1_score"].astype(float)
    em["loss"] = em["validation_loss"].astype(float)
    runs = pd.read_parquet(f"{base}/training_run.parquet", columns=["run_id", "model_id"]).drop_duplicates()
    s = em.dropna(subset=["run_id"]).merge(runs, on="run_id", how="left")
    for v in ("f1", "loss"):
        for p, key in (("run", "run_id"), ("model", "model_id")):
            g = s.groupby(key, dropna=True)[v]
            s[f"{p}_{v}_mean"] = g.transform("mean")
            s[f"{p}_{v}_sd"] = g.transform(lambda x: x.std(ddof=1))
    want = {}
    for r in s.itertuples():
        zs = []
        for v in ("f1", "loss"):
            for p in ("run", "model"):
                x, m, sd = getattr(r, v), getattr(r, f"{p}_{v}_mean"), getattr(r, f"{p}_{v}_sd")
                zs.append((x - m) / sd if sd == sd and sd > 0 and x == x else None)
        key = (r.run_id, r.snapshot_id, None if r.f1 != r.f1 else r.f1, None if r.loss != r.loss else r.loss)
        want.setdefault(key, []).append(zs)
    got = {}
    for r in jobs.metric_anomaly_scores(spark, base).collect():
        key = (r.run_id, r.snapshot_id, r.f1_score, r.validation_loss)
        got.setdefault(key, []).append([r.z_run_f1, r.z_model_f1, r.z_run_loss, r.z_model_loss])
    assert set(got) == set(want)
    for key, rows in want.items():
        assert len(got[key]) == len(rows)
        for a, b in zip(sorted(got[key], key=str), sorted(rows, key=str)):
            for x, y in zip(a, b):
                assert (x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-7)), (key, a, b)


def test_clusters_part_models_by_their_profile(spark):
    from builders import model, run, snap, tables
    levels = {i: (0.9, 0.1) if i % 2 else (0.4, 2.0) for i in range(10)}
    t = tables(spark, model=[model(i) for i in levels], training_run=[run(i, i, "v1") for i in levels],
               evaluation_metric=[snap(i, s, f1 + 0.001 * s, loss=loss, acc=None if i == 3 else f1) for i, (f1, loss) in levels.items() for s in (1, 2)])
    from runlens.plans import learning
    rows = learning.model_metric_clusters(t, k=2).collect()
    assert len(rows) == 10 and len({(r.cluster, r.mean_f1 > 0.6) for r in rows}) == 2
    assert all(abs(r.mean_f1 - levels[int(r.model_name[1:])][0] - 0.0015) < 1e-9 for r in rows)
