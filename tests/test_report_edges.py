"""Hand-built edge cases for the standard reports."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import T0, d, deployment, model, param, run, snap, tables, uid, user, version
from runlens.plans import analytics, reports


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_leaderboard_keeps_ties_and_ignores_failed_runs(spark):
    t = tables(spark,
               model=[model(1), model(2), model(3)],
               model_version=[version(1, "v1"), version(2, "v1"), version(3, "v1")],
               training_run=[run(1, 1, "v1"), run(2, 1, "v1"), run(3, 2, "v1", status="Failed"),
                             run(4, 2, "v1"), run(5, 3, "v1")],
               evaluation_metric=[snap(1, 1, 0.9), snap(2, 1, 0.9), snap(3, 1, 0.99), snap(4, 1, 0.95),
                                  snap(5, 1, 0.8)])
    out = rows(reports.model_leaderboard(t))
    got = sorted((r["model_name"], r["best_f1"], r["global_rank"]) for r in out)
    assert got == [("M1", d(0.9), 2), ("M1", d(0.9), 2), ("M2", d(0.95), 1), ("M3", d(0.8), 4)]


def test_leaderboard_drops_runs_without_a_version_before_choosing_the_best(spark):
    t = tables(spark, model=[model(1)], model_version=[version(1, "v1")],
               training_run=[run(1, 1, "v1"), run(2, 1, "v9.9.9")],
               evaluation_metric=[snap(1, 1, 0.5), snap(2, 1, 0.9)])
    assert [str(r["best_f1"]) for r in reports.model_leaderboard(t).collect()] == ["0.5000"]


def test_deviation_of_two_close_scores(spark):
    t = tables(spark, model=[model(1)], model_version=[version(1, "v1")], training_run=[run(1, 1, "v1")],
               evaluation_metric=[snap(1, 1, 0.5001), snap(1, 2, 0.5003)])
    assert reports.category_stats(t).first()["f1_std_dev"] == 0.0001


def test_version_deltas_order_and_snapshot_weighting(spark):
    t = tables(spark,
               model=[model(1)],
               model_version=[version(1, v) for v in ("v1.0.0", "v1.2.0", "v1.10.0")],
               training_run=[run(1, 1, "v1.0.0"), run(2, 1, "v1.0.0"), run(3, 1, "v1.2.0"), run(4, 1, "v1.10.0")],
               evaluation_metric=[snap(1, 1, 0.9), snap(1, 2, 0.9), snap(1, 3, 0.9), snap(2, 1, 0.5),
                                  snap(3, 1, 0.7), snap(4, 1, 0.6)])
    text = rows(reports.version_deltas(t))
    assert [r["version_no"] for r in text] == ["v1.0.0", "v1.10.0", "v1.2.0"]
    assert text[0]["avg_f1"] == Decimal("0.8000") and text[0]["run_count"] == 2
    assert text[0]["f1_delta_vs_prev"] is None
    assert text[1]["f1_delta_vs_prev"] == Decimal("-0.2000")
    numeric = {r["version_no"]: r for r in rows(reports.version_deltas(t, version_order_by="numeric"))}
    assert numeric["v1.2.0"]["f1_delta_vs_prev"] == Decimal("-0.1000")
    assert numeric["v1.10.0"]["f1_delta_vs_prev"] == Decimal("-0.1000")


def test_rounding_is_half_up_on_the_exact_mean(spark):
    # 10,000 x 0.5001 and 10,001 x 0.5000: the exact mean 0.500049997... rounds down.
    snaps = [snap(1, i, 0.5001) for i in range(10_000)] + [snap(1, 10_000 + i, 0.5) for i in range(10_001)]
    t = tables(spark, model=[model(1)], model_version=[version(1, "v1")], training_run=[run(1, 1, "v1")],
               evaluation_metric=snaps)
    assert rows(reports.version_deltas(t))[0]["avg_f1"] == Decimal("0.5000")


def test_scorecard_names_and_storage(spark):
    gib = 2 ** 30
    t = tables(spark,
               users=[user(1, middle="M"), user(2, last=None), user(3)],
               training_run=[run(1, 1, "v1", user=1), run(2, 1, "v1", user=1)],
               user_link=[{"user_id": uid(1, 1), "link_type": "dataset", "target_id": uid(3, i), "link_role": "Creator"}
                          for i in range(3)],
               model_artifact=[{"artifact_id": uid(5, 1), "user_id": uid(1, 1), "run_id": uid(4, 1),
                                "file_size": gib, "file_path": "/a", "uploaded_at": T0, "file_types": ["weights"]}])
    by_email = {r["email"]: r for r in rows(reports.user_scorecard(t))}
    assert by_email["u1@example.com"]["full_name"] == "F M L"
    assert by_email["u2@example.com"]["full_name"] is None
    assert by_email["u3@example.com"]["full_name"] == "F L"
    assert by_email["u1@example.com"]["total_storage_gb"] == Decimal("6.000")
    assert by_email["u3@example.com"]["total_storage_gb"] == Decimal("0.000")
    actual = {r["email"]: r for r in rows(reports.user_scorecard(t, storage="actual"))}
    assert actual["u1@example.com"]["total_storage_gb"] == Decimal("1.000")


def test_category_median_and_deviation(spark):
    t = tables(spark, model=[model(1)], model_version=[version(1, "v1")], training_run=[run(1, 1, "v1")],
               evaluation_metric=[snap(1, 1, 0.9034), snap(1, 2, 0.9099)])
    r = rows(reports.category_stats(t))[0]
    assert r["median_f1"] == Decimal("0.9067") and r["f1_std_dev"] == 0.0046


def _ab_tables(spark, c_f1, b_f1):
    return tables(spark,
                  model=[model(1)],
                  model_version=[version(1, "v1"), version(1, "v2")],
                  training_run=[run(1, 1, "v1"), run(2, 1, "v2")],
                  evaluation_metric=[snap(1, 1, b_f1), snap(2, 1, c_f1)],
                  deployment=[deployment(1, 1, "v1"), deployment(2, 1, "v2", compared_with=1)])


@pytest.mark.parametrize("c_f1,b_f1,verdict", [(0.72, 0.70, "no_significant_diff"),
                                                 (0.68, 0.70, "no_significant_diff"),
                                                 (0.7201, 0.70, "challenger_wins"),
                                                 (0.6799, 0.70, "baseline_wins")])
def test_ab_verdict_boundaries(spark, c_f1, b_f1, verdict):
    assert rows(reports.deployment_ab(_ab_tables(spark, c_f1, b_f1)))[0]["ab_verdict"] == verdict


def test_ab_placeholders_and_insufficient_data(spark):
    t = tables(spark, model=[model(1)], model_version=[version(1, "v1")],
               deployment=[deployment(1, 1, "v1"), deployment(2, 1, "v1", compared_with=1)])
    r = rows(reports.deployment_ab(t))[0]
    assert r["f1_improvement"] == Decimal("0.1300") and r["ab_verdict"] == "challenger_wins"
    r = rows(reports.deployment_ab(t, placeholders=False))[0]
    assert r["f1_improvement"] is None and r["ab_verdict"] == "insufficient_data"


def test_monthly_activity_null_users(spark):
    t = tables(spark, training_run=[run(1, 1, "v1"), run(2, 1, "v1", status="Pending")])
    r = rows(reports.monthly_activity(t))[0]
    assert (r["total_runs"], r["success_rate_pct"], r["active_users"]) == (2, Decimal("50.0"), 0)


def test_best_per_problem_type_ties_only_on_exact_means(spark):
    t = tables(spark,
               model=[model(1, name="A"), model(2, name="B"), model(3, name="C")],
               model_version=[version(1, "v1"), version(2, "v1"), version(3, "v1")],
               training_run=[run(1, 1, "v1"), run(2, 2, "v1"), run(3, 3, "v1")],
               # A: mean 0.70005 exactly; B: 0.70004 (equal after rounding); C ties A exactly.
               evaluation_metric=[snap(1, 1, 0.7000), snap(1, 2, 0.7001), snap(2, 1, 0.7000), snap(2, 2, 0.7000),
                                  snap(2, 3, 0.7000), snap(2, 4, 0.7000), snap(2, 5, 0.7002),
                                  snap(3, 1, 0.7001), snap(3, 2, 0.7000)])
    assert sorted(r["model_name"] for r in rows(reports.best_per_problem_type(t))) == ["A", "C"]


def test_lr_buckets_and_malformed_rates(spark):
    rates = {1: "0.001", 2: "0.1", 3: "1e-4", 4: " 0.01", 5: "abc"}
    t = tables(spark, model=[model(1)], model_version=[version(1, "v1")],
               training_run=[run(i, 1, "v1") for i in range(1, 7)],
               evaluation_metric=[snap(i, 1, 0.5) for i in range(1, 7)],
               hyperparameter=[param(i, "learning_rate", v) for i, v in rates.items()]
               + [param(6, "learning_rate", "0.01", data_type="string")])
    got = sorted((str(r["learning_rate"]), r["lr_bucket"]) for r in rows(reports.lr_sensitivity(t)))
    assert got == [("0.000100", "very_low"), ("0.001000", "low"), ("0.010000", "medium"), ("0.100000", "very_high")]
    with pytest.raises(Exception, match="malformed learning_rate"):
        reports.lr_sensitivity(t, strict=True).collect()
    with pytest.raises(Exception, match="malformed learning_rate"):
        reports.lr_sensitivity(t, strict=True).count()


def test_strict_rates_fail_on_any_run_and_pass_nulls(spark):
    t = tables(spark, model=[model(1)], model_version=[version(1, "v1")],
               training_run=[run(1, 1, "v1"), run(2, 1, "v1", status="Failed")],
               evaluation_metric=[snap(1, 1, 0.5)],
               hyperparameter=[param(1, "learning_rate", "0.01"), param(2, "learning_rate", "1,5e-3")])
    with pytest.raises(Exception, match="malformed learning_rate"):
        reports.lr_sensitivity(t, strict=True).count()
    ok = tables(spark, model=[model(1)], model_version=[version(1, "v1")],
                training_run=[run(1, 1, "v1"), run(2, 1, "v1")],
                evaluation_metric=[snap(1, 1, 0.5), snap(2, 1, 0.5)],
                hyperparameter=[param(1, "learning_rate", "0.01"), param(2, "learning_rate", None)])
    assert [str(r["learning_rate"]) for r in rows(reports.lr_sensitivity(ok, strict=True))] == ["0.010000"]


def test_lifecycle_labels_and_ties(spark):
    t0 = dt.datetime(2025, 1, 1)
    t = tables(spark,
               model=[model(i) for i in range(1, 5)],
               model_version=[version(i, "v1") for i in range(1, 5)],
               training_run=[run(1, 1, "v1"), run(2, 1, "v1"), run(3, 2, "v1"), run(4, 4, "v1")],
               evaluation_metric=[snap(1, 1, 0.8, acc=0.1), snap(2, 1, 0.8, acc=0.2), snap(3, 1, 0.5)],
               deployment=[deployment(1, 1, "v1", status="Production", at=t0),
                           deployment(2, 2, "v1", status="Production", at=t0),
                           deployment(3, 2, "v1", status="Failed", at=t0 + dt.timedelta(days=1))])
    out = {r["model_name"]: r for r in rows(reports.model_lifecycle_summary(t))}
    assert out["M1"]["lifecycle_status"] == "LIVE & HIGH PERFORMING"
    assert out["M1"]["best_accuracy"] == d(0.1)
    assert out["M2"]["lifecycle_status"] == "TRAINED - NOT DEPLOYED"
    assert out["M3"]["lifecycle_status"] == "NO COMPLETED RUNS"
    assert out["M4"]["lifecycle_status"] == "NO COMPLETED RUNS"


def test_empty_tables_give_empty_results_with_schema(spark):
    t = tables(spark)
    for build in (reports.model_leaderboard, reports.version_deltas, reports.category_stats,
                  reports.deployment_ab, reports.lr_sensitivity, reports.model_lifecycle_summary):
        df = build(t)
        assert df.count() == 0 and df.columns


def test_promotion_gate_margin_loss_and_serving_version(spark):
    t0 = dt.datetime(2025, 1, 1)
    t = tables(spark,
               model=[model(1), model(2)],
               model_version=[version(1, v) for v in ("v1", "v2", "v3", "v4")] + [version(2, "v1")],
               training_run=[run(1, 1, "v1"), run(2, 1, "v2"), run(3, 1, "v3"), run(4, 1, "v4"),
                             run(5, 1, "v9"), run(6, 2, "v1")],
               # Final snapshots: v2 gains exactly the margin, v3 gains more but loses on loss.
               evaluation_metric=[snap(1, 1, 0.9), snap(1, 2, 0.8, loss=0.2), snap(2, 1, 0.81, loss=0.2),
                                  snap(3, 1, 0.9, loss=0.3), snap(4, 1, 0.805, loss=0.1),
                                  snap(5, 1, 0.99), snap(6, 1, 0.5)],
               deployment=[deployment(1, 1, "v1", status="Production", at=t0),
                           deployment(2, 1, "v3", status="Production", at=None),
                           deployment(3, 1, "v4", status="Staging", at=t0 + dt.timedelta(days=1)),
                           deployment(4, 2, "v1", status="Staging", at=t0)])
    got = {r["candidate_version"]: (r["production_version"], str(r["f1_gain"]), r["verdict"])
           for r in rows(analytics.model_version_promotion_gate(t))}
    assert got == {"v2": ("v1", "0.0100", "promote"), "v3": ("v1", "0.1000", "hold"),
                   "v4": ("v1", "0.0050", "hold")}


def test_best_epoch_counts_later_snapshots_across_number_blocks(spark):
    ids = [1, 2, 1023, 1024, 1500, 2047, 2048, 5000]      # several blocks of 1024, with gaps
    losses = {1500: 0.05}                                  # the best sits inside the second block
    snaps = [snap(1, i, 0.5, loss=losses.get(i, 0.2)) for i in ids] + [snap(1, 2048, 0.5, loss=0.2)]
    snaps += [snap(2, 1, 0.5, loss=0.1), snap(2, 2, 0.5, loss=0.1)]   # tie: lowest id wins
    t = tables(spark, evaluation_metric=snaps)
    got = {r["best_snapshot_id"]: r["snapshots_after_best"] for r in rows(analytics.best_epoch_per_run(t))}
    assert got == {1500: 3, 1: 1}
